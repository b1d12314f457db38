"""Exact top-k search by inner product, pruned by norms and rotated partial sums (Li et al., 2017).

Vectors are range-partitioned by descending norm into *bands*; queries are hashed into *blocks*. Every
block first searches the highest-norm band, which sets a score threshold for each query, and then only
the bands whose norms are large enough to reach it. Nothing that scales with either input is broadcast.

Within a task, both sides are rotated into the vectors' SVD basis, so that the leading dimensions
account for most of each inner product. A pair is scored exactly only if that partial sum, plus the
Cauchy-Schwarz bound on the residual, reaches the query's current k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.llm.arrays import RaggedArray, find_equal_runs, concat_ranges
from tripledger.llm.steps import IntermediateStore, store
from tripledger.llm.tasks import Batches, Columns, batch_column, map_partitions
from tripledger.sources.datasets import load

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
# Fraction of the spectral energy captured by the leading dimensions used in the partial sum.
_HEAD_ENERGY = 0.8
# Upper bounds are padded by this fraction of the product of the norms to absorb floating-point error.
_BOUND_TOLERANCE = 1e-9
_PAIR_BATCH_SIZE = 1 << 20
_PRODUCT_BATCH_SIZE = 1 << 20


def quantise(vector: Column, scale: int = 256) -> Column:
    """Quantise each component x to floor(scale * x). Null, infinite and NaN values become null."""

    def quantise_component(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale))

    return F.transform(vector, quantise_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    block_values: int = 1 << 19,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken
    by ascending ``vec_id``. Each band or block holds about ``block_values`` components.

    Rows with a null id, vector or component are dropped, and ids are deduplicated by keeping the
    lexicographically greatest vector. Shorter vectors are zero-padded. An empty input produces no
    rows. Raises ``ValueError`` if the norms are large enough that a score could overflow 64 bits.
    """
    with IntermediateStore() as intermediates:
        vectors, queries = intermediates.store(
            _prepare_vectors(vectors)
        ), intermediates.store(_prepare_vectors(queries))
        n_vectors, width, max_norm = _get_vector_stats(vectors)
        n_queries, _, max_query_norm = _get_vector_stats(queries)
        if k < 1 or max_norm * max_query_norm * (1 + _BOUND_TOLERANCE) >= 2**63:
            raise ValueError(
                "Expected a positive k, and vectors whose products fit in 64 bits."
            )
        rows_per_block = max(block_values // width, k + 1)
        n_blocks = n_queries // rows_per_block + 1

        by_norm = vectors.repartitionByRange(
            n_vectors // rows_per_block + 1, F.desc("norm"), "vec_id"
        )
        bands = intermediates.store(by_norm.withColumn("band", F.spark_partition_id()))
        queries = queries.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(n_blocks)))
        search = _BandSearch(_SvdRotation.of(vectors, width), k, skip_own_id)

        def find_matches(band_queries: DataFrame, band_filter: Column) -> DataFrame:
            block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
            replicated = (
                bands.filter(band_filter)
                .withColumn("block", block_ids)
                .groupBy("band", "block")
            )
            cogrouped = band_queries.groupBy("band", "block").cogroup(replicated)
            return cogrouped.applyInArrow(
                lambda block, band: search.run(block, band), _MATCHES_SCHEMA
            )

        initial_queries = queries.withColumns(
            {"band": F.lit(0), "floor": F.lit(None).cast("bigint")}
        )
        initial_matches = intermediates.store(
            find_matches(initial_queries, F.col("band") == 0)
        )
        thresholds = initial_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        remaining_matches = find_matches(
            _join_candidate_bands(queries.join(thresholds, "vec_id", "left"), bands),
            F.col("band") > 0,
        )

        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        ranked = initial_matches.union(remaining_matches).select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return store(ranked.filter(F.col("rank") <= k))


def _prepare_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    non_null = df.dropna().filter(~F.exists("vector", F.isnull))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    deduplicated = non_null.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return deduplicated.withColumn("norm", F.sqrt(squared_norm))


def _get_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum norm."""
    count, width, max_norm = df.agg(
        F.count("*"), F.max(F.size("vector")), F.max("norm")
    ).first()
    return count, width or 1, max_norm or 0.0


def _join_candidate_bands(queries: DataFrame, bands: DataFrame) -> DataFrame:
    """Pair each query with every band after the first whose maximum norm could reach its ``floor``."""
    max_norms = (
        bands.groupBy("band").agg(F.max("norm").alias("top")).toArrow().sort_by("band")
    )
    band_ids = np.append(0, max_norms["band"].to_numpy())
    negated_norms = -max_norms["top"].to_numpy()

    def find_last_band(required_norms: pa.Array) -> np.ndarray:
        return band_ids[
            np.searchsorted(
                negated_norms, -required_norms.fill_null(0).to_numpy(), "right"
            )
        ]

    last_band = batch_column(
        find_last_band,
        "int",
        F.try_divide("floor", F.col("norm") * (1 + _BOUND_TOLERANCE)),
    )
    candidates = queries.withColumn("band", last_band).withColumn(
        "band", F.explode(F.sequence(F.lit(0), "band"))
    )
    return candidates.filter(F.col("band") > 0)


def _to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a dense matrix, truncating or zero-padding each to ``width`` components."""
    rows = RaggedArray.of_lists(column)
    matrix = np.zeros((len(rows), width), np.int64)
    lengths = np.minimum(rows.lengths, width)
    matrix[np.arange(width) < lengths[:, None]] = rows.values[
        concat_ranges(rows.offsets[:-1], lengths)
    ]
    return matrix


@dataclass(frozen=True)
class _SvdRotation:
    """The dataset's right singular vectors and the number of leading ones used in the partial sum."""

    basis: np.ndarray
    head: int

    @classmethod
    def of(cls, vectors: DataFrame, width: int) -> _SvdRotation:
        partial_grams = map_partitions(
            vectors.select("vector"),
            partial(_compute_gram_matrix, width=width),
            "cell bigint, value double",
        )
        cells = (
            partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        )
        gram = np.zeros(width * width)
        gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
        basis, eigenvalues, _ = np.linalg.svd(gram.reshape(width, width))
        return cls(
            basis,
            np.searchsorted(eigenvalues.cumsum(), _HEAD_ENERGY * eigenvalues.sum()) + 1,
        )

    def bounding(self, matrix: np.ndarray) -> np.ndarray:
        """Return reduced vectors whose inner products equal partial sum + residual bound + slack."""
        rotated = matrix @ self.basis
        residuals = np.linalg.norm(rotated[:, self.head :], axis=1)
        slack = np.linalg.norm(rotated, axis=1) * np.sqrt(_BOUND_TOLERANCE)
        return np.column_stack([rotated[:, : self.head], residuals, slack])


def _compute_gram_matrix(batches: Batches, width: int) -> Iterator[Columns]:
    gram = np.zeros((width, width))
    for batch in batches:
        matrix = _to_matrix(batch["vector"], width).astype(float)
        gram += matrix.T @ matrix
    yield np.flatnonzero(gram), gram[gram != 0]


@dataclass(frozen=True)
class _BandSearch:
    """Top-k search of one block of queries against one band of vectors."""

    rotation: _SvdRotation
    k: int
    skip_own_id: bool

    def run(self, block: pa.Table, band: pa.Table) -> pa.Table:
        band = band.sort_by([("norm", "descending"), ("vec_id", "ascending")])
        query_ids, query_norms, queries, query_bounds = self._read(block)
        ids, norms, vectors, bounds = self._read(band)
        thresholds = block["floor"].fill_null(-(2**63)).to_numpy().copy()

        # Each row is (query index, vector id, score).
        top_matches = np.empty((0, 3), np.int64)
        start, step = 0, self.k + 1
        while start < len(band):
            active_queries = np.flatnonzero(
                query_norms * norms[start] * (1 + _BOUND_TOLERANCE) >= thresholds
            )
            if not len(active_queries):
                break
            upper_bounds = query_bounds[active_queries] @ bounds[start : start + step].T
            query_idx, vector_idx = np.nonzero(
                upper_bounds >= thresholds[active_queries, None]
            )
            query_idx = active_queries[query_idx]
            vector_idx = start + vector_idx
            scores = _inner_products(queries, query_idx, vectors, vector_idx)
            is_candidate = scores >= thresholds[query_idx]
            if self.skip_own_id:
                is_candidate &= query_ids[query_idx] != ids[vector_idx]
            if is_candidate.any():
                candidates = np.column_stack([query_idx, ids[vector_idx], scores])[
                    is_candidate
                ]
                top_matches = self._keep_best(
                    np.concatenate([top_matches, candidates]), thresholds
                )
            start = start + step
            step = min(2 * step, _PAIR_BATCH_SIZE // len(active_queries) + 1)
        query_idx, vec_id, score = top_matches.T
        return pa.table(
            {"query_id": query_ids[query_idx], "vec_id": vec_id, "score": score}
        )

    def _read(self, table: pa.Table) -> tuple[np.ndarray, ...]:
        matrix = _to_matrix(table["vector"].combine_chunks(), len(self.rotation.basis))
        ids = table["vec_id"].to_numpy()
        norms = table["norm"].to_numpy()
        return ids, norms, matrix, self.rotation.bounding(matrix)

    def _keep_best(self, matches: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return each query's top k matches and raise its threshold in place to the k-th score."""
        query_idx, vec_id, score = matches.T
        matches = matches[np.lexsort((vec_id, -score, query_idx))]
        ranks = concat_ranges(1, find_equal_runs(matches[:, 0])[1])
        query_idx, _, score = matches[ranks == self.k].T
        thresholds[query_idx] = score
        return matches[ranks <= self.k]


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_rows), np.int64)
    batch_size = _PRODUCT_BATCH_SIZE // left.shape[1] + 1
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[left_rows[batch]], right[right_rows[batch]]
        )
    return products


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantised inner product."""
    embeddings = load(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
