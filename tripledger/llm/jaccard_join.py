"""Exact Jaccard similarity self-join on documents' word shingle sets.

1. Deduplicate documents with identical sets, keeping the smallest id as the canonical document.
2. Prune documents that have too many corpus-unique shingles to reach the similarity threshold.
3. Apply prefix filtering: with shingles sorted rarest first, matching sets must share a shingle in
   their prefixes (Xiao, Wang, Lin and Yu, 2008). Documents that do are grouped into a *block*.
4. Split blocks into *cells* of bounded size and search each cell with DivideSkip.

Text is split on ASCII whitespace, and only A to Z are lowercased. Text shorter than the shingle width
produces a single shingle of all its words. Null or blank text produces an empty set, which never
matches. Shingles are compared by 64-bit hash. Null and duplicate ids are handled as in
`deduplicate_by_id`, other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tripledger.llm.arrays import (
    RaggedArray,
    find_equal_runs,
    lengths_to_offsets,
    rolling_hash,
)
from tripledger.llm.components import find_connected_components
from tripledger.llm.divide_skip import find_similar_sets
from tripledger.llm.documents import deduplicate_by_id, semi_join_ids, anti_join_ids
from tripledger.llm.steps import IntermediateStore, store
from tripledger.llm.tasks import Columns, map_batches, map_groups
from tripledger.llm.words import Words
from tripledger.operators.joins import salted_join
from tripledger.sources.datasets import load

_EDGES_SCHEMA = "one bigint, other bigint, similarity double"
# Per-document overhead, in shingles, so the cell size limit also bounds the document count.
_DOCUMENT_WEIGHT = 500
# Extra fraction of the hash range sampled in step 2, beyond the unique-shingle fraction a match allows.
_PREFILTER_MARGIN = Fraction(1, 10)


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.75,
    cell_shingles: int = 500_000,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its component's smallest id.

    Two documents share an edge if their ``width``-word shingle sets meet the ``similarity`` threshold.
    Documents already known to be connected are not compared, so the cost of a near-duplicate group is
    linear in its size. See the module docstring for edge cases.
    """
    with IntermediateStore() as steps:
        state = _JoinState(docs, width, similarity, cell_shingles, steps)
        # Replicate each block's leader to all its cells so the leader's near duplicates connect through it.
        salts = F.when(F.col("doc_id") == F.col("block"), _all_salts("chunks"))
        salts = salts.otherwise(F.array(_hash_salt("chunks")))
        cells = state.members.withColumns(
            {"row": F.explode(salts), "component": F.col("doc_id")}
        )
        edges = steps.store(
            state.search(cells.withColumn("column", F.col("row")), spanning=True)
        )
        components = find_connected_components(edges, steps)

        if not state.members.filter(F.col("chunks") > 1).isEmpty():
            cells = _build_residual_cells(state, components, steps)
            residual_edges = steps.store(state.search(cells, spanning=True))
            if not residual_edges.isEmpty():
                known_edges = components.toDF("one", "other")
                components = find_connected_components(
                    known_edges.union(residual_edges.select("one", "other")), steps
                )

        labels = state.originals.join(components, "doc_id", "left")
        return store(
            state.spread_to_copies(
                labels, F.coalesce("component", "doc_id"), "component_id"
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.75,
    cell_shingles: int = 500_000,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and a mapping to canonical documents.

    The first DataFrame pairs canonical documents as ``one``, ``other`` (the larger id) and ``similarity``.
    The second has each ``doc_id`` with ``n_shingles`` and its canonical ``original_id``. The pair count is
    quadratic in the size of a near-duplicate group; `find_near_duplicate_groups` avoids enumerating them.
    """
    with IntermediateStore() as steps:
        state = _JoinState(docs, width, similarity, cell_shingles, steps)
        salt = _hash_salt("chunks")
        partner_salt = F.col("partner")
        cells = state.members.withColumn(
            "partner", F.explode(_all_salts("chunks"))
        ).withColumns(
            {
                "row": F.least(salt, partner_salt),
                "column": F.greatest(salt, partner_salt),
                "component": F.col("doc_id"),
            }
        )
        edges = store(state.search(cells, spanning=False).distinct())
        return edges, store(
            state.spread_to_copies(state.originals, F.col("doc_id"), "original_id")
        )


class _JoinState:
    """Materialized results of deduplication, pruning and blocking (steps 1 to 3)."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        similarity: float,
        cell_shingles: int,
        steps: IntermediateStore,
    ) -> None:
        if width < 1 or not 0 < similarity <= 1:
            raise ValueError(
                "Expected a positive width and a similarity above 0 and up to 1."
            )
        self._similarity = Fraction(similarity).limit_denominator(1_000_000)
        self._cell_shingles = cell_shingles
        docs = deduplicate_by_id(docs)

        with IntermediateStore() as prefilter_steps:
            summarize = partial(
                _summarize_shingle_sets,
                width=width,
                share=1 - self._similarity + _PREFILTER_MARGIN,
            )
            schema = "doc_id bigint, size bigint, digest binary, screened array<bigint>"
            summaries = prefilter_steps.store(map_batches(docs, summarize, schema))
            self._digests = steps.store(summaries.drop("screened"))
            self.originals = steps.store(self._screen(summaries, prefilter_steps))

        candidate_docs = semi_join_ids(docs, self.originals.filter("may_link"))
        schema = "doc_id bigint, shingles array<bigint>"
        self._sets = steps.store(
            map_batches(
                candidate_docs, partial(_compute_full_shingle_sets, width=width), schema
            )
        )
        with IntermediateStore() as blocking_steps:
            members = blocking_steps.store(
                _build_blocks(blocking_steps.store(self._prefixes()))
            )
            chunk_counts = members.groupBy("block").agg(
                self.chunks_needed().alias("chunks")
            )
            self.members = steps.store(salted_join(members, chunk_counts, ["block"]))

    def chunks_needed(self) -> Column:
        """Return an aggregate expression for the number of chunks needed to fit a group into cells."""
        weight = F.sum(F.col("size") + _DOCUMENT_WEIGHT)
        return F.least(F.ceil(weight / self._cell_shingles), F.count("*"))

    def search(self, cells: DataFrame, spanning: bool) -> DataFrame:
        """Find similar pairs among members with the same ``block``, ``row`` and ``column``."""
        cell_key = F.xxhash64("block", "row", "column").alias("cell")
        cell_sets = cells.select(cell_key, "doc_id", "indexed", "component").join(
            self._sets, "doc_id"
        )
        search = partial(_search, similarity=self._similarity, spanning=spanning)
        return map_groups(cell_sets, "cell", search, _EDGES_SCHEMA)

    def spread_to_copies(
        self, canonical_docs: DataFrame, label: Column, output_col: str
    ) -> DataFrame:
        """Propagate canonical labels to all documents. Documents with no shingles use their own id."""
        labels = canonical_docs.select("digest", label.alias(output_col))
        return salted_join(self._digests, labels, ["digest"], "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce(output_col, "doc_id").alias(output_col),
        )

    def _screen(self, summaries: DataFrame, steps: IntermediateStore) -> DataFrame:
        """Return one row per distinct shingle set, with ``may_link`` flagging match candidates.

        Only shingles in a sample of the hash range are counted. This allows false positives, which
        are searched like any other candidate, but never prunes a document that has a match.
        """
        by_digest = self._digests.filter(F.col("size") > 0).groupBy("digest", "size")
        canonical_docs = steps.store(by_digest.agg(F.min("doc_id").alias("doc_id")))
        non_canonical_ids = steps.store(
            self._digests.select("doc_id").join(canonical_docs, "doc_id", "anti")
        )
        shingle = F.explode("screened").alias("shingle")
        postings = anti_join_ids(summaries, non_canonical_ids).select("doc_id", shingle)
        doc_frequencies = postings.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
        )
        unique_counts = (
            doc_frequencies.filter(F.col("holders") == 1).groupBy("doc_id").count()
        )
        max_overlap = F.col("size") - F.coalesce("count", F.lit(0))
        return canonical_docs.join(unique_counts, "doc_id", "left").select(
            "doc_id",
            "digest",
            _meets_size_fraction(max_overlap, self._similarity).alias("may_link"),
        )

    def _prefixes(self) -> DataFrame:
        """Return each set's prefix: the shingles that could be the rarest it shares with a match.

        ``indexed`` marks the shorter prefix for matches of equal or larger size, which need more overlap.
        """
        postings = self._sets.select(
            "doc_id",
            F.size("shingles").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        shared_shingles = postings.groupBy("shingle").count().filter(F.col("count") > 1)
        frequency_window = Window.partitionBy("doc_id").orderBy(
            F.desc("count"), "shingle"
        )
        ranked = salted_join(postings, shared_shingles, ["shingle"]).withColumn(
            "rank", F.row_number().over(frequency_window)
        )
        is_indexed = _meets_size_fraction(
            F.col("rank"), 2 * self._similarity / (1 + self._similarity)
        )
        return ranked.filter(
            _meets_size_fraction(F.col("rank"), self._similarity)
        ).select("shingle", "doc_id", "size", is_indexed.alias("indexed"))


def _meets_size_fraction(count: Column, share: Fraction) -> Column:
    """Check whether ``count`` is at least ``share`` times the set's ``size``."""
    return (
        count.cast("bigint") * share.denominator
        >= F.col("size").cast("bigint") * share.numerator
    )


def _build_blocks(prefixes: DataFrame) -> DataFrame:
    """Assign documents to blocks, each keyed by the id of its *leader*.

    A shingle's leader is the lowest-id document that indexes it. Near duplicates have the same few
    leaders across all their shingles, so they are grouped into a few blocks instead of one per shingle.
    """
    leaders = prefixes.groupBy("shingle").agg(
        F.min(F.when(F.col("indexed"), F.col("doc_id"))).alias("block"),
        F.count("*").alias("count"),
    )
    leaders = leaders.filter(F.col("block").isNotNull() & (F.col("count") > 1)).drop(
        "count"
    )
    members = salted_join(prefixes, leaders, ["shingle"]).groupBy(
        "block", "doc_id", "size"
    )
    return members.agg(F.max("indexed").alias("indexed"))


def _build_residual_cells(
    state: _JoinState, components: DataFrame, steps: IntermediateStore
) -> DataFrame:
    """Build cells that pair members outside a split block's largest component with the whole block."""
    members = state.members.filter(F.col("chunks") > 1)
    members = members.join(components, "doc_id", "left")
    members = steps.store(
        members.withColumn("component", F.coalesce("component", "doc_id"))
    )

    component_sizes = members.groupBy("block", "component").count()
    largest_components = component_sizes.groupBy("block").agg(
        F.max(F.struct("count", "component"))["component"].alias("component")
    )
    residual_members = steps.store(
        salted_join(members, largest_components, ["block", "component"], "anti")
    )
    residual_chunk_counts = residual_members.groupBy("block").agg(
        state.chunks_needed().alias("rows")
    )

    residual_salts = {
        "row": _hash_salt("rows"),
        "column": F.explode(_all_salts("chunks")),
    }
    member_salts = {
        "row": F.explode(_all_salts("rows")),
        "column": _hash_salt("chunks"),
    }
    return (
        salted_join(residual_members, residual_chunk_counts, ["block"])
        .withColumns(residual_salts)
        .unionByName(
            salted_join(members, residual_chunk_counts, ["block"]).withColumns(
                member_salts
            )
        )
    )


def _hash_salt(salt_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(salt_count_col))


def _all_salts(salt_count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(salt_count_col) - 1)


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingle hashes in ascending order."""
    word_hashes = Words.of(pc.ascii_lower(texts)).hashes()
    shingles = rolling_hash(word_hashes.values, width).view(np.int64)
    sets = []
    for start, count in zip(word_hashes.offsets.tolist(), word_hashes.lengths.tolist()):
        if count < width:
            sets.append(
                rolling_hash(word_hashes.values[start : start + count], count).view(
                    np.int64
                )
            )
        else:
            doc_shingles = np.sort(shingles[start : start + count - width + 1])
            sets.append(
                doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
            )
    return RaggedArray(
        np.concatenate(sets),
        lengths_to_offsets([len(doc_shingles) for doc_shingles in sets]),
    )


def _summarize_shingle_sets(
    batch: pa.RecordBatch, width: int, share: Fraction
) -> Iterator[Columns]:
    sets = shingle_sets(batch["text"], width)
    digests = [
        xxh3_128_digest(doc_shingles) if len(doc_shingles) else None
        for doc_shingles in sets
    ]
    in_range = sets.values.view(np.uint64) <= int(min(share, 1) * (2**64 - 1))
    sampled_shingles = RaggedArray(
        sets.values[in_range], lengths_to_offsets(in_range)[sets.offsets]
    )
    yield batch["doc_id"], sets.lengths, digests, sampled_shingles.to_lists()


def _compute_full_shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[Columns]:
    yield batch["doc_id"], shingle_sets(batch["text"], width).to_lists()


def _search(
    batch: pa.RecordBatch, similarity: Fraction, spanning: bool
) -> Iterator[Columns]:
    cell_keys = batch["cell"].to_numpy()
    doc_ids = batch["doc_id"].to_numpy()
    sort_indices = np.lexsort(
        (doc_ids, batch["shingles"].value_lengths().to_numpy(), cell_keys)
    )
    batch = batch.take(
        sort_indices[find_equal_runs(cell_keys[sort_indices], doc_ids[sort_indices])[0]]
    )

    edges = []
    for start, count in zip(*find_equal_runs(batch["cell"].to_numpy())):
        cell = batch.slice(start, count)
        ids = cell["doc_id"].to_numpy()
        sets = RaggedArray.of_lists(cell["shingles"])
        is_indexed = cell["indexed"].to_numpy(zero_copy_only=False)
        components = cell["component"].to_numpy() if spanning else None
        for left, right, overlap in find_similar_sets(
            sets, is_indexed, similarity, components
        ):
            union_size = len(sets[left]) + len(sets[right]) - overlap
            edges.append((*sorted((ids[left], ids[right])), overlap / union_size))
    if edges:
        yield [np.array(column) for column in zip(*edges)]


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(load(spark, data_dir, "documents"))
