"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007) using joins and aggregations.

Texts are stored as *blocks* of dictionary-encoded words. Each block is exploded into its distinct n-grams,
which are aggregated into a count table that is hash-partitioned into *shards*. Scoring joins the exploded
n-grams to that table, regroups the counts by block, and aggregates scores per document.

N-grams are packed into one row per block and shard, and their counts are returned in the same order
without keys. A frequent n-gram therefore costs only one entry per block, and no text is shuffled.
Shards are processed in *passes*, each of which keeps only its own n-grams on disk.

When a corpus is scored against itself, the n-grams being counted are also the lookup keys. They are
shuffled once, and each shard is aggregated and joined in the same task.

Text is lowercased and split on ASCII whitespace. N-grams never cross document boundaries and are
identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.arrays import (
    RaggedArray,
    find_equal_runs,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    rolling_hash,
)
from tripledger.llm.steps import IntermediateStore, store
from tripledger.llm.tasks import Batches, Columns, map_batches, map_partitions
from tripledger.llm.words import Words
from tripledger.sources.datasets import load

_BLOCKS_SCHEMA = "doc_ids array<bigint>, lengths binary, n_words bigint, vocabulary binary, codes binary"
_NGRAMS_SCHEMA = "shard int, block bigint, grams binary, small binary, large binary"
_LOOKUP_SCHEMA = "shard int, block bigint, small binary, large binary"
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_backoffs bigint, n_unknown bigint, log_score double"
# Counts are packed into one byte each. This sentinel refers to the next value in the row's "large" column.
_OVERFLOW_MARKER = 255
_NGRAMS_PER_TABLE_ROW = 1 << 14


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts for a corpus, with one table per shard range."""

    tables: dict[range, DataFrame]
    shards: int
    order: int
    n_words: int

    @classmethod
    def of(
        cls,
        corpus: DataFrame,
        order: int = 3,
        shard_grams: int = 2_000_000,
        passes: int = 4,
    ) -> NgramCounts:
        """Count all n-grams of up to ``order`` words in the ``text`` column."""
        with IntermediateStore() as steps:
            counts = _count_ngrams(
                steps.store(_build_blocks(corpus)), order, shard_grams, passes
            )
            aggregated_tables = {
                shard_range: store(
                    map_partitions(
                        table, partial(_count_shard, least=1), _NGRAMS_SCHEMA
                    )
                )
                for shard_range, table in counts.tables.items()
            }
            return replace(counts, tables=aggregated_tables)

    def score(self, docs: DataFrame, backoff: float = 0.4) -> DataFrame:
        """Score any documents against this corpus's full counts; otherwise like `score_leave_one_out`."""
        with IntermediateStore() as steps:
            blocks = steps.store(_build_blocks(docs))
            lookup_results = _join_counts(
                _build_lookup_inputs(self, blocks), _join_shard, steps
            )
            return _aggregate_scores(
                blocks, lookup_results, self, backoff, leave_out=False
            )


def score_leave_one_out(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    shard_grams: int = 2_000_000,
    passes: int = 4,
) -> DataFrame:
    """Score each document using the n-gram counts of all other documents.

    A word's score is its relative frequency given the longest matching context, multiplied by
    ``backoff`` for each context word dropped. An out-of-vocabulary word backs off once more, to
    1 / (total words + 1). Each shard holds about ``shard_grams`` n-grams.

    Returns ``doc_id``, ``n_words``, ``n_backoffs``, ``n_unknown``, ``log_score`` (the sum of natural
    logarithms) and ``perplexity``. Each row is a separate document, even if its id is null or
    duplicated. Null or empty text scores 0 and has null perplexity. Other columns are ignored, and
    empty input produces empty output.
    """
    with IntermediateStore() as steps:
        blocks = steps.store(_build_blocks(docs))
        counts = _count_ngrams(blocks, order, shard_grams, passes)
        lookup_results = _join_counts(
            counts.tables.values(), _count_and_join_shard, steps
        )
        return _aggregate_scores(
            blocks, lookup_results, counts, backoff, leave_out=True
        )


def _build_blocks(docs: DataFrame) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_batches(texts, _encode_words, _BLOCKS_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _count_ngrams(
    blocks: DataFrame, order: int, shard_grams: int, passes: int
) -> NgramCounts:
    """Return per-block n-gram counts, partitioned by shard but not yet aggregated or materialized."""
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    shards = order * n_words // shard_grams + 1
    shards_per_pass, tables = -(-shards // passes), {}
    for first_shard in range(0, shards, shards_per_pass):
        shard_range = range(shards)[first_shard : first_shard + shards_per_pass]
        tables[shard_range] = _repartition_by_shard(
            _explode_ngrams(blocks, order, shards, shard_range), shard_range
        )
    return NgramCounts(tables, shards, order, n_words)


def _build_lookup_inputs(counts: NgramCounts, blocks: DataFrame) -> Iterator[DataFrame]:
    """Union each pass's count table with its lookup rows. Table rows have a null block, so they sort first."""
    for shard_range, table in counts.tables.items():
        combined = _repartition_by_shard(
            table.union(
                _explode_ngrams(blocks, counts.order, counts.shards, shard_range)
            ),
            shard_range,
        )
        yield combined.sortWithinPartitions("block")


def _join_counts(
    passes: Iterable[DataFrame],
    join_shard: Callable[[Batches], Iterator[Columns]],
    steps: IntermediateStore,
) -> DataFrame:
    """Look up the count of each exploded n-gram, materializing one pass at a time."""
    lookup_results = [
        steps.store(map_partitions(pass_df, join_shard, _LOOKUP_SCHEMA))
        for pass_df in passes
    ]
    return reduce(DataFrame.union, lookup_results)


def _aggregate_scores(
    blocks: DataFrame,
    lookup_results: DataFrame,
    counts: NgramCounts,
    backoff: float,
    leave_out: bool,
) -> DataFrame:
    model_params = (counts.order, counts.n_words, backoff, leave_out)
    by_block = blocks.groupBy("block").cogroup(lookup_results.groupBy("block"))
    scores = store(
        by_block.applyInArrow(
            lambda block, rows: _score_block(block, rows, *model_params), _SCORES_SCHEMA
        )
    )
    return scores.withColumn(
        "perplexity", F.exp(F.try_divide(-F.col("log_score"), "n_words"))
    )


def _explode_ngrams(
    blocks: DataFrame, order: int, shards: int, some: range
) -> DataFrame:
    explode = partial(_explode_ngram_batch, order=order, shards=shards, some=some)
    return map_batches(blocks.drop("doc_ids"), explode, _NGRAMS_SCHEMA)


def _repartition_by_shard(df: DataFrame, some: range) -> DataFrame:
    return df.repartitionById(len(some), F.col("shard") - some.start)


def _encode_words(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = Words.of(pc.utf8_lower(batch["text"]))
    yield (
        pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
        [words.codes.lengths.tobytes()],
        [len(words.codes.values)],
        [words.vocabulary_hashes().tobytes()],
        [zstandard.compress(words.codes.values.tobytes(), 1)],
    )


def _extract_ngrams(
    block: pa.RecordBatch | pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's n-gram hashes, shortest first, and a mask of their end positions per length."""
    lengths = RaggedArray.of_bytes(block["lengths"], np.int64).values
    codes = np.frombuffer(zstandard.decompress(block["codes"][0].as_py()), np.int32)
    word_hashes = RaggedArray.of_bytes(block["vocabulary"], np.uint64).values[codes]
    end_mask = concat_ranges(0, lengths) >= np.arange(order)[:, None]
    ngrams = [
        rolling_hash(word_hashes, lag + 1)[end_mask[lag, lag:]] for lag in range(order)
    ]
    return np.concatenate(ngrams), end_mask


def _explode_ngram_batch(
    blocks: pa.RecordBatch, order: int, shards: int, some: range
) -> Iterator[Columns]:
    # Each shard covers a contiguous hash range, so sorting a block's rows by shard also sorts its n-grams.
    lower_bounds = np.array([(shard << 64) // shards for shard in some], np.uint64)
    upper_bound = np.uint64((some.stop << 64) // shards - 1)
    for row in range(len(blocks)):
        ngrams, _ = _extract_ngrams(blocks.slice(row, 1), order)
        ngrams = np.sort(ngrams[(ngrams >= lower_bounds[0]) & (ngrams <= upper_bound)])
        run_starts, counts = find_equal_runs(ngrams)
        offsets = np.append(
            np.searchsorted(ngrams[run_starts], lower_bounds), len(run_starts)
        )
        nonempty_shards = np.flatnonzero(np.diff(offsets))
        offsets = np.append(offsets[nonempty_shards], len(run_starts))
        yield (
            some.start + nonempty_shards,
            pa.repeat(blocks["block"][row], len(nonempty_shards)),
            RaggedArray(ngrams[run_starts], offsets).to_binary(),
            *_pack_counts(counts, offsets),
        )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    is_large = counts >= _OVERFLOW_MARKER
    small_counts = RaggedArray(
        np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), offsets
    )
    return (
        small_counts.to_binary(),
        RaggedArray(
            counts[is_large], lengths_to_offsets(is_large)[offsets]
        ).to_binary(),
    )


def _unpack_counts(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    counts = RaggedArray.of_bytes(rows["small"]).values.astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = RaggedArray.of_bytes(
        rows["large"], np.int64
    ).values
    return counts


class _CountAccumulator:
    """Accumulate n-gram counts, merging periodically so memory scales with the distinct n-grams."""

    def __init__(self) -> None:
        self._grams = [np.empty(0, np.uint64)]
        self._counts = [np.empty(0, np.int64)]

    def add(self, batch: pa.RecordBatch) -> None:
        self._grams.append(RaggedArray.of_bytes(batch["grams"], np.uint64).values)
        self._counts.append(_unpack_counts(batch))
        if sum(map(len, self._grams[1:])) > max(len(self._grams[0]), 1 << 21):
            self.totals()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge buffered batches and return the sorted distinct n-grams with their counts."""
        if len(self._grams) > 1:
            ngrams = np.concatenate(self._grams)
            counts = np.concatenate(self._counts)
            # Task memory peaks here, so release the buffers and unsorted arrays immediately.
            self._grams, self._counts = [], []
            sort_indices = np.argsort(ngrams, kind="stable")
            ngrams = ngrams[sort_indices]
            counts = counts[sort_indices]
            del sort_indices
            run_starts = find_equal_runs(ngrams)[0]
            self._grams, self._counts = [ngrams[run_starts]], [
                np.add.reduceat(counts, run_starts)
            ]
        return self._grams[0], self._counts[0]


def _count_shard(batches: Batches, least: int) -> Iterator[Columns]:
    accumulator, shard = _CountAccumulator(), None
    for batch in batches:
        accumulator.add(batch)
        shard = batch["shard"][0].as_py()
    ngrams, counts = accumulator.totals()
    ngrams = ngrams[counts >= least]
    counts = counts[counts >= least]
    offsets = np.append(np.arange(0, len(ngrams), _NGRAMS_PER_TABLE_ROW), len(ngrams))
    rows = RaggedArray(ngrams, offsets)
    yield [shard] * len(rows), [None] * len(rows), rows.to_binary(), *_pack_counts(
        counts, offsets
    )


def _join_shard(batches: Batches) -> Iterator[Columns]:
    accumulator = _CountAccumulator()
    for batch in batches:
        n_table_rows = batch["block"].null_count
        if n_table_rows:
            accumulator.add(batch.slice(0, n_table_rows))
        if n_table_rows == len(batch):
            continue
        lookup_rows = batch.slice(n_table_rows)
        lookup_keys, (ngrams, counts) = (
            RaggedArray.of_bytes(lookup_rows["grams"], np.uint64),
            accumulator.totals(),
        )
        matched_counts = np.zeros(len(lookup_keys.values), np.int64)
        if len(ngrams):
            positions = np.searchsorted(ngrams, lookup_keys.values).clip(
                max=len(ngrams) - 1
            )
            matched_counts = counts[positions] * (
                ngrams[positions] == lookup_keys.values
            )
        yield lookup_rows["shard"], lookup_rows["block"], *_pack_counts(
            matched_counts, lookup_keys.offsets
        )


def _count_and_join_shard(batches: Batches) -> Iterator[Columns]:
    """Aggregate a shard's n-gram counts and join the totals back to the same n-grams.

    The whole shard is buffered in memory. The shard count grows with the corpus, and a frequent
    n-gram adds only one entry per block to its shard.
    """
    lookup_batches = list(batches)
    if not lookup_batches:
        return
    # Drop singleton n-grams: their leave-one-out count is zero for the only document that contains them.
    totals = _count_shard(iter(lookup_batches), least=2)
    table_batches = [
        pa.record_batch(list(columns), schema=lookup_batches[0].schema)
        for columns in totals
    ]
    yield from _join_shard(chain(table_batches, lookup_batches))


def _score_block(
    block: pa.Table,
    lookup_results: pa.Table,
    order: int,
    n_words: int,
    backoff: float,
    leave_out: bool,
) -> pa.Table:
    lengths = RaggedArray.of_bytes(block["lengths"], np.int64).values
    doc_indices = segment_ids(lengths).astype(np.int32)
    counts, end_mask = _counts_by_word(
        block, lookup_results, order, doc_indices if leave_out else None
    )

    total_words = n_words - lengths[doc_indices] * leave_out
    match_lengths = np.zeros(len(doc_indices), np.int64)
    frequency = 1 / (total_words + 1)
    context_counts = total_words
    for length, ngram_counts in enumerate(counts, start=1):
        is_seen = ngram_counts > 0
        match_lengths[is_seen] = length
        np.divide(ngram_counts, context_counts, out=frequency, where=is_seen)
        context_counts = np.roll(ngram_counts, 1)

    backoffs = end_mask.sum(axis=0) - match_lengths
    sum_by_document = partial(np.bincount, doc_indices, minlength=len(lengths))
    columns = {
        "doc_id": block["doc_ids"][0].values,
        "n_words": lengths,
        "n_backoffs": sum_by_document(backoffs).astype(np.int64),
        "n_unknown": sum_by_document(match_lengths == 0).astype(np.int64),
        "log_score": sum_by_document(
            np.log(frequency) + backoffs * log(backoff)
        ).astype(float),
    }
    return pa.table(columns)


def _counts_by_word(
    block: pa.Table,
    lookup_results: pa.Table,
    order: int,
    doc_indices: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count of the n-gram ending at each word, per length, and the end-position mask.

    If ``doc_indices`` is given, occurrences in the word's own document are subtracted.
    """
    ngrams, end_mask = _extract_ngrams(block, order)
    sort_indices = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[sort_indices]
    aligned_counts = np.repeat(
        _unpack_counts(lookup_results.sort_by("shard")), find_equal_runs(ngrams)[1]
    )
    if doc_indices is not None:
        _, in_doc_counts = find_equal_runs(
            ngrams, np.broadcast_to(doc_indices, end_mask.shape)[end_mask][sort_indices]
        )
        aligned_counts -= np.repeat(in_doc_counts, in_doc_counts)
    counts = np.zeros(end_mask.size, np.int64)
    counts[np.flatnonzero(end_mask)[sort_indices]] = aligned_counts
    return counts.reshape(end_mask.shape), end_mask


def perplexity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's leave-one-out perplexity under a word trigram model."""
    return score_leave_one_out(load(spark, data_dir, "documents"))
