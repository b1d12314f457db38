"""Co-locate duplicate windows of a corpus without shuffling every window.

A *window* is a fixed number of consecutive symbols (bytes or words) in one document. Its *anchor*
is its minimizer: the minimum hash of its shorter n-grams, so equal windows have equal anchors.
Adjacent windows usually share an anchor and form a *run*; the text a run covers is a *piece*.

An operator filters out runs whose anchor occurs only once, leaving the duplicate *candidates*. Their
pieces are partitioned by anchor, and the operator compares windows within each partition. Only first
occurrences are returned, and every other candidate is a duplicate, so the cost of a passage does not
depend on how many copies it has.

The distinct pieces of an anchor form its *bucket*. A skewed bucket that is too large for one task is
split using wider anchors, which include more context around a common phrase and so distinguish its
occurrences. Equal windows have equal anchors at every width, so they remain co-located.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm import arrays
from tripledger.llm.arrays import RaggedArray
from tripledger.llm.steps import IntermediateStore, store
from tripledger.llm.tasks import Columns, map_batches, map_groups
from tripledger.operators.joins import lookup
from tripledger.operators.lineage import measure_stored

RUNS_SCHEMA = "doc_id bigint, anchor bigint, start int, length int, weight int"
SPANS_TYPE = "array<struct<start: int, length: int>>"
_PIECES_SCHEMA = (
    "anchor bigint, piece binary, length int, crowded boolean, doc_id bigint, start int"
)
_FIRST_OCCURRENCES_SCHEMA = "doc_id bigint, start int, length int"

# Windows are hashed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
# Periodic text repeats the same anchor indefinitely, so runs are split at roughly this length.
_MAX_RUN_LENGTH = 64
_PIECES_PER_BATCH = 10_000


@dataclass(frozen=True)
class WindowStrategy:
    """Defines how an operator builds windows and compares them for equality."""

    # Number of symbols in a window and in the candidates' initial anchors.
    width: int
    anchor_width: int
    # Encodes pieces as one integer per symbol; equal symbols get the same value.
    symbols: Callable[[pa.Array], RaggedArray]
    # Extracts pieces from a text, given the (start, length) of each run.
    cut: Callable[[bytes, Iterable[tuple[int, int]]], Iterable[bytes]]
    # Maps pieces, their window counts and their anchors to an equivalence class id per window.
    # Ids are less than the total window count, and equal if and only if the windows are equal.
    classify: Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


def compute_anchor_runs(
    doc_ids: np.ndarray, symbols: RaggedArray, width: int, anchor_width: int
) -> Columns:
    """Return runs as `RUNS_SCHEMA` columns. ``weight`` counts the anchor's occurrences in the run."""
    position_mask = np.uint64((1 << (_CHUNK_SIZE + width).bit_length()) - 1)
    text_starts = symbols.offsets[:-1]
    text_stops = symbols.offsets[1:] - width + 1
    boundaries = np.union1d(text_starts, text_stops)
    n_windows = max(len(symbols.values) - width + 1, 0)

    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, n_windows, _CHUNK_SIZE):
        chunk_stop = min(chunk_start + _CHUNK_SIZE, n_windows)
        hashes = arrays.rolling_hash(
            symbols.values[chunk_start : chunk_stop + width - 1], anchor_width
        )
        indexed_hashes = hashes & ~position_mask | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = arrays.rolling_min(indexed_hashes, width - anchor_width + 1)
        local_boundaries = (
            boundaries[slice(*np.searchsorted(boundaries, (chunk_start, chunk_stop)))]
            - chunk_start
        )
        run_starts = np.union1d(arrays.find_equal_runs(minimizers)[0], local_boundaries)
        starts.append(run_starts + chunk_start)
        anchors.append(hashes[minimizers[run_starts] & position_mask])

    start = np.concatenate(starts)
    anchor = np.concatenate(anchors).view(np.int64)
    stop = np.append(start[1:], n_windows)[: len(start)]
    text_idx = np.searchsorted(text_starts, start, "right") - 1
    in_bounds = start < text_stops[text_idx]
    text_idx = text_idx[in_bounds]
    anchor = anchor[in_bounds]
    start = start[in_bounds] - text_starts[text_idx]
    stop = stop[in_bounds] - text_starts[text_idx]

    first_idx, weight = arrays.find_equal_runs(
        text_idx, anchor, start // _MAX_RUN_LENGTH
    )
    length = stop[first_idx + weight - 1] - start[first_idx]
    return (
        doc_ids[text_idx[first_idx]],
        anchor[first_idx],
        start[first_idx],
        length,
        weight,
    )


def group_by_document(candidates: DataFrame) -> DataFrame:
    """Collect candidate runs into one row per document. ``crowded`` flags anchors that are hot keys."""
    run = F.struct("anchor", "start", "length", "crowded")
    return candidates.groupBy("doc_id").agg(F.collect_list(run).alias("runs"))


def find_repeats(
    docs: DataFrame, candidates: DataFrame, kind: WindowStrategy, bucket_size: int
) -> DataFrame:
    """Return each document's candidate windows (``suspects``) and first occurrences (``firsts``).

    Both columns have type `SPANS_TYPE`. ``candidates`` is the materialized output of
    `group_by_document`. A ``crowded`` anchor with more than ``bucket_size`` distinct pieces is
    split, so no task receives an oversized bucket.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary")).join(
        candidates, "doc_id"
    )
    with IntermediateStore() as intermediates:
        pieces = intermediates.store(
            _deduplicate_pieces(
                map_batches(texts, partial(_extract_pieces, kind=kind), _PIECES_SCHEMA)
            )
        )
        split_buckets = _split_oversized_buckets(
            pieces.filter("crowded"), kind, bucket_size, intermediates
        )
        buckets = reduce(
            DataFrame.unionByName, split_buckets, pieces.filter(~F.col("crowded"))
        )
        first_occurrences = map_groups(
            buckets.drop("crowded"),
            "anchor",
            partial(_find_first_occurrences, kind=kind),
            _FIRST_OCCURRENCES_SCHEMA,
        )
        first_occurrences = first_occurrences.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "length")).alias("firsts")
        )
        spans = (
            F.arrays_zip("runs.start", "runs.length").cast(SPANS_TYPE).alias("suspects")
        )
        return store(
            candidates.select("doc_id", spans).join(first_occurrences, "doc_id", "left")
        )


def iter_spans(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over (starts, lengths) per row of a `SPANS_TYPE` column. Null rows give empty arrays."""
    offsets = arrays.lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    starts, lengths = (
        RaggedArray(field.to_numpy(), offsets) for field in column.flatten().flatten()
    )
    return zip(starts, lengths)


def covered_symbol_mask(start_mask: np.ndarray, width: int) -> np.ndarray:
    """Expand a mask of window start positions into a mask of all symbols those windows cover."""
    starts, lengths = arrays.find_true_runs(start_mask)
    return arrays.ranges_to_mask(len(start_mask), starts, lengths + width - 1)


def _extract_pieces(batch: pa.RecordBatch, kind: WindowStrategy) -> Iterator[Columns]:
    anchors, starts, lengths, is_hot_key = batch["runs"].flatten().flatten()
    rows = batch["runs"].value_parent_indices().to_numpy()
    doc_ids = batch["doc_id"].take(rows)
    for run_slice, pieces in _iter_piece_batches(
        batch["text"], rows, starts.to_numpy(), lengths.to_numpy(), kind
    ):
        yield anchors[run_slice], pieces, lengths[run_slice], is_hot_key[
            run_slice
        ], doc_ids[run_slice], starts[run_slice]


def _resplit_pieces(
    batch: pa.RecordBatch, kind: WindowStrategy, anchor_width: int
) -> Iterator[Columns]:
    """Split pieces into shorter ones by recomputing their anchors at ``anchor_width``."""
    rows, anchors, starts, lengths, _ = compute_anchor_runs(
        np.arange(batch.num_rows),
        kind.symbols(batch["piece"]),
        kind.width,
        anchor_width,
    )
    is_hot_key = batch["crowded"].take(rows)
    doc_ids = batch["doc_id"].take(rows)
    doc_offsets = batch["start"].to_numpy()[rows] + starts
    for run_slice, pieces in _iter_piece_batches(
        batch["piece"], rows, starts, lengths, kind
    ):
        yield anchors[run_slice], pieces, lengths[run_slice], is_hot_key[
            run_slice
        ], doc_ids[run_slice], doc_offsets[run_slice]


def _iter_piece_batches(
    texts: pa.Array,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    kind: WindowStrategy,
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (run slice, pieces) batches. ``rows`` holds each run's text index and must be ascending."""
    runs = zip(starts.tolist(), lengths.tolist())
    texts_with_counts = zip(texts.to_pylist(), np.bincount(rows).tolist())
    pieces = (
        piece
        for text, count in texts_with_counts
        for piece in kind.cut(text, islice(runs, count))
    )
    for offset in range(0, len(rows), _PIECES_PER_BATCH):
        yield slice(offset, offset + _PIECES_PER_BATCH), list(
            islice(pieces, _PIECES_PER_BATCH)
        )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Keep the earliest copy of each piece, since only it can contain a first occurrence."""
    grouped = pieces.groupBy("anchor", "piece", "length", "crowded")
    earliest = grouped.agg(F.min(F.struct("doc_id", "start")).alias("place"))
    return earliest.select("anchor", "piece", "length", "crowded", "place.*")


def _split_oversized_buckets(
    pieces: DataFrame,
    kind: WindowStrategy,
    bucket_size: int,
    intermediates: IntermediateStore,
) -> Iterator[DataFrame]:
    """Split oversized buckets, yielding DataFrames that together hold every window's first occurrence.

    Each pass processes only the buckets that are still too large, and halves the gap between the
    anchor width and the window width. Once they are equal, a bucket holds a single distinct window.
    """
    anchor_width = kind.anchor_width
    while anchor_width < kind.width:
        sizes = pieces.groupBy("anchor").count()
        oversized = measure_stored(
            intermediates.store(
                sizes.filter(F.col("count") > bucket_size).drop("count")
            )
        )
        if not oversized.count:
            break
        yield lookup(pieces, oversized, ["anchor"], "anti")
        anchor_width = (anchor_width + kind.width + 1) // 2
        resplit = partial(_resplit_pieces, kind=kind, anchor_width=anchor_width)
        split_pieces = map_batches(
            lookup(pieces, oversized, ["anchor"], "semi"), resplit, _PIECES_SCHEMA
        )
        pieces = intermediates.store(_deduplicate_pieces(split_pieces))
    yield pieces


def _find_first_occurrences(
    batch: pa.RecordBatch, kind: WindowStrategy
) -> Iterator[Columns]:
    """Yield the spans of windows that have no earlier duplicate in their bucket."""
    batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    lengths = batch["length"].to_numpy()
    class_ids = kind.classify(batch["piece"], lengths, batch["anchor"].to_numpy())

    window_indices = np.arange(len(class_ids))
    first_indices = np.full(len(class_ids), len(class_ids))
    np.minimum.at(first_indices, class_ids, window_indices)
    is_first = first_indices[class_ids] == window_indices

    doc_ids = np.repeat(batch["doc_id"].to_numpy(), lengths)[is_first]
    starts = arrays.concat_ranges(batch["start"].to_numpy(), lengths)[is_first]
    span_offsets, span_lengths = arrays.find_equal_runs(
        doc_ids, starts - np.arange(len(starts))
    )
    yield doc_ids[span_offsets], starts[span_offsets], span_lengths
