"""Deduplicate passages of words across documents, using a count-min sketch as a prefilter.

The first pass estimates each window's document frequency. Windows are counted by anchor (see
`windows`), which lets about a dozen adjacent windows share counters and can only overestimate.
The second pass groups the windows with an estimate above one by their exact words.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm import count_min, windows
from tripledger.llm.arrays import (
    RaggedArray,
    ranges_to_mask,
    find_equal_runs,
    concat_ranges,
    find_true_runs,
)
from tripledger.llm.documents import deduplicate_by_id
from tripledger.llm.steps import IntermediateStore
from tripledger.llm.tasks import Columns, batch_column, map_batches
from tripledger.llm.words import Words
from tripledger.sources.datasets import load

_RESULT_SCHEMA = (
    f"text string, n_words bigint, n_removed bigint, removed {windows.SPANS_TYPE}"
)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 50,
    keep_spacing: bool = True,
    carry: Sequence[str] = (),
    bucket_size: int = 2000,
) -> DataFrame:
    """Remove every window of ``width`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, and duplicates confined to one document are kept. With ``keep_spacing``, each
    word is removed along with its trailing whitespace; otherwise the remaining words are joined by
    single spaces. A bucket is split if both its document count and its distinct piece count exceed
    ``bucket_size``.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``, the ``removed`` word spans
    and the passthrough columns in ``carry``; other columns are ignored. A null text has no words and
    stays null. Null and duplicate ids are handled as in `deduplicate_by_id`, and empty input returns
    an empty DataFrame.
    """
    if width < 1 or bucket_size >= count_min.MAX_COUNT:
        raise ValueError(
            f"Expected a positive width and a bucket size below {count_min.MAX_COUNT}."
        )
    docs = deduplicate_by_id(docs, *carry)
    texts_df = docs.select("doc_id", "text")
    strategy = windows.WindowStrategy(
        width=width,
        anchor_width=(width + 1) // 2,
        symbols=_hash_words,
        cut=partial(_pieces, width=width),
        classify=partial(_classify_windows, width=width),
    )
    with IntermediateStore() as candidate_store:
        with IntermediateStore() as run_store:
            runs_df = run_store.store(
                map_batches(
                    texts_df, partial(_compute_runs, kind=strategy), windows.RUNS_SCHEMA
                )
            )
            distinct_runs_df = runs_df.filter(F.col("weight") > 0)
            sketch = count_min.CountMinSketch.of(
                distinct_runs_df, "anchor", runs_df.count()
            )
            shared_runs_df = sketch.with_estimates(runs_df, "anchor").filter(
                F.col("estimate") > 1
            )
            shared_runs_df = shared_runs_df.withColumn(
                "crowded", F.col("estimate") > bucket_size
            )
            candidates_df = candidate_store.store(
                windows.group_by_document(shared_runs_df)
            )
        duplicates_df = windows.find_repeats(
            texts_df, candidates_df, strategy, bucket_size
        )

    remove_spans = partial(
        _remove_duplicate_spans, width=width, keep_spacing=keep_spacing
    )
    result_col = batch_column(
        remove_spans,
        _RESULT_SCHEMA,
        "text",
        duplicates_df["suspects"],
        duplicates_df["firsts"],
    )
    passthrough = F.struct("doc_id", *(docs[name] for name in carry))
    result_df = docs.join(duplicates_df, "doc_id", "left").select(
        passthrough.alias("doc"), result_col.alias("cut")
    )
    return result_df.select("doc.doc_id", "cut.*", *(f"doc.{name}" for name in carry))


def _hash_words(texts: pa.Array) -> RaggedArray:
    return Words.of(texts.cast(pa.string(), safe=False)).hashes()


def _compute_runs(
    batch: pa.RecordBatch, kind: windows.WindowStrategy
) -> Iterator[Columns]:
    """Compute runs of windows, weighted so that each anchor counts once per document."""
    doc_ids, anchors, starts, lengths, _ = windows.compute_anchor_runs(
        batch["doc_id"].to_numpy(),
        kind.symbols(batch["text"]),
        kind.width,
        kind.anchor_width,
    )
    order = np.lexsort((anchors, doc_ids))
    weights = np.zeros(len(order), np.int32)
    weights[order[find_equal_runs(doc_ids[order], anchors[order])[0]]] = 1
    yield doc_ids, anchors, starts, lengths, weights


def _pieces(
    text: bytes, runs: Iterable[tuple[int, int]], width: int
) -> Iterator[bytes]:
    words = text.split()
    return (
        b" ".join(words[start : start + length + width - 1]) for start, length in runs
    )


def _classify_windows(
    pieces: pa.Array, lengths: np.ndarray, _anchors: np.ndarray, width: int
) -> np.ndarray:
    codes = Words.of(pieces.cast(pa.string(), safe=False)).codes
    return _group_windows(
        codes.values, concat_ranges(codes.offsets[:-1], lengths), width
    )


def _group_windows(codes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Assign group ids to windows of dictionary-encoded words, with one id per distinct window."""
    window_codes = np.ascontiguousarray(sliding_window_view(codes, width)[starts])
    keys = pa.Array.from_buffers(
        pa.binary(width * codes.itemsize),
        len(starts),
        [None, pa.py_buffer(window_codes)],
    )
    return keys.dictionary_encode().indices.to_numpy()


def _remove_duplicate_spans(
    texts: pa.Array,
    suspects: pa.Array,
    firsts: pa.Array,
    width: int,
    keep_spacing: bool,
) -> Columns:
    deduped_texts = []
    n_words = []
    n_removed = []
    removed_spans = []
    span_pairs = zip(windows.iter_spans(suspects), windows.iter_spans(firsts))
    for text, (candidate_spans, first_spans) in zip(
        texts.cast(pa.binary()).to_pylist(), span_pairs
    ):
        words, duplicate_spans = text.split() if text else [], []
        n_words.append(len(words))
        if candidate_spans[1].sum() > first_spans[1].sum():
            is_removed = windows.covered_symbol_mask(
                _duplicate_window_mask(words, candidate_spans, first_spans, width),
                width,
            )
            duplicate_spans = list(zip(*find_true_runs(is_removed)))
            text = _drop_words(text, is_removed) if keep_spacing else text
            words = compress(words, (~is_removed).tolist())
        deduped_texts.append(text if keep_spacing or text is None else b" ".join(words))
        n_removed.append(sum(length for _, length in duplicate_spans))
        removed_spans.append(duplicate_spans)
    return (
        pa.array(deduped_texts, pa.binary()).cast(pa.string(), safe=False),
        n_words,
        n_removed,
        removed_spans,
    )


def _duplicate_window_mask(
    words: list[bytes],
    candidate_spans: Sequence[np.ndarray],
    first_spans: Sequence[np.ndarray],
    width: int,
) -> np.ndarray:
    """Return a mask of the candidate windows whose first occurrence is in another document."""
    is_duplicate = ranges_to_mask(len(words), *candidate_spans)
    if len(first_spans[0]):
        starts = np.flatnonzero(is_duplicate)
        codes = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()
        group_ids = _group_windows(codes, starts, width)
        originates_in_doc = np.zeros(len(group_ids), bool)
        originates_in_doc[
            group_ids[ranges_to_mask(len(words), *first_spans)[starts]]
        ] = True
        is_duplicate[starts[originates_in_doc[group_ids]]] = False
    return is_duplicate


def _drop_words(text: bytes, is_removed: np.ndarray) -> bytes:
    text_bytes = np.frombuffer(text, np.uint8)
    word_starts, _ = find_true_runs(_IS_WORD_BYTE[text_bytes])
    segment_lengths = np.diff(word_starts, prepend=0, append=len(text_bytes))
    return text_bytes[
        np.repeat(np.append(True, ~is_removed), segment_lengths)
    ].tobytes()


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document word counts removed by 50-word deduplication, and a hash of the rest."""
    deduped_df = remove_repeated_passages(
        load(spark, data_dir, "documents"), keep_spacing=False
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )
