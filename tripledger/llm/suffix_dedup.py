"""Deduplicate long byte substrings across the corpus using suffix arrays.

The suffix array is bucketed by the anchor of each suffix's leading bytes (see `windows`), so
suffixes with a long common prefix are colocated without sending the whole corpus to one task.
Buckets that cannot contain such a pair are skipped, and identical pieces of text are deduplicated
within each bucket.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm import windows
from tripledger.llm.arrays import (
    RaggedArray,
    ranges_to_mask,
    concat_ranges,
    find_true_runs,
)
from tripledger.llm.documents import deduplicate_by_id
from tripledger.llm.steps import IntermediateStore
from tripledger.llm.suffix_sort import suffix_ranks
from tripledger.llm.tasks import Columns, batch_column, map_batches
from tripledger.operators.joins import salted_join
from tripledger.sources.datasets import load

_RESULT_SCHEMA = f"n_bytes bigint, kept binary, removed {windows.SPANS_TYPE}"


def remove_repeated_bytes(
    docs: DataFrame, width: int = 100, bucket_size: int = 2000
) -> DataFrame:
    """Remove every substring of ``width`` bytes that has an earlier occurrence.

    An occurrence is earlier if it has a smaller document id, or a smaller offset in the same
    document. Substrings may overlap, never span documents, and are matched against the original
    input. They are compared byte by byte, so hash collisions cannot affect the result. A bucket with
    more than ``bucket_size`` pieces is split.

    Returns ``doc_id``, ``n_bytes`` (the text's UTF-8 length), the ``kept`` bytes, which may end
    mid-character, and the maximal ``removed`` spans. A null text is treated as empty. Null and
    duplicate ids are handled as in `deduplicate_by_id`, other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    if width < 1:
        raise ValueError(f"The width must be positive, got {width}.")
    docs = deduplicate_by_id(docs)
    strategy = windows.WindowStrategy(
        width=width,
        anchor_width=min(width, 32),
        symbols=RaggedArray.of_bytes,
        cut=partial(_pieces, width=width),
        classify=partial(_rank_suffixes, width=width),
    )
    with IntermediateStore() as candidate_store:
        with IntermediateStore() as run_store:
            runs_df = run_store.store(
                map_batches(
                    docs, partial(_compute_runs, kind=strategy), windows.RUNS_SCHEMA
                )
            )
            anchor_counts_df = runs_df.groupBy("anchor").agg(
                F.sum("weight").alias("count")
            )
            shared_anchors_df = anchor_counts_df.filter(F.col("count") > 1).select(
                "anchor", (F.col("count") > bucket_size).alias("crowded")
            )
            candidates_df = candidate_store.store(
                windows.group_by_document(
                    salted_join(runs_df, shared_anchors_df, ["anchor"])
                )
            )
        duplicates_df = windows.find_repeats(docs, candidates_df, strategy, bucket_size)

    text_col = F.col("text").cast("binary")
    result_col = batch_column(
        partial(_remove_duplicate_spans, width=width),
        _RESULT_SCHEMA,
        text_col,
        "suspects",
        "firsts",
    )
    joined_df = docs.join(duplicates_df, "doc_id", "left")
    return joined_df.select("doc_id", result_col.alias("result")).select(
        "doc_id", "result.*"
    )


def _compute_runs(
    batch: pa.RecordBatch, kind: windows.WindowStrategy
) -> Iterator[Columns]:
    texts = kind.symbols(batch["text"])
    yield windows.compute_anchor_runs(
        batch["doc_id"].to_numpy(), texts, kind.width, kind.anchor_width
    )


def _pieces(
    text: bytes, runs: Iterable[tuple[int, int]], width: int
) -> Iterator[bytes]:
    return (text[start : start + length + width - 1] for start, length in runs)


def _rank_suffixes(
    pieces: pa.Array, lengths: np.ndarray, anchors: np.ndarray, width: int
) -> np.ndarray:
    text_bytes = RaggedArray.of_bytes(pieces)
    buckets = np.repeat(np.unique(anchors, return_inverse=True)[1], lengths)
    return suffix_ranks(
        text_bytes.values,
        concat_ranges(text_bytes.offsets[:-1], lengths),
        buckets,
        width,
    )


def _remove_duplicate_spans(
    texts: pa.Array, suspects: pa.Array, firsts: pa.Array, width: int
) -> Columns:
    text_bytes = RaggedArray.of_bytes(texts)
    deduped_texts, removed_spans = [], []
    for text, candidate_spans, first_spans in zip(
        text_bytes, windows.iter_spans(suspects), windows.iter_spans(firsts)
    ):
        if candidate_spans[1].sum() == first_spans[1].sum():
            deduped_texts.append(text.tobytes())
            removed_spans.append([])
            continue
        is_duplicate = ranges_to_mask(len(text), *candidate_spans) & ~ranges_to_mask(
            len(text), *first_spans
        )
        is_removed = windows.covered_symbol_mask(is_duplicate, width)
        deduped_texts.append(text[~is_removed].tobytes())
        removed_spans.append(list(zip(*find_true_runs(is_removed))))
    return text_bytes.lengths, deduped_texts, removed_spans


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document byte counts removed by 100-byte deduplication, and a hash of the rest."""
    return remove_repeated_bytes(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
