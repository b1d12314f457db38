"""Helpers for document tables with an integer ``doc_id``, a ``text`` and any other columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.operators.joins import split_by_bitmap

# Maximum number of 64-bit words in the bitmap of hashed IDs, which caps its broadcast size.
_BITMAP_WORDS = 1 << 20


def deduplicate_by_id(docs_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and the given columns, with one row per document ID.

    Rows with a null ID are dropped. For duplicate IDs, the row whose text sorts last is kept. The
    duplicate check reads only the IDs, so a table without duplicates is not shuffled.
    """
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    docs_df = docs_df.select(doc_id, F.col("text").cast("string"), *columns).dropna(
        subset="doc_id"
    )
    if docs_df.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs_df
    deduplicated_df = docs_df.groupBy("doc_id").agg(
        F.max(F.struct("text", *columns)).alias("chosen")
    )
    return deduplicated_df.select("doc_id", "chosen.*")


def semi_join_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in the materialized table ``ids``.

    Wide rows are expensive to shuffle, so a bitmap of hashed IDs prefilters them before the exact
    join. More IDs cause more false positives in the prefilter, which do not affect the result.
    """
    candidates_df, _ = split_by_bitmap(rows, ids, "doc_id", _BITMAP_WORDS)
    return candidates_df.join(ids.hint("merge"), "doc_id", "semi").select(*rows.columns)


def anti_join_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows that `semi_join_ids` excludes. Rows that miss the bitmap are not shuffled."""
    candidates_df, unmatched_df = split_by_bitmap(rows, ids, "doc_id", _BITMAP_WORDS)
    return unmatched_df.unionByName(
        candidates_df.join(ids.hint("merge"), "doc_id", "anti")
    )
