"""Finding the nearest listed name by edit distance, without comparing all pairs.

Both sides emit signatures such that a text within reach of a name shares at least one with it.
Only pairs that share one are compared, and no match is missed. There are two kinds:

- Segments: k edits leave one of a name's k + 1 segments intact, moved by at most k places. These
  are few, and rule out nearly all unlisted texts. They pair texts with long names.
- Deletions: deleting at most k characters from each of two texts that are k edits apart makes them
  equal. These stay selective when most names begin with the same word, but their number grows with
  the square of the length. They pair the texts that are left with short names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.numbers import integer_divide
from tripledger.operators.joins import lookup
from tripledger.operators.lineage import spool
from tripledger.session import get_shuffle_partitions

_MAX_SHORT_NAME_LENGTH = 48


def find_nearest_names(texts: DataFrame, names: DataFrame, max_edits: int) -> DataFrame:
    """For each ``text`` that has a ``name`` within reach: ``name_id`` and ``edits`` of the nearest.

    Ties go to the smallest ``name_id``.
    """
    names = names.groupBy("name").agg(F.min("name_id").alias("name_id"))
    texts = texts.select("text").distinct()
    is_equal = F.col("text") == F.col("name")
    exact = texts.join(names, is_equal).select(
        "text", F.lit(0).alias("edits"), "name_id"
    )

    inexact = texts.join(names, is_equal, "anti")
    nearest = (
        _candidate_pairs(inexact, names, max_edits)
        .groupBy("text")
        .agg(
            F.min(
                F.struct(F.levenshtein("text", "name").alias("edits"), "name_id")
            ).alias("best")
        )
        .select("text", "best.*")
    )
    return exact.unionByName(nearest.filter(F.col("edits") <= max_edits))


def _candidate_pairs(texts: DataFrame, names: DataFrame, max_edits: int) -> DataFrame:
    as_listed = names.withColumns({"name_length": F.length("name"), "shift": F.lit(0)})
    name_segments = _segment_signatures(as_listed, "name", max_edits)
    length = F.length("text")
    as_edited = texts.select(
        "text",
        F.explode(F.sequence(length - max_edits, length + max_edits)).alias(
            "name_length"
        ),
        F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))).alias("shift"),
    )
    listed = name_segments.select("signature").distinct()
    text_segments = spool(
        lookup(
            _segment_signatures(as_edited, "text", max_edits),
            listed,
            ["signature"],
            "semi",
        )
    )

    is_short = F.length("name") <= _MAX_SHORT_NAME_LENGTH
    hopeful = text_segments.filter(
        F.length("text") <= _MAX_SHORT_NAME_LENGTH + max_edits
    )
    text_deletions = _deletion_signatures(
        hopeful.select("text").distinct(), "text", max_edits
    )
    name_deletions = _deletion_signatures(names.filter(is_short), "name", max_edits)
    # Size estimates ignore how many deletions a name has, and would choose a broadcast.
    short_pairs = text_deletions.join(name_deletions.hint("merge"), "signature")
    long_pairs = lookup(
        text_segments, name_segments.filter(~is_short), ["signature"], "inner"
    )
    return short_pairs.unionByName(long_pairs)


def _deletion_signatures(rows: DataFrame, column: str, max_edits: int) -> DataFrame:
    """One signature for each way of deleting up to ``max_edits`` characters."""
    variants = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), column
    ).withColumns({"variant": F.col(column), "at": F.lit(1)})
    for _ in range(max_edits):
        # Deleting from left to right makes each variant once. Past the end, nothing is deleted.
        positions = F.sequence("at", F.length("variant") + 1)
        variants = variants.withColumn("at", F.explode(positions))
        variants = variants.withColumn(
            "variant", F.overlay("variant", F.lit(""), "at", 1)
        )
    return variants.select(*rows.columns, F.xxhash64("variant").alias("signature"))


def _segment_signatures(rows: DataFrame, column: str, max_edits: int) -> DataFrame:
    """One signature for each segment that a name of ``name_length`` has, moved by ``shift``."""
    width = integer_divide(F.col("name_length"), max_edits + 1).cast("int")
    segment = F.col(column).substr(
        F.col("segment_no") * width + F.col("shift") + 1, width
    )
    return (
        rows.withColumn("segment_no", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn("signature", F.xxhash64("name_length", "segment_no", segment))
        .drop("name_length", "shift", "segment_no")
    )
