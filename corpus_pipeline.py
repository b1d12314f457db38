"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return `DOCUMENT_COLUMNS`; extra columns are dropped. Rows with a null ``doc_id`` are
dropped, and the rest are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
Nulls in ``lang``, ``source`` or ``n_chars`` are allowed, long texts are not truncated, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.documents import deduplicate_by_id, anti_join_ids
from tripledger.llm.jaccard_join import find_near_duplicate_groups
from tripledger.llm.language_id import UNDETERMINED, LanguageModel
from tripledger.llm.packing import pack_with_checksums
from tripledger.llm.steps import IntermediateStore
from tripledger.llm.substring_dedup import remove_repeated_passages
from tripledger.sources.datasets import load
from tripledger.sources.scratch import tidy_up

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# An even mixture of two languages scores just under 0.5 and should still pass the filter.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and keep texts in a known language.

    Texts that are null or contain no letters are dropped. If there are no labels, all other texts
    are kept.
    """
    docs = deduplicate_by_id(docs, "lang", "source", "n_chars")
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = model.identify(F.col("text"))
    return docs.filter(
        (prediction["lang"] != UNDETERMINED)
        & (prediction["score"] >= MIN_LANGUAGE_SCORE)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group, and all texts with no words."""
    docs = deduplicate_by_id(docs, "lang", "source", "n_chars")
    duplicates_df = find_near_duplicate_groups(docs).filter(
        F.col("doc_id") != F.col("component_id")
    )
    return anti_join_ids(docs, duplicates_df)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, dropping documents that lose every word.

    Other texts, including nulls, are unchanged. ``n_chars`` is recomputed for modified texts.
    """
    deduplicated_df = remove_repeated_passages(
        docs, carry=("lang", "source", "n_chars")
    )
    is_unchanged = F.col("n_removed") == 0
    retained_df = deduplicated_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return retained_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the pieces with their token ids."""
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each intermediate result."""
    docs = load(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with IntermediateStore() as intermediates:
        for _, stage in cleaning_stages:
            with intermediates.pop_all(), tidy_up():
                docs = intermediates.store(stage(spark, docs, sf_dir))
        return last_stage(spark, docs, sf_dir)
