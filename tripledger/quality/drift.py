"""Detect drift between the published summary and the bronze data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.operators.cleaning import clean
from tripledger.operators.summary import diff_summaries, summarize_days
from tripledger.schema import Labels


def detect_drift(
    raw: DataFrame, published: DataFrame, labels: Labels = Labels()
) -> DataFrame:
    """Return the published metrics a full refresh would change, to identify days to backfill."""
    actual = summarize_days(clean(raw), labels).withColumn("side", F.lit("actual"))
    combined = published.withColumn("side", F.lit("published")).unionByName(actual)
    return diff_summaries(combined, ("published", "actual"))
