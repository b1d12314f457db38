"""Mileage reimbursement and audit sampling over deduplicated trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.operators.cleaning import clean, filter_not_null
from tripledger.operators.joins import lookup
from tripledger.operators.lineage import spool
from tripledger.operators.sampling import sample_one_in
from tripledger.operators.versions import greatest_per_key, latest_versions
from tripledger.schema import BUSINESS
from tripledger.sources.datasets import load


def compute_reimbursements(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Price each trip at the rate in effect for its category and date; null if no rate applies."""
    return apply_rates(latest_versions(raw), rates, "trip_id")


def apply_rates(
    records: DataFrame, rates: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return the rate and ``amount`` for each raw record with a date and a positive distance."""
    trips = (
        filter_not_null(clean(records), "dt_refe", "distancia")
        .select(
            *passthrough_columns,
            "dt_refe",
            "categoria",
            F.col("distancia").alias("distance")
        )
        .filter(F.col("distance") > 0)
    )
    # Validity periods within a category do not overlap, so each trip matches at most one rate.
    category_window = Window.partitionBy("categoria").orderBy("valid_from")
    rate_periods = greatest_per_key(
        rates, ["categoria", "valid_from"], ["rate_id", "rate"]
    ).withColumn("replaced_on", F.lead("valid_from").over(category_window))
    day = F.col("dt_refe")
    replaced_on = F.col("replaced_on")
    is_effective = (day >= F.col("valid_from")) & (
        replaced_on.isNull() | (day < replaced_on)
    )
    amount = F.round(F.col("distance") * F.col("rate"), 2).cast("decimal(16,2)")
    return lookup(trips, rate_periods, ["categoria"], "left", is_effective).select(
        *trips.columns, "rate_id", "rate", amount.alias("amount")
    )


def sample_trips_for_audit(raw: DataFrame, seed: int, one_in: int = 50) -> DataFrame:
    """Draw an exact-size random sample of business trips, stratified by month.

    The sample is deterministic for a given seed.
    """
    eligible = spool(
        filter_not_null(
            clean(latest_versions(raw)).filter(F.col("categoria") == BUSINESS),
            "dt_refe",
        )
        .withColumn("month_start", F.trunc("dt_refe", "month"))
        .select("trip_id", "month_start", "dt_refe", "proposito", "distancia")
    )
    return sample_one_in(eligible, "month_start", "trip_id", one_in, seed).select(
        "trip_id",
        "month_start",
        F.col("population").alias("month_trips"),
        "dt_refe",
        "proposito",
        F.col("distancia").alias("distance"),
    )


def mileage_reimbursement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reimbursement for every trip with a date and a positive distance."""
    rates = load(spark, data_dir, "mileage_rates")
    return compute_reimbursements(load(spark, data_dir, "trips_raw"), rates)


def business_trip_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample 2% of each month's business trips for manual audit."""
    return sample_trips_for_audit(load(spark, data_dir, "trips_raw"), seed)
