"""Month-end close for mileage payouts. Closed months are immutable; changes are carried forward.

The amount owed for a trip is based on the loads and edits known at month end. Its history is reduced
to one version per month in which any load or edit arrived. Each version is credited in its own month
and reversed in the month of the next version, which avoids rescanning every trip for each month.
"""

import json
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripledger.operators.summary import sum_or_zero
from tripledger.operators.versions import DELETE, EDIT_ORDER, LOAD_ORDER
from tripledger.reports.expenses import apply_rates
from tripledger.schema import TRIP_COLUMNS
from tripledger.sources.catalog import BATCH_COLUMN, Table
from tripledger.sources.datasets import load
from tripledger.sources.scratch import set_aside
from tripledger.sources.workspace import Workspace

_MONEY = "decimal(24,2)"
_CLOSED_KEY = "closed"


def close_months(
    raw: DataFrame,
    edits: DataFrame,
    rates: DataFrame,
    ledger: Table,
    through: date | None = None,
) -> None:
    """Append payouts to the ledger for open months up to and including the month of ``through``.

    By default, close through the month of the latest load or edit. Changes to closed months, from
    backdated rows or changed rates, are posted as corrections in the first open month.
    The next run overwrites an interrupted close, so nothing is paid twice.
    """
    entries = _build_ledger_entries(raw, edits, rates)
    ledger.create_batched(_aggregate_payouts(entries).schema)
    close_count, last_closed_month = json.loads(ledger.note(_CLOSED_KEY) or "[0, null]")
    if through:
        end_month = 12 * through.year + through.month - 1
    else:
        event_times = raw.select("loaded_at").union(edits.select("edited_at"))
        end_month = event_times.agg(_month_index(F.max("loaded_at"))).first()[0]
    if end_month is None or (close_count and end_month <= last_closed_month):
        return

    if close_count:
        paid = ledger.read().filter(F.col(BATCH_COLUMN) < close_count)
        entries = _carry_forward_entries(last_closed_month + 1, entries, paid)
    with set_aside(
        _aggregate_payouts(entries.filter(F.col("month") <= end_month))
    ) as payouts:
        ledger.write_batch(payouts, close_count)
    ledger.set_note(_CLOSED_KEY, json.dumps([close_count + 1, end_month]))


def _month_index(timestamp: Column) -> Column:
    return (12 * F.year(timestamp) + F.month(timestamp) - 1).alias("month")


def _build_ledger_entries(
    raw: DataFrame, edits: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build the credits and debits to rider balances. ``is_new`` marks a trip's first credit."""
    credit = F.struct("month", "amount", "is_new")
    debit = F.struct(
        F.col("next_month").alias("month"),
        (-F.col("amount")).alias("amount"),
        F.lit(False).alias("is_new"),
    )
    versions = _build_monthly_trip_versions(raw, edits)
    entries = apply_rates(
        versions, rates, "loaded.rider_id", "month", "next_month", "is_new"
    ).select(
        "rider_id", F.inline(F.array(credit, debit)), F.lit(0).alias("paid_before")
    )
    return entries.dropna(subset=["month", "amount"])


def _build_monthly_trip_versions(raw: DataFrame, edits: DataFrame) -> DataFrame:
    """Return month-end versions of loaded, undeleted trips, valid from ``month`` to ``next_month``."""
    loaded = F.struct(*LOAD_ORDER, *TRIP_COLUMNS, "rider_id").alias("loaded")
    edited = F.struct(*EDIT_ORDER, "edit_kind", *TRIP_COLUMNS).alias("edited")
    events = raw.select(
        "trip_id", _month_index(F.col("loaded_at")), loaded
    ).unionByName(
        edits.select("trip_id", _month_index(F.col("edited_at")), edited),
        allowMissingColumns=True,
    )
    latest_per_month = events.groupBy("trip_id", "month").agg(
        F.max("loaded").alias("loaded"), F.max("edited").alias("edited")
    )

    trip_window = Window.partitionBy("trip_id").orderBy("month")
    versions = latest_per_month.select(
        "month",
        F.lead("month").over(trip_window).alias("next_month"),
        (F.isnotnull("loaded") & (F.count("loaded").over(trip_window) == 1)).alias(
            "is_new"
        ),
        *(
            F.last(name, True).over(trip_window).alias(name)
            for name in ("loaded", "edited")
        ),
    )
    values = {
        name: F.when(F.isnull("edited"), F.col("loaded")[name]).otherwise(
            F.col("edited")[name]
        )
        for name in TRIP_COLUMNS
    }
    active = versions.filter(
        F.isnotnull("loaded") & ~F.col("edited.edit_kind").eqNullSafe(DELETE)
    )
    return active.withColumns(values)


def _carry_forward_entries(
    first_open_month: int, entries: DataFrame, paid: DataFrame
) -> DataFrame:
    """Move closed-month entries to the first open month and offset the amounts already paid."""
    month = F.col("month")
    carried_forward = entries.withColumns(
        {
            "month": F.greatest(month, F.lit(first_open_month)),
            "is_new": F.col("is_new") & (month >= first_open_month),
        }
    )
    return carried_forward.union(
        paid.select(
            "rider_id",
            F.lit(first_open_month),
            -F.col("payout"),
            F.lit(False),
            "payout",
        )
    )


def _aggregate_payouts(entries: DataFrame) -> DataFrame:
    monthly_totals = entries.groupBy("rider_id", "month").agg(
        sum_or_zero(F.when(F.col("is_new"), F.col("amount")))
        .cast(_MONEY)
        .alias("new_amount"),
        F.sum("amount").cast(_MONEY).alias("payout"),
        F.sum("paid_before").cast(_MONEY).alias("paid_before"),
    )
    rider_window = Window.partitionBy("rider_id").orderBy("month")
    owed_to_date = F.sum(F.col("payout") + F.col("paid_before")).over(rider_window)
    payouts = monthly_totals.select(
        "rider_id",
        F.expr("make_date(month div 12, month % 12 + 1, 1)").alias("month_start"),
        "new_amount",
        (F.col("payout") - F.col("new_amount")).cast(_MONEY).alias("correction"),
        "payout",
        owed_to_date.cast(_MONEY).alias("owed_to_date"),
    )
    return payouts.filter((F.col("new_amount") != 0) | (F.col("correction") != 0))


def settle_monthly_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close every month and return the ledger of payouts per rider."""
    ledger = Workspace(spark, "payouts").table("payouts")
    inputs = (
        load(spark, data_dir, name)
        for name in ("trips_raw", "trip_edits", "mileage_rates")
    )
    close_months(*inputs, ledger)
    return ledger.read().drop(BATCH_COLUMN)
