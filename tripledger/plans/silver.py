"""Shared write path for the silver table, so writers do not undo each other's updates.

A rounded mean cannot be updated incrementally, so silver is always derived from exact daily totals.
These are stored alongside its rows, together with the counted labels and committed batch IDs. All of
this is committed atomically (see `sources.editions`), so an interrupted write leaves no partial update.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tripledger.operators.cleaning import clean
from tripledger.operators.conform import conform
from tripledger.operators.joins import join_days
from tripledger.operators.summary import merged_totals, to_metrics, totals
from tripledger.schema import SILVER_SCHEMA, WIDE_SILVER_SCHEMA, Labels
from tripledger.sources.catalog import Table
from tripledger.sources.editions import Edition, publish_edition

# A table's counting basis. Totals built on one basis cannot be incrementally updated on the other.
ALL_ROWS = "every loaded row"
CURRENT_TRIPS = "each trip once, as last edited"

# High-water mark in the totals: the latest load time seen when the day was last rebuilt from bronze.
REBUILT_THROUGH = "rebuilt_through"


def merge_daily_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per day."""
    watermark = F.max(REBUILT_THROUGH).alias(REBUILT_THROUGH)
    return partial_totals.groupBy("dt_refe").agg(*merged_totals(), watermark)


class Silver:
    """A snapshot of a silver table, used for a single update.

    ``labels`` defaults to the table's existing labels.
    """

    def __init__(
        self, table: Table, labels: Labels | None = None, basis: str = ALL_ROWS
    ) -> None:
        self.table = table
        self._edition = Edition.current(table)
        self._facts = (
            self._edition.facts if self._edition else {"labels": {}, "batches": {}}
        )
        self._basis = basis
        self.labels = labels or Labels(**self._facts["labels"])

    def open(self) -> None:
        """Register the published snapshot in the catalog, or create an empty table if needed."""
        if self._edition:
            self._edition.show()
        else:
            self.table.create(SILVER_SCHEMA)

    def aggregates(self, trips: DataFrame) -> list[Column]:
        """Return aggregate expressions for cleaned trip totals and the latest load time, if known."""
        has_loaded_at = "loaded_at" in map(str.lower, trips.columns)
        watermark = F.max("loaded_at") if has_loaded_at else F.lit(None)
        return [
            *totals(self.labels),
            watermark.try_cast("timestamp_ntz").alias(REBUILT_THROUGH),
        ]

    def totals_of(self, raw: DataFrame, strict: bool = False) -> DataFrame:
        """Clean raw trips and aggregate them into daily totals."""
        return clean(raw, strict).groupBy("dt_refe").agg(*self.aggregates(raw))

    def stored_totals(self, template: DataFrame) -> DataFrame:
        """Return the published totals, raising if they cannot be updated incrementally.

        For a new table, return an empty DataFrame with the schema of ``template``.
        """
        if self._edition is None:
            self.open()
            if not self.table.read().isEmpty():
                raise ValueError(
                    f"{self.table.name} holds days whose totals are unknown. Refresh it."
                )
            return template.limit(0)
        self.require_same_counting()
        return self._edition.workings()

    def require_same_counting(self) -> None:
        """Raise ValueError if the stored totals use different labels or a different counting basis."""
        if self._edition is None:
            return
        stored_config = (self._facts["basis"], Labels(**self._facts["labels"]))
        if stored_config != (self._basis, self.labels):
            raise ValueError(
                f"{self.table.name} counts {stored_config[0]} by {stored_config[1]}, "
                f"and cannot go on to count {self._basis} by {self.labels}."
            )

    def batches(self, feed: str) -> list[range]:
        """Return a feed's recorded batch IDs as contiguous ranges in ascending order."""
        return [range(*bounds) for bounds in self._facts["batches"].get(feed, [])]

    def claim(self, feed: str, batch_id: int) -> bool:
        """Return whether the batch is unprocessed. If so, the next commit marks it as processed."""
        batch_ranges = self.batches(feed)
        if any(batch_id in ids for ids in batch_ranges):
            self.open()
            return False
        start = next(
            (ids.start for ids in batch_ranges if ids.stop == batch_id), batch_id
        )
        other_ranges = [
            [ids.start, ids.stop] for ids in batch_ranges if ids.start != start
        ]
        self._facts["batches"][feed] = sorted([*other_ranges, [start, batch_id + 1]])
        return True

    def replace_all(self, daily_totals: DataFrame) -> None:
        """Overwrite the table from these totals, creating it if needed."""
        schema = WIDE_SILVER_SCHEMA if self._has_wide_counts() else SILVER_SCHEMA
        metadata = self._facts | {"labels": asdict(self.labels), "basis": self._basis}

        def compute_metrics(stored: DataFrame) -> DataFrame:
            return conform(to_metrics(stored, "dt_refe"), schema)

        publish_edition(
            self.table,
            schema,
            daily_totals.filter(F.col("qt_corr") > 0),
            compute_metrics,
            metadata,
        )

    def replace_days(self, days: DataFrame, daily_totals: DataFrame) -> None:
        """Replace totals for the given ``dt_refe`` values, deleting days with no new totals or trips."""
        unchanged = join_days(self.stored_totals(daily_totals), days, "anti")
        self.replace_all(daily_totals.unionByName(unchanged))

    def add(self, daily_totals: DataFrame) -> None:
        """Merge the totals of previously uncounted trips into the stored totals."""
        new_totals = daily_totals.withColumn(REBUILT_THROUGH, F.lit(None))
        self.replace_all(
            merge_daily_totals(new_totals.unionByName(self.stored_totals(daily_totals)))
        )

    def _has_wide_counts(self) -> bool:
        if self._edition:
            return (
                StructType.fromDDL(self._edition.columns)["qt_corr"].dataType
                == LongType()
            )
        return (
            self.table.exists()
            and self.table.read().select("qt_corr").dtypes[0][1] == "bigint"
        )
