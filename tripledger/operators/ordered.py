"""Skew-tolerant window functions for groups that may be too large for one task.

A regular window sends an entire group to one task, and one shared account can hold a third of all
trips. Groups are therefore counted first. Small groups use a regular window and a single shuffle.

Hot groups are range-partitioned by key and sort order into consecutive *slices*. The window
function runs on each slice independently, and its result is combined with a carry-over value from
the group's other slices. Only a slice's last key can continue into the next slice, so the
carry-over values take at most two rows per slice and are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripledger.operators.lineage import spool
from tripledger.operators.skew import HotKeys

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed so that it can be computed per slice."""

    value: Column
    # The window function, applied both to the rows of a slice and to the slices of a group.
    over: Callable[[Column, WindowSpec], Column]
    # Aggregates a slice's values to one summary value, given each row's sort key.
    summarize: Callable[[Column, Column], Column]
    # Combines the slice-local result with the carry-over from the other slices.
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> Scan:
    """Build a running sum over the group's preceding rows; 0 for its first row."""
    return Scan(
        value,
        over=lambda values, window: F.coalesce(
            F.sum(values).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        summarize=lambda values, _: F.sum(values),
        combine=lambda local_sum, carry: local_sum + F.coalesce(carry, F.lit(0)),
    )


def max_before(value: Column) -> Scan:
    """Build a running maximum over the group's preceding rows."""
    return Scan(
        value,
        over=lambda values, window: F.max(values).over(_preceding_rows_frame(window)),
        summarize=lambda values, _: F.max(values),
        combine=F.greatest,
    )


def previous_row(*columns: str) -> Scan:
    """Build a ``lag`` of the given columns, as a struct; null for the group's first row."""
    return Scan(
        F.struct(*columns),
        over=lambda values, window: F.lag(values).over(window),
        summarize=F.max_by,
        combine=F.coalesce,
    )


def next_row(*columns: str) -> Scan:
    """Build a ``lead`` of the given columns, as a struct; null for the group's last row."""
    return Scan(
        F.struct(*columns),
        over=lambda values, window: F.lead(values).over(window),
        summarize=F.min_by,
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class _SmallGroups:
    rows: DataFrame
    key: str
    order: Sequence[str]

    def scan(self, scans: dict[str, Scan]) -> DataFrame:
        return _apply_window_scans(
            self.rows, Window.partitionBy(self.key).orderBy(*self.order), scans
        )


@dataclass(frozen=True)
class _SlicedGroups:
    rows: DataFrame
    key: str
    order: Sequence[str]
    boundary_keys: DataFrame

    @classmethod
    def cut(cls, df: DataFrame, key: str, order: Sequence[str]) -> _SlicedGroups:
        # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
        partitioned = df.repartitionByRange(key, *order)
        sliced = spool(partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()))
        boundary_keys = (
            sliced.groupBy(_SLICE_COLUMN).agg(F.max(key).alias(key)).select(key)
        )
        return cls(sliced, key, order, boundary_keys)

    def scan(self, scans: dict[str, Scan]) -> DataFrame:
        slice_window = Window.partitionBy(self.key, _SLICE_COLUMN).orderBy(*self.order)
        combined_columns = {
            name: scan.combine(F.col(name), F.col("_carried")[name])
            for name, scan in scans.items()
        }
        return (
            _apply_window_scans(self.rows, slice_window, scans)
            .join(F.broadcast(self._carried(scans)), [self.key, _SLICE_COLUMN], "left")
            .withColumns(combined_columns)
            .drop("_carried")
        )

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries = (
            self.rows.join(F.broadcast(self.boundary_keys), self.key, "semi")
            .groupBy(self.key, _SLICE_COLUMN)
            .agg(
                *(
                    scan.summarize(scan.value, sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        group_window = Window.partitionBy(self.key).orderBy(_SLICE_COLUMN)
        carry_columns = (
            scan.over(F.col(name), group_window).alias(name)
            for name, scan in scans.items()
        )
        return summaries.select(
            self.key, _SLICE_COLUMN, F.struct(*carry_columns).alias("_carried")
        )


def _apply_window_scans(
    df: DataFrame, window: WindowSpec, scans: dict[str, Scan]
) -> DataFrame:
    return df.withColumns(
        {name: scan.over(scan.value, window) for name, scan in scans.items()}
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by a key and ordered within each group, reusable across multiple scans."""

    _parts: Sequence[_SmallGroups | _SlicedGroups]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        merge_ties: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
        counted: DataFrame | None = None,
    ) -> OrderedGroups:
        """Group rows by a non-null key, in ascending order with nulls first.

        ``merge_ties`` must deduplicate on the key and order columns. ``counted`` can replace ``df``
        for hot key detection if it has the same keys and is cheaper to compute.
        """
        hot_keys = HotKeys.of(df if counted is None else counted, [key])
        small_groups = _SmallGroups(
            merge_ties(df.filter(~hot_keys.is_hot()).repartition(key)), key, order
        )
        if not hot_keys:
            return cls([small_groups])
        return cls(
            [
                small_groups,
                _SlicedGroups.cut(merge_ties(df.filter(hot_keys.is_hot())), key, order),
            ]
        )

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column per scan, named after its keyword argument."""
        return OrderedGroups(
            [replace(part, rows=part.scan(scans)) for part in self._parts]
        )

    def rows(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return all rows, including the scan columns added so far.

        Use ``transform`` for per-group operations, which then need no extra shuffle on small groups.
        """
        transformed = (transform(part.rows.drop(_SLICE_COLUMN)) for part in self._parts)
        return reduce(lambda acc, df: acc.unionByName(df), transformed)


def scan_all(df: DataFrame, order: Sequence[str], **scans: Scan) -> DataFrame:
    """Add one column per scan, treating all rows as one group. The sort key must be unique."""
    global_group = _SlicedGroups.cut(df.withColumn("_all", F.lit(0)), "_all", order)
    return global_group.scan(scans).drop("_all", _SLICE_COLUMN)
