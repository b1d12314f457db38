"""Skew-tolerant joins between large DataFrames and lookup tables."""

import operator
from collections.abc import Mapping, Sequence
from contextvars import copy_context
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.operators.lineage import Measured, checkpoint, measure, spool
from tripledger.operators.skew import HotKeys
from tripledger.session import settings

BROADCAST_SETTING = "spark.tripledger.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_SALT_COLUMN = "_salt"


def fits_broadcast(table: Measured) -> bool:
    """Return whether the table's measured size is within the broadcast threshold."""
    threshold = table.rows.sparkSession.conf.get(
        BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    return table.size_bytes <= int(threshold)


def lookup(
    rows: DataFrame,
    table: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key, broadcasting it if small and salting otherwise.

    ``how`` is left, inner, semi or anti. Null keys never match. Apart from the join keys, the two
    sides must not share column names. ``counted`` can replace ``rows`` for hot key detection if it
    has the same keys and is cheaper to compute.
    """
    measured = table if isinstance(table, Measured) else measure(table)
    if fits_broadcast(measured):
        return _join(rows, F.broadcast(measured.rows), keys, how, condition)
    return salted_join(rows, measured.rows, keys, how, condition, counted)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run a sort-merge join, salting any hot keys.

    Use instead of `lookup` to skip the size check when the table is known to grow with ``rows``.
    """
    hot_keys = HotKeys.of(rows if counted is None else counted, keys)
    if not hot_keys:
        return _join(rows, table.hint("merge"), keys, how, condition)
    return _join(
        _add_salt(rows, hot_keys),
        _replicate_per_salt(table, hot_keys),
        [*keys, _SALT_COLUMN],
        how,
        condition,
    )


def lookup_each(
    rows: DataFrame, *tables: tuple[DataFrame | Measured, Sequence[str]]
) -> DataFrame:
    """Apply a left `lookup` for each pair of table and join keys."""
    joined = rows
    for table, keys in tables:
        joined = lookup(joined, table, keys, counted=rows)
    return joined


def with_totals(
    materialized_df: DataFrame, *levels: tuple[Sequence[str], Mapping[str, Column]]
) -> DataFrame:
    """Add named group aggregates to each row; they are null where any grouping key is null.

    Each level's keys must be a prefix of the previous level's, so that one shuffle and sort serves
    all levels. A level may reference the previous level's aggregates. Only hot keys are aggregated
    separately and joined back.
    """
    *finer_levels, (keys, aggregates) = levels
    non_null_df = materialized_df.filter(_keys_not_null(keys))
    hot_keys = HotKeys.of(non_null_df, keys)
    result = non_null_df.filter(~hot_keys.is_hot()).repartition(*keys)
    for level_keys, level_aggregates in levels:
        window = Window.partitionBy(*level_keys)
        result = result.withColumns(
            {
                name: F.when(_keys_not_null(level_keys), expr.over(window))
                for name, expr in level_aggregates.items()
            }
        )
    if hot_keys:
        hot_df = non_null_df.filter(hot_keys.is_hot())
        if finer_levels:
            hot_df = spool(with_totals(hot_df, *finer_levels))
        hot_totals = hot_df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        result = result.unionByName(lookup(hot_df, hot_totals, keys))
    return result.unionByName(
        materialized_df.filter(~_keys_not_null(keys)), allowMissingColumns=True
    )


def split_by_bitmap(
    rows: DataFrame, ids: DataFrame, key: str, num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose integer key may be in ``ids`` and those where it is definitely not.

    The ids are broadcast as a single-hash Bloom filter of at most ``num_words`` 64-bit words, so
    ``rows`` is not shuffled.
    """
    bit_index = F.pmod(
        F.xxhash64(F.col(key).cast("bigint")), F.lit(64 * num_words)
    ).cast("int")
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    bitmap = ids.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(is_set).select(*rows.columns), joined.filter(~is_set).select(
        *rows.columns
    )


class KeyedRows:
    """A materialized DataFrame that an iterative job joins to a new table in every iteration.

    It is not shuffled while the tables can be broadcast, and is shuffled only once otherwise.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        self._rows = rows
        self._key = key
        # Capture the job's context so that the repartitioned checkpoint is cleaned up with the job,
        # not with the iteration that first needs it.
        self._in_job = copy_context().run

    def join(self, table: DataFrame, small: bool) -> DataFrame:
        """Inner-join to ``table``; ``small`` is the result of `fits_broadcast` for that table."""
        if small:
            return _join(self._rows, F.broadcast(table), [self._key], "inner")
        return _join(
            self._arranged,
            _replicate_per_salt(table, self._hot),
            [self._key, _SALT_COLUMN],
            "inner",
        )

    @cached_property
    def _hot(self) -> HotKeys:
        return HotKeys.of(self._rows, [self._key])

    @cached_property
    def _arranged(self) -> DataFrame:
        keys = (self._key, _SALT_COLUMN)
        partitioned = (
            _add_salt(self._rows, self._hot)
            .repartition(*keys)
            .sortWithinPartitions(*keys)
        )
        # Disable AQE: checkpointing an adaptive plan loses its output partitioning and ordering.
        with settings(
            partitioned.sparkSession, {"spark.sql.adaptive.enabled": "false"}
        ):
            return self._in_job(checkpoint, partitioned)


def join_days(rows: DataFrame, daily_df: DataFrame, how: str) -> DataFrame:
    """Join to a table with one row per ``dt_refe``, using null-safe equality.

    The table's size is bounded by the number of calendar days, so it is broadcast.
    """
    return _join(rows, F.broadcast(daily_df), ["dt_refe"], how, nulls_match=True)


def _keys_not_null(keys: Sequence[str]) -> Column:
    return reduce(operator.and_, map(F.isnotnull, keys))


def _add_salt(rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add a salt column that assigns each row one of its key's salt values."""
    # A retried task sees the same rows, possibly in a different order, so the salt must depend only
    # on a row's values and partition. Including the partition id spreads out duplicate rows.
    row_hash = F.hash(*rows.columns).cast("bigint") + F.spark_partition_id()
    return rows.withColumn(_SALT_COLUMN, F.pmod(row_hash, hot_keys.pieces()))


def _replicate_per_salt(table: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replicate each row once per salt value of its key."""
    salts = F.sequence(F.lit(0).cast("bigint"), hot_keys.pieces() - 1)
    return table.withColumn(_SALT_COLUMN, F.explode(salts)).hint("merge")


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join, preserving the left column order and dropping the right join keys and the salt."""
    right_keys = {key: f"_right_{key}" for key in keys}
    predicates = [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if nulls_match
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    if condition is not None:
        predicates.append(condition)
    joined = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, predicates), how
    )
    return joined.drop(*right_keys.values(), _SALT_COLUMN)
