"""Detect data skew: hot keys that have too many rows for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.session import get_shuffle_partitions

HOT_ROWS_SETTING = "spark.tripledger.minHotRows"
_DEFAULT_HOT_ROWS = 10_000
_BUCKETS_PER_TASK = 64
# Salted keys are hash-partitioned, so use several salt values per task to even out collisions.
_PIECES_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than the average shuffle partition, and the number of salts for each.

    Rows are counted per hash bucket of their key, so the number of counts does not grow with the
    data, and there are fewer hot buckets than partitions. Infrequent keys in a hot bucket are
    harmless false positives.
    """

    _bucket: Column
    _pieces: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys in one pass over the key columns."""
        spark = df.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        min_hot_rows = int(spark.conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS)))
        # Cast so that both sides of a join hash identically even if their key types differ.
        typed_keys = (
            F.col(field.name).try_cast(field.dataType)
            for field in df.select(*keys).schema
        )
        bucket = F.pmod(
            F.xxhash64(*typed_keys), F.lit(_BUCKETS_PER_TASK * num_partitions)
        )

        counts = df.groupBy(bucket.alias("bucket")).count()
        skew_ratio = (
            F.col("count") * num_partitions / counts.agg(F.sum("count")).scalar()
        )
        skew_df = counts.filter(F.col("count") >= min_hot_rows).select(
            "bucket", skew_ratio.alias("shares")
        )
        hot_buckets = skew_df.filter(F.col("shares") > 1).collect()
        return cls(
            bucket,
            {
                row.bucket: math.ceil(row.shares * _PIECES_PER_TASK)
                for row in hot_buckets
            },
        )

    def __bool__(self) -> bool:
        return bool(self._pieces)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self._bucket.isin(list(self._pieces))

    def pieces(self) -> Column:
        """Return the number of salt values for each row's key; 1 unless the key is hot."""
        buckets, salt_counts = (
            F.lit(list(values)).cast("array<bigint>")
            for values in (self._pieces.keys(), self._pieces.values())
        )
        return F.when(
            self.is_hot(), F.map_from_arrays(buckets, salt_counts)[self._bucket]
        ).otherwise(1)
