"""Range partitioning of trips by ``trip_id``, so that an edit affects only one partition."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.numbers import integer_divide
from tripledger.sources.catalog import PARTITION_COLUMN, Table

_METADATA_KEY = "id_ranges"
_TRIPS_PER_RANGE = 20_000_000
_MIN_RANGES = 8
# Reserve partition IDs for this multiple of the ranges needed by the initial load.
_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class IdRanges:
    """Equal-width ID ranges, numbered modulo ``count`` so outliers cannot add unbounded partitions."""

    width: int = _TRIPS_PER_RANGE
    count: int = _MIN_RANGES * _GROWTH_FACTOR

    @classmethod
    def fitted_to(cls, trips_df: DataFrame) -> IdRanges:
        id_percentiles = F.percentile_approx("trip_id", [0.01, 0.99], 1000)
        row_count, id_bounds = trips_df.agg(F.count("*"), id_percentiles).first()
        if not id_bounds:
            return cls()
        num_ranges = max(row_count // _TRIPS_PER_RANGE, _MIN_RANGES)
        return cls(
            (id_bounds[1] - id_bounds[0]) // num_ranges + 1, num_ranges * _GROWTH_FACTOR
        )

    @classmethod
    def of(cls, table: Table) -> IdRanges | None:
        """Load the ranges from the table metadata, or return None if unset."""
        ranges_json = table.note(_METADATA_KEY)
        return cls(**json.loads(ranges_json)) if ranges_json else None

    @staticmethod
    def forget(table: Table) -> None:
        table.clear_note(_METADATA_KEY)

    def record(self, table: Table) -> None:
        table.set_note(_METADATA_KEY, json.dumps(asdict(self)))

    def place(self, trips_df: DataFrame) -> DataFrame:
        """Add each trip's range partition ID as `PARTITION_COLUMN`."""
        partition_id = F.pmod(
            integer_divide(F.col("trip_id"), self.width), F.lit(self.count)
        )
        return trips_df.withColumn(PARTITION_COLUMN, partition_id.cast("int"))
