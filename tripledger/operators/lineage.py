"""Materialize DataFrames to shared storage, so they are computed once and survive executor loss."""

from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tripledger.session import shared_folder
from tripledger.sources.files import resolve_hadoop_path
from tripledger.sources.scratch import ScratchFolder, register_cleanup

_FIELD_BYTES = 8


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count, estimated size and any requested aggregates."""

    rows: DataFrame
    count: int
    size_bytes: int
    figures: dict[str, Any]

    def renamed(self, *columns: str) -> "Measured":
        """Return a copy with the columns renamed."""
        return replace(self, rows=self.rows.toDF(*columns))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint an aggregated or otherwise narrow DataFrame that is about to be reused."""
    spark = rows.sparkSession
    shared_folder(spark)
    checkpointed_df = rows.checkpoint()
    # Spark exposes this checkpoint's directory only through the result's underlying RDD.
    checkpoint_dir = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    fs, path = resolve_hadoop_path(spark, checkpoint_dir)
    register_cleanup(lambda: fs.delete(path, True))
    return checkpointed_df


def spool(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame by writing it to Parquet and reading it back.

    Prefer this to `checkpoint` for trip-level data: it is compressed, readers can prune columns,
    and the optimizer sees its actual size instead of an estimate inherited from upstream joins.
    """
    scratch_dir = ScratchFolder(rows.sparkSession, "spool")
    register_cleanup(scratch_dir.discard)
    return scratch_dir.fill(rows)


def measure(rows: DataFrame, **aggregates: Column) -> Measured:
    """Checkpoint a flat DataFrame and compute its row count, size and the given aggregates."""
    return measure_stored(checkpoint(rows), **aggregates)


def measure_stored(materialized_df: DataFrame, **aggregates: Column) -> Measured:
    """Compute the same statistics as `measure` for an already materialized DataFrame."""
    # An Observation would avoid this pass, but in Spark 4.1 it leaves the session unserializable,
    # after which MLlib models fitted in that session cannot be applied.
    size = F.sum(_row_bytes(materialized_df.schema))
    count, size_bytes, *values = materialized_df.agg(
        F.count("*"), size, *aggregates.values()
    ).first()
    return Measured(
        materialized_df,
        count,
        size_bytes or 0,
        dict(zip(aggregates, values, strict=True)),
    )


def _row_bytes(schema: StructType) -> Column:
    size = F.lit(_FIELD_BYTES * (len(schema) + 1)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            raise TypeError(f"Cannot measure the nested column {field.name}.")
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
    return size
