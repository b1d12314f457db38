"""Cast daily summary rows to the silver schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tripledger.functions.checks import require_converted
from tripledger.functions.times import loose_date
from tripledger.schema import SILVER_SCHEMA


def conform(daily_df: DataFrame, schema: StructType = SILVER_SCHEMA) -> DataFrame:
    """Select and cast the nine silver columns, failing the job if a value cannot be cast.

    Use for metrics computed by this pipeline: a count that overflows 32 bits must not wrap around
    or become null.
    """
    return daily_df.select(
        *(_cast_field_or_fail(field).alias(field.name) for field in schema)
    )


def conform_leniently(daily_df: DataFrame) -> DataFrame:
    """Cast the silver columns in place; failed casts are nulled and counted in ``lost_values``.

    Use for externally computed metrics, where one invalid value should not block the rest.
    """
    casts = {field.name: _try_cast_field(field) for field in SILVER_SCHEMA}
    failure_count = sum(
        (F.isnotnull(name) & F.isnull(value)).cast("int")
        for name, value in casts.items()
    )
    return daily_df.withColumns(casts | {"lost_values": failure_count})


def _try_cast_field(field: StructField) -> Column:
    value = F.col(field.name)
    return (
        loose_date(value)
        if field.dataType == DateType()
        else value.try_cast(field.dataType)
    )


def _cast_field_or_fail(field: StructField) -> Column:
    error_message = f"{field.name} does not fit {field.dataType.simpleString()}"
    return require_converted(_try_cast_field(field), field.name, error_message)
