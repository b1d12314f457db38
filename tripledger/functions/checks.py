"""Strict conversion checks that fail the job instead of returning null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def require_converted(converted: Column, source_col: str, error_prefix: str) -> Column:
    """Return the converted value; raise with the source value if a non-null input became null."""
    message = F.concat_ws(": ", F.lit(error_prefix), source_col)
    return F.coalesce(
        converted, F.when(F.isnotnull(source_col), F.raise_error(message))
    )
