"""Raw trip cleaning: parse distances, trim labels and derive the trip date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.checks import require_converted
from tripledger.functions.numbers import trip_distance
from tripledger.functions.text import is_non_empty
from tripledger.functions.times import pad_hour, trip_date, trip_time


def clean(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Pad the start hour, trim labels, parse the distance and add the trip date, ``dt_refe``.

    No rows are dropped and other columns pass through. An unparseable start time or distance
    becomes null, or fails the job if ``strict``. Only leading and trailing spaces are trimmed from
    labels: tabs, case and accents are left for the data quality checks to detect.
    """
    start = F.col("data_inicio")
    distance = F.col("distancia")
    day = trip_date(start)
    km = trip_distance(distance)
    if strict:
        day = require_converted(day, "data_inicio", "Unreadable data_inicio")
        km = require_converted(km, "distancia", "Unreadable distancia")
    return raw.withColumns(
        {
            "data_inicio": pad_hour(start),
            "categoria": F.trim("categoria"),
            "proposito": F.trim("proposito"),
            "distancia": km,
            "dt_refe": day,
        }
    )


def clean_with_times(raw: DataFrame) -> DataFrame:
    """Apply `clean` and add the ``started_at`` and ``ended_at`` timestamps."""
    return clean(
        raw.withColumns(
            {
                "started_at": trip_time(F.col("data_inicio")),
                "ended_at": trip_time(F.col("data_fim")),
            }
        )
    )


def clean_and_flag(raw: DataFrame) -> DataFrame:
    """Apply `clean` and add a ``malformed`` flag matching `is_malformed`, without reparsing."""
    invalid_start = F.isnotnull("data_inicio") & F.isnull("dt_refe")
    invalid_distance = F.col("_had_distance") & F.isnull("distancia")
    trips = clean(raw.withColumn("_had_distance", F.isnotnull("distancia")))
    return trips.withColumn("malformed", invalid_start | invalid_distance).drop(
        "_had_distance"
    )


def is_malformed() -> Column:
    """Return whether a raw row has a non-null but unparseable start time or distance."""
    start = F.col("data_inicio")
    distance = F.col("distancia")
    invalid_start = start.isNotNull() & trip_date(start).isNull()
    invalid_distance = distance.isNotNull() & trip_distance(distance).isNull()
    return invalid_start | invalid_distance


def has_route() -> Column:
    """Return whether a row has a non-empty origin and destination."""
    return is_non_empty(F.col("local_inicio")) & is_non_empty(F.col("local_fim"))


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so later filters reuse the computed values of these columns.

    Spark pushes a filter below the projection that defines its column, reparsing the text for each
    reference. It cannot push the filter below a generator, so exploding a single-element array
    prevents this without changing the rows.
    """
    for name in columns:
        df = df.withColumn(name, F.explode(F.array(name)))
    return df


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given parsed columns."""
    for name in columns:
        df = add_pushdown_barrier(df, name).filter(F.col(name).isNotNull())
    return df


def get_valid_duration_trips(raw: DataFrame) -> DataFrame:
    """Return cleaned trips with a positive duration."""
    trips = add_pushdown_barrier(clean_with_times(raw), "started_at", "ended_at")
    return trips.filter(F.col("ended_at") > F.col("started_at"))
