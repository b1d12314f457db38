"""Column names, labels and types shared by all jobs."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

# Trip record columns: start time, category, origin, destination, purpose, distance.
TRIP_COLUMNS = (
    "data_inicio",
    "categoria",
    "local_inicio",
    "local_fim",
    "proposito",
    "distancia",
)
ROUTE_COLUMNS = ("local_inicio", "local_fim")

# Labels counted in the summary, spelled as in the source app.
BUSINESS = "Negocio"
PERSONAL = "Pessoal"
MEETING = "Reunião"

DISTANCE_TYPE = DecimalType(10, 1)
TOTAL_DISTANCE_TYPE = DecimalType(20, 1)


@dataclass(frozen=True)
class Labels:
    """Labels counted in the summary, configurable for feeds that spell them differently."""

    business: str = BUSINESS
    personal: str = PERSONAL
    meeting: str = MEETING


def _make_field(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})


# Schema of the published daily table, used to derive both its DDL and the casts on write.
SILVER_SCHEMA = StructType(
    [
        _make_field(
            "dt_refe",
            DateType(),
            "Day the trips started; null for trips without a start.",
        ),
        _make_field("qt_corr", IntegerType(), "All trips of the day."),
        _make_field("qt_corr_neg", IntegerType(), "Trips in the business category."),
        _make_field("qt_corr_pes", IntegerType(), "Trips in the personal category."),
        _make_field("vl_max_dist", DISTANCE_TYPE, "Longest readable distance, in km."),
        _make_field("vl_min_dist", DISTANCE_TYPE, "Shortest readable distance, in km."),
        _make_field(
            "vl_avg_dist", DISTANCE_TYPE, "Mean of the readable distances, in km."
        ),
        _make_field("qt_corr_reuni", IntegerType(), "Trips made to attend a meeting."),
        _make_field(
            "qt_corr_nao_reuni", IntegerType(), "Trips that state any other purpose."
        ),
    ]
)
METRICS = tuple(SILVER_SCHEMA.fieldNames()[1:])
COUNT_METRICS = tuple(
    name for name in METRICS if SILVER_SCHEMA[name].dataType == IntegerType()
)
DISTANCE_METRICS = tuple(
    name for name in METRICS if SILVER_SCHEMA[name].dataType == DISTANCE_TYPE
)

# Silver schema for deployments where daily counts can overflow 32 bits (about 2.1 billion trips).
WIDE_SILVER_SCHEMA = StructType(
    [
        (
            StructField(field.name, LongType(), metadata=field.metadata)
            if field.name in COUNT_METRICS
            else field
        )
        for field in SILVER_SCHEMA
    ]
)
