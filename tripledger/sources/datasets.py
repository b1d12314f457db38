"""Input datasets, stored as ``<name>.parquet`` files or directories under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripledger.schema import TRIP_COLUMNS

TRIP_FIELDS = ", ".join(f"{name} STRING" for name in TRIP_COLUMNS)

SCHEMAS = {
    "trips_raw": (
        f"trip_id BIGINT, {TRIP_FIELDS}, data_fim STRING, rider_id BIGINT, upload_id BIGINT, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    "trip_edits": (
        f"edit_id BIGINT, trip_id BIGINT, edited_at TIMESTAMP_NTZ, edit_kind STRING, {TRIP_FIELDS}"
    ),
    "uploads": "upload_id BIGINT, channel STRING, received_at TIMESTAMP_NTZ, declared_rows BIGINT",
    "upload_lines": "file_id BIGINT, line_no BIGINT, line_text STRING",
    "typed_trips": (
        "data_inicio STRING, categoria STRING, local_inicio STRING, local_fim STRING, "
        "proposito STRING, distancia DOUBLE, dt_refe STRING"
    ),
    "legacy_days": (
        "office_id BIGINT, dt_refe STRING, qt_corr BIGINT, qt_corr_neg BIGINT, qt_corr_pes BIGINT, "
        "vl_max_dist DOUBLE, vl_min_dist DOUBLE, vl_avg_dist DOUBLE, qt_corr_reuni BIGINT, "
        "qt_corr_nao_reuni BIGINT"
    ),
    "places": "place_id BIGINT, place_name STRING, place_kind STRING, parent_id BIGINT",
    "mileage_rates": "rate_id BIGINT, categoria STRING, valid_from DATE, rate DECIMAL(6,3)",
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of an input dataset."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset using the schema in its files, so that a missing column causes an error."""
    return spark.read.parquet(dataset_path(data_dir, name))
