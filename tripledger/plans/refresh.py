"""Full refresh of the silver daily summary from all bronze data."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripledger.operators.cleaning import clean, clean_and_flag
from tripledger.operators.conform import conform
from tripledger.operators.summary import summarize_days
from tripledger.plans.silver import Silver, merge_daily_totals
from tripledger.schema import SILVER_SCHEMA, TRIP_COLUMNS, Labels
from tripledger.sources.catalog import Table
from tripledger.sources.scratch import set_aside
from tripledger.sources.workspace import Workspace


def read_bronze(bronze: Table, optional: Collection[str] = ()) -> DataFrame:
    """Select the six trip columns from bronze, plus any ``optional`` columns present.

    A missing trip column raises an error before any data is read.
    """
    raw = bronze.read()
    return raw.select(
        *TRIP_COLUMNS, *(name for name in raw.columns if name.lower() in optional)
    )


def build_silver_rows(raw: DataFrame, schema: StructType = SILVER_SCHEMA) -> DataFrame:
    """Clean raw trips, aggregate them by day and enforce the silver schema."""
    return conform(summarize_days(clean(raw)), schema)


def publish(
    raw: DataFrame, silver: Table, strict: bool = False, labels: Labels | None = None
) -> None:
    """Atomically overwrite silver with the daily summary of ``raw``, creating the table if needed.

    Readers see the old rows until the commit, and an interrupted run changes nothing. If ``strict``,
    any malformed value fails the job. ``labels`` defaults to the table's existing labels.
    """
    writer = Silver(silver, labels)
    writer.replace_all(writer.totals_of(raw, strict))


def refresh(
    bronze: Table, silver: Table, strict: bool = False, labels: Labels | None = None
) -> None:
    """Rebuild silver from the entire bronze table using `publish`."""
    if bronze.name.lower() == silver.name.lower():
        raise ValueError(f"{bronze.name} cannot be both source and target.")
    bronze.create_database()
    publish(read_bronze(bronze, optional=["loaded_at"]), silver, strict, labels)


def refresh_valid_uploads(
    bronze: Table, silver: Table, rejected: Table, labels: Labels | None = None
) -> None:
    """Rebuild silver from uploads with no malformed values and record the rest in ``rejected``.

    Bronze is scanned once and pre-aggregated by upload and day, so rejecting an upload only drops a
    few aggregate rows, regardless of its trip count.
    """
    writer = Silver(silver, labels)
    trips = clean_and_flag(bronze.read())
    upload_day_totals = trips.groupBy("upload_id", "dt_refe").agg(
        *writer.aggregates(trips), F.count_if("malformed").alias("malformed_rows")
    )
    with set_aside(upload_day_totals) as staged:
        upload_counts = staged.groupBy("upload_id").agg(
            F.sum("qt_corr").alias("total_rows"),
            F.sum("malformed_rows").alias("malformed_rows"),
        )
        rejected.overwrite(upload_counts.filter(F.col("malformed_rows") > 0))
        writer.replace_all(
            merge_daily_totals(staged.join(rejected.read(), "upload_id", "anti"))
        )


def describe(table: Table) -> DataFrame:
    """Return catalog metadata per column, with the row count and the database's table count."""
    catalog = table.spark.catalog
    columns = [
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(column.name.lower()).alias("column_name"),
            F.lit(column.dataType.lower()).alias("data_type"),
            F.lit(column.description).cast("string").alias("column_comment"),
        )
        for position, column in enumerate(catalog.listColumns(table.name), start=1)
    ]
    table_count = sum(
        not entry.isTemporary for entry in catalog.listTables(table.database)
    )
    return (
        table.read()
        .agg(F.count("*").alias("table_rows"))
        .select(
            F.inline(F.array(*columns)),
            F.lit(table_count).alias("tables_listed"),
            "table_rows",
        )
    )


def describe_storage(table: Table) -> DataFrame:
    """Return a table's full catalog metadata and the row count at its storage location."""
    details = table.details()
    columns = table.spark.catalog.listColumns(table.name)
    description_lines = (
        "\t".join(filter(None, entry)) for entry in table.description()
    )
    metadata = {
        "database_name": details["Database"],
        "table_name": details["Table"],
        "table_type": details["Type"].lower(),
        "provider": details["Provider"].lower(),
        "created_time": details["Created Time"],
        "location": details["Location"],
        "column_count": len(columns),
        "partition_columns": sum(column.isPartition for column in columns),
        "description": "\n".join(description_lines),
    }
    stored = table.spark.read.load(
        metadata["location"], metadata["provider"], table.read().schema
    )
    return stored.agg(
        *(F.lit(value).alias(name) for name, value in metadata.items()),
        F.count("*").alias("stored_rows"),
    )


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh and return the silver table."""
    workspace = Workspace(spark, "refresh")
    silver = workspace.table("daily_trips")
    refresh(workspace.bronze(data_dir), silver)
    return silver.read()


def refresh_from_valid_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject uploads containing malformed values and return silver rebuilt from the rest."""
    workspace = Workspace(spark, "valid_uploads")
    silver = workspace.table("daily_trips")
    refresh_valid_uploads(
        workspace.bronze(data_dir), silver, workspace.table("refused_uploads")
    )
    return silver.read()


def describe_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe silver after two refreshes to show that column types and comments are preserved."""
    workspace = Workspace(spark, "describe")
    bronze = workspace.bronze(data_dir)
    silver = workspace.table("daily_trips")
    silver.create(SILVER_SCHEMA)
    refresh(bronze, silver)
    refresh(bronze, silver)
    return describe(silver)


def describe_silver_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh silver and return its storage metadata from the catalog."""
    workspace = Workspace(spark, "describe_storage")
    silver = workspace.table("daily_trips")
    refresh(workspace.bronze(data_dir), silver)
    return describe_storage(silver)
