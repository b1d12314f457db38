"""Ingest uploaded trips into bronze from well-formed or manually created files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.functions.delimited import split_fields, unquote
from tripledger.functions.text import ascii_lower
from tripledger.operators.cleaning import add_pushdown_barrier
from tripledger.operators.joins import lookup
from tripledger.schema import TRIP_COLUMNS
from tripledger.sources import files
from tripledger.sources.catalog import Table
from tripledger.sources.datasets import load
from tripledger.sources.scratch import set_aside
from tripledger.sources.text_files import TextLayout, read_text_files
from tripledger.sources.workspace import Workspace

_LINE_KEYS = ["file_id", "line_no"]


def load_files(path: str, bronze: Table, layout: TextLayout = TextLayout()) -> None:
    """Replace the bronze table's schema and data from the text files under ``path``.

    The input is fully staged first, so a malformed file leaves the existing table intact.
    """
    with set_aside(read_text_files(bronze.spark, path, layout)) as staged:
        bronze.create_database()
        bronze.drop()
        bronze.create(staged.schema)
        if not _promote_staged_files(staged, bronze):
            bronze.overwrite(staged)


def _promote_staged_files(staged: DataFrame, bronze: Table) -> bool:
    """Overwrite the table by moving the staged files into it, without reading them.

    Return False, leaving all files staged, if the table is not Parquet or the files cannot be
    renamed into its location.
    """
    if bronze.actual_format() != "parquet":
        return False
    bronze.overwrite(staged.limit(0))
    location = bronze.details()["Location"]
    for moved_count, url in enumerate(staged.inputFiles()):
        if not files.move_into(bronze.spark, url, location):
            if moved_count:
                raise OSError(
                    f"Could not move {url} into {bronze.name}. Load the files again."
                )
            return False
    bronze.notice_files()
    return True


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line using its file's header.

    ``status`` is ``ok`` or the first error: ``bad_header``, ``bad_quotes`` or ``bad_width``. Only
    ``ok`` lines have values in the six trip columns.
    """
    data_lines = lines.filter(
        (F.col("line_no") != 1) & ~F.col("line_text").isin("", "\r")
    )
    tokenized = lookup(
        data_lines, _parse_headers(lines), ["file_id"], counted=lines
    ).withColumn("fields", split_fields(_strip_carriage_return(F.col("line_text"))))
    status = (
        F.when(F.isnull("width"), "bad_header")
        .when(F.isnull("fields"), "bad_quotes")
        .when(F.size("fields") != F.col("width"), "bad_width")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    values = (
        F.when(is_ok, unquote(F.get("fields", f"{name}_at"))).alias(name)
        for name in TRIP_COLUMNS
    )
    return tokenized.withColumn("status", status).select(
        *_LINE_KEYS, "status", "line_text", *values
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the field count and trip column positions for each file with a valid header."""
    header = F.regexp_replace(_strip_carriage_return(F.col("line_text")), "^\ufeff", "")
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_id",
        F.transform(split_fields(ascii_lower(header)), unquote).alias("names"),
    )
    trip_columns = F.sort_array(
        F.filter("names", lambda name: name.isin(*TRIP_COLUMNS))
    )
    positions = (
        (F.array_position("names", name) - 1).cast("int").alias(f"{name}_at")
        for name in TRIP_COLUMNS
    )
    valid_headers = add_pushdown_barrier(headers, "names").filter(
        trip_columns == F.lit(sorted(TRIP_COLUMNS))
    )
    return valid_headers.select("file_id", F.size("names").alias("width"), *positions)


def load_lines(lines: DataFrame, bronze: Table, quarantine: Table) -> None:
    """Append valid lines to bronze and quarantine the rest with their raw text and status.

    Both tables skip lines whose ``file_id`` and ``line_no`` they already contain, so reloading a
    file is idempotent, even after a partial load.
    """
    is_ok = F.col("status") == "ok"
    with set_aside(parse_lines(lines)) as parsed:
        min_file_id, max_file_id = parsed.agg(
            F.min("file_id"), F.max("file_id")
        ).first()
        for table, rows in (
            (bronze, parsed.filter(is_ok).select(*_LINE_KEYS, *TRIP_COLUMNS)),
            (
                quarantine,
                parsed.filter(~is_ok).select(*_LINE_KEYS, "status", "line_text"),
            ),
        ):
            table.create(rows.schema)
            # The ID range is pushed down to the scan to skip data loaded from other files.
            existing = table.read().filter(
                F.col("file_id").between(min_file_id, max_file_id)
            )
            if not existing.isEmpty():
                rows = rows.join(existing, _LINE_KEYS, "anti")
            table.append(rows)


def load_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending files and return each line with its parse status."""
    workspace = Workspace(spark, "upload_lines")
    bronze = workspace.table("uploaded_trips", layer="bronze")
    quarantine = workspace.table("broken_lines", layer="bronze")
    load_lines(load(spark, data_dir, "upload_lines"), bronze, quarantine)
    loaded = bronze.read().select(
        *_LINE_KEYS, F.lit("ok").alias("status"), *TRIP_COLUMNS
    )
    return loaded.unionByName(
        quarantine.read().drop("line_text"), allowMissingColumns=True
    )
