"""Test helpers for building small inputs, injecting failures and comparing unordered results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripledger.crosscheck import expand_sql_template
from tripledger.sources.catalog import Table
from tripledger.sources.datasets import SCHEMAS, dataset_path

# Each property test example runs a Spark job, so use few examples with many rows each.
fast_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)

DEFAULT_TRIP = {
    "trip_id": 1,
    "data_inicio": "05-06-2024 9:15",
    "categoria": "Negocio",
    "local_inicio": "Centro",
    "local_fim": "Porto",
    "proposito": "Reunião",
    "distancia": "10",
    "data_fim": "05-06-2024 9:45",
    "rider_id": 1,
    "upload_id": 1,
    "loaded_at": datetime(2024, 5, 7, 3),
}


def make_trip(**changes) -> dict:
    return DEFAULT_TRIP | changes


def make_edit(
    edit_id: int, trip_id: int, hour: int, kind: str = "update", **changes
) -> dict:
    edit_metadata = {
        "edit_id": edit_id,
        "edited_at": datetime(2024, 6, 1, hour),
        "edit_kind": kind,
    }
    return make_trip(trip_id=trip_id, **changes) | edit_metadata


def create_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_raw_trips_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, "trips_raw", rows)


def write_tables(folder: Path, **tables: list) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            dataset_path(str(folder), name),
        )
    return str(folder)


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(dataset_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the sorted rows of a DuckDB query, expanding placeholders like ``$cleaned_trips``."""
    return collect_sorted_rows(run_sql(expand_sql_template(sql), data_dir))


@contextmanager
def stopped_while_writing(table: Table) -> Iterator[None]:
    """Fail the first write to the table after its old rows are removed; expect the block to raise."""
    original_insert = Table._insert

    def failing_insert(self: Table, verb: str, df: DataFrame, *args, **kwargs) -> None:
        if self.name != table.name:
            return original_insert(self, verb, df, *args, **kwargs)
        original_insert(self, verb, df.limit(1), *args, **kwargs)
        raise RuntimeError("stopped for the test")

    with mock.patch.object(Table, "_insert", failing_insert), pytest.raises(
        Exception, match="stopped for"
    ):
        yield


@contextmanager
def stopped_while_publishing(table: Table, in_force: bool = False) -> Iterator[None]:
    """Inject a failure after a new table version is written; expect the block to raise.

    The failure occurs just before the version is committed, or just after if ``in_force`` is set.
    """
    original_set_note = Table.set_note

    def failing_set_note(self: Table, key: str, text: str) -> None:
        if self.name != table.name or in_force:
            original_set_note(self, key, text)
        if self.name == table.name:
            raise RuntimeError("stopped for the test")

    with mock.patch.object(Table, "set_note", failing_set_note), pytest.raises(
        Exception, match="stopped for"
    ):
        yield


def unregister_tables(table: Table) -> None:
    """Drop the database's tables and views but keep their files, simulating a new process."""
    if not table.spark.catalog.databaseExists(table.database):
        return
    for entry in table.spark.catalog.listTables(table.database):
        if not entry.isTemporary:
            kind = "VIEW" if entry.tableType == "VIEW" else "TABLE"
            table.spark.sql(f"DROP {kind} {table.database}.{entry.name}")


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats come last in the sort key, as they may differ slightly."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_results_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding error."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
