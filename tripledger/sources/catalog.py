"""Catalog tables and write operations that are safe to retry after a failure.

Assumes a single writer per table. Plain Parquet and ORC tables are not transactional, so readers
may see partial writes; rerunning the interrupted job restores consistency. Use `editions` to
replace a table atomically.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripledger.session import settings
from tripledger.sources import files

# Partition columns: the batch that wrote a row, and the index of its period or ID range.
BATCH_COLUMN = "batch_id"
PARTITION_COLUMN = "stored_part"

# Formats that rely on the catalog to track files and partitions. Others keep their own metadata.
PLAIN_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")
# A write commits all task output under its attempt ID, which defaults to 0. Reusing that ID would
# also commit output left by a killed process, duplicating those rows.
_ATTEMPT_ID_SETTING = "mapreduce.job.application.attempt.id"
# By default a task sorts its rows by partition before writing. With this setting it keeps one
# writer open per partition, and sorts only the rows remaining once it reaches this limit.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(
    partition_spec: Mapping[str, int] | None, dynamic_columns: Iterable[str] = ()
) -> str:
    static_specs = (
        f"{name} = {value:d}" for name, value in (partition_spec or {}).items()
    )
    spec_sql = ", ".join([*static_specs, *dynamic_columns])
    return f" PARTITION ({spec_sql})" if spec_sql else ""


@dataclass(frozen=True)
class Table:
    """A table named ``[catalog.]database.table``, which need not exist yet.

    Without a ``root``, the catalog decides where the table goes and keeps its notes. With one, rows
    and notes lie under ``root/database/``, where a later process finds them again even if its
    catalog starts out empty, as Spark's built-in one does.
    """

    spark: SparkSession
    name: str
    storage_format: str = "parquet"
    root: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+(\.\w+){1,2}", self.name, re.ASCII):
            raise ValueError(f"Expected a name like database.table, got {self.name!r}.")
        if not re.fullmatch(r"[\w.]+", self.storage_format, re.ASCII):
            raise ValueError(
                f"Expected a format like parquet, got {self.storage_format!r}."
            )

    @property
    def database(self) -> str:
        return self.name.rpartition(".")[0]

    @property
    def folder(self) -> str | None:
        """The table directory under ``root``, or None if the catalog manages the location."""
        return self.root and "/".join(
            [self.root.rstrip("/"), *self.name.lower().split(".")]
        )

    def sibling(self, suffix: str) -> Table:
        """Return a table with a suffixed name in the same database and format."""
        return replace(self, name=f"{self.name}_{suffix}")

    def using(self, spark: SparkSession) -> Table:
        """Return this table bound to another session, such as that of a micro-batch."""
        return replace(self, spark=spark)

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows written by other sessions."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def description(self) -> list[tuple[str, str, str | None]]:
        """Return all rows of ``DESCRIBE FORMATTED``, in order."""
        return [
            tuple(row)
            for row in self.spark.sql(f"DESCRIBE FORMATTED {self.name}").collect()
        ]

    def details(self) -> dict[str, str]:
        """Return the table-level details from ``DESCRIBE FORMATTED``, such as ``Location``."""
        detail_rows = dropwhile(
            lambda row: not row[0].startswith("# Detailed"), self.description()
        )
        return {name: value for name, value, _ in detail_rows}

    def actual_format(self) -> str:
        """Return the table's provider if it exists, otherwise the configured storage format."""
        return (
            self.details()["Provider"] if self.exists() else self.storage_format
        ).lower()

    def partitions(
        self, partition_spec: Mapping[str, int] | None = None
    ) -> list[dict[str, int]]:
        """List the partitions registered in the catalog. Partition values must be integers."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name}{_partition_clause(partition_spec)}"
        ).collect()
        return [
            {
                name: int(value)
                for name, value in re.findall(r"(\w+)=([^/]+)", partition)
            }
            for (partition,) in partition_rows
        ]

    def create_database(self) -> None:
        """Create the table's database if it does not exist."""
        location_clause = (
            self._location(self.folder.rpartition("/")[0]) if self.root else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database}{location_clause}"
        )

    def create(
        self,
        schema: StructType,
        partition_by: str | None = None,
        overwrite_mode: str = "static",
    ) -> None:
        """Create the database and table, including column comments, if they do not exist.

        Existing data in the table directory is recovered. The partition overwrite mode is set as a
        table option, so it does not depend on the session config.
        """
        if self.exists():
            return
        self.create_database()
        has_existing_data = self.root and not files.make_folder(self.spark, self.folder)
        options_clause = f"OPTIONS (partitionOverwriteMode '{overwrite_mode}')"
        partition_clause = (
            f" {options_clause} PARTITIONED BY ({partition_by})" if partition_by else ""
        )
        location_clause = self._location(self.folder) if self.root else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toNullable().toDDL()}) "
            f"USING {self.storage_format}{partition_clause}{location_clause}"
        )
        if has_existing_data and partition_by:
            self._list_partitions()

    def create_batched(self, schema: StructType) -> None:
        """Create a `write_batch` target, partitioned by batch and `PARTITION_COLUMN` if present."""
        partition_by = (
            f"{BATCH_COLUMN}, {PARTITION_COLUMN}"
            if PARTITION_COLUMN in schema.names
            else BATCH_COLUMN
        )
        self.create(
            StructType([*schema, StructField(BATCH_COLUMN, LongType())]), partition_by
        )

    def create_in_parts(self, schema: StructType) -> None:
        """Create an `overwrite_parts` target with dynamic partition overwrite enabled."""
        self.create(schema, PARTITION_COLUMN, overwrite_mode="dynamic")

    def point_at(self, folder: str, schema_ddl: str) -> None:
        """Atomically set the table location, creating the table from ``schema_ddl`` if needed."""
        location_clause = self._location(folder)
        if self.exists():
            self.spark.sql(f"ALTER TABLE {self.name} SET{location_clause}")
        else:
            self.create_database()
            self.spark.sql(
                f"CREATE TABLE {self.name} ({schema_ddl}) USING {self.storage_format}{location_clause}"
            )

    def attach(self, path: str) -> None:
        """Register existing files as an external table without copying them."""
        if self.exists():
            return
        self.create_database()
        path = files.qualify_path(self.spark, path)
        self.spark.catalog.createTable(self.name, path, self.storage_format)
        # A partitioned table reads as empty until its partitions are recovered.
        description = self.spark.sql(f"DESCRIBE TABLE {self.name}").collect()
        if any(row.col_name == "# Partition Information" for row in description):
            self._list_partitions()

    def notice_files(self) -> None:
        """Refresh the file listing and any size statistics after files are added directly."""
        self.spark.catalog.refreshTable(self.name)
        if "Statistics" in self.details():
            self.spark.sql(f"ANALYZE TABLE {self.name} COMPUTE STATISTICS NOSCAN")

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def overwrite(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite all rows, matching columns by name and keeping their types and comments."""
        self.create(df.schema, partition_by)
        self._insert("OVERWRITE", df)

    def overwrite_parts(
        self, df: DataFrame, partitions_to_truncate: Iterable[int] = ()
    ) -> None:
        """Truncate the given partitions, then overwrite those in ``df``. Others are unchanged."""
        for partition_id in partitions_to_truncate:
            self._insert(
                "OVERWRITE",
                df.drop(PARTITION_COLUMN).limit(0),
                {PARTITION_COLUMN: partition_id},
            )
        with settings(df.sparkSession, _CONCURRENT_WRITERS_CONF):
            self._insert("OVERWRITE", df)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. The caller must exclude rows already stored."""
        self.create(df.schema)
        self._insert("INTO", df)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently by overwriting its partition.

        If ``df`` is derived from this table, it must be materialized elsewhere first.
        """
        self.create_batched(df.schema)
        self._insert("OVERWRITE", df, {BATCH_COLUMN: batch_id})

    def empty_batch(self, batch_id: int) -> None:
        """Truncate a batch's partition."""
        column_types = self.spark.table(self.name).drop(BATCH_COLUMN).dtypes
        null_columns = (
            F.lit(None).cast(data_type).alias(name) for name, data_type in column_types
        )
        self.write_batch(self.spark.range(0).select(*null_columns), batch_id)

    def note(self, key: str) -> str:
        """Return the table metadata value for ``key``, or an empty string if unset."""
        if self.root:
            return files.read_text(self.spark, self._note_file(key))
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        return properties.get(f"tripledger.{key}", "")

    def set_note(self, key: str, value: str) -> None:
        if self.root:
            files.write_text(self.spark, self._note_file(key), value)
        else:
            assignment = f"'tripledger.{key}' = {_quote_sql_string(value)}"
            self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({assignment})")

    def clear_note(self, key: str) -> None:
        if self.note(key):
            self.set_note(key, "")

    def _note_file(self, key: str) -> str:
        return f"{self.folder}/_{key}"

    def _location(self, folder: str) -> str:
        # The catalog would resolve a relative path against the warehouse or database directory.
        return f" LOCATION {_quote_sql_string(files.qualify_path(self.spark, folder))}"

    def _list_partitions(self) -> None:
        if self.storage_format.lower() in PLAIN_FILE_FORMATS:
            self.spark.catalog.recoverPartitions(self.name)

    def _insert(
        self, mode: str, df: DataFrame, partition_spec: dict[str, int] | None = None
    ) -> None:
        partition_spec = partition_spec or {}
        # BY NAME alone would fill a missing column with nulls.
        provided_columns = {name.lower() for name in (*df.columns, *partition_spec)}
        table_columns = self.spark.table(self.name).columns
        if missing_columns := [
            name for name in table_columns if name.lower() not in provided_columns
        ]:
            raise ValueError(
                f"Rows for {self.name} lack the columns {missing_columns}."
            )

        # A PARTITION clause with a static value must also list the dynamic partition column.
        dynamic_columns = (
            [PARTITION_COLUMN]
            if partition_spec and PARTITION_COLUMN in df.columns
            else []
        )
        target = self.name + _partition_clause(partition_spec, dynamic_columns)
        spark = df.sparkSession
        with settings(spark, {_ATTEMPT_ID_SETTING: str(secrets.randbits(31))}):
            spark.sql(
                f"INSERT {mode} TABLE {target} BY NAME SELECT * FROM {{rows}}", rows=df
            )
