"""Atomic replacement of small tables, so readers see either all old rows or all new rows.

A table alternates between two directories. Each new snapshot (an *edition*) overwrites the inactive
one, including any output from an interrupted run. It is then recorded in the table metadata, and
the table location is switched to it. Reads started before the switch remain valid until the next
edition is written.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripledger.sources import files
from tripledger.sources.catalog import PLAIN_FILE_FORMATS, Table

_CURRENT_EDITION_KEY = "edition"
_EDITION_NAMES = ("edition-a", "edition-b")


@dataclass(frozen=True)
class Edition:
    """A table snapshot, the intermediate state it was derived from, and metadata about both."""

    table: Table
    name: str
    storage_format: str
    columns: str
    working_columns: str
    facts: dict[str, Any]

    @classmethod
    def current(cls, table: Table) -> Edition | None:
        """Return the latest committed edition, if any."""
        name = table.note(_CURRENT_EDITION_KEY) if table.root or table.exists() else ""
        if not name:
            return None
        manifest_json = files.read_text(
            table.spark, f"{_folder(table, name)}/edition.json"
        )
        return cls(table, name, **json.loads(manifest_json))

    def workings(self) -> DataFrame:
        reader = self.table.spark.read.schema(self.working_columns)
        return reader.parquet(f"{_folder(self.table, self.name)}/workings")

    def show(self) -> None:
        """Make this edition visible to readers, registering the table in the catalog if needed."""
        table = replace(self.table, storage_format=self.storage_format)
        data_path = f"{_folder(table, self.name)}/rows"
        if self.storage_format in PLAIN_FILE_FORMATS:
            table.point_at(data_path, self.columns)
        else:
            # Overwrites are already atomic in transactional formats.
            table.create(StructType.fromDDL(self.columns))
            table.overwrite(table.spark.read.parquet(data_path))


def publish_edition(
    table: Table,
    schema: StructType,
    state_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    metadata: dict[str, Any],
) -> None:
    """Store ``state_df`` and publish ``transform(state_df)`` as a new edition.

    ``state_df`` may read from the current edition.
    """
    current = Edition.current(table)
    if current:
        # A run interrupted after its metadata update leaves the catalog pointing at the directory
        # that is about to be overwritten.
        current.show()
    next_name = _EDITION_NAMES[
        current is not None and current.name == _EDITION_NAMES[0]
    ]
    storage_format = current.storage_format if current else table.actual_format()
    manifest = {
        "storage_format": storage_format,
        "columns": schema.toNullable().toDDL(),
        "working_columns": state_df.schema.toNullable().toDDL(),
        "facts": metadata,
    }
    if not table.root:
        table.create(schema)
    edition = Edition(table, next_name, **manifest)
    edition_dir = _folder(table, next_name)

    state_df.repartition(1).write.parquet(f"{edition_dir}/workings", mode="overwrite")
    file_format = storage_format if storage_format in PLAIN_FILE_FORMATS else "parquet"
    transform(edition.workings()).write.save(
        f"{edition_dir}/rows", file_format, mode="overwrite"
    )
    files.write_text(table.spark, f"{edition_dir}/edition.json", json.dumps(manifest))
    table.set_note(_CURRENT_EDITION_KEY, next_name)
    edition.show()


def _folder(table: Table, edition_name: str) -> str:
    if table.folder:
        return f"{table.folder}/{edition_name}"
    database_uri = table.spark.catalog.getDatabase(table.database).locationUri
    return f"{database_uri}/{table.name.rpartition('.')[2].lower()}.{edition_name}"
