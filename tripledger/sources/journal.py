"""Append-only changelog tables for streams, so write cost scales with batch size, not table size."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripledger.sources.catalog import BATCH_COLUMN, PARTITION_COLUMN, Table
from tripledger.sources.scratch import set_aside

# Batch ID for data that existed before the stream started.
SEED_BATCH_ID = -1

_COMPACTED_THROUGH_KEY = "folded_through"
_STORED_BY_KEY = "stored_by"


@dataclass(frozen=True)
class Journal:
    """A changelog partitioned by batch and by `PARTITION_COLUMN`, such as a month or ID range.

    ``net`` is a SELECT that compacts ``{changes}`` to the fewest equivalent rows with the same
    columns. ``shown`` is a SELECT over ``{net}``, exposed to readers as the view named by ``view``.
    """

    table: Table
    net: str
    view: str | None = None
    shown: str = "SELECT * FROM {net}"

    def create(self, schema: StructType, stored_by: str) -> None:
        """Create the table and its view, rejecting any change to the partitioning scheme."""
        self.table.create_batched(schema)
        existing_scheme = self.table.note(_STORED_BY_KEY)
        if not existing_scheme:
            self.table.set_note(_STORED_BY_KEY, stored_by)
        elif existing_scheme != stored_by:
            raise ValueError(
                f"{self.table.name} is stored by {existing_scheme}, not by {stored_by}."
            )
        self._define_view()

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changes idempotently, overwriting any previous attempt."""
        self.table.write_batch(changes_df.hint("rebalance", PARTITION_COLUMN), batch_id)

    def read(self, partition_ids: Collection[int] | None = None) -> DataFrame:
        """Read the active changes, pruning the scan to ``partition_ids`` if given."""
        changes_df = self.table.read().filter(self._in_force())
        return (
            changes_df
            if partition_ids is None
            else changes_df.filter(F.col(PARTITION_COLUMN).isin(list(partition_ids)))
        )

    def reduce(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.sparkSession.sql(self.net, changes=changes_df)

    def parts_of(self, batch_id: int) -> set[int]:
        """Return the IDs of the partitions changed by a batch."""
        return {
            partition[PARTITION_COLUMN]
            for partition in self.table.partitions({BATCH_COLUMN: batch_id})
        }

    def begin(self, batch_id: int, compact_every: int) -> None:
        """Prepare for a batch: reject a stale ID and periodically compact completed batches."""
        stored_batch_ids = self._batches()
        if batch_id < max(stored_batch_ids | {self._folded_through() + 1}):
            raise ValueError(
                f"{self.table.name} already holds later batches than {batch_id}. "
                "Was the stream restarted without its checkpoint?"
            )
        if (
            sum(SEED_BATCH_ID < stored_id < batch_id for stored_id in stored_batch_ids)
            >= compact_every
        ):
            self.compact(through=batch_id - 1)

    def compact(self, through: int) -> None:
        """Compact all batches up to and including ``through`` into their net changes.

        Those batches must not be replayed. The result is written under its own batch ID, which
        stays inactive until the compaction is recorded in the table metadata.
        """
        if through > self._folded_through():
            completed_df = self.read().filter(F.col(BATCH_COLUMN) <= through)
            with set_aside(self.reduce(completed_df)) as compacted_df:
                self.write(compacted_df, _compaction_batch_id(through))
            self.table.set_note(_COMPACTED_THROUGH_KEY, str(through))
        self._define_view()
        through = self._folded_through()
        for batch_id in self._batches() - {_compaction_batch_id(through)}:
            if batch_id <= through:
                self.table.empty_batch(batch_id)

    def _batches(self) -> set[int]:
        return {partition[BATCH_COLUMN] for partition in self.table.partitions()}

    def _folded_through(self) -> int:
        return int(self.table.note(_COMPACTED_THROUGH_KEY) or SEED_BATCH_ID - 1)

    def _in_force(self) -> str:
        compacted_through = self._folded_through()
        return f"{BATCH_COLUMN} > {compacted_through} OR {BATCH_COLUMN} = {_compaction_batch_id(compacted_through)}"

    def _define_view(self) -> None:
        if self.view:
            changes_sql = f"(SELECT * FROM {self.table.name} WHERE {self._in_force()})"
            view_sql = self.shown.format(
                net=f"({self.net.format(changes=changes_sql)})"
            )
            self.table.spark.sql(f"CREATE OR REPLACE VIEW {self.view} AS {view_sql}")


def _compaction_batch_id(through: int) -> int:
    """Return an ID unique to this compaction and lower than any seed or streaming batch ID."""
    return 2 * SEED_BATCH_ID - 1 - through
