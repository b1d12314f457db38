"""Materialize intermediate results in shared storage so that they survive executor loss."""

from contextlib import AbstractContextManager, ExitStack

from pyspark.sql import DataFrame, SparkSession

from tripledger.session import settings
from tripledger.sources.scratch import ScratchFolder, register_cleanup


class IntermediateStore(ExitStack):
    """Context manager that stores intermediate results and deletes them on exit."""

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows and return a DataFrame that reads the stored copy."""
        return _fill(self.enter_context(ScratchFolder(rows.sparkSession, "step")), rows)


def store(rows: DataFrame) -> DataFrame:
    """Like `IntermediateStore.store`, but for rows that a lazily evaluated result depends on.

    The files are kept until the registered cleanup callbacks run.
    """
    folder = ScratchFolder(rows.sparkSession, "step")
    register_cleanup(folder.discard)
    return _fill(folder, rows)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes delete their shuffle files without waiting for GC."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _fill(folder: ScratchFolder, rows: DataFrame) -> DataFrame:
    # Rows can be megabytes each, and by default Parquet buffers 100 before checking the page size.
    options = {
        "parquet.page.size.row.check.min": 1,
        "parquet.block.size": 16 * 1024 * 1024,
    }
    with eager_shuffle_cleanup(rows.sparkSession):
        return folder.fill(rows, compression="zstd", **options)
