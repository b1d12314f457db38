"""Isolated databases and directories for running a job without affecting shared tables."""

from pyspark.sql import SparkSession

from tripledger.sources.catalog import Table
from tripledger.sources.datasets import dataset_path
from tripledger.sources.scratch import ScratchFolder, register_cleanup


class Workspace:
    """Temporary bronze and silver databases under the session's shared directory.

    Entry points that take ``(spark, data_dir)`` run their job here. They return lazy DataFrames
    over the output tables, so the workspace outlives the call; `tidy_up` removes it.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self._folder = ScratchFolder(spark, job)
        register_cleanup(self._folder.discard)

    def table(self, name: str, layer: str = "silver") -> Table:
        """Return a reference to a table in this workspace without creating it."""
        database = f"{layer}_{self._folder.name}"
        register_cleanup(
            lambda: self.spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
        )
        return Table(self.spark, f"{database}.{name}", root=self._folder.path)

    def bronze(self, data_dir: str) -> Table:
        """Register the raw trips in ``data_dir`` as this workspace's bronze table and return it."""
        table = self.table("trips", layer="bronze")
        table.attach(dataset_path(data_dir, "trips_raw"))
        return table

    def path(self, name: str) -> str:
        """Return the path of a directory in this workspace without creating it."""
        return f"{self._folder.path}/{name}"
