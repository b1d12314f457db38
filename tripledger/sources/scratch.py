"""Scratch directories for intermediate data, under the session's shared directory."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripledger.session import shared_folder
from tripledger.sources.files import resolve_hadoop_path

CleanupCallback = Callable[[], object]
_cleanup_callbacks: ContextVar[list[CleanupCallback]] = ContextVar("clean_ups")


@contextmanager
def tidy_up() -> Iterator[None]:
    """On success, delete the checkpoints, staged data and workspaces created inside the block.

    DataFrames are lazy and may read from them, so write or collect results inside the block. On
    failure, everything is kept for debugging.
    """
    with _collect_cleanups() as callbacks:
        yield
    _run_cleanups(callbacks)


def register_cleanup(callback: CleanupCallback) -> None:
    """Register a callback to run at the end of the enclosing `tidy_up` block, if there is one."""
    _cleanup_callbacks.get([]).append(callback)


class IterationCleaner:
    """Prevents intermediate data from accumulating across the iterations of a job."""

    def __init__(self) -> None:
        self._last: list[CleanupCallback] = []
        register_cleanup(lambda: _run_cleanups(self._last))

    @contextmanager
    def next(self) -> Iterator[None]:
        """Scope one iteration, then delete the previous iteration's intermediate data.

        Each iteration must materialize everything that later iterations need.
        """
        with _collect_cleanups() as callbacks:
            yield
        _run_cleanups(self._last)
        self._last = callbacks


@contextmanager
def _collect_cleanups() -> Iterator[list[CleanupCallback]]:
    callbacks: list[CleanupCallback] = []
    token = _cleanup_callbacks.set(callbacks)
    try:
        yield callbacks
    finally:
        _cleanup_callbacks.reset(token)


def _run_cleanups(callbacks: list[CleanupCallback]) -> None:
    for callback in reversed(callbacks):
        callback()


class ScratchFolder:
    """A uniquely named scratch directory, owned by the run that created it.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self.name = f"{prefix}_{uuid4().hex}"
        self.path = f"{shared_folder(spark)}/tripledger/{self.name}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def fill(self, rows: DataFrame, **write_options: object) -> DataFrame:
        """Write ``rows`` to this directory as Parquet and return a DataFrame over the files."""
        rows.write.options(**write_options).parquet(self.path)
        return self._spark.read.schema(rows.schema).parquet(self.path)

    def discard(self) -> None:
        """Delete the directory and its contents."""
        fs, hadoop_path = resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def set_aside(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a scratch directory that is deleted when the block exits."""
    with ScratchFolder(rows.sparkSession, "aside") as scratch_dir:
        yield scratch_dir.fill(rows)
