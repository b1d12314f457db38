"""Streaming sources for trips and edits: read a landing folder or replay a stored table."""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripledger.sources import files
from tripledger.sources.datasets import SCHEMAS, dataset_path, load
from tripledger.sources.scratch import ScratchFolder

BATCH_BYTES_SETTING = "spark.tripledger.replayBatchBytes"
_DEFAULT_BATCH_BYTES = 256 * 1024**3
# Cap each batch at this fraction of the table size, so even a small table yields three batches.
_MAX_BATCH_FRACTION = 0.4
_FEWEST_FILES, _FILES_OF_A_COPY = 3, 12


def read_parquet_stream(
    spark: SparkSession, folder: str, dataset: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a landing folder using the dataset's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[dataset])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


@contextmanager
def replay(spark: SparkSession, data_dir: str, dataset: str) -> Iterator[DataFrame]:
    """Yield a stored table as a stream of size-limited micro-batches, for backfills.

    The table is normally read in place. A file cannot be split across batches, so a table with
    very few files is first rewritten as smaller temporary files, which are deleted on exit.
    """
    folder = dataset_path(data_dir, dataset)
    with ExitStack() as stack:
        file_count, total_bytes = files.get_file_count_and_size(spark, folder)
        if file_count <= _FEWEST_FILES:
            df = load(spark, data_dir, dataset)
            scratch_dir = stack.enter_context(ScratchFolder(spark, "replay"))
            scratch_dir.fill(
                df, maxRecordsPerFile=math.ceil(df.count() / _FILES_OF_A_COPY)
            )
            folder, (_, total_bytes) = scratch_dir.path, files.get_file_count_and_size(
                spark, scratch_dir.path
            )

        max_batch_bytes = int(
            spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
        )
        max_batch_bytes = min(
            max_batch_bytes, math.ceil(total_bytes * _MAX_BATCH_FRACTION)
        )
        reader = spark.readStream.schema(SCHEMAS[dataset])
        yield reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(folder)
