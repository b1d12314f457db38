"""Run this package's Python code on the executors, one Arrow batch at a time."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tripledger.llm.arrays import find_equal_runs
from tripledger.sources import files
from tripledger.sources.scratch import ScratchFolder

# A columnar batch of output rows: one NumPy array, Arrow array or list per column.
Columns = Sequence[object]
Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Arrays derived from a batch of text use roughly 30 times its size in memory.
_BATCH_BYTES = 4 * 1024 * 1024
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and limit the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    # Keep the archive for the application's lifetime, since executors added later also fetch it.
    path = files.qualify_path(spark, f"{ScratchFolder(spark, 'library').path}.zip")
    files.write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches to produce rows with the given schema."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        _release_free_memory()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like `map_partitions`, but apply ``func`` to each batch independently."""
    return map_partitions(
        df,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `map_batches`, but sort rows by an integer key and never split a group across batches.

    Unlike ``applyInArrow``, this processes many small groups per call. The caller must bound the
    group size.
    """
    return map_partitions(
        df.repartition(key).sortWithinPartitions(key),
        lambda batches: (
            columns
            for batch in _rebatch_by_key(batches, key)
            for columns in func(batch)
        ),
        schema,
    )


def _rebatch_by_key(batches: Batches, key: str) -> Batches:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = find_equal_runs(batch[key].to_numpy())[0][-1]
        if last_group_start or (buffer and buffer[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


def batch_column(
    func: Callable[..., object], data_type: str, *input_cols: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF. For a struct type, it must return one array per field."""
    prepare_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def compute(*arrays: pa.Array) -> pa.Array:
        result = func(*arrays)
        _release_free_memory()
        if not pa.types.is_struct(arrow_type):
            return pa.array(result, arrow_type)
        struct_schema = pa.schema(list(arrow_type))
        return pa.RecordBatch.from_arrays(
            list(result), schema=struct_schema
        ).to_struct_array()

    return F.arrow_udf(compute, data_type)(*input_cols)


def _release_free_memory() -> None:
    """Return unused allocator memory to the OS.

    Python workers are reused across tasks, and memory they retain counts against the executor.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
