"""A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a table to scale with key count.

All counters for a key are in one *block*, a single table row, so an estimate requires one join.
Consecutive blocks form a *tile*, the unit that a task merges at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.arrays import RaggedArray, find_equal_runs, lengths_to_offsets
from tripledger.llm.tasks import Batches, Columns, map_partitions
from tripledger.operators.joins import salted_join

# Counters saturate at this value, so an estimate of MAX_COUNT means "MAX_COUNT or more".
MAX_COUNT = np.iinfo(np.int16).max

# At a load factor of 1/4, about one key in 75 is overestimated.
_DEPTH, _WIDTH, _KEYS_PER_BLOCK = 3, 64, 16
_COUNTERS_PER_BLOCK = _DEPTH * _WIDTH
_BLOCKS_PER_TILE = 1024
_COUNTERS_PER_TILE = _COUNTERS_PER_BLOCK * _BLOCKS_PER_TILE
_COUNTERS_PER_FLUSH = 1 << 21


@dataclass(frozen=True)
class CountMinSketch:
    """Approximate row counts per key that never underestimate, up to `MAX_COUNT`."""

    table: DataFrame
    blocks: int

    @classmethod
    def of(cls, df: DataFrame, key: str, expected_keys: int) -> CountMinSketch:
        """Build a sketch per partition and merge the sketches by summing their counters."""
        num_blocks = expected_keys // _KEYS_PER_BLOCK + 1
        global_indices = [
            _block_index(key, num_blocks) * _COUNTERS_PER_BLOCK + index
            for index in _counter_indices(key)
        ]
        sketches_df = map_partitions(
            df.select(F.array(*global_indices)),
            _sketch_partition,
            "tile bigint, cells binary, counts binary",
        )
        merged_df = sketches_df.groupBy("tile").applyInArrow(
            _merge_sketches, "block bigint, counters array<short>"
        )
        return cls(merged_df, num_blocks)

    def with_estimates(self, df: DataFrame, key: str) -> DataFrame:
        """Add an ``estimate`` column with the minimum of the counters for each row's key."""
        with_block_df = df.withColumn("block", _block_index(key, self.blocks))
        min_count = F.least(
            *(F.col("counters")[index] for index in _counter_indices(key))
        )
        joined_df = salted_join(with_block_df, self.table, ["block"], "left")
        return joined_df.select(
            *df.columns, F.coalesce(min_count, F.lit(0)).alias("estimate")
        )


def _block_index(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _counter_indices(key: str) -> list[Column]:
    """Return the key's counter indices within its block, one per sketch row."""
    buckets = (
        F.pmod(F.xxhash64(key, F.lit(row)), F.lit(_WIDTH)) for row in range(_DEPTH)
    )
    return [row * _WIDTH + bucket.cast("int") for row, bucket in enumerate(buckets)]


def _sketch_partition(batches: Batches) -> Iterator[Columns]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(batch[0].flatten().to_numpy())
        if sum(map(len, buffer)) >= _COUNTERS_PER_FLUSH:
            yield _build_sparse_tiles(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _build_sparse_tiles(np.concatenate(buffer))


def _build_sparse_tiles(global_indices: np.ndarray) -> Columns:
    """Return the nonzero counters, grouped by tile."""
    global_indices, counts = np.unique(global_indices, return_counts=True)
    tiles, cells = np.divmod(global_indices, _COUNTERS_PER_TILE)
    starts, lengths = find_equal_runs(tiles)
    fields = (cells.astype(np.int32), np.minimum(counts, MAX_COUNT).astype(np.int16))
    return tiles[starts], *(
        RaggedArray(field, lengths_to_offsets(lengths)).to_binary() for field in fields
    )


def _merge_sketches(
    key: tuple[pa.Scalar, ...], sketches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(_COUNTERS_PER_TILE, np.int64)
    for batch in sketches:
        counts = RaggedArray.of_bytes(batch["counts"], np.int16).values.astype(np.int64)
        np.add.at(totals, RaggedArray.of_bytes(batch["cells"], np.int32).values, counts)
    block_ids = key[0].as_py() * _BLOCKS_PER_TILE + np.arange(_BLOCKS_PER_TILE)
    counters = RaggedArray(
        np.minimum(totals, MAX_COUNT).astype(np.int16),
        np.arange(0, _COUNTERS_PER_TILE + 1, _COUNTERS_PER_BLOCK),
    )
    yield pa.record_batch({"block": block_ids, "counters": counters.to_lists()})
