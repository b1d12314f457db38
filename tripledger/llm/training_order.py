"""Write packed sequences to binary shards in shuffled training order.

A keyed permutation assigns each sequence a *slot*. A shard stores a range of slots as raw
little-endian token ids at a fixed stride, so a reader can resume at any slot with one seek. Layout::

    shard-00000000.bin ...   sequence data
    boundaries/              Parquet index of each document piece's slot and offset
    layout.json              written last; a folder without it is incomplete

Executors access the folder through PyArrow filesystems.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.arrays import RaggedArray
from tripledger.llm.feistel import FeistelPermutation
from tripledger.llm.packing import PackedCorpus, pack_sequences
from tripledger.llm.steps import eager_shuffle_cleanup
from tripledger.llm.tasks import (
    Batches,
    Columns,
    batch_column,
    map_batches,
    map_partitions,
)
from tripledger.sources import files
from tripledger.sources.datasets import load
from tripledger.sources.scratch import ScratchFolder, register_cleanup, tidy_up

_BOUNDARIES_SCHEMA = (
    "slot bigint, offset bigint, doc_id bigint, start bigint, length bigint"
)
_READ_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class ShardLayout:
    """The metadata a reader needs to locate a slot."""

    n_sequences: int
    length: int
    id_bytes: int
    per_shard: int
    pad_id: int
    key: str

    @property
    def stride(self) -> int:
        return self.length * self.id_bytes

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.per_shard)

    @property
    def slots(self) -> FeistelPermutation:
        """The permutation whose forward direction maps sequence ids to slots."""
        return FeistelPermutation(self.n_sequences, self.key)

    def shard_of(self, slot_col: str) -> Column:
        return F.expr(f"{slot_col} div {self.per_shard}")


@dataclass(frozen=True)
class Shards:
    """Reader for a fully written folder of shards."""

    folder: str
    layout: ShardLayout

    @classmethod
    def open(cls, folder: str) -> Shards:
        fs, path = _resolve_filesystem(f"{folder}/layout.json")
        with fs.open_input_stream(path) as layout_file:
            return cls(folder, ShardLayout(**json.loads(layout_file.read())))

    def read(
        self, start: int = 0, stop: int | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield batches of (first slot, token ids) in slot order, beginning at ``start``.

        This is the entry point for training processes and does not need a Spark session.
        """
        layout = self.layout
        stop = layout.n_sequences if stop is None else min(stop, layout.n_sequences)
        while start < stop:
            shard, row = divmod(start, layout.per_shard)
            count = min(
                stop - start, layout.per_shard - row, _READ_BYTES // layout.stride + 1
            )
            fs, path = _resolve_filesystem(_shard_path(self.folder, shard))
            with fs.open_input_file(path) as file:
                content = file.read_at(count * layout.stride, row * layout.stride)
            yield start, np.frombuffer(content, f"<u{layout.id_bytes}").reshape(
                count, layout.length
            )
            start += count

    def sequences(self, spark: SparkSession) -> DataFrame:
        """Read every ``slot`` with its ``sequence_id`` and stored token ``ids``."""
        shard_ids = spark.range(
            0, self.layout.n_shards, 1, max(self.layout.n_shards, 1)
        )
        return map_batches(
            shard_ids, self._rows, "slot bigint, sequence_id bigint, ids binary"
        )

    def boundaries(self, spark: SparkSession) -> DataFrame:
        """Read each document piece's slot, offset within the slot, doc_id, start and length."""
        reader = spark.read.schema(_BOUNDARIES_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.folder}/boundaries")

    def _rows(self, shards: pa.RecordBatch) -> Iterator[Columns]:
        for first_slot in shards["id"].to_numpy() * self.layout.per_shard:
            for slot, ids in self.read(first_slot, first_slot + self.layout.per_shard):
                slots = slot + np.arange(len(ids))
                rows = RaggedArray(
                    ids.ravel(), np.arange(len(ids) + 1) * self.layout.length
                )
                yield slots, self.layout.slots.backward(slots), rows.to_binary()


def write_shards(
    corpus: PackedCorpus,
    folder: str,
    key: str = "0",
    per_shard: int = 4096,
    pad_id: int = 0,
    passes: int = 2,
) -> Shards:
    """Write the sequences to a new folder, in the shuffled order determined by ``key``.

    Each shard is written by one task to a temporary file and then renamed, so failed or duplicate
    task attempts are safe. Each of the ``passes`` shuffles only its share of the corpus. The single
    partial sequence is padded. See `pack_sequences` for document edge cases. An empty corpus produces
    a folder with no shards.
    """
    spark = corpus.pieces.sparkSession
    folder = files.qualify_path(spark, folder)
    if not files.make_folder(spark, folder):
        raise FileExistsError(
            f"Shards need a folder of their own, and {folder} exists."
        )
    files.make_folder(spark, f"{folder}/boundaries")
    layout = ShardLayout(
        corpus.n_sequences, corpus.length, corpus.id_bytes, per_shard, pad_id, key
    )

    slot = batch_column(
        lambda ids: layout.slots.forward(ids.to_numpy()), "bigint", "sequence_id"
    )
    pieces = corpus.pieces.withColumn("slot", slot)
    write_partition = partial(_write_shard, folder=folder, layout=layout)
    shards_per_pass = max(-(-layout.n_shards // passes), 1)
    for first_shard in range(0, layout.n_shards, shards_per_pass):
        partition_id = (layout.shard_of("slot") - first_shard).cast("int")
        by_shard = pieces.filter(
            partition_id.between(0, shards_per_pass - 1)
        ).repartitionById(shards_per_pass, partition_id)
        boundaries = map_partitions(
            by_shard.sortWithinPartitions("slot", "offset"),
            write_partition,
            _BOUNDARIES_SCHEMA,
        )
        with eager_shuffle_cleanup(spark):
            boundaries.write.parquet(f"{folder}/boundaries/from-shard-{first_shard}")

    files.write_text(spark, f"{folder}/layout.json", json.dumps(asdict(layout)))
    return Shards(folder, layout)


def _write_shard(
    batches: Batches, folder: str, layout: ShardLayout
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, path = _resolve_filesystem(
        _shard_path(folder, first_batch["slot"][0].as_py() // layout.per_shard)
    )
    temp_path = f"{path}.{uuid4().hex}.tmp"
    padding = layout.pad_id.to_bytes(layout.id_bytes, "little")
    position = 0
    with fs.open_output_stream(temp_path, buffer_size=_READ_BYTES) as file:
        for batch in chain([first_batch], batches):
            rows = batch["slot"].to_numpy() % layout.per_shard
            token_offsets = rows * layout.length + batch["offset"].to_numpy()
            for token_offset, ids in zip(
                token_offsets.tolist(), batch["ids"].to_pylist()
            ):
                file.write(padding * (token_offset - position) + ids)
                position = token_offset + len(ids) // layout.id_bytes
            yield batch.select(["slot", "offset", "doc_id", "start", "length"]).columns
        file.write(padding * (-position % layout.length))
    fs.move(temp_path, path)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and path."""
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:/{quote(rest, safe='/:@')}"
    )


def training_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled shards, then read them back and report one row per sequence."""
    folder = ScratchFolder(spark, "shards")
    register_cleanup(folder.discard)
    with tidy_up():
        shards = write_shards(
            pack_sequences(load(spark, data_dir, "documents")), folder.path
        )

    layout = shards.layout
    slot_summary = shards.boundaries(spark).groupBy("slot")
    slot_summary = slot_summary.agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list("doc_id")).alias("doc_ids"),
    )
    stored_sequences = shards.sequences(spark).select(
        "slot",
        "sequence_id",
        layout.shard_of("slot").alias("shard"),
        (F.col("slot") % layout.per_shard * layout.stride).alias("byte_offset"),
        F.crc32("ids").alias("stored_crc32"),
    )
    return stored_sequences.join(slot_summary, "slot")
