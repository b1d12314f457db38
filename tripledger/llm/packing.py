"""Pack documents into training sequences by concatenating token ids and splitting at a fixed length.

The first pass tokenizes the documents in id order and records each one's offset in its partition.
Prefix sums over the partition totals make these offsets global. The second pass splits documents
at multiples of the sequence length and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from tripledger.llm.documents import deduplicate_by_id
from tripledger.llm.steps import store
from tripledger.llm.tasks import Batches, Columns, map_batches, map_partitions
from tripledger.llm.tokenizing import encoder_for, resolve_tokenizer_path
from tripledger.sources.datasets import load

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_TOKENIZED_SCHEMA = "doc_id bigint, before bigint, doc_tokens bigint, ids binary"
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


@dataclass(frozen=True)
class PackedCorpus:
    """A corpus packed into fixed-length sequences, of which only the last may be partial.

    ``pieces`` has one boundary record per document segment in a sequence: ``doc_id``, its
    ``start`` in the document, ``length``, ``ids`` (unsigned, little-endian, ``id_bytes`` each),
    ``doc_tokens``, ``sequence_id`` and its ``offset`` in that sequence.
    """

    pieces: DataFrame
    n_tokens: int
    length: int
    id_bytes: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.length)

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence, with its ``n_tokens``, ``ids`` and ``boundaries``.

        The last sequence is padded to the full length, unless its own length is a power of two.
        """
        record = F.struct("offset", "doc_id", "start", "length", "ids")
        grouped_df = self.pieces.groupBy("sequence_id").agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(record)).alias("records"),
        )
        ids = F.aggregate(
            "records.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
        )
        padding = F.lit(pad_id.to_bytes(self.id_bytes, "little"))
        padded_ids = F.rpad(ids, self.length * self.id_bytes, padding)
        return grouped_df.select(
            "sequence_id",
            "n_tokens",
            F.when(F.bit_count("n_tokens") == 1, ids)
            .otherwise(padded_ids)
            .alias("ids"),
            F.transform("records", lambda piece: piece.dropFields("ids")).alias(
                "boundaries"
            ),
        )


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    length: int = 4096,
    end_id: int = 2,
    id_bytes: int | None = None,
) -> PackedCorpus:
    """Pack each document's token ids, followed by ``end_id``, into sequences of ``length`` tokens.

    The result depends only on the document ids and texts, not on partitioning. ``id_bytes`` is 2 or
    4 and defaults to the smallest size that fits the vocabulary. A null or empty text produces only
    the end id. Null and duplicate document ids are handled as in `deduplicate_by_id`, other columns
    are ignored, and empty input produces no pieces.
    """
    sc = docs.sparkSession.sparkContext
    definition = Path(
        tokenizer_path or resolve_tokenizer_path(DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    stored_id_bytes = (
        2 if max(encoder_for(definition).largest_id, end_id) < 1 << 16 else 4
    )
    id_bytes = id_bytes or stored_id_bytes
    if length < 1 or id_bytes not in (stored_id_bytes, 4):
        raise ValueError(
            f"Cannot pack these ids {length} at a time in {id_bytes} bytes each."
        )

    tokenize = partial(
        _tokenize,
        definition=sc.broadcast(definition),
        end_id=end_id,
        width=stored_id_bytes,
    )
    sorted_df = (
        deduplicate_by_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    tokenized_df = map_partitions(sorted_df, tokenize, _TOKENIZED_SCHEMA)
    tokenized_df = store(tokenized_df.withColumn("part", F.spark_partition_id()))

    token_counts = dict(tokenized_df.groupBy("part").agg(F.sum("doc_tokens")).collect())
    partition_offsets = lengths_to_offsets(
        [token_counts.get(i, 0) for i in range(max(token_counts, default=0) + 1)]
    )
    split = partial(
        _split_into_pieces,
        bases=sc.broadcast(partition_offsets),
        length=length,
        widths=(stored_id_bytes, id_bytes),
    )
    return PackedCorpus(
        map_batches(tokenized_df, split, _PIECES_SCHEMA),
        int(partition_offsets[-1]),
        length,
        id_bytes,
    )


def _tokenize(
    batches: Batches, definition: Broadcast, end_id: int, width: int
) -> Iterator[Columns]:
    batch_offset = 0
    for batch in batches:
        ids = encoder_for(definition.value).encode(batch["text"])
        ids_with_eos = np.insert(
            ids.values.astype(f"<u{width}"), ids.offsets[1:], end_id
        )
        ids = RaggedArray(ids_with_eos, lengths_to_offsets(ids.lengths + 1))
        yield batch["doc_id"], batch_offset + ids.offsets[
            :-1
        ], ids.lengths, ids.to_binary()
        batch_offset += len(ids_with_eos)


def _split_into_pieces(
    batch: pa.RecordBatch, bases: Broadcast, length: int, widths: tuple[int, int]
) -> Iterator[Columns]:
    stored_dtype, output_dtype = (f"<u{width}" for width in widths)
    ids = RaggedArray.of_bytes(batch["ids"], stored_dtype)
    doc_starts = bases.value[batch["part"].to_numpy()] + batch["before"].to_numpy()
    doc_ends = doc_starts + ids.lengths

    piece_counts = (doc_ends - 1) // length - doc_starts // length + 1
    doc_idx = segment_ids(piece_counts)
    sequence_ids = concat_ranges(doc_starts // length, piece_counts)
    starts = np.maximum(doc_starts[doc_idx], sequence_ids * length)
    sizes = np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * length) - starts
    pieces = RaggedArray(
        ids.values.astype(output_dtype, copy=False), lengths_to_offsets(sizes)
    ).to_binary()
    doc_ids = batch["doc_id"].take(doc_idx)
    yield doc_ids, starts - doc_starts[doc_idx], sizes, pieces, ids.lengths[
        doc_idx
    ], sequence_ids, starts % length


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Return the pieces from `pack_sequences` with 32-bit ids and their CRC-32 as ``ids_crc32``."""
    return pack_sequences(docs, id_bytes=4).pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the packed 4,096-token sequences."""
    return pack_with_checksums(load(spark, data_dir, "documents")).drop("ids")
