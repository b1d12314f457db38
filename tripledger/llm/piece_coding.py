"""Column functions for SentencePiece encoding and decoding, without a shuffle.

Token ids are computed by `piece_transducer` and match the ``sentencepiece`` library. Text is split
at boundaries no piece can span, since every path passes through them, and each distinct segment is
encoded once. Rows are independent of each other and of other columns. Null input returns null, and
empty input returns an empty result.
"""

from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.arrays import RaggedArray, lengths_to_offsets
from tripledger.llm.piece_model import SPACE_MARK, PieceModel
from tripledger.llm.piece_transducer import AT_START, IN_TEXT, PieceTransducer
from tripledger.llm.tasks import Columns, batch_column
from tripledger.llm.tokenizing import resolve_tokenizer_path
from tripledger.llm.word_cache import WordCache
from tripledger.sources.datasets import load

DEFAULT_MODEL = "piece_bpe_32k.model"

# Marks the first segment of a text. This byte never occurs in valid UTF-8.
_BEGIN_MARKER = b"\xff"
# Invalid UTF-8 bytes are decoded as lone surrogates, and each is replaced with U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class SentencePieces:
    """Column functions for a model file that is read on the driver and broadcast to executors."""

    def __init__(self, spark: SparkSession, model_path: str | None = None) -> None:
        model_bytes = Path(
            model_path or resolve_tokenizer_path(DEFAULT_MODEL)
        ).read_bytes()
        self.n_ids = len(PieceModel.parse(model_bytes).spellings)
        self._model = spark.sparkContext.broadcast(model_bytes)

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids, without BOS or EOS ids."""
        return batch_column(
            partial(_encode, model=self._model), "array<int>", text.cast("string")
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids, which must be below ``n_ids``. Control ids and nulls produce no text."""
        return batch_column(
            partial(_decode, model=self._model), "string", F.array_compact(ids)
        )

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in a single UDF call, returning a struct of ``ids`` and ``decoded``."""
        encode_decode = partial(_round_trip, model=self._model)
        return batch_column(
            encode_decode, "ids array<int>, decoded string", text.cast("string")
        )


class PieceCodec:
    """SentencePiece encoder and decoder for Arrow arrays."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._transducer = PieceTransducer(model)
        self._cache = WordCache(self._search, np.int32)
        self._joined = _build_no_split_table(model)

        space_marker = SPACE_MARK.encode()
        unescaped_pieces = [
            piece.replace(space_marker, b" ") for piece in model.spellings
        ]
        self._spellings = RaggedArray.of_bytes(pa.array(unescaped_pieces))
        self._is_marked = np.array(
            [piece.startswith(space_marker) for piece in model.spellings]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        text_bytes = RaggedArray.of_bytes(
            pc.binary_join_element_wise(_BEGIN_MARKER, texts.cast(pa.binary()), b"")
        )
        is_boundary = np.ones(len(text_bytes.values) + 1, bool)
        is_boundary[1:-1] = ~self._joined[text_bytes.values[:-1], text_bytes.values[1:]]
        segments = RaggedArray(text_bytes.values, np.flatnonzero(is_boundary))
        ids = self._cache.ids_of(segments.to_binary())
        ids = ids.joined(np.searchsorted(segments.offsets, text_bytes.offsets))
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def decode(self, column: pa.Array) -> list[str | None]:
        ids = RaggedArray.of_lists(column)
        piece_lengths = self._spellings.lengths
        texts = []
        text_bytes = self._spellings.take(ids.values).joined(ids.offsets)
        for row_ids, row_bytes, is_valid in zip(
            ids, text_bytes, column.is_valid().to_pylist()
        ):
            # Bytes separated by a control id must not combine into one character.
            is_control = piece_lengths[row_ids] == 0
            segments = np.split(row_bytes, piece_lengths[row_ids].cumsum()[is_control])
            text = "".join(_decode_utf8(segment.tobytes()) for segment in segments)
            texts.append(
                text[self._added_spaces(row_ids[~is_control]) :] if is_valid else None
            )
        return texts

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces in the decoded output that were not in the original text."""
        if not self._model.trims_spaces:
            return int(self._model.adds_prefix and self._is_marked[ids[:1]].any())
        count = 0
        while count < len(ids) and self._is_marked[ids[count]]:
            count += 1
            if len(self._spellings[ids[count - 1]]) > 1:
                break
        return count

    def _search(self, segments: pa.Array) -> RaggedArray:
        ids = [
            self._transducer.encode(
                segment.removeprefix(_BEGIN_MARKER).decode(errors="replace"),
                AT_START if segment.startswith(_BEGIN_MARKER) else IN_TEXT,
            )
            for segment in segments.to_numpy(zero_copy_only=False)
        ]
        return RaggedArray.of_rows(ids, np.int32)


def _build_no_split_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table that flags the adjacent byte pairs that must not be split."""
    no_split = np.zeros((256, 256), bool)
    bigrams = {pair for piece in model.pieces for pair in pairwise(piece)}
    for left, right in bigrams:
        no_split[left.encode()[-1], right.replace(SPACE_MARK, " ").encode()[0]] = True
    # Normalising a space or space marker depends on what follows it, and multi-byte characters
    # must stay intact.
    space_marker = SPACE_MARK.encode()
    no_split[[ord(" "), space_marker[-1], _BEGIN_MARKER[0]], :] = True
    no_split[:, [space_marker[0], *range(0x80, 0xC0)]] = True
    no_split[:, _BEGIN_MARKER[0]] = False
    return no_split


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


@lru_cache(maxsize=1)
def _load_codec(model_bytes: bytes) -> PieceCodec:
    return PieceCodec(PieceModel.parse(model_bytes))


def _encode(texts: pa.Array, model: Broadcast) -> pa.Array:
    return _load_codec(model.value).encode(texts)


def _decode(ids: pa.Array, model: Broadcast) -> list[str | None]:
    return _load_codec(model.value).decode(ids)


def _round_trip(texts: pa.Array, model: Broadcast) -> Columns:
    ids = _encode(texts, model)
    return ids, _decode(ids, model)


def piece_ids_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's piece ids and whether they decode back to the original text."""
    round_trip_col = SentencePieces(spark).round_trip(F.col("text")).alias("coded")
    docs = load(spark, data_dir, "documents").select("doc_id", "text", round_trip_col)
    return docs.select(
        "doc_id",
        "coded.ids",
        F.coalesce(F.array_size("coded.ids"), F.lit(0)).cast("bigint").alias("n_ids"),
        F.col("coded.decoded").eqNullSafe(F.col("text")).alias("round_trips"),
    )
