import random
import struct
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    create_documents_df,
    make_edge_case_corpus,
    load_sample_corpus,
)
from tests.support import collect_sorted_rows
from tripledger.llm.piece_coding import (
    DEFAULT_MODEL,
    PieceCodec,
    SentencePieces,
    piece_ids_report,
)
from tripledger.llm.piece_model import PieceModel
from tripledger.llm.tokenizing import resolve_tokenizer_path

thorough_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
FRAGMENTS = [
    "a",
    "b",
    "c",
    "the",
    "ing",
    " ",
    " " * 7,
    "▁",
    "\n",
    ".",
    "--",
    "1",
    "é",
    "🙂",
    "<s>",
]


def encode_proto_field(field_number: int, value: bytes | int | float) -> bytes:
    """Encode a protobuf field. Only small integers and short byte strings are supported."""
    if isinstance(value, float):
        return bytes([field_number * 8 + 5]) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return bytes([field_number * 8 + 2, len(value)]) + value
    return bytes([field_number * 8 % 128 + 128, field_number // 16, value])


def make_synthetic_model(model_type: int, byte_fallback: bool = True) -> bytes:
    """Build a serialized SentencePiece model that trims spaces and has random scores.

    No piece overlaps itself, so segmentation paths never tie.
    """
    rng = random.Random(1)
    candidates = (
        "".join(chars) for n in (1, 2, 3) for chars in product("▁abc", repeat=n)
    )
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    pieces += [(f"<0x{byte:02X}>", 0.0, 6) for byte in range(256 * byte_fallback)]
    pieces += [
        (s, -rng.uniform(2, 9), 1) for s in candidates if s in "▁abc" or s in "▁ac"
    ]
    entries = (
        encode_proto_field(1, s.encode())
        + encode_proto_field(2, score)
        + encode_proto_field(3, piece_type)
        for s, score, piece_type in pieces
    )
    trainer_spec = encode_proto_field(3, model_type) + encode_proto_field(
        35, int(byte_fallback)
    )
    return (
        b"".join(encode_proto_field(1, entry) for entry in entries)
        + encode_proto_field(2, trainer_spec)
        + encode_proto_field(3, b"")
    )


@cache
def coders(name: str = "public") -> tuple[SentencePieceProcessor, PieceCodec]:
    synthetic_models = {
        "unigram": make_synthetic_model(1),
        "bpe": make_synthetic_model(2),
    }
    model_proto = (
        synthetic_models.get(name)
        or Path(resolve_tokenizer_path(DEFAULT_MODEL)).read_bytes()
    )
    return SentencePieceProcessor(model_proto=model_proto), PieceCodec(
        PieceModel.parse(model_proto)
    )


@pytest.mark.parametrize("name", ["public", "unigram", "bpe"])
@thorough_settings
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
)
def test_shortest_path_encoding_matches_sentencepiece(name, texts):
    reference, codec = coders(name)
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids) == [
        reference.decode(reference.encode(text)) for text in texts
    ]


@pytest.mark.parametrize("name", ["public", "unigram"])
@thorough_settings
@given(
    st.lists(
        st.integers(0, 269) | st.integers(259, 269) | st.integers(0, 2), min_size=1
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(name, ids):
    reference, codec = coders(name)
    assert codec.decode(pa.array([ids])) == [reference.decode(ids)]


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceModel.parse(make_synthetic_model(1, byte_fallback=False))


@pytest.mark.parametrize(
    "corpus", [make_edge_case_corpus(), []], ids=["odd rows", "no rows"]
)
def test_columns_round_trip(spark, corpus):
    tokenizer = SentencePieces(spark)
    docs = create_documents_df(spark, corpus)
    encoded_df = docs.withColumn("ids", tokenizer.encode(docs.text))
    rows = encoded_df.withColumn("decoded", tokenizer.decode(encoded_df.ids)).collect()
    assert len(rows) == len(corpus)
    for row in rows:
        assert row.ids == (None if row.text is None else coders()[0].encode(row.text))
        assert row.decoded == row.text


def test_report_on_sample_data(spark, sample_dir):
    encoded = (
        (doc_id, coders()[0].encode(text))
        for doc_id, text in load_sample_corpus(sample_dir)
    )
    expected = sorted((doc_id, ids, len(ids), True) for doc_id, ids in encoded)
    assert collect_sorted_rows(piece_ids_report(spark, sample_dir)) == expected
