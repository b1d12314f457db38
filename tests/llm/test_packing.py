import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    Corpus,
    get_texts_by_id,
    create_documents_df,
    make_edge_case_corpus,
    load_sample_corpus,
)
from tests.support import collect_sorted_rows
from tripledger.llm.arrays import RaggedArray
from tripledger.llm.packing import DEFAULT_TOKENIZER, pack_sequences, packing_report
from tripledger.llm.tokenizing import Encoder, resolve_tokenizer_path
from tripledger.llm.word_cache import WordCache

FRAGMENTS = [
    "Ab",
    "É",
    "ß",
    "Я",
    "J",
    "̌",
    "İ",
    "Σ",
    "'s",
    ".",
    ",",
    "7",
    " ",
    "\n",
    "\xa0",
    "\x1c",
]


@cache
def coders(name: str) -> tuple[Tokenizer, Encoder]:
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def reference_token_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return coders(name)[0].encode(text or "", add_special_tokens=False).ids


def brute_force(corpus: Corpus, length: int, dtype: str) -> list[tuple]:
    pieces, position = [], 0
    for doc_id, text in get_texts_by_id(corpus).items():
        ids, start = [*reference_token_ids(text), 2], 0
        while start < len(ids):
            chunk = ids[start : start + length - position % length]
            chunk_bytes = np.array(chunk, dtype).tobytes()
            pieces.append(
                (
                    doc_id,
                    start,
                    len(chunk),
                    chunk_bytes,
                    len(ids),
                    *divmod(position, length),
                )
            )
            start = start + len(chunk)
            position = position + len(chunk)
    return pieces


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>", "<|ENDOFTEXT|>"])).map(
            "".join
        )
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    encoder = coders(name)[1]
    assert encoder.by_words == (name == DEFAULT_TOKENIZER)
    actual = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
    assert actual == [reference_token_ids(text, name) for text in texts]


def test_full_cache_evicts_least_recently_used_words():
    cache_misses = []

    def encode(words: pa.Array) -> RaggedArray:
        cache_misses.extend(words.to_pylist())
        return RaggedArray.of_bytes(words)

    word_cache = WordCache(encode, np.uint8, capacity=4)
    for batch in ["a b c", "a d a", "a e f", "b a"]:
        actual = word_cache.ids_of(pa.array(batch.split()))
        assert [ids.tobytes().decode() for ids in actual] == batch.split()
    assert b"".join(cache_misses) == b"abcdefb"


@pytest.mark.usefixtures("as_if_large")
def test_edge_cases_across_many_partitions(spark):
    packing = pack_sequences(
        create_documents_df(spark, make_edge_case_corpus()), length=512
    )
    expected = brute_force(make_edge_case_corpus(), 512, "<u2")
    assert collect_sorted_rows(packing.pieces) == expected
    assert packing.n_sequences == expected[-1][5] + 1


@pytest.mark.parametrize(
    ("last_text", "last_size"), [("a a a a a a", 4), ("a a a a a", 8)]
)
def test_pads_last_sequence_unless_length_is_power_of_two(spark, last_text, last_size):
    packing = pack_sequences(
        create_documents_df(spark, [(1, "a b c d"), (2, last_text)]), length=8
    )
    first, last = sorted(packing.sequences(pad_id=9).collect())
    token_stream = [
        *reference_token_ids("a b c d"),
        2,
        *reference_token_ids(last_text),
        2,
        *[9] * 8,
    ]
    assert (
        np.frombuffer(first.ids + last.ids, "<u2").tolist()
        == token_stream[: 8 + last_size]
    )
    assert list(map(tuple, first.boundaries)) == [(0, 1, 0, 5), (5, 2, 0, 3)]


def test_empty_input(spark):
    packing = pack_sequences(create_documents_df(spark, []))
    assert (packing.n_sequences, packing.pieces.count()) == (0, 0)


def test_report_on_sample_data(spark, sample_dir):
    pieces = brute_force(load_sample_corpus(sample_dir), 4096, "<u4")
    expected = [(*piece[:3], zlib.crc32(piece[3]), *piece[4:]) for piece in pieces]
    assert collect_sorted_rows(packing_report(spark, sample_dir)) == expected
