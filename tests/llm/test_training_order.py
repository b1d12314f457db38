import zlib

import numpy as np
import pytest

from tests.llm.support import (
    Corpus,
    get_texts_by_id,
    create_documents_df,
    make_edge_case_corpus,
    load_sample_corpus,
)
from tests.llm.test_packing import reference_token_ids
from tripledger.llm.feistel import FeistelPermutation
from tripledger.llm.packing import pack_sequences
from tripledger.llm.training_order import Shards, training_order_report, write_shards


def padded_sequences(corpus: Corpus, length: int, pad_id: int) -> np.ndarray:
    token_ids = [
        token
        for text in get_texts_by_id(corpus).values()
        for token in (*reference_token_ids(text), 2)
    ]
    return np.array(token_ids + [pad_id] * (-len(token_ids) % length), "<u2").reshape(
        -1, length
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1024, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    values = np.arange(size)
    slots = permutation.forward(values)
    assert sorted(slots) == values.tolist() == permutation.backward(slots).tolist()


def test_permutations_are_uncorrelated_with_input_and_each_other():
    values = np.arange(10_000)
    permuted_values = [FeistelPermutation(10**13, key).forward(values) for key in "ab"]
    assert np.abs(np.corrcoef([values, *permuted_values]) - np.eye(3)).max() < 0.05


def test_edge_cases_round_trip_and_reader_resumes_from_offset(spark, tmp_path):
    output_dir = tmp_path / "epoch 1"
    packing = pack_sequences(
        create_documents_df(spark, make_edge_case_corpus()), length=1000
    )
    write_shards(packing, str(output_dir), key="k", per_shard=50, pad_id=7, passes=3)

    shards = Shards.open(str(output_dir))
    expected = padded_sequences(make_edge_case_corpus(), 1000, 7)
    actual = np.concatenate([token_ids for _, token_ids in shards.read()])
    slots = FeistelPermutation(len(expected), "k").forward(np.arange(len(expected)))
    assert np.array_equal(actual[slots], expected)
    assert (
        b"".join(path.read_bytes() for path in sorted(output_dir.glob("shard*")))
        == actual.tobytes()
    )
    assert np.array_equal(
        np.concatenate([token_ids for _, token_ids in shards.read(73)]), actual[73:]
    )

    tokens_by_doc = {}
    for segment in shards.boundaries(spark).sort("doc_id", "start").collect():
        token_ids = actual[
            segment.slot, segment.offset : segment.offset + segment.length
        ]
        tokens_by_doc.setdefault(segment.doc_id, []).extend(token_ids.tolist())
    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(text), 2]
        for doc_id, text in get_texts_by_id(make_edge_case_corpus()).items()
    }

    with pytest.raises(FileExistsError):
        write_shards(packing, str(output_dir))


def test_empty_input(spark, tmp_path):
    shards = write_shards(
        pack_sequences(create_documents_df(spark, [])), str(tmp_path / "shards")
    )
    assert list(shards.read()) == []
    assert shards.sequences(spark).count() == shards.boundaries(spark).count() == 0


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    rows = training_order_report(spark, sample_dir).sort("sequence_id").collect()
    expected = padded_sequences(load_sample_corpus(sample_dir), 4096, 0)
    assert [row.stored_crc32 for row in rows] == [
        zlib.crc32(token_ids) for token_ids in expected
    ]
    assert sorted(row.slot for row in rows) == list(range(len(expected)))
    assert {doc_id for row in rows for doc_id in row.doc_ids} == set(
        dict(load_sample_corpus(sample_dir))
    )
