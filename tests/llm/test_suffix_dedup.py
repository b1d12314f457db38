import random
from hashlib import sha256
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    Corpus,
    get_texts_by_id,
    create_documents_df,
    make_edge_case_corpus,
    random_text,
    load_sample_corpus,
)
from tests.support import collect_sorted_rows
from tripledger.llm.suffix_dedup import remove_repeated_bytes, repeated_bytes_report
from tripledger.llm.suffix_sort import suffix_ranks


def brute_force(corpus: Corpus, width: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in get_texts_by_id(corpus).items():
        content = (text or "").encode()
        keep_mask = [True] * len(content)
        for start in range(len(content) - width + 1):
            if content[start : start + width] in seen:
                keep_mask[start : start + width] = [False] * width
            seen.add(content[start : start + width])
        runs = [
            (is_kept, list(run))
            for is_kept, run in groupby(range(len(keep_mask)), keep_mask.__getitem__)
        ]
        spans = [(run[0], len(run)) for is_kept, run in runs if not is_kept]
        results[doc_id] = (len(content), bytes(compress(content, keep_mask)), spans)
    return results


def removed(spark, corpus: Corpus, **options) -> dict[int, tuple]:
    rows = remove_repeated_bytes(
        create_documents_df(spark, corpus), **options
    ).collect()
    assert len(rows) == len(get_texts_by_id(corpus))
    return {
        row.doc_id: (row.n_bytes, row.kept, list(map(tuple, row.removed)))
        for row in rows
    }


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([b"a", b"\x00", b"\xff", b"ab" * 9, b"a" * 30]), max_size=40
    ),
    st.integers(1, 60),
    st.integers(0, 40),
)
def test_suffix_ranks_match_naive_sort(parts, depth, shallow_depth):
    text = b"".join(parts) + b"z" * depth
    starts = np.arange(len(text) - depth + 1)
    keys = [(start % 2, text[start : start + depth]) for start in starts]
    sorted_keys = sorted(keys)
    ranks = suffix_ranks(
        np.frombuffer(text, np.uint8), starts, starts % 2, depth, shallow_depth
    )
    assert ranks.tolist() == [sorted_keys.index(key) for key in keys]


def test_removes_100_byte_duplicates_but_keeps_99_byte_duplicates(spark):
    text = random_text(1, 100)
    corpus = [(1, text), (2, f"<{text[:99]}>"), (3, f"[{text[200:300]}]")]
    corpus += [(4, text[300:360]), (5, text[360:420])]
    actual = removed(spark, corpus)
    assert actual[3] == (102, b"[]", [(1, 100)])
    assert [actual[doc_id][2] for doc_id in (1, 2, 4, 5)] == [[]] * 4


def test_edge_cases_match_brute_force(spark):
    assert removed(spark, make_edge_case_corpus()) == brute_force(
        make_edge_case_corpus(), 100
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("width", "bucket_size"), [(7, 2000), (45, 3)])
def test_repetitive_texts_with_skewed_buckets_match_brute_force(
    spark, width, bucket_size
):
    rng = random.Random(width)
    phrases = [random_text(seed, rng.randint(1, 12)) + "é" for seed in range(12)]
    corpus = [
        (i, "".join(rng.choices(phrases, k=rng.randrange(9)))) for i in range(200)
    ]
    actual = removed(spark, corpus, width=width, bucket_size=bucket_size)
    assert actual == brute_force(corpus, width)


def test_empty_input(spark):
    assert removed(spark, []) == {}


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, kept_bytes, spans) in brute_force(
            load_sample_corpus(sample_dir), 100
        ).items()
    ]
    assert collect_sorted_rows(repeated_bytes_report(spark, sample_dir)) == expected
