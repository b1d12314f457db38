from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, make_edge_case_corpus, random_text
from tests.support import create_df
from tripledger.llm.fingerprints import (
    update_fingerprint,
    compare_versions,
    corpus_fingerprint,
    fingerprint,
    fingerprint_similarity,
)


def random_lines(seeds: range) -> str:
    return "\n".join(random_text(seed, 8) for seed in seeds)


def count_paragraphs(text: str | None) -> Counter:
    return Counter(
        line.strip() for line in (text or "").encode().split(b"\n") if line.strip()
    )


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [
        "a\nb",
        "b\r\n\n a",
        "a\nb\nb",
        "a b",
        "a\n" * 65_536,
        random_lines(range(5000)),
    ]
    docs = create_documents_df(spark, make_edge_case_corpus() + list(enumerate(texts)))
    rows = docs.select("text", fingerprint(docs.text)).collect()
    assert len(rows) == len(make_edge_case_corpus()) + len(texts)
    for (left_counts, left_fp), (right_counts, right_fp) in combinations(
        [(count_paragraphs(text), fp) for text, fp in rows], 2
    ):
        assert (left_fp == right_fp) == (left_counts == right_counts)
    assert dict(rows)[None] == bytes(1024)


def test_incremental_update_matches_full_recompute(spark):
    edits = [
        ("a\nb\nb\nc", "b\nc", "d", "d\nb\na"),
        ("a", "a", None, ""),
        (None, None, "a", "a"),
    ]
    df = create_df(spark, "old string, removed string, added string, new string", edits)
    updated_fp = update_fingerprint(fingerprint(df.old), df.removed, df.added)
    comparison_fp = compare_versions(df.old, new=df.new)["new_fingerprint"]
    for expected, *actual in df.select(
        fingerprint(df.new), updated_fp, comparison_fp
    ).collect():
        assert actual == [expected, expected]


def test_similarity_approximates_paragraph_overlap(spark):
    shifted_cases = [
        (
            random_lines(range(200)),
            random_lines(range(offset, offset + 200)),
            1 - offset / 200,
        )
        for offset in (20, 100, 200)
    ]
    exact_cases = [("a\nb", "b\na", 1.0), (None, "", 1.0), ("a", None, 0.0)]
    df = create_df(
        spark, "one string, other string, share double", shifted_cases + exact_cases
    )
    similarity = fingerprint_similarity(fingerprint(df.one), fingerprint(df.other))
    for expected, actual, text_length in df.select(
        "share", similarity, F.length("one")
    ).collect():
        assert 0 <= actual <= 1
        assert actual == pytest.approx(
            expected, abs=0.15 if (text_length or 0) > 10 else 0
        )


def test_corpus_fingerprint_matches_concatenated_documents(spark):
    concatenated_df = create_documents_df(
        spark, [(1, "\n".join(text or "" for _, text in make_edge_case_corpus()))]
    )
    expected = concatenated_df.select(fingerprint(concatenated_df.text)).first()[0]
    assert (
        corpus_fingerprint(create_documents_df(spark, make_edge_case_corpus()))
        == expected
    )


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert docs.select(fingerprint(docs.text)).collect() == []
    assert corpus_fingerprint(docs) == bytes(1024)
