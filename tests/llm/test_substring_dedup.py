import random
from collections import Counter
from hashlib import sha256
from itertools import compress

import pytest

from tests.llm.support import (
    Corpus,
    get_texts_by_id,
    create_documents_df,
    make_edge_case_corpus,
    random_text,
    load_sample_corpus,
    split_words,
)
from tests.support import create_df, collect_sorted_rows
from tripledger.llm.count_min import MAX_COUNT, CountMinSketch
from tripledger.llm.substring_dedup import (
    remove_repeated_passages,
    repeated_passages_report,
)


def brute_force(corpus: Corpus, width: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in get_texts_by_id(corpus).items():
        words = split_words(text)
        windows = [
            " ".join(words[i : i + width]) for i in range(len(words) - width + 1)
        ]
        keep_mask = [True] * len(words)
        for start, window in enumerate(windows):
            if window in seen:
                keep_mask[start : start + width] = [False] * width
        seen.update(windows)
        results[doc_id] = (
            len(words),
            keep_mask.count(False),
            list(compress(words, keep_mask)),
        )
    return results


def removed(spark, corpus: Corpus, **options) -> dict[int, tuple]:
    rows = remove_repeated_passages(
        create_documents_df(spark, corpus), **options
    ).collect()
    assert len(rows) == len(get_texts_by_id(corpus))
    return {
        row.doc_id: (row.n_words, row.n_removed, split_words(row.text)) for row in rows
    }


@pytest.mark.parametrize(("expected_keys", "least_exact"), [(40_000, 0.97), (1, 0)])
def test_merged_sketches_never_underestimate(spark, expected_keys, least_exact):
    keys = [*range(40_000), *range(0, 40_000, 7), *[5] * 40_000]
    keys_df = create_df(spark, "key bigint", [(key,) for key in keys]).repartition(5)
    sketch = CountMinSketch.of(keys_df, "key", expected_keys)
    estimates = dict(
        collect_sorted_rows(sketch.with_estimates(keys_df.distinct(), "key"))
    )
    errors = [
        estimates[key] - min(count, MAX_COUNT) for key, count in Counter(keys).items()
    ]
    assert min(errors) >= 0
    assert errors.count(0) >= least_exact * len(errors)


def test_reports_removed_spans_and_preserves_whitespace_and_intra_document_repeats(
    spark,
):
    corpus = [
        (1, " a b c\n\na b c d "),
        (2, "x\ta  b\nc y\nz"),
        (3, "a b q b c"),
        (4, "b c d a b c"),
        (5, None),
        (6, "A b c y"),
    ]
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, corpus), width=3, carry=["suspects"]
    )
    rows = sorted(deduped_df.collect())
    assert [(row.text, list(map(tuple, row.removed))) for row in rows] == [
        (" a b c\n\na b c d ", []),
        ("x\ty\nz", [(1, 3)]),
        ("a b q b c", []),
        ("", [(0, 6)]),
        (None, []),
        ("A ", [(1, 3)]),
    ]
    assert {row.suspects for row in rows} == {"extra"}


def test_edge_cases_match_brute_force(spark):
    assert removed(spark, make_edge_case_corpus()) == brute_force(
        make_edge_case_corpus(), 50
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("width", "bucket_size"), [(1, 2000), (12, 3)])
def test_repetitive_texts_with_skewed_buckets_match_brute_force(
    spark, width, bucket_size
):
    rng = random.Random(width)
    phrases = [random_text(seed, rng.randint(1, 12)) + "é" for seed in range(12)]
    corpus = [
        (i, "\n".join(rng.choices(phrases, k=rng.randrange(9)))) for i in range(200)
    ]
    actual = removed(spark, corpus, width=width, bucket_size=bucket_size)
    assert actual == brute_force(corpus, width)


def test_empty_input(spark):
    assert removed(spark, []) == {}


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = [
        (doc_id, n_words, n_removed, sha256(" ".join(kept_words).encode()).hexdigest())
        for doc_id, (n_words, n_removed, kept_words) in brute_force(
            load_sample_corpus(sample_dir), 50
        ).items()
    ]
    assert collect_sorted_rows(repeated_passages_report(spark, sample_dir)) == expected
