"""Tests for splitting buckets skewed by common phrases. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm import test_substring_dedup, test_suffix_dedup
from tests.llm.support import random_text
from tripledger.llm import windows
from tripledger.llm.tasks import map_groups


@pytest.fixture
def buckets(monkeypatch) -> list[tuple[int, int]]:
    """Record the segment count and window count of each bucket passed to ``map_groups``."""
    bucket_sizes = []

    def map_groups_spy(df, key, *args):
        bucket_sizes.extend(
            df.groupBy(key).agg(F.count("*"), F.sum("length")).drop(key).collect()
        )
        return map_groups(df, key, *args)

    monkeypatch.setattr(windows, "map_groups", map_groups_spy)
    return bucket_sizes


@pytest.mark.parametrize(
    ("unit", "width", "phrase_words"),
    [(test_suffix_dedup, 100, 12), (test_substring_dedup, 50, 40)],
    ids=["bytes", "words"],
)
def test_splits_skewed_buckets_without_exploding_to_one_row_per_window(
    spark, buckets, unit, width, phrase_words
):
    phrase = random_text(0, phrase_words)
    texts = [
        f"{random_text(seed, 30)} {phrase} {random_text(seed + 500, 30)}"
        for seed in range(1, 151)
    ]
    corpus = list(
        enumerate([*texts, *(text[140:-140] for text in texts[::3]), *texts[:1] * 50])
    )
    actual = unit.removed(spark, corpus, width=width, bucket_size=20)
    assert actual == unit.brute_force(corpus, width)

    segment_counts, window_counts = zip(*buckets)
    assert max(segment_counts) <= 20
    assert 3 * sum(segment_counts) <= sum(window_counts)
