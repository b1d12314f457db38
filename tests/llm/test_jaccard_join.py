import random
from collections import Counter
from itertools import combinations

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
    split_words,
)
from tests.support import collect_sorted_rows
from tripledger.llm.divide_skip import divide_skip, merge_skip
from tripledger.llm.jaccard_join import (
    find_near_duplicate_groups,
    near_duplicate_report,
    find_similar_pairs,
)


def reference_shingle_sets(corpus: Corpus, width: int) -> dict[int, frozenset]:
    shingle_sets = {}
    for doc_id, text in get_texts_by_id(corpus).items():
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets[doc_id] = frozenset(
            b" ".join(words[start : start + width]) for start in starts
        )
    return shingle_sets


def reference_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> list[tuple]:
    pairs = []
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            pairs.append((left_id, right_id, overlap / len(left | right)))
    return pairs


def brute_force(corpus: Corpus, width: int = 5, threshold_pct: int = 75) -> list[tuple]:
    shingle_sets = reference_shingle_sets(corpus, width)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id, _ in reference_similar_pairs(shingle_sets, threshold_pct):
        merged = groups[left_id] | groups[right_id]
        groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(groups[doc_id]))
        for doc_id, shingles in shingle_sets.items()
    ]


def make_near_duplicate_corpus() -> Corpus:
    """Apply successive random edits to seed texts so that many pairs are near the threshold."""
    rng = random.Random(3)
    texts = [random_text(seed, 30, vocabulary=60).split() for seed in range(4)]
    while len(texts) < 250:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = random_text(
                rng.random(), rng.randint(0, 1), 60
            ).split()
        texts.append(words)
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("search", [merge_skip, divide_skip])
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 15), min_size=1).map(sorted), st.integers(1, 4)
        )
    ),
    st.integers(1, 12),
    st.sets(st.integers(0, 15)),
)
def test_t_occurrence_search_matches_brute_force(
    search, posting_lists, threshold, excluded_ids
):
    totals = Counter(
        doc_id for postings, weight in posting_lists for doc_id in postings * weight
    )
    expected = [
        (doc_id, n)
        for doc_id, n in sorted(totals.items())
        if n >= threshold and doc_id not in excluded_ids
    ]

    def find_next_candidate(start: int) -> int | None:
        return min(set(range(start, 16)) - excluded_ids, default=None)

    assert list(search(posting_lists, threshold, find_next_candidate)) == expected


def test_edge_cases_and_threshold_boundary(spark):
    words = random_text(8, 104).split()
    other_words = random_text(9, 104).split()
    corpus = make_edge_case_corpus() + [
        (20, "a b"),
        (21, "A\nB"),
        (22, "a b c"),
        (23, "É"),
        (24, "é"),
    ]
    corpus += [
        (30, " ".join(words)),
        (31, " ".join(words[:79])),
        (32, " ".join(words[:61])),
    ]
    corpus += [(40, " ".join(other_words)), (41, " ".join(other_words[:78]))]
    actual = collect_sorted_rows(
        find_near_duplicate_groups(create_documents_df(spark, corpus))
    )
    assert actual == brute_force(corpus)
    assert [row[2] for row in actual if 20 <= row[0] <= 41] == [
        20,
        20,
        22,
        23,
        24,
        30,
        30,
        30,
        40,
        41,
    ]


def test_finds_near_duplicates_across_block_cells(spark):
    corpus = make_near_duplicate_corpus()
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, corpus), width=2, cell_shingles=2000
    )
    assert collect_sorted_rows(groups_df) == brute_force(corpus, width=2)


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_similar_pairs_between_canonical_documents(spark):
    shingle_sets = reference_shingle_sets(make_near_duplicate_corpus(), 1)
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    docs = create_documents_df(spark, make_near_duplicate_corpus())
    pairs_df, canonical_ids_df = find_similar_pairs(
        docs, width=1, similarity=0.6, cell_shingles=10_000
    )
    assert collect_sorted_rows(canonical_ids_df) == [
        (doc_id, len(shingles), canonical_ids[shingles])
        for doc_id, shingles in shingle_sets.items()
    ]
    assert collect_sorted_rows(pairs_df) == reference_similar_pairs(
        {doc_id: shingle_sets[doc_id] for doc_id in sorted(canonical_ids.values())}, 60
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0


def test_report_on_sample_data(spark, sample_dir):
    assert collect_sorted_rows(near_duplicate_report(spark, sample_dir)) == brute_force(
        load_sample_corpus(sample_dir)
    )


def test_short_texts_differing_by_repeated_word_are_not_duplicates(spark):
    docs = create_documents_df(spark, [(1, "a b c"), (2, "a b b c"), (3, "A  b\nc")])
    assert collect_sorted_rows(find_near_duplicate_groups(docs)) == [
        (1, 1, 1),
        (2, 1, 2),
        (3, 1, 1),
    ]
