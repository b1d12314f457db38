from collections import Counter
from math import exp, log
from unittest.mock import patch

import pytest

from tests.llm.support import (
    Corpus,
    create_documents_df,
    make_edge_case_corpus,
    random_text,
    load_sample_corpus,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows
from tripledger.llm import steps
from tripledger.llm.lm_scoring import (
    NgramCounts,
    perplexity_report,
    score_leave_one_out,
)


def count_ngrams(text: str | None, order: int) -> Counter:
    """Count a text's n-grams up to ``order``. The empty n-gram is counted once per word."""
    words = split_words((text or "").lower())
    spans = (
        (start, start + n) for n in range(order + 1) for start in range(len(words))
    )
    return Counter(tuple(words[start:end]) for start, end in spans if end <= len(words))


def brute_force(docs: Corpus, corpus: Corpus, order: int = 3) -> list:
    corpus_counts, rows = Counter(), []
    for _, text in corpus:
        corpus_counts.update(count_ngrams(text, order))
    for doc_id, text in docs:
        doc_counts = count_ngrams(text, order)
        counts = {
            ngram: corpus_counts[ngram] - n * (docs is corpus)
            for ngram, n in doc_counts.items()
        }
        words = split_words((text or "").lower())
        backoffs = 0
        oov_count = 0
        score = 0.0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            while ngram and not counts[ngram]:
                ngram, backoffs, score = ngram[1:], backoffs + 1, score + log(0.4)
            score += log(
                counts[ngram] / counts[ngram[:-1]] if ngram else 1 / (counts[()] + 1)
            )
            oov_count += not ngram
        perplexity = exp(-score / len(words)) if words else None
        rows.append((doc_id, len(words), backoffs, oov_count, score, perplexity))
    return [
        tuple(
            None if value is None else pytest.approx(value, rel=1e-9) for value in row
        )
        for row in sort_rows(rows)
    ]


def test_score_matches_hand_computed_value(spark):
    counts = NgramCounts.of(create_documents_df(spark, [(1, "a b c"), (2, "a b d b")]))
    (row,) = counts.score(create_documents_df(spark, [(3, "A b c b z")])).collect()
    expected = 2 / 7 * (2 / 2) * (1 / 2) * (0.4**2 * 3 / 7) * (0.4**3 / 8)
    assert tuple(row)[:5] == (3, 5, 5, 1, pytest.approx(log(expected)))


def test_edge_cases_across_many_shards(spark):
    corpus = make_edge_case_corpus() + [
        (100 + seed, random_text(seed, 400, vocabulary=6)) for seed in range(30)
    ]
    scores = score_leave_one_out(
        create_documents_df(spark, corpus), order=4, shard_grams=50_000, passes=3
    )
    assert collect_sorted_rows(scores) == brute_force(corpus, corpus, order=4)


def test_leave_one_out_shuffles_ngrams_once_per_pass(spark, capsys):
    corpus = [(seed, random_text(seed, 100, vocabulary=20)) for seed in range(6)]
    with patch.object(steps, "_fill", wraps=steps._fill) as fill_spy:
        scores = score_leave_one_out(
            create_documents_df(spark, corpus), shard_grams=500, passes=2
        )
    for call in fill_spy.call_args_list:
        call.args[1].explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert sum("shard" in line for line in shuffles) == 2
    assert collect_sorted_rows(scores) == brute_force(corpus, corpus)


def test_null_and_duplicate_ids_with_hot_key_and_empty_shards(spark):
    corpus = [
        (None, "a " * 300),
        (1, "a " * 300),
        (1, "a b"),
        (2, None),
        (None, ""),
        (3, "c"),
    ]
    scores = score_leave_one_out(
        create_documents_df(spark, corpus), shard_grams=100, passes=2
    )
    assert collect_sorted_rows(scores) == brute_force(corpus, corpus)


def test_scores_separate_corpus_in_multiple_passes(spark):
    corpus = [(seed, random_text(seed, 100, vocabulary=20)) for seed in range(6)]
    docs = [(1, random_text(9, 100, vocabulary=25)), (1, corpus[0][1]), (None, None)]
    counts = NgramCounts.of(
        create_documents_df(spark, corpus), shard_grams=500, passes=2
    )
    assert collect_sorted_rows(
        counts.score(create_documents_df(spark, docs))
    ) == brute_force(docs, corpus)


@pytest.mark.parametrize("corpus", [[], [(1, None)], [(1, "only one document")]])
def test_leave_one_out_without_training_data(spark, corpus):
    assert collect_sorted_rows(
        score_leave_one_out(create_documents_df(spark, corpus))
    ) == brute_force(corpus, corpus)


def test_report_on_sample_data(spark, sample_dir):
    corpus = load_sample_corpus(sample_dir)
    assert collect_sorted_rows(perplexity_report(spark, sample_dir)) == brute_force(
        corpus, corpus
    )
