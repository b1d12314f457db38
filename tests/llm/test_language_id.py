import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, make_edge_case_corpus
from tests.support import create_df
from tripledger.llm.language_id import (
    LanguageModel,
    fit_mixture_weights,
    language_report,
    select_languages,
)
from tripledger.sources.datasets import load

# Syllables for three synthetic test languages.
SYLLABLES = {"aa": "ka ri mo tu na", "bb": "sch ein ung ter ri", "cc": "жа ло ми ру на"}


def generate_language_text(language: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (language, generate_language_text(language, 200, seed))
        for language in SYLLABLES
        for seed in range(3)
    ]
    rows += [rows[0], (None, "unlabelled"), ("dd", None), ("ee", "123 ...")]
    return LanguageModel.fit(
        create_df(spark, "lang string, text string", rows).repartition(3)
    )


def predict_languages(spark, model: LanguageModel, texts: list[str | None]) -> list:
    docs = create_documents_df(spark, enumerate(texts))
    return [
        row[1]
        for row in sorted(docs.select("doc_id", model.identify(docs.text)).collect())
    ]


def test_em_finds_maximum_likelihood_weights():
    likelihoods = np.random.default_rng(1).random((50, 2)) ** 4
    counts = np.arange(1.0, 51)
    grid = np.linspace(0, 1, 2001)
    best_weight = grid[np.argmax(counts @ np.log(likelihoods @ [grid, 1 - grid]))]
    assert fit_mixture_weights(likelihoods, counts)[0] == pytest.approx(
        best_weight, abs=0.002
    )


def test_adds_language_only_if_likelihood_gain_exceeds_penalty():
    likelihoods = np.eye(3) + 0.01
    assert select_languages(likelihoods, np.array([1.0, 99, 0]), 2)[0].tolist() == [1]
    assert select_languages(likelihoods, np.array([10.0, 90, 0]), 2)[0].tolist() == [
        1,
        0,
    ]
    assert select_languages(likelihoods, np.array([10.0, 90, 0]), 20)[0].tolist() == [1]
    assert select_languages(np.ones((1, 3)), np.array([5.0]), 2)[0].tolist() == [0]


def test_recovers_language_mixture_from_full_text(spark, model):
    mixed_text = " ".join(
        [
            generate_language_text("cc", 2000, 7),
            generate_language_text("aa", 6000, 8),
            generate_language_text("bb", 12_000, 9),
        ]
    )
    monolingual_pred, mixed_pred = predict_languages(
        spark, model, [generate_language_text("cc", 30, 6).upper(), mixed_text]
    )
    assert model.languages == ("aa", "bb", "cc")
    assert (monolingual_pred.lang, dict(monolingual_pred.mixture)) == (
        "cc",
        {"cc": 1.0},
    )
    assert dict(mixed_pred.mixture) == pytest.approx(
        {"bb": 0.6, "aa": 0.3, "cc": 0.1}, abs=0.02
    )
    assert (mixed_pred.lang, mixed_pred.score) == ("bb", pytest.approx(0.6, abs=0.02))


def test_edge_cases(spark, model):
    texts = [text for _, text in make_edge_case_corpus()] + ["12 + 3 = 15 🙂", "東"]
    for text, prediction in zip(
        texts, predict_languages(spark, model, texts), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in SYLLABLES and 0 < prediction.score <= 1
        else:
            assert tuple(prediction) == ("und", 0.0, [])


def test_empty_input(spark, model):
    assert predict_languages(spark, model, []) == []
    untrained = LanguageModel.fit(create_df(spark, "lang string, text string", []))
    assert tuple(predict_languages(spark, untrained, ["some words"])[0]) == (
        "und",
        0.0,
        [],
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs = load(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = (
        language_report(spark, sample_dir).join(F.broadcast(docs), "doc_id").collect()
    )
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97
