"""Identify the languages in a document and estimate their proportions.

Each document is modelled as a mixture: every word is drawn from one of its languages, with a likelihood
computed from the word's byte n-grams. Languages are added greedily while the log-likelihood gain exceeds
a penalty, and the mixture weights are fitted by expectation-maximisation (based on Lui, Lau and
Baldwin, 2014).
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from tripledger.llm.tasks import Batches, Columns, batch_column, map_partitions
from tripledger.llm.words import Words
from tripledger.sources.datasets import load

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang string, score double, mixture array<struct<lang: string, share: double>>"
)
# The model stores one value per language and hash bucket: 1 MiB per language, regardless of corpus size.
_BUCKET_BITS = 18
_MAX_LANGUAGES = 256
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Interpolation weight of the background n-gram distribution, which is pooled across all languages.
_SMOOTHING = 0.01
# Floor on a word's likelihood relative to its best language, since names and loanwords occur in any language.
_MIN_LIKELIHOOD = 0.01
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model with sorted language labels and their n-gram log-probabilities."""

    languages: tuple[str, ...]
    log_probabilities: Broadcast

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Fit the model on n-gram counts from rows with a non-null ``lang`` and letters in ``text``.

        Duplicate rows are counted each time, and other columns are ignored.
        """
        labelled_docs = docs.select(
            F.col("lang").cast("string"), F.col("text").cast("string")
        ).dropna()
        if docs.select("lang").dropna().distinct().count() > _MAX_LANGUAGES:
            raise ValueError(
                f"Expected at most {_MAX_LANGUAGES} different values of lang."
            )
        counts = map_partitions(
            labelled_docs, _count_ngrams, "lang string, bucket int, count bigint"
        )
        totals = (
            counts.groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )

        languages = totals["lang"].unique().sort()
        frequencies = np.zeros((len(languages), 1 << _BUCKET_BITS), np.float32)
        language_indices = pc.index_in(totals["lang"], languages).to_numpy()
        frequencies[language_indices, totals["bucket"].to_numpy()] = totals[
            "count"
        ].to_numpy()
        frequencies /= frequencies.sum(axis=1, keepdims=True)
        background = (frequencies.sum(axis=0) + 1 / frequencies.shape[1]) / (
            len(frequencies) + 1
        )
        log_probabilities = np.log(
            (1 - _SMOOTHING) * frequencies + _SMOOTHING * background
        )
        return cls(
            tuple(languages.to_pylist()),
            docs.sparkSession.sparkContext.broadcast(log_probabilities),
        )

    def identify(self, text: Column, penalty: float = 2.0) -> Column:
        """Return a struct with the full text's primary ``lang``, its ``score`` and the ``mixture``.

        The mixture lists the selected languages and their word shares in descending order. Each
        additional language must improve the log-likelihood by ``penalty`` times the log of the word
        count. The score, from 0 to 1, is the primary language's share times the probability that its
        words came from it rather than from an unselected language. Ties are broken by language name.
        Returns ``und`` with score 0 if the text is null or contains no letters, or if the model has
        no languages.
        """
        identify = partial(_identify_languages, model=self, penalty=penalty)
        return batch_column(identify, _PREDICTION_SCHEMA, text.cast("string"))


def _extract_normalized_words(texts: pa.Array) -> Words:
    """Extract words containing a letter, lowercase them and trim ASCII punctuation and digits."""
    words = Words.of(texts)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    word_mask = has_letter[words.codes.values]
    vocabulary = pc.ascii_trim(
        pc.utf8_lower(words.vocabulary), string.punctuation + string.digits
    )
    return Words(
        vocabulary,
        RaggedArray(
            words.codes.values[word_mask],
            lengths_to_offsets(word_mask)[words.codes.offsets],
        ),
    )


def _grams(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return hash buckets, per n-gram length, for the n-grams ending at each byte and end-of-word marker.

    Also returns the number of these positions in each word.
    """
    pad_width = _MAX_NGRAM_LENGTH - 1
    padded = RaggedArray.of_bytes(
        pc.binary_join_element_wise(" " * pad_width, words, " ", "")
    )
    position_counts = padded.lengths - pad_width
    positions = concat_ranges(padded.offsets[:-1], position_counts)
    ngrams = np.zeros(len(positions), np.uint32)
    buckets = []
    for lag in range(_MAX_NGRAM_LENGTH):
        ngrams = ngrams << 8 | padded.values[pad_width - lag :][positions]
        buckets.append(ngrams * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS))
    return buckets, position_counts


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    totals = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS))
    for batch in batches:
        for language in batch["lang"].unique():
            words = _extract_normalized_words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            buckets, position_counts = _grams(words.vocabulary)
            occurrences = (
                np.bincount(words.codes.values, minlength=len(position_counts))
                .astype(float)
                .repeat(position_counts)
            )
            for bucket_ids in buckets:
                totals[language.as_py()] += np.bincount(
                    bucket_ids, occurrences, 1 << _BUCKET_BITS
                )
    for language, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.repeat(language, len(nonzero_buckets)), nonzero_buckets, counts[
            nonzero_buckets
        ].astype(np.int64)


def _word_likelihoods(words: pa.Array, log_probabilities: np.ndarray) -> np.ndarray:
    """Compute each word's likelihood under each language, relative to its most likely language."""
    log_likelihoods = np.zeros((len(words), len(log_probabilities)), np.float32)
    if not log_likelihoods.size:
        return log_likelihoods
    buckets, position_counts = _grams(words)
    for language_index, bucket_log_probs in enumerate(log_probabilities):
        # Average across n-gram lengths because they cover the same bytes.
        position_log_probs = sum(
            bucket_log_probs.take(bucket_ids) for bucket_ids in buckets
        ) / len(buckets)
        log_likelihoods[:, language_index] = np.add.reduceat(
            position_log_probs, lengths_to_offsets(position_counts)[:-1]
        )
    return (
        np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        + _MIN_LIKELIHOOD
    )


def _identify_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> Columns:
    words = _extract_normalized_words(texts)
    likelihoods = _word_likelihoods(words.vocabulary, model.log_probabilities.value)
    primary_languages, scores, mixtures = [], [], []
    for codes in words.codes:
        mixture, score = [], 0.0
        if len(codes) and model.languages:
            unique_codes, counts = np.unique(codes, return_counts=True)
            doc_likelihoods = likelihoods[unique_codes].astype(float)
            counts = counts.astype(float)
            selected, weights = select_languages(doc_likelihoods, counts, penalty)
            mixture = [
                (model.languages[index], weight)
                for index, weight in zip(selected, weights)
            ]
            score = weights[0] * _confidence(doc_likelihoods, counts, selected, weights)
        primary_languages.append(mixture[0][0] if mixture else UNDETERMINED)
        scores.append(score)
        mixtures.append(mixture)
    return primary_languages, scores, mixtures


def select_languages(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select languages from a word-by-language likelihood matrix.

    Returns their column indices and mixture weights, sorted by descending weight.
    """
    n_words = counts.sum()
    min_gain = penalty * np.log1p(n_words)
    selected = [np.argmax(counts @ np.log(likelihoods))]
    weights = np.ones(1)
    while len(selected) < likelihoods.shape[1]:
        mixture_likelihoods = likelihoods[:, selected] @ weights
        gradients = (counts / mixture_likelihoods) @ likelihoods / n_words
        gradients[selected] = 0
        # By Jensen's inequality, this is an upper bound on the gain from any mixture.
        if n_words * np.log(gradients.max()) <= min_gain:
            break
        candidates = [*selected, gradients.argmax()]
        candidate_weights = fit_mixture_weights(likelihoods[:, candidates], counts)
        if (
            counts
            @ np.log(
                likelihoods[:, candidates] @ candidate_weights / mixture_likelihoods
            )
            <= min_gain
        ):
            break
        selected, weights = candidates, candidate_weights
    sort_indices = np.lexsort((selected, -weights))
    return np.array(selected)[sort_indices], weights[sort_indices]


def fit_mixture_weights(likelihoods: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate maximum-likelihood mixture weights by expectation-maximisation."""
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(_MAX_ITERATIONS):
        expected_counts = weights * ((counts / (likelihoods @ weights)) @ likelihoods)
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights


def _confidence(
    likelihoods: np.ndarray,
    counts: np.ndarray,
    selected: np.ndarray,
    weights: np.ndarray,
) -> float:
    """Return the primary language's posterior on its assigned words, versus the unselected languages."""
    primary_counts = (
        counts
        * weights[0]
        * likelihoods[:, selected[0]]
        / (likelihoods[:, selected] @ weights)
    )
    log_likelihoods = primary_counts @ np.log(likelihoods)
    log_likelihoods[selected[1:]] = -np.inf
    odds = np.exp(log_likelihoods - log_likelihoods.max())
    return odds[selected[0]] / odds.sum()


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict languages for all documents, holding out 20% of them from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = load(spark, data_dir, "documents")
    prediction = LanguageModel.fit(docs.filter(~is_held_out)).identify(F.col("text"))
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    )
    return predictions_df.select("doc_id", "held_out", "verdict.*").withColumnRenamed(
        "lang", "lang_pred"
    )
