"""Homomorphic fingerprints of the multiset of a text's paragraphs (Bellare and Micciancio, 1997).

Each paragraph is hashed to a wide vector, and a fingerprint is the lane-wise sum of these vectors modulo
powers of two. Fingerprints are therefore independent of paragraph order and can be updated incrementally
from the changed paragraphs. Document fingerprints sum to the fingerprint of their corpus.

The 32-bit lanes are uniformly random and determine equality. Each paragraph contributes a single 1 or -1
to the 16-bit lanes, so their cosine similarity estimates that of the two multisets. The width protects
against accidental collisions, but not adversarial ones.

A paragraph is a non-blank line with surrounding whitespace stripped. Null text is treated as empty and
has an all-zero fingerprint. The column functions process each row independently and ignore other columns.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from hashlib import shake_128
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.arrays import RaggedArray
from tripledger.llm.tasks import Batches, Columns, batch_column, map_partitions

_SUM_LANES, _SIGN_LANES = 128, 256
_FINGERPRINT_DTYPE = np.dtype(
    [("sums", "<u4", _SUM_LANES), ("signs", "<i2", _SIGN_LANES)]
)
_HASH_DTYPE = np.dtype([("sums", "<u4", _SUM_LANES), ("lane", "<u2"), ("sign", "<u2")])
_PARAGRAPH_BATCH_SIZE = 4096


def fingerprint(text: Column) -> Column:
    """Compute the 1,024-byte fingerprint of the full text."""
    return batch_column(
        lambda texts: _serialize_fingerprints(_fingerprint_texts(texts)),
        "binary",
        text.cast("string"),
    )


def update_fingerprint(earlier: Column, removed: Column, added: Column) -> Column:
    """Update a fingerprint with the ``removed`` and ``added`` paragraphs, treating nulls as empty."""
    return batch_column(
        _update_batch, "binary", earlier, removed.cast("string"), added.cast("string")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of shared paragraphs, from 0 to 1. Equal fingerprints score 1."""
    return batch_column(
        lambda a, b: _cosine_similarity(
            _deserialize_fingerprints(a), _deserialize_fingerprints(b)
        ),
        "double",
        left,
        right,
    )


def compare_versions(text: Column, **versions: Column) -> Column:
    """Compare a text with each named version of it.

    Returns a struct with the text's ``fingerprint``, plus ``<name>_fingerprint`` and the similarity
    ``near_<name>`` for each version. Version fingerprints are derived from the base fingerprint by
    hashing only the paragraphs that differ.
    """
    fields = "".join(
        f", {name}_fingerprint binary, near_{name} double" for name in versions
    )
    texts = (column.cast("string") for column in (text, *versions.values()))
    return batch_column(_compare_batch, f"fingerprint binary{fields}", *texts)


def corpus_fingerprint(docs: DataFrame) -> bytes:
    """Fingerprint all paragraphs in the ``text`` column, regardless of their order or grouping.

    Duplicate rows are counted each time. Empty input produces an all-zero fingerprint.
    """
    partial_sums = map_partitions(
        docs.select(F.col("text").cast("string")),
        _sum_fingerprints,
        "lane int, value bigint",
    )
    lanes = np.zeros(_SUM_LANES + _SIGN_LANES, np.int64)
    for lane, value in partial_sums.groupBy("lane").sum("value").collect():
        lanes[lane] = value
    return np.array(
        (lanes[:_SUM_LANES], lanes[_SUM_LANES:]), _FINGERPRINT_DTYPE
    ).tobytes()


def _count_paragraphs(texts: pa.Array) -> list[Counter[bytes]]:
    contents = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    return [
        Counter(filter(None, map(bytes.strip, text.split(b"\n")))) for text in contents
    ]


def _apply_deltas(
    fingerprints: np.ndarray, deltas: list[Mapping[bytes, int]]
) -> np.ndarray:
    """Return fingerprints with paragraph count deltas applied. Negative deltas remove paragraphs."""
    result = fingerprints.copy()
    for sums, signs, delta in zip(result["sums"], result["signs"], deltas):
        nonzero_entries = (entry for entry in delta.items() if entry[1])
        while batch := dict(islice(nonzero_entries, _PARAGRAPH_BATCH_SIZE)):
            digests = b"".join(
                shake_128(paragraph).digest(_HASH_DTYPE.itemsize) for paragraph in batch
            )
            hashes = np.frombuffer(digests, _HASH_DTYPE)
            counts = np.fromiter(batch.values(), np.int64)
            sums += counts.astype(np.uint32) @ hashes["sums"]
            signed_counts = np.where(hashes["sign"] % 2, counts, -counts).astype(
                np.int16
            )
            np.add.at(signs, hashes["lane"] % _SIGN_LANES, signed_counts)
    return result


def _compute_deltas(
    removed: list[Counter[bytes]], added: pa.Array
) -> list[Counter[bytes]]:
    deltas = _count_paragraphs(added)
    for delta, removed_counts in zip(deltas, removed):
        delta.subtract(removed_counts)
    return deltas


def _fingerprint_texts(texts: pa.Array) -> np.ndarray:
    return _apply_deltas(
        np.zeros(len(texts), _FINGERPRINT_DTYPE), _count_paragraphs(texts)
    )


def _update_batch(earlier: pa.Array, removed: pa.Array, added: pa.Array) -> pa.Array:
    return _serialize_fingerprints(
        _apply_deltas(
            _deserialize_fingerprints(earlier),
            _compute_deltas(_count_paragraphs(removed), added),
        )
    )


def _compare_batch(texts: pa.Array, *versions: pa.Array) -> Iterator[object]:
    paragraph_counts = _count_paragraphs(texts)
    base_fingerprints = _apply_deltas(
        np.zeros(len(texts), _FINGERPRINT_DTYPE), paragraph_counts
    )
    yield _serialize_fingerprints(base_fingerprints)
    for version in versions:
        version_fingerprints = _apply_deltas(
            base_fingerprints, _compute_deltas(paragraph_counts, version)
        )
        yield _serialize_fingerprints(version_fingerprints)
        yield _cosine_similarity(base_fingerprints, version_fingerprints)


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left_signs = left["signs"].astype(float)
    right_signs = right["signs"].astype(float)
    norms = np.linalg.norm(left_signs, axis=1) * np.linalg.norm(right_signs, axis=1)
    cosines = np.einsum("ij,ij->i", left_signs, right_signs) / np.maximum(norms, 1)
    return np.where(left == right, 1.0, cosines.clip(0, 1))


def _sum_fingerprints(batches: Batches) -> Iterator[Columns]:
    sums = np.zeros(_SUM_LANES, np.uint32)
    signs = np.zeros(_SIGN_LANES, np.int16)
    for batch in batches:
        fingerprints = _fingerprint_texts(batch["text"])
        sums += fingerprints["sums"].sum(axis=0, dtype=np.uint32)
        signs += fingerprints["signs"].sum(axis=0, dtype=np.int16)
    yield np.arange(_SUM_LANES + _SIGN_LANES), np.concatenate([sums, signs])


def _serialize_fingerprints(fingerprints: np.ndarray) -> pa.Array:
    offsets = np.arange(len(fingerprints) + 1) * _FINGERPRINT_DTYPE.itemsize
    return RaggedArray(fingerprints.view(np.uint8), offsets).to_binary()


def _deserialize_fingerprints(column: pa.Array) -> np.ndarray:
    fixed_width = column.cast(pa.binary(_FINGERPRINT_DTYPE.itemsize)).fill_null(
        bytes(_FINGERPRINT_DTYPE.itemsize)
    )
    return RaggedArray.of_bytes(fixed_width, _FINGERPRINT_DTYPE).values
