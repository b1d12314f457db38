"""Split batches of text into words on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tripledger.llm.arrays import RaggedArray, lengths_to_offsets


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: a vocabulary of distinct words and each text's indices into it."""

    vocabulary: pa.Array
    codes: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split a string column into words, treating nulls as empty strings."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        words = parts.flatten().dictionary_encode()
        codes = words.indices.to_numpy()
        offsets = lengths_to_offsets(parts.value_lengths().to_numpy())
        # Drop the empty strings produced by leading or trailing whitespace.
        empty_indices = np.flatnonzero(codes == words.dictionary.index("").as_py())
        codes = RaggedArray(
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )
        return cls(words.dictionary, codes)

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> RaggedArray:
        """Return the 64-bit hashes of the words in each text."""
        return RaggedArray(
            self.vocabulary_hashes()[self.codes.values], self.codes.offsets
        )
