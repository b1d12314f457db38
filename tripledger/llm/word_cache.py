"""Cache token ids per word, since most words in a corpus occur many times."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

from tripledger.llm.arrays import RaggedArray


class WordCache:
    """LRU cache of token ids for up to ``capacity`` words. Words are encoded only on a cache miss."""

    def __init__(
        self,
        encode: Callable[[pa.Array], RaggedArray],
        dtype: DTypeLike,
        capacity: int = 1_000_000,
    ) -> None:
        self._encode = encode
        self._dtype = dtype
        self._capacity = capacity
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_binary())
        self._ages = np.empty(0, np.int32)

    def ids_of(self, words: pa.Array) -> RaggedArray:
        """Return the token ids of each word."""
        requested = words.cast(pa.large_binary()).dictionary_encode()
        matches = (
            pc.index_in(self._words, requested.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(requested.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        new_words = requested.dictionary.filter(cache_indices < 0)
        new_ids = self._encode(new_words).to_binary()
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        self._ages = np.pad(self._ages + 1, (0, len(new_words)))
        self._ages[cache_indices] = 0

        token_ids = self._ids.take(cache_indices[requested.indices.to_numpy()])
        if len(self._words) > self._capacity:
            retained_indices = np.argsort(self._ages, kind="stable")[
                : self._capacity * 7 // 8
            ]
            self._words, self._ids = self._words.take(retained_indices), self._ids.take(
                retained_indices
            )
            self._ages = self._ages[retained_indices]
        return RaggedArray.of_bytes(token_ids, self._dtype)
