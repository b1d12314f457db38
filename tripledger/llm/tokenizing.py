"""Batch tokenization of text into token ids using the ``tokenizers`` library."""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripledger.llm.arrays import RaggedArray
from tripledger.llm.word_cache import WordCache
from tripledger.llm.words import Words

# Letters that never combine with a neighbour under Unicode normalization, and that lowercase to a
# single letter in the same set.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿА-я]"
_PUNCTUATION = ".,;:!?"
_WORDS_PER_LINE = 100
# Per-word encoding is enabled only if it produces the same ids as full-text encoding on this text.
_PROBE_TEXT = (
    " Two  Words,\tÉTÉ! Straße? Слово; it's 12.5% (a-b)... x: é ́J̌ 東京\r\n\nEnd. "
)


def resolve_tokenizer_path(name: str) -> str:
    """Resolve a file name against the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Batch equivalent of ``tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A lowercasing tokenizer with an end-of-word suffix encodes words independently of their context.
    For such tokenizers, only the distinct words are encoded, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self.largest_id + 1, bool)
        self._cache = WordCache(self._new_words, np.uint32)
        self.by_words = False
        if suffix:
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            probe = pa.array([_PROBE_TEXT])
            self.by_words = np.array_equal(
                self._wordwise(probe).values, self._whole(probe).values
            )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Null texts produce empty rows."""
        return self._wordwise(texts) if self.by_words else self._whole(texts)

    def _whole(self, texts: pa.Array) -> RaggedArray:
        encodings = (
            self._tokenizer.encode_batch_fast([text or ""], add_special_tokens=False)[0]
            for text in texts.to_pylist()
        )
        return RaggedArray.of_rows([encoding.ids for encoding in encodings], np.uint32)

    def _wordwise(self, texts: pa.Array) -> RaggedArray:
        words = Words.of(texts)
        vocab = words.vocabulary
        vocab_size = len(words.vocabulary)
        # "Word," is looked up as "word" and ",".
        is_simple = pc.match_substring_regex(vocab, f"^{_LETTERS}+[{_PUNCTUATION}]?$")
        trimmed = pc.if_else(is_simple, pc.ascii_rtrim(vocab, _PUNCTUATION), vocab)
        normalized = pc.if_else(is_simple, pc.utf8_lower(trimmed), vocab)
        punctuation = pc.if_else(
            pc.equal(trimmed, vocab), "", pc.utf8_slice_codeunits(vocab, -1)
        )

        part_ids = self._cache.ids_of(pa.concat_arrays([normalized, punctuation]))
        interleaved_indices = np.arange(2 * vocab_size).reshape(2, vocab_size).T.ravel()
        ids = part_ids.take(interleaved_indices).joined(
            np.arange(0, 2 * vocab_size + 1, 2)
        )
        return ids.take(words.codes.values).joined(words.codes.offsets)

    def _new_words(self, words: pa.Array) -> RaggedArray:
        words = words.cast(pa.large_string())
        # An alphabetic word has exactly one end-of-word token, so many words can be encoded in one
        # line and then split on those tokens.
        is_alpha = pc.match_substring_regex(words, f"^{_LETTERS}+$")
        alpha_words = words.filter(is_alpha).to_numpy(zero_copy_only=False)
        starts = range(0, len(alpha_words), _WORDS_PER_LINE)
        lines = pa.array(
            [" ".join(alpha_words[i : i + _WORDS_PER_LINE]) for i in starts],
            pa.string(),
        )
        ids = self._whole(lines).values
        alpha_ids = RaggedArray(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )

        other_ids = self._whole(words.filter(pc.invert(is_alpha)))
        combined_ids = pa.concat_arrays([other_ids.to_binary(), alpha_ids.to_binary()])
        unsort_indices = pc.rank(is_alpha, tiebreaker="first").to_numpy() - 1
        return RaggedArray.of_bytes(combined_ids.take(unsort_indices), np.uint32)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder for a tokenizer's JSON, reusing its word cache across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
