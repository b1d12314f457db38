"""A SentencePiece model as three weighted finite-state transducers over the tropical semiring.

The *normaliser* maps characters to characters, the *lexicon* maps those to pieces or bytes, and the
*grammar* assigns each piece a weight given the previous piece. Text is encoded by lazily composing
it with all three and taking the output of the shortest path.

A unigram grammar has a single state and weights each piece by its negative log-probability. BPE
scores are merge ranks, so summing them would not reproduce the BPE tokenization. However, a piece
sequence is a valid BPE tokenization if and only if every adjacent pair is (Berglund, Martens and
van der Merwe, 2024), so the BPE grammar tracks the previous piece and weights the next 0 or infinity.
"""

from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise
from math import inf

from tripledger.llm.piece_model import SPACE_MARK, PieceModel

# Normaliser states: no output yet, after a character, and with a space pending.
AT_START, IN_TEXT, IN_GAP = range(3)
# Input label of a lexicon arc that consumes no input, emits a piece and returns to the root.
_EPSILON = ""
_GRAMMAR_ARC_CACHE_SIZE = 1 << 18


class PieceTransducer:
    """The compiled transducers for a SentencePiece model."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._normaliser = _compile_normaliser(model)
        self._lexicon = _compile_lexicon(model)
        self._fallback_weight = 10 - min(score for _, score in model.pieces.values())
        grammar = self._merge_weight if model.is_bpe else self._unigram_weight
        self._grammar = lru_cache(_GRAMMAR_ARC_CACHE_SIZE)(grammar)

    def encode(self, text: str, state: int = AT_START) -> list[int]:
        """Encode text as ids. Use ``IN_TEXT`` for a later segment whose boundaries no piece spans."""
        normalised = []
        for char in text:
            prefix, copy_input, state = self._normaliser[state][char == " "]
            normalised.append(prefix + char if copy_input else prefix)
        symbols = "".join(normalised)

        ids = []
        for piece in self._shortest_path(
            symbols.rstrip(SPACE_MARK) if self._model.trims_spaces else symbols
        ):
            if piece in self._model.pieces:
                ids.append(self._model.pieces[piece][0])
            else:
                ids.extend(self._model.byte_ids[byte] for byte in piece.encode())
        return ids

    def _shortest_path(self, symbols: str) -> list[str]:
        """Run Dijkstra's algorithm over (position, grammar state), breaking ties by furthest position."""
        lexicon = self._lexicon
        grammar = self._grammar
        tracks_prev = self._model.is_bpe
        frontier = [(0.0, 0, "", (0, ""))]
        predecessors = {}
        while True:
            cost, neg_pos, prev_piece, prev_state = heappop(frontier)
            state = (start := -neg_pos, prev_piece)
            if state in predecessors:
                continue
            predecessors[state] = prev_state
            if start == len(symbols):
                break

            node, end = lexicon, start
            # Use byte fallback for an out-of-vocabulary character.
            if _EPSILON not in lexicon.get(piece := symbols[start], ()):
                if (weight := grammar(prev_piece, piece)) < inf:
                    heappush(
                        frontier,
                        (cost + weight, -start - 1, piece * tracks_prev, state),
                    )
            while end < len(symbols) and (node := node.get(symbols[end])):
                end += 1
                if (piece := node.get(_EPSILON)) and (
                    weight := grammar(prev_piece, piece)
                ) < inf:
                    heappush(
                        frontier, (cost + weight, -end, piece * tracks_prev, state)
                    )

        path = []
        while state[0]:
            prev_state = predecessors[state]
            path.append(symbols[prev_state[0] : state[0]])
            state = prev_state
        return path[::-1]

    def _unigram_weight(self, _prev_piece: str, piece: str) -> float:
        entry = self._model.pieces.get(piece)
        return -entry[1] if entry else self._fallback_weight

    def _merge_weight(self, prev_piece: str, piece: str) -> float:
        """Return 0 if BPE merging (highest score, then leftmost) reproduces the pair, else infinity."""
        vocab = self._model.pieces
        symbols = list(prev_piece + piece)
        while merges := [
            (vocab[left + right][1], -pos)
            for pos, (left, right) in enumerate(pairwise(symbols))
            if left + right in vocab
        ]:
            pos = -max(merges)[1]
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return (
            0.0 if symbols == ([prev_piece, piece] if prev_piece else [piece]) else inf
        )


def _compile_normaliser(model: PieceModel) -> dict[int, list[tuple[str, bool, int]]]:
    """Build each state's non-space and space arcs as (output, whether to copy input, next state)."""
    prefix = SPACE_MARK if model.adds_prefix else ""
    if model.trims_spaces:
        return {
            AT_START: [(prefix, True, IN_TEXT), ("", False, AT_START)],
            IN_TEXT: [("", True, IN_TEXT), ("", False, IN_GAP)],
            IN_GAP: [(SPACE_MARK, True, IN_TEXT), ("", False, IN_GAP)],
        }
    return {
        AT_START: [(prefix, True, IN_TEXT), (prefix + SPACE_MARK, False, IN_TEXT)],
        IN_TEXT: [("", True, IN_TEXT), (SPACE_MARK, False, IN_TEXT)],
    }


def _compile_lexicon(model: PieceModel) -> dict:
    """Build a trie of the pieces, in which each node maps input labels to child nodes."""
    root: dict = {}
    for piece in model.pieces:
        node = root
        for char in piece:
            node = node.setdefault(char, {})
        node[_EPSILON] = piece
    return root
