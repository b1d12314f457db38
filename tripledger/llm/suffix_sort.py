"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized over a batch's buckets.

A suffix's *rank* is the suffix array index at which its group of tied suffixes starts. Sorting
increases ranks until only equal suffixes are tied, without moving any data.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tripledger.llm.arrays import find_equal_runs, lengths_to_offsets

_KEY_BYTES = 8
_COMPARISON_BATCH_SIZE = 1 << 14


def suffix_ranks(
    text: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = 16,
) -> np.ndarray:
    """Rank the given suffixes of a byte array by bucket, then by their first ``depth`` bytes.

    Every suffix must have at least ``depth`` bytes. ``starts[ranks.argsort()]`` is the suffix array.
    """
    bucket_sizes = np.bincount(buckets)
    # Randomize the order so that any member of a group can serve as a random pivot.
    order = np.random.default_rng(0).permutation(len(starts))
    starts, buckets = starts[order], buckets[order]
    ranks = lengths_to_offsets(bucket_sizes)[buckets]

    shallow_depth = min(shallow_depth, depth) // _KEY_BYTES * _KEY_BYTES
    tied_idx = np.flatnonzero(bucket_sizes[buckets] > 1)
    if shallow_depth and len(tied_idx):
        tied_idx = _multikey_quicksort(text, starts, ranks, tied_idx, shallow_depth)
    if shallow_depth < depth and len(tied_idx):
        tails = sliding_window_view(text[shallow_depth:], depth - shallow_depth)
        _blind_trie_sort(tails, starts, ranks, tied_idx)

    input_order_ranks = np.empty_like(ranks)
    input_order_ranks[order] = ranks
    return input_order_ranks


def _multikey_quicksort(
    text: np.ndarray,
    starts: np.ndarray,
    ranks: np.ndarray,
    active_idx: np.ndarray,
    max_depth: int,
) -> np.ndarray:
    """Rank the active suffixes by their first ``max_depth`` bytes and return the indices still tied.

    Each pass does a three-way partition of every group. Suffixes equal to the pivot advance to
    their next key.
    """
    keys_by_offset = np.ndarray(len(text) - _KEY_BYTES + 1, ">u8", text, strides=(1,))
    pivots = np.empty(len(ranks), np.uint64)
    active_ranks = ranks[active_idx]
    positions = starts[active_idx]
    tied_chunks = []
    while len(active_idx):
        keys = keys_by_offset[positions].astype(np.uint64)
        pivots[active_ranks] = keys
        pivot = pivots[active_ranks]
        is_less, is_equal = keys < pivot, keys == pivot
        n_less = np.bincount(active_ranks[is_less], minlength=len(ranks))
        n_equal = np.bincount(active_ranks[is_equal], minlength=len(ranks))
        active_ranks = (
            active_ranks
            + n_less[active_ranks] * ~is_less
            + n_equal[active_ranks] * ~(is_less | is_equal)
        )
        ranks[active_idx] = active_ranks
        positions = positions + _KEY_BYTES * is_equal

        is_tied = np.bincount(active_ranks)[active_ranks] > 1
        is_shallow = positions - starts[active_idx] < max_depth
        tied_chunks.append(active_idx[is_tied & ~is_shallow])
        remaining = np.flatnonzero(is_tied & is_shallow)
        active_idx = active_idx[remaining]
        active_ranks = active_ranks[remaining]
        positions = positions[remaining]
    return np.concatenate(tied_chunks)


def _blind_trie_sort(
    tails: np.ndarray, starts: np.ndarray, ranks: np.ndarray, active_idx: np.ndarray
) -> None:
    """Rank each group of tied suffixes by the leaf order of its blind trie.

    A blind trie stores only the branching offsets and branching bytes of its strings. Tries are
    built one path at a time so that all of them advance together: one suffix from each unresolved
    subtrie becomes a leaf, and the others branch off its path. Suffixes that diverge at the same
    offset with the same byte form a subtrie for the next pass.
    """
    width = tails.shape[1]
    active_idx = active_idx[np.argsort(ranks[active_idx], kind="stable")]
    while len(active_idx):
        group_starts, group_sizes = find_equal_runs(ranks[active_idx])
        root_idx = np.repeat(group_starts, group_sizes)
        suffix_starts = starts[active_idx]
        leaf_starts = starts[active_idx[root_idx]]
        offsets = _find_first_mismatches(tails, suffix_starts, leaf_starts)
        suffix_bytes = tails[suffix_starts, offsets]
        leaf_bytes = tails[leaf_starts, offsets]

        # Sort order: left branches by increasing depth, the leaf, right branches by decreasing depth.
        branch_pos = np.select(
            [suffix_bytes < leaf_bytes, suffix_bytes > leaf_bytes],
            [offsets, 2 * width - offsets],
            width,
        )
        sort_keys = (root_idx * (2 * width + 1) + branch_pos) * 256 + suffix_bytes
        order = np.argsort(sort_keys, kind="stable")
        active_idx = active_idx[order]
        run_starts, run_lengths = find_equal_runs(sort_keys[order])
        ranks[active_idx] += np.repeat(run_starts, run_lengths) - root_idx
        active_idx = active_idx[
            np.repeat(run_lengths > 1, run_lengths) & (branch_pos[order] != width)
        ]


def _find_first_mismatches(
    tails: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the offset of the first mismatch for each pair of suffixes, or 0 if they are equal."""
    offsets = np.zeros(len(left_starts), np.int64)
    pair_idx = np.flatnonzero(left_starts != right_starts)
    for batch_start in range(0, len(pair_idx), _COMPARISON_BATCH_SIZE):
        batch = pair_idx[batch_start : batch_start + _COMPARISON_BATCH_SIZE]
        offsets[batch] = (
            tails[left_starts[batch]] != tails[right_starts[batch]]
        ).argmax(axis=1)
    return offsets
