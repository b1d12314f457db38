"""T-occurrence search (Li, Lu and Lu, 2008) over the sets within a single task.

A set shares at least T elements with a query if it occurs in at least T of the query's inverted
lists. Elements that occur in exactly the same sets share one list, weighted by the element count.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush
from math import ceil, log2

import numpy as np

from tripledger.llm.arrays import (
    RaggedArray,
    find_equal_runs,
    lengths_to_offsets,
    segment_ids,
)

# An inverted list of ascending set IDs, and the number of elements it represents.
WeightedList = tuple[list[int], int]
# Returns the first candidate set ID at or after the given ID, or None.
NextCandidateFn = Callable[[int], int | None]

# Coefficient from the paper that controls how many lists are probed instead of merged.
_MU = 0.0085


def merge_skip(
    inverted_lists: Sequence[WeightedList],
    threshold: int,
    next_candidate: NextCandidateFn,
) -> Iterator[tuple[int, int]]:
    """Yield (set ID, total weight) for candidates whose list weights reach ``threshold``."""
    heap = [
        (postings[0], weight, list_id)
        for list_id, (postings, weight) in enumerate(inverted_lists)
    ]
    heapify(heap)
    while heap and (target := next_candidate(top := heap[0][0])) is not None:
        popped = []
        while heap and heap[0][0] < max(target, top + 1):
            popped.append(heappop(heap))
        if target == top:
            total_weight = sum(weight for _, weight, _ in popped)
            if total_weight >= threshold:
                yield top, total_weight
                target = top + 1
            else:
                # No set before the next heap top can reach the threshold on the popped lists alone.
                while heap and total_weight + heap[0][1] < threshold:
                    total_weight += heap[0][1]
                    popped.append(heappop(heap))
                if not heap:
                    return
                target = heap[0][0]
        for _, weight, list_id in popped:
            postings = inverted_lists[list_id][0]
            if postings[-1] >= target:
                heappush(
                    heap, (postings[bisect_left(postings, target)], weight, list_id)
                )


def divide_skip(
    inverted_lists: Sequence[WeightedList],
    threshold: int,
    next_candidate: NextCandidateFn,
) -> Iterator[tuple[int, int]]:
    """Run `merge_skip` on the short lists only, and probe the long lists by binary search."""
    short_lists = sorted(
        (entry for entry in inverted_lists if entry[0]), key=lambda entry: len(entry[0])
    )
    if sum(weight for _, weight in short_lists) < threshold:
        return
    max_long_weight = min(
        threshold - 1, threshold / (_MU * log2(len(short_lists[-1][0])) + 1)
    )
    long_lists, long_weight = [], 0
    while long_weight + short_lists[-1][1] <= max_long_weight:
        long_weight += short_lists[-1][1]
        long_lists.append(short_lists.pop())

    for candidate, short_weight in merge_skip(
        short_lists, threshold - long_weight, next_candidate
    ):
        upper_bound = short_weight + long_weight
        for postings, weight in reversed(long_lists):
            if (
                postings[-1] < candidate
                or postings[bisect_left(postings, candidate)] != candidate
            ):
                upper_bound -= weight
                if upper_bound < threshold:
                    break
        else:
            yield candidate, upper_bound


def find_similar_sets(
    sets: RaggedArray,
    is_indexed: Sequence[bool],
    similarity: Fraction,
    groups: Sequence[int] | None = None,
) -> Iterator[tuple[int, int, int]]:
    """Yield (set, earlier indexed set, overlap) for pairs that reach the Jaccard ``similarity``.

    The sets must be sorted by ascending size. If known ``groups`` are given, only pairs that merge
    two groups are searched for, so n near-duplicates require about n comparisons.
    """
    sizes = sets.lengths.tolist()
    weights, list_ids_by_set = _build_inverted_index(sets)
    inverted_lists: list[WeightedList] = [([], weight) for weight in weights]
    group_ids = np.arange(len(sets)) if groups is None else np.array(groups)
    overlap_ratio = similarity / (1 + similarity)

    for query, size in enumerate(sizes):
        query_lists = [
            inverted_lists[list_id] for list_id in list_ids_by_set[query].tolist()
        ]
        candidate_mask = np.logical_and(
            is_indexed[:query], group_ids[:query] != group_ids[query]
        )
        candidate_mask[: bisect_left(sizes, ceil(similarity * size))] = False
        if candidate_mask.any():
            min_overlap = ceil(overlap_ratio * (size + sizes[candidate_mask.argmax()]))
            for candidate, overlap in divide_skip(
                query_lists, min_overlap, _make_next_candidate_fn(candidate_mask)
            ):
                if overlap >= overlap_ratio * (size + sizes[candidate]):
                    yield query, candidate, overlap
                    if groups is not None:
                        candidate_mask &= group_ids[:query] != group_ids[candidate]
                        group_ids[group_ids == group_ids[candidate]] = group_ids[query]
        if is_indexed[query]:
            for postings, _ in query_lists:
                postings.append(query)


def _make_next_candidate_fn(candidate_mask: np.ndarray) -> NextCandidateFn:
    def next_candidate(start: int) -> int | None:
        set_id = start + int(candidate_mask[start:].argmax())
        return set_id if candidate_mask[set_id] else None

    return next_candidate


def _build_inverted_index(sets: RaggedArray) -> tuple[list[int], RaggedArray]:
    """Return the weights of distinct inverted lists with two or more sets, and list IDs per set."""
    order = np.argsort(sets.values, kind="stable")
    _, lengths = find_equal_runs(sets.values[order])
    all_lists = RaggedArray(
        segment_ids(sets.lengths).astype(np.int32)[order], lengths_to_offsets(lengths)
    )
    encoded = all_lists.to_binary().filter(lengths > 1).dictionary_encode()
    distinct_lists = RaggedArray.of_bytes(encoded.dictionary, np.int32)

    list_ids = segment_ids(distinct_lists.lengths)[np.argsort(distinct_lists.values)]
    counts = np.bincount(distinct_lists.values, minlength=len(sets))
    return np.bincount(encoded.indices.to_numpy()).tolist(), RaggedArray(
        list_ids, lengths_to_offsets(counts)
    )
