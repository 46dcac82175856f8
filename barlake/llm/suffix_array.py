"""Suffix array and longest common prefix (LCP) array construction for one shard of text.

Uses a two-stage suffix sort. Only S-type suffixes (those smaller than their successor, about half)
are sorted by comparison. The order of the remaining L-type suffixes is induced from their
successors in one scan over the first-byte buckets (Itoh and Tanaka, "An Efficient Method for in
Memory Construction of Suffix Arrays", 1999).

Both public functions compare up to ``depth`` bytes and treat the text as zero-padded at the end.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from barlake.llm.arrays import lengths_to_bounds, load_uint64, concat_ranges, run_bounds


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of a non-empty text, sorted by their first ``depth`` bytes."""
    runs = run_bounds(text)
    run_bytes = text[runs[:-1]]
    is_s_type = np.repeat(
        np.append(run_bytes[:-1] < run_bytes[1:], False), np.diff(runs)
    )
    s_suffixes = _sort_directly(text, np.flatnonzero(is_s_type), depth)
    return _induced_sort(text, is_s_type, s_suffixes)


def common_prefix_lengths(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's LCP length with the previous entry, capped at ``depth`` bytes."""
    words = load_uint64(text, depth)
    prefixes = words[suffixes]
    lcp = np.zeros(len(suffixes), np.int32)
    lcp[1:] = _count_matching_bytes(prefixes[1:] ^ prefixes[:-1])
    pending = np.flatnonzero(lcp == 8)
    for offset in range(8, depth, 8):
        diff_bits = (
            words[suffixes[pending] + offset] ^ words[suffixes[pending - 1] + offset]
        )
        lcp[pending] += _count_matching_bytes(diff_bits)
        pending = pending[diff_bits == 0]
    return np.minimum(lcp, depth)


def _count_matching_bytes(diff_bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3


def _sort_directly(text: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their 8-byte prefix as an integer, breaking ties on all ``depth`` bytes."""
    prefixes = load_uint64(text)[positions].byteswap()
    order = np.argsort(prefixes)
    positions = positions[order]
    run_lengths = np.diff(run_bounds(prefixes[order]))
    tied = np.flatnonzero(np.repeat(run_lengths > 1, run_lengths))
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    sort_keys = (
        sliding_window_view(padded, depth)[positions[tied]].view(f"S{depth}").ravel()
    )
    positions[tied] = positions[tied][np.argsort(sort_keys, kind="stable")]
    return positions


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, s_suffixes: np.ndarray
) -> np.ndarray:
    """Place sorted S-type suffixes at the bucket ends, then induce L-type ones left to right."""
    bucket_bounds = lengths_to_bounds(np.bincount(text, minlength=256))
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    suffixes = np.zeros(len(text), np.int64)
    suffixes[concat_ranges(bucket_bounds[1:] - s_counts, s_counts)] = s_suffixes
    next_free = bucket_bounds[:-1].copy()
    follows_l_type = np.concatenate([[False], ~is_s_type])

    def place_predecessors(positions: np.ndarray) -> None:
        predecessors = positions[np.flatnonzero(follows_l_type[positions])] - 1
        first_bytes = text[predecessors]
        counts = np.bincount(first_bytes, minlength=256)
        suffixes[concat_ranges(next_free, counts)] = predecessors[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free[:] += counts

    place_predecessors(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_bounds)):
        start = bucket_bounds[byte]
        while start < (stop := next_free[byte]):
            place_predecessors(suffixes[start:stop])
            start = stop
        place_predecessors(suffixes[start : bucket_bounds[byte + 1]])
    return suffixes
