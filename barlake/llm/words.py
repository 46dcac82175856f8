"""Word tokenization, hashing and shingling for batches of texts.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barlake.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    load_uint64,
    keep_first_bytes,
    flatten_bytes,
    mix64,
    parent_indices,
    concat_ranges,
    run_bounds,
)

SHINGLE_WORDS = 5

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


class Words(NamedTuple):
    """Tokenized texts in one byte buffer, with a single space before and after each word."""

    line: np.ndarray
    spaces: np.ndarray  # word i lies between spaces[i] and spaces[i + 1]
    bounds: np.ndarray  # text i spans word indices [bounds[i], bounds[i + 1])


def split_words(texts: pa.Array) -> Words:
    """Split ``texts`` into normalized words, treating null as empty."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    data, bounds = flatten_bytes(padded)
    normalized = np.frombuffer(
        b" " + data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    keep_mask = normalized != _SPACE
    word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:])
    keep_mask[0] = keep_mask[word_ends + 1] = True
    buffer = normalized[keep_mask]
    return Words(
        buffer, np.flatnonzero(buffer == _SPACE), np.searchsorted(word_ends, bounds)
    )


def hash_words(words: Words) -> np.ndarray:
    """Return a 64-bit hash of each full word."""
    starts = words.spaces[:-1] + 1
    lengths = np.diff(words.spaces) - 1
    uint64_view = load_uint64(words.line)
    hashes = keep_first_bytes(uint64_view[starts], lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_blocks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_blocks)
    offsets = 8 * concat_ranges(1, n_blocks)
    blocks = keep_first_bytes(
        uint64_view[starts[word_idx] + offsets], lengths[word_idx] - offsets
    )
    np.add.at(
        hashes, word_idx, mix64(blocks + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    )
    return mix64(hashes)


def hash_shingles(
    hashes: np.ndarray, bounds: np.ndarray, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Combine word hashes into ``width``-word shingle hashes; return them with per-text bounds.

    A non-empty text with fewer than ``width`` words produces one shingle.
    """
    n_words = np.diff(bounds)
    starts = bounds[:-1] + width * np.arange(len(n_words))
    size = len(hashes) + width * len(n_words)
    padded = np.zeros(size + width, np.uint64)
    padded[concat_ranges(starts, n_words)] = hashes
    shingles = np.zeros(size, np.uint64)
    for offset in range(width):
        shingles *= GOLDEN_RATIO_64
        shingles += padded[offset : offset + size]
    counts = count_windows(n_words, width)
    return mix64(shingles[concat_ranges(starts, counts)]), lengths_to_bounds(counts)


def count_windows(n_words: np.ndarray, width: int) -> np.ndarray:
    """Count the sliding windows of ``width`` words per text; a shorter text with words has one."""
    return np.maximum(n_words - width + 1, np.minimum(n_words, 1))


def count_hashes(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct hashes, their counts, and the per-text bounds."""
    sorted_hashes = hashes.copy()
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        sorted_hashes[start:stop].sort()
    runs = run_bounds(sorted_hashes, parent_indices(bounds))
    return sorted_hashes[runs[:-1]], np.diff(runs), np.searchsorted(runs, bounds)
