"""Probability Jaccard similarity of weighted shingles: sketches, upper bounds and exact values.

The similarity of weights ``x`` and ``y`` is the sum, over shared shingles ``i``, of
``1 / sum_j max(x_j / x_i, y_j / y_i)``. With equal weights it is the plain Jaccard similarity. The
sketch is ProbMinHash (Ertl, "ProbMinHash - A Class of Locality-Sensitive Hash Algorithms for the
(Probability) Jaccard Similarity", 2020).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barlake.llm.arrays import GOLDEN_RATIO_64, mix64, parent_indices, run_bounds
from barlake.llm.words import hash_shingles, hash_words, split_words, count_hashes

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_MAX_BURST = 32
_MATRIX_CELLS = 1 << 21


class WeightedShingles(NamedTuple):
    """Distinct shingle hashes and their weights for a batch of texts, sorted within each text."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def shares(self) -> np.ndarray:
        """Return the weights normalized to sum to 1 within each text."""
        text_idx = parent_indices(self.bounds)
        return self.weights / np.bincount(text_idx, self.weights)[text_idx]


def weigh_shingles(texts: pa.Array, shingle_words: int) -> WeightedShingles:
    """Weight each shingle by ``1 + ln(count)`` so that frequently repeated lines do not dominate."""
    words = split_words(texts)
    shingles, counts, bounds = count_hashes(
        *hash_shingles(hash_words(words), words.bounds, shingle_words)
    )
    return WeightedShingles(shingles, 1 + np.log(counts), bounds)


def compute_sketches(weighted: WeightedShingles, n_registers: int) -> np.ndarray:
    """Compute a ProbMinHash sketch of ``n_registers`` registers for each text.

    Two texts match in a given register with probability equal to their similarity.

    Each shingle seeds a Poisson process with its weight as the rate. Every arrival is assigned to a
    random register, which keeps the earliest shingle. A process stops once its time exceeds the
    latest time in its text's registers, since it can no longer update any of them.
    """
    # Each register packs the high 32 bits of the arrival time and the low 32 of the shingle hash.
    registers = np.full(
        (len(weighted.bounds) - 1, n_registers), np.finfo(float).max
    ).view(np.uint64)
    shingles = weighted.shingles
    rates = weighted.weights
    text_idx = parent_indices(weighted.bounds)
    elapsed, n_drawn = np.zeros(len(shingles)), 0
    while len(shingles):
        burst_size = min(max(n_drawn // 2, 1), _MAX_BURST)
        steps = np.arange(n_drawn + 1, n_drawn + burst_size + 1, dtype=np.uint64)
        draws = mix64(shingles + GOLDEN_RATIO_64 * steps[:, None])
        uniform = ((draws >> 32).view(np.int64) + 0.5) / 2**32
        times = elapsed - np.log(uniform).cumsum(axis=0) / rates
        slots = text_idx * n_registers + (
            (draws & _LOW_32_BITS_MASK) * n_registers >> 32
        ).view(np.int64)
        arrivals = (
            times.view(np.uint64) & ~_LOW_32_BITS_MASK | shingles & _LOW_32_BITS_MASK
        )
        np.minimum.at(registers.ravel(), slots.ravel(), arrivals.ravel())
        max_times = (registers.max(axis=1) | _LOW_32_BITS_MASK).view(float)
        active = np.flatnonzero(times[-1] <= max_times[text_idx])
        shingles = shingles[active]
        rates = rates[active]
        text_idx = text_idx[active]
        elapsed = times[-1][active]
        n_drawn = n_drawn + burst_size
    return registers & _LOW_32_BITS_MASK


def similarity(weighted: WeightedShingles, left_idx: int, right_idx: int) -> float:
    """Compute the exact probability Jaccard similarity of two texts in the batch."""
    left, right = (
        slice(weighted.bounds[i], weighted.bounds[i + 1]) for i in (left_idx, right_idx)
    )
    _, left_shared, right_shared = np.intersect1d(
        weighted.shingles[left],
        weighted.shingles[right],
        assume_unique=True,
        return_indices=True,
    )
    x = weighted.weights[left][left_shared]
    y = weighted.weights[right][right_shared]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    # Sorted by x / y, the max term comes from y for shingles up to i and from x for the rest.
    x_sums = weighted.weights[left].sum() - x.cumsum()
    y_sums = weighted.weights[right].sum() - y.sum() + y.cumsum()
    return float(np.sum(1 / (x_sums / x + y_sums / y)))


def similarity_bounds(weighted: WeightedShingles) -> np.ndarray:
    """Compute pairwise upper bounds on similarity. The bounds are exact for equal weights.

    If shared shingles account for fractions ``f`` and ``g`` of two texts' total weights, their
    similarity is at most ``1 / (1 / f + 1 / g - 1)``.
    """
    n_texts = len(weighted.bounds) - 1
    order = np.argsort(weighted.shingles)
    counts = np.diff(run_bounds(weighted.shingles[order]))
    shared = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    row_idx = parent_indices(weighted.bounds)[shared]
    norm_weights = weighted.shares()[shared]
    col_idx = np.repeat(np.arange(len(counts)), counts)
    overlaps = np.zeros((n_texts, n_texts))
    chunk_size = max(1, min(len(counts), _MATRIX_CELLS // n_texts))
    for start in range(0, len(counts), chunk_size):
        chunk = slice(*np.searchsorted(col_idx, [start, start + chunk_size]))
        matrix = np.zeros((n_texts, chunk_size))
        matrix[row_idx[chunk], col_idx[chunk] - start] = norm_weights[chunk]
        overlaps += matrix @ np.sign(matrix).T
    with np.errstate(divide="ignore"):
        return 1 / (1 / overlaps + 1 / overlaps.T - 1)
