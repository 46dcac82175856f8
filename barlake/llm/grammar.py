"""Re-Pair grammar compression of one shard of token ids.

Frequent pairs of adjacent symbols are iteratively replaced by new symbols (Larsson and Moffat,
"Off-line Dictionary-Based Compression", 2000). Each pass replaces all pairs that meet a frequency
threshold, preferring the more frequent pair where two overlap. The threshold decreases each pass.
"""

from typing import NamedTuple

import numpy as np

from barlake.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    run_bounds,
)

# Storing a rule costs as much as four symbols, and each use saves one.
MIN_USES = 5
# Stop once a pass at the minimum threshold saves no more than this fraction of the symbols.
_MIN_SAVING = 0.01


class Grammar(NamedTuple):
    """A Re-Pair grammar. Symbols below ``len(alphabet)`` are terminals; the rest index the rules."""

    alphabet: np.ndarray
    rules: np.ndarray  # left and right symbol of each rule
    lengths: np.ndarray  # number of token ids each symbol expands to
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only symbols that overlap the range."""
        bounds = lengths_to_bounds(self.lengths[self.sequence])
        first = np.searchsorted(bounds, start, "right") - 1
        last = np.searchsorted(bounds, stop)
        symbols = self.sequence[first:last]
        offsets = bounds[first:last] - bounds[first]
        buffer = np.zeros(bounds[last] - bounds[first], self.sequence.dtype)
        buffer[offsets] = symbols
        left_symbols, right_symbols = self.rules.T.copy()
        while len(offsets := offsets[np.flatnonzero(symbols >= len(self.alphabet))]):
            rule_idx = buffer[offsets].astype(np.int64) - len(self.alphabet)
            left = left_symbols[rule_idx]
            offsets = np.concatenate([offsets, offsets + self.lengths.take(left)])
            buffer[offsets] = symbols = np.concatenate([left, right_symbols[rule_idx]])
        return self.alphabet.take(buffer[start - bounds[first] : stop - bounds[first]])

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize each field as little-endian integers, using 16-bit symbols when they fit."""
        symbol_dtype = _symbol_dtype(len(self.lengths))
        return {
            "alphabet": self.alphabet.astype("<u4").tobytes(),
            "rules": self.rules.astype(symbol_dtype).tobytes(),
            "lengths": self.lengths.astype("<u4").tobytes(),
            "sequence": self.sequence.astype(symbol_dtype).tobytes(),
        }

    @classmethod
    def from_bytes(cls, fields: dict[str, bytes]) -> "Grammar":
        """Deserialize a grammar from the output of :meth:`to_bytes`."""
        lengths = np.frombuffer(fields["lengths"], "<u4")
        symbol_dtype = _symbol_dtype(len(lengths))
        return cls(
            np.frombuffer(fields["alphabet"], "<u4"),
            np.frombuffer(fields["rules"], symbol_dtype).reshape(-1, 2),
            lengths,
            np.frombuffer(fields["sequence"], symbol_dtype),
        )


def compress(token_ids: np.ndarray, min_uses: int = MIN_USES) -> Grammar:
    """Compress ``token_ids`` into a grammar whose rules each replace at least ``min_uses`` pairs."""
    is_used = np.bincount(token_ids) > 0
    alphabet = np.flatnonzero(is_used).astype(np.uint32)
    sequence = (np.cumsum(is_used) - 1).astype(np.uint32).take(token_ids)
    rules = []
    lengths = np.ones(len(alphabet), np.uint32)
    min_count = max(min_uses, len(token_ids) // 1024)
    while True:
        sequence, new_rules = _replace_pairs(
            sequence, len(lengths), min_count, min_uses
        )
        rules.append(new_rules.pairs)
        lengths = np.concatenate(
            [lengths, lengths[new_rules.pairs].sum(axis=1, dtype=np.uint32)]
        )
        if min_count == min_uses and new_rules.uses <= _MIN_SAVING * len(sequence):
            return Grammar(alphabet, np.concatenate(rules), lengths, sequence)
        min_count = max(min_uses, min_count // 6)


class _NewRules(NamedTuple):
    pairs: np.ndarray
    uses: int


def _symbol_dtype(n_symbols: int) -> str:
    return "<u2" if n_symbols <= 1 << 16 else "<u4"


def _replace_pairs(
    sequence: np.ndarray, n_symbols: int, min_count: int, min_uses: int
) -> tuple[np.ndarray, _NewRules]:
    """Replace pairs seen at least ``min_count`` times with new symbols starting at ``n_symbols``."""
    pair_type = np.uint32 if n_symbols <= 1 << 16 else np.uint64
    pairs = sequence[:-1].astype(pair_type) * pair_type(n_symbols) + sequence[1:]
    frequent = _frequent_pairs(pairs, min_count)
    ranks = _rank_pairs(pairs, frequent)
    selected = ranks > 0
    selected[1:] &= ranks[1:] >= ranks[:-1]
    selected[:-1] &= ranks[:-1] >= ranks[1:]
    # Selected pairs can only overlap within a run of one symbol, so drop alternate pairs there.
    overlapping = np.flatnonzero(selected[1:] & selected[:-1]) + 1
    runs = run_bounds(overlapping - np.arange(len(overlapping)))
    selected[overlapping[concat_ranges(0, np.diff(runs)) % 2 == 0]] = False

    offsets = np.flatnonzero(selected)
    pair_idx = ranks[offsets] - 1
    meets_min_uses = np.bincount(pair_idx, minlength=len(frequent)) >= min_uses
    offsets = offsets[meets_min_uses[pair_idx]]
    pair_idx = pair_idx[meets_min_uses[pair_idx]]
    sequence[offsets] = (n_symbols - 1 + np.cumsum(meets_min_uses))[pair_idx]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[offsets + 1] = False
    new_pairs = np.column_stack(np.divmod(frequent[meets_min_uses], n_symbols)).astype(
        np.uint32
    )
    return sequence[np.flatnonzero(keep_mask)], _NewRules(new_pairs, len(offsets))


def _frequent_pairs(pairs: np.ndarray, min_count: int) -> np.ndarray:
    """Return the distinct pairs that occur at least ``min_count`` times, by ascending frequency.

    Ties are broken by hash, so a third of the pairs in a repeated passage outrank both neighbours.
    """
    sorted_pairs = np.sort(pairs)
    shifted = sorted_pairs[min_count - 1 :]
    repeats = shifted[shifted == sorted_pairs[: len(shifted)]]
    runs = run_bounds(repeats)
    distinct = repeats[runs[:-1]]
    return distinct[np.lexsort([mix64(distinct.astype(np.uint64)), np.diff(runs)])]


def _rank_pairs(pairs: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based index in ``frequent``, or 0 if it is absent.

    If two frequent pairs collide in the hash table, the rarer gets 0 and is left for a later pass.
    """
    key_bits = 8 * pairs.itemsize
    table_bits = len(frequent).bit_length() + 3
    multiplier = pairs.dtype.type(GOLDEN_RATIO_64 >> (64 - key_bits))
    table = np.zeros(1 << table_bits, np.int32)
    frequent_ranks = np.arange(1, len(frequent) + 1, dtype=np.int32)
    np.maximum.at(
        table, frequent * multiplier >> (key_bits - table_bits), frequent_ranks
    )
    ranks = table.take((pairs * multiplier >> (key_bits - table_bits)).astype(np.int64))
    return ranks * (np.insert(frequent, 0, 0).take(ranks) == pairs)
