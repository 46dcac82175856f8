"""Compute exact correlations within ticker groups using block matrix multiplication.

Pairs are never materialized by a join. Each group is split into blocks, and each pair of blocks
forms a *tile*. A task multiplies the tile's matrices and keeps only the results its job needs, so
a group of any size is distributed across tasks with bounded memory.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from barlake.similarity.vectors import lists_to_matrix, build_return_matrix

BLOCK_SIZE = 4096
_MIN_BLOCK_SIZE = 128
_ROWS_PER_STEP = 256
# A variance below this fraction of its sum of squares suffers from catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-6


class CorrelationPairs(NamedTuple):
    """Pairs of row indices in a tile, with their overlapping day counts and correlations."""

    first: np.ndarray
    second: np.ndarray
    n_days: np.ndarray
    correlation: np.ndarray


def choose_block_count(
    spark: SparkSession, n_tickers: int, block_size: int = BLOCK_SIZE
) -> int:
    """Choose a block count for a single group that yields enough tiles to use every core."""
    parallelism_target = math.ceil(2 * math.sqrt(spark.sparkContext.defaultParallelism))
    capped_target = min(parallelism_target, n_tickers // _MIN_BLOCK_SIZE)
    return max(1, capped_target, math.ceil(n_tickers / block_size))


def group_by_tile(
    vectors: DataFrame, group_keys: list[str], n_blocks: Column
) -> GroupedData:
    """Hash rows into ``n_blocks`` blocks, replicate them to their tiles and group by tile."""
    block = F.col("block")
    other_block = F.col("other_block")
    return (
        vectors.withColumn("block", F.pmod(F.xxhash64("ticker"), n_blocks))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {
                "tile_row": F.least(block, other_block),
                "tile_column": F.greatest(block, other_block),
            }
        )
        .groupBy(*group_keys, "tile_row", "tile_column")
    )


class Tile:
    """One group produced by :func:`group_by_tile`, with its rows sorted by ticker.

    Rows from an LSH search list their buckets in earlier hash tables as ``earlier_codes``. Pairs
    that already collided in one of those are skipped, so each pair is emitted by only one tile.
    """

    def __init__(
        self, rows: pa.Table, first_day: float = -math.inf, last_day: float = math.inf
    ):
        rows = rows.sort_by("ticker")
        matrix, days = build_return_matrix(rows)
        self.rows, self.tickers = rows, rows["ticker"]
        self._returns = matrix[:, (days >= first_day) & (days <= last_day)]
        block = rows["block"].to_numpy()
        row = rows["tile_row"][0].as_py()
        column = rows["tile_column"][0].as_py()
        self._left = np.flatnonzero(block == row)
        self._right = np.flatnonzero(block == column)
        self._is_diagonal = row == column
        self._earlier_codes = []
        if "earlier_codes" in rows.column_names:
            self._earlier_codes = lists_to_matrix(rows["earlier_codes"]).T

    def pairs(
        self, min_days: int, min_correlation: float | None = None
    ) -> Iterator[CorrelationPairs]:
        """Yield each qualifying pair once, in batches. A constant series has NaN correlation."""
        if self._returns.shape[1] < min_days:
            return
        is_present, values = _centre_returns(self._returns)
        moments = np.stack([is_present, values, values**2])
        right_moments = moments[:, self._right]
        for start in range(0, len(self._left), _ROWS_PER_STEP):
            offset = start if self._is_diagonal else 0
            left = self._left[start : start + _ROWS_PER_STEP]
            right = self._right[offset:]
            n_days, correlation, is_unstable = _correlate(
                moments[:, left], right_moments[:, offset:]
            )
            pair_mask = n_days >= min_days
            if self._is_diagonal:
                pair_mask &= left[:, None] < right
            for i, j in zip(*np.nonzero(pair_mask & is_unstable)):
                correlation[i, j] = _correlate_pair(self._returns[[left[i], right[j]]])
            if min_correlation is not None:
                pair_mask &= correlation >= min_correlation
            i, j = np.nonzero(pair_mask)
            for codes in self._earlier_codes:
                is_new = codes[left[i]] != codes[right[j]]
                i, j = i[is_new], j[is_new]
            yield CorrelationPairs(
                left[i], right[j], n_days[i, j].astype(np.int64), correlation[i, j]
            )


def _centre_returns(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of non-missing values and the centred returns, with missing values set to 0.

    Each row is centred on its value nearest the mean, rather than on the mean itself, so that a
    constant row becomes exactly 0.
    """
    is_present = ~np.isnan(returns)
    means = np.nansum(returns, axis=1) / is_present.sum(axis=1).clip(min=1)
    nearest = np.where(is_present, abs(returns - means[:, None]), np.inf).argmin(axis=1)
    centres = np.take_along_axis(returns, nearest[:, None], axis=1)
    return is_present, np.where(is_present, returns - centres, 0.0)


def _correlate(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute pairwise Pearson correlations over overlapping days.

    Return the overlapping day counts, the correlations and a mask of numerically unstable pairs.
    """
    (x_mask, x, x_squared), (y_mask, y, y_squared) = left, right.transpose(0, 2, 1)
    n_days = x_mask @ y_mask
    x_sum = x @ y_mask
    y_sum = x_mask @ y
    x_sum_sq = x_squared @ y_mask
    y_sum_sq = x_mask @ y_squared
    with np.errstate(invalid="ignore", divide="ignore"):
        x_sq_dev = x_sum_sq - x_sum**2 / n_days
        y_sq_dev = y_sum_sq - y_sum**2 / n_days
        correlation = (x @ y - x_sum * y_sum / n_days) / np.sqrt(x_sq_dev * y_sq_dev)
    is_unstable = (x_sq_dev < _CANCELLATION_THRESHOLD * x_sum_sq) | (
        y_sq_dev < _CANCELLATION_THRESHOLD * y_sum_sq
    )
    return n_days, correlation.clip(-1, 1), is_unstable


def _correlate_pair(pair: np.ndarray) -> float:
    overlap = pair[:, ~np.isnan(pair).any(axis=0)]
    return np.corrcoef(overlap)[0, 1] if np.ptp(overlap, axis=1).all() else np.nan
