"""Build per-ticker return vectors and convert them to NumPy matrices within a task."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.operators.indicators import filter_valid_returns

DAYS_PER_YEAR = 366


def build_return_vectors(
    silver: DataFrame, year: int | None = None, min_returns: int = 1
) -> DataFrame:
    """Collect each ticker's valid ``returns`` and their epoch ``days`` into date-ordered arrays.

    Array size is bounded by the number of calendar days. Shuffling one row per ticker instead of
    one per bar keeps high fan-out joins cheap.
    """
    by_ticker = filter_valid_returns(silver, year).groupBy("ticker")
    points = F.collect_list(F.struct(F.unix_date("date").alias("day"), "daily_return"))
    series = by_ticker.agg(F.sort_array(points).alias("points"))
    return series.where(F.size("points") >= min_returns).select(
        "ticker",
        F.col("points.day").alias("days"),
        F.col("points.daily_return").alias("returns"),
    )


def filter_comparable_vectors(vectors: DataFrame) -> DataFrame:
    """Drop constant vectors and add a ``fingerprint`` column that identifies duplicates."""
    varying = vectors.where(F.array_min("returns") < F.array_max("returns"))
    return varying.withColumn("fingerprint", fingerprint("days", "returns"))


def fingerprint(*columns: str) -> Column:
    """Return a 128-bit hash of ``columns`` for deduplicating identical series before a search."""
    return F.array(F.xxhash64(F.lit(0), *columns), F.xxhash64(F.lit(1), *columns))


def build_return_matrix(
    vectors: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Pivot returns into a matrix with one row per vector and one column per observed day.

    Return the matrix, with NaN for missing values, and the epoch day of each column.
    """
    column_idx, days = pd.factorize(
        pc.list_flatten(vectors["days"]).to_numpy(), sort=True
    )
    row_idx = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors["days"]).to_numpy()
    )
    matrix = np.full((len(vectors), len(days)), np.nan)
    matrix[row_idx, column_idx] = pc.list_flatten(vectors["returns"]).to_numpy()
    return matrix, days


def build_year_matrix(vectors: pa.Table | pa.RecordBatch, year: int) -> np.ndarray:
    """Pivot one year's vectors like :func:`build_return_matrix`, with a column per calendar day."""
    observed_returns, days = build_return_matrix(vectors)
    matrix = np.full((len(vectors), DAYS_PER_YEAR), np.nan)
    matrix[:, days - np.datetime64(f"{year:04d}-01-01").astype(int)] = observed_returns
    return matrix


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))
