"""Match each ticker's latest price pattern to a similar one in another ticker's history.

A *pattern* is a window of consecutive closes, z-normalized to mean 0 and standard deviation 1.
Historical patterns are clustered into quantizer cells, and each query probes only a few nearby
cells, so the cost scales with the number of bars rather than with tickers times bars.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from barlake.functions.numbers import relative_change
from barlake.operators.ordering import get_top_k_per_group
from barlake.schemas import DATE, DOUBLE, LONG, STRING, build_schema
from barlake.similarity.quantizer import ResidualQuantizer
from barlake.similarity.vectors import fingerprint
from barlake.sources.scratch import materialize

_MATCHES = build_schema(
    ticker=STRING, match_ticker=STRING, match_date=DATE, distance=DOUBLE, forward=DOUBLE
)
_SERIES_PER_STEP = 16
_QUERIES_PER_STEP = 128
_NO_CELL = -1


def find_similar_patterns(
    bars: DataFrame,
    length: int = 30,
    horizon: int = 7,
    cell_size: int = 2000,
    cells_visited: int = 16,
) -> DataFrame:
    """Find a match for each ticker's last ``length`` bars, with its ``horizon``-bar forward return.

    The distance is exact, but the nearest-neighbour search is approximate; increasing
    ``cells_visited`` improves recall. Constant windows cannot be normalized and are skipped.
    """
    series = materialize(_collect_close_series(bars, length, horizon))
    quantizer = _fit_quantizer(series, length, cell_size)
    indexed = materialize(
        _assign_cells(series, quantizer, length, horizon, cells_visited)
    )
    window_columns = _build_window_columns(length, horizon)
    # Add fallback candidates from two tickers to every cell so queries in empty cells get a match.
    fallbacks = (
        _select_first_patterns(indexed)
        .orderBy("ticker")
        .limit(2)
        .select(window_columns)
        .toArrow()
    )

    def find_nearest_in_cell(rows: pa.Table) -> pa.Table:
        is_query = rows["is_query"]
        rows = rows.select(fallbacks.column_names).cast(fallbacks.schema)
        if not len(fallbacks) or not pc.any(is_query).as_py():
            return to_arrow_schema(_MATCHES).empty_table()
        candidates = pa.concat_tables([rows.filter(pc.invert(is_query)), fallbacks])
        return _find_nearest_matches(rows.filter(is_query), candidates, length)

    members = _explode_cell_members(indexed, length, window_columns)
    matches = _group_by_cell(members, 16 * cell_size).applyInArrow(
        find_nearest_in_cell, _MATCHES
    )
    best_match = F.min(
        F.struct("distance", "match_ticker", "match_date", "forward")
    ).alias("best")
    nearest = matches.groupBy("ticker").agg(best_match).select("ticker", "best.*")
    return nearest.select(_MATCHES.names).withColumnRenamed(
        "forward", f"forward_{horizon}"
    )


def _collect_close_series(bars: DataFrame, length: int, horizon: int) -> DataFrame:
    """Collect each ticker's ``dates`` and ``closes`` into arrays and count its historical windows.

    Array size is bounded by the number of calendar days.
    """
    points = F.sort_array(F.collect_list(F.struct("date", "close"))).alias("points")
    n_past = F.greatest(F.size("points") - length - horizon + 1, F.lit(0)).alias(
        "n_past"
    )
    dates = F.col("points.date").alias("dates")
    closes = F.col("points.close").alias("closes")
    series = bars.repartition("ticker").groupBy("ticker").agg(points)
    return series.where(F.size("points") >= length).select(
        "ticker", dates, closes, n_past
    )


def _assign_cells(
    series: DataFrame,
    quantizer: ResidualQuantizer,
    length: int,
    horizon: int,
    n_probes: int,
) -> DataFrame:
    """Add the cell ID of each historical window and the cells to probe for the latest pattern."""

    def get_historical_cells(closes: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(closes, length)
        patterns, is_varying = _normalize_windows(
            windows[: max(len(windows) - horizon, 0)]
        )
        return np.where(is_varying, quantizer.cells(patterns), _NO_CELL)

    def get_probe_cells(closes: np.ndarray) -> np.ndarray:
        (pattern,), (is_varying,) = _normalize_windows(closes[None, -length:])
        return (
            quantizer.cells_around(pattern, n_probes)
            if is_varying
            else np.empty(0, np.int64)
        )

    return series.withColumns(
        {
            "past_cells": _apply_per_series(get_historical_cells),
            "cells_to_visit": _apply_per_series(get_probe_cells),
        }
    )


def _explode_cell_members(
    indexed: DataFrame, length: int, window_columns: list[Column]
) -> DataFrame:
    """Explode into one candidate row per historical pattern and one query row per probed cell."""
    # Keep two tickers per duplicate history: enough for any query, even after excluding its own.
    fingerprinted = indexed.withColumn("fingerprint", fingerprint("closes"))
    candidates = (
        get_top_k_per_group(fingerprinted, ["fingerprint"], ["ticker"], 2)
        .select("*", F.posexplode("past_cells").alias("start", "cell"))
        .where(F.col("cell") != _NO_CELL)
        .select("cell", F.lit(False).alias("is_query"), *window_columns)
    )
    queries = (
        indexed.withColumn("cell", F.explode("cells_to_visit"))
        .withColumn("start", F.size("closes") - length)
        .select("cell", F.lit(True).alias("is_query"), *window_columns)
    )
    return queries.union(candidates)


def _select_first_patterns(indexed: DataFrame) -> DataFrame:
    position = F.array_position(
        F.transform("past_cells", lambda cell: cell != _NO_CELL), True
    )
    return indexed.withColumn("start", position.cast("int") - 1).where(
        F.col("start") >= 0
    )


def _build_window_columns(length: int, horizon: int) -> list[Column]:
    """Build the ticker, closes, end date and forward return columns for the window at ``start``."""
    end_idx = F.col("start") + length - 1
    return [
        F.col("ticker"),
        F.slice("closes", F.col("start") + 1, length).alias("run"),
        F.get("dates", end_idx).alias("date"),
        relative_change(
            F.get("closes", end_idx + horizon), F.get("closes", end_idx)
        ).alias("forward"),
    ]


def _fit_quantizer(series: DataFrame, length: int, cell_size: int) -> ResidualQuantizer:
    """Fit a quantizer on all patterns, targeting ``cell_size`` historical patterns per cell."""

    def extract_patterns(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for start in range(0, len(batch), _SERIES_PER_STEP):
            closes = batch["closes"][start : start + _SERIES_PER_STEP]
            windows = [
                sliding_window_view(row.values.to_numpy(), length) for row in closes
            ]
            patterns, is_varying = _normalize_windows(np.concatenate(windows))
            yield patterns[is_varying]

    n_cells = math.ceil((series.agg(F.sum("n_past")).first()[0] or 1) / cell_size)
    return ResidualQuantizer.fit(
        series.select("closes"), extract_patterns, length, n_cells
    )


def _apply_per_series(get_cells: Callable[[np.ndarray], np.ndarray]) -> Column:
    @F.arrow_udf(ArrayType(LONG))
    def compute_cells(closes: pa.Array) -> pa.Array:
        return pa.array(
            [get_cells(row.values.to_numpy()) for row in closes], pa.list_(pa.int64())
        )

    return compute_cells("closes")


def _group_by_cell(members: DataFrame, max_rows: int) -> GroupedData:
    """Group by cell, salting skewed cells while preserving every query-candidate pair."""
    sides = {"query_part": F.col("is_query"), "candidate_part": ~F.col("is_query")}
    part_counts = [
        F.ceil(F.count_if(side) / max_rows).alias(f"{part}s")
        for part, side in sides.items()
    ]
    cell_sizes = members.groupBy("cell").agg(*part_counts)
    # Materialize so that Spark has size statistics and broadcasts this side only if it is small.
    skewed_cells = materialize(
        cell_sizes.where(F.greatest("query_parts", "candidate_parts") > 1)
    )
    salted = members.join(skewed_cells, "cell", "left")
    for part, side in sides.items():
        n_salts = F.greatest(f"{part}s", F.lit(1))
        salt = F.pmod(F.xxhash64("ticker", "date"), n_salts)
        all_salts = F.sequence(F.lit(0), n_salts - 1)
        salted = salted.withColumn(
            part, F.explode(F.when(side, F.array(salt)).otherwise(all_salts))
        )
    return salted.select(*members.columns, *sides).groupBy("cell", *sides)


def _find_nearest_matches(
    queries: pa.Table, candidates: pa.Table, length: int
) -> pa.Table:
    query_patterns, candidate_patterns = (
        _normalize_windows(_extract_windows(rows, length))[0]
        for rows in (queries, candidates)
    )
    tickers = candidates["ticker"].unique()
    candidate_ticker_ids = pc.index_in(candidates["ticker"], tickers).to_numpy()
    query_ticker_ids = pc.index_in(queries["ticker"], tickers).fill_null(-1).to_numpy()
    match_idx = np.empty(len(query_patterns), dtype=np.int64)
    for start in range(0, len(query_patterns), _QUERIES_PER_STEP):
        batch = slice(start, start + _QUERIES_PER_STEP)
        # All patterns have the same norm, so the nearest one has the largest dot product.
        similarity = query_patterns[batch] @ candidate_patterns.T
        similarity[query_ticker_ids[batch, None] == candidate_ticker_ids] = -np.inf
        match_idx[batch] = similarity.argmax(axis=1)
    matches = candidates.take(match_idx)
    distance = np.linalg.norm(query_patterns - candidate_patterns[match_idx], axis=1)
    columns = [
        queries["ticker"],
        matches["ticker"],
        matches["date"],
        distance,
        matches["forward"],
    ]
    return pa.table(columns, names=_MATCHES.names).filter(
        query_ticker_ids != candidate_ticker_ids[match_idx]
    )


def _extract_windows(rows: pa.Table, length: int) -> np.ndarray:
    return pc.list_flatten(rows["run"]).to_numpy().reshape(-1, length)


def _normalize_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the z-normalized windows and a mask of the non-constant ones."""
    is_varying = (windows != windows[:, :1]).any(axis=1)
    centred = windows - windows.mean(axis=1, keepdims=True)
    std = np.sqrt(np.einsum("ij,ij->i", centred, centred) / windows.shape[1])
    return centred / np.where(is_varying, std, 1)[:, None], is_varying
