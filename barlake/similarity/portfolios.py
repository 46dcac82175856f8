"""Portfolio analytics for saved dashboard selections."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barlake.operators.indicators import filter_valid_returns
from barlake.operators.selections import (
    salted_join_on_ticker,
    explode_selection_tickers,
    get_selected_bars,
)
from barlake.schemas import DOUBLE, LONG, STRING, build_schema
from barlake.similarity.tiles import Tile, group_by_tile
from barlake.similarity.vectors import build_return_matrix, build_return_vectors

CORRELATIONS = build_schema(
    selection_id=LONG, ticker_a=STRING, ticker_b=STRING, n_days=LONG, correlation=DOUBLE
)
WEIGHTS = build_schema(selection_id=LONG, ticker=STRING, weight=DOUBLE)

_MAX_NEWTON_STEPS = 1000


def compute_selection_growth(
    silver: DataFrame, selections: DataFrame, initial_value: float = 100.0
) -> DataFrame:
    """Compute each selection's daily value as an equal-weighted portfolio, rebalanced daily."""
    daily_returns = (
        get_selected_bars(
            filter_valid_returns(silver), explode_selection_tickers(selections)
        )
        .groupBy("selection_id", "date")
        .agg(
            F.count("*").alias("n_tickers"),
            F.avg("daily_return").alias("portfolio_return"),
        )
    )
    cumulative_window = Window.partitionBy("selection_id").orderBy("date")
    growth = F.product(1 + F.col("portfolio_return")).over(cumulative_window)
    return daily_returns.withColumn("portfolio_value", initial_value * growth)


def compute_selection_correlations(
    silver: DataFrame, selections: DataFrame, min_days: int = 5, block_size: int = 512
) -> DataFrame:
    """Compute each selection's correlation matrix over its date range, one row per ticker pair.

    Selections with more than ``block_size`` tickers are split across multiple tasks.
    """
    empty_table = to_arrow_schema(CORRELATIONS).empty_table()

    def compute_tile_correlations(rows: pa.Table) -> pa.Table:
        selection_id, first_day, last_day = (
            rows[name][0].as_py() for name in ("selection_id", "first_day", "last_day")
        )
        tile = Tile(rows, first_day, last_day)
        tables = [empty_table]
        for first, second, n_days, correlation in tile.pairs(min_days):
            ticker_columns = (
                tile.tickers.take(op(first, second)) for op in (np.minimum, np.maximum)
            )
            ids = np.full(len(first), selection_id)
            columns = [
                ids,
                *ticker_columns,
                n_days,
                pa.array(correlation, from_pandas=True),
            ]
            tables.append(pa.table(columns, schema=empty_table.schema))
        return pa.concat_tables(tables)

    multi_ticker_selections = selections.where(F.array_size("tickers") > 1).withColumns(
        {
            "blocks": F.ceil(F.array_size("tickers") / block_size),
            "first_day": F.coalesce(F.unix_date("start_date"), F.lit(-math.inf)),
            "last_day": F.coalesce(F.unix_date("end_date"), F.lit(math.inf)),
        }
    )
    members = salted_join_on_ticker(
        explode_selection_tickers(multi_ticker_selections),
        build_return_vectors(silver, min_returns=min_days),
    )
    tiles = group_by_tile(members, ["selection_id"], F.col("blocks"))
    return tiles.applyInArrow(compute_tile_correlations, CORRELATIONS)


def compute_selection_risk_parity(
    silver: DataFrame,
    selections: DataFrame,
    year: int,
    min_returns: int = 120,
    ridge: float = 1e-4,
) -> DataFrame:
    """Compute risk parity (equal risk contribution) weights for each selection in ``year``.

    Risk is measured by the Gram matrix of returns, plus ``ridge`` on the diagonal so that the
    solution is unique even for constant or identical series. Group size is bounded by the ticker
    list of a single input row.
    """

    def compute_weights(members: pa.Table) -> pa.Table:
        members = members.sort_by("ticker")
        weights = _solve_risk_parity_weights(
            np.nan_to_num(build_return_matrix(members)[0]), ridge
        )
        return members.select(["selection_id", "ticker"]).append_column(
            "weight", [weights]
        )

    selection_tickers = explode_selection_tickers(selections).select(
        "selection_id", "ticker"
    )
    members = salted_join_on_ticker(
        selection_tickers, build_return_vectors(silver, year, min_returns)
    )
    return members.groupBy("selection_id").applyInArrow(compute_weights, WEIGHTS)


def _solve_risk_parity_weights(returns: np.ndarray, ridge: float) -> np.ndarray:
    """Minimize ``x'Cx / 2 - sum(log x)`` by damped Newton steps (Spinu, 2013), then normalize.

    ``C`` is ``returns @ returns.T + ridge * I``, but is never built when tickers outnumber days.
    """

    def apply_risk_matrix(x: np.ndarray) -> np.ndarray:
        return returns @ (x @ returns) + ridge * x

    x = 1 / np.sqrt((returns**2).sum(axis=1) + ridge)
    x *= np.sqrt(len(x) / (x @ apply_risk_matrix(x)))
    for _ in range(_MAX_NEWTON_STEPS):
        step = _solve_diagonal_plus_gram(
            ridge + x**-2, returns, apply_risk_matrix(x) - 1 / x
        )
        max_relative_step = abs(step / x).max()
        x -= step / (1 + max_relative_step)
        if max_relative_step < 1e-7:
            return x / x.sum()
    raise ArithmeticError("the risk parity weights did not converge")


def _solve_diagonal_plus_gram(
    diagonal: np.ndarray, matrix: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Solve ``(diag(diagonal) + matrix @ matrix.T) y = b`` in the matrix's smaller dimension."""
    n_tickers, n_days = matrix.shape
    if n_tickers <= n_days:
        return np.linalg.solve(np.diag(diagonal) + matrix @ matrix.T, b)
    scaled = matrix / diagonal[:, None]
    return b / diagonal - scaled @ np.linalg.solve(
        np.eye(n_days) + matrix.T @ scaled, b @ scaled
    )
