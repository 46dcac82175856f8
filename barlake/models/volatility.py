"""Volatility forecasting: a pooled regression across tickers and per-ticker GARCH models."""

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.windows import ticker_window, expanding_window, trailing_window
from barlake.models.features import (
    MIN_MOVE,
    Forecast,
    LinearScore,
    clamp,
    mean_abs_return,
)
from barlake.operators.indicators import (
    FAST,
    MAX_VALID_RETURN,
    SLOW,
    filter_valid_returns,
)
from barlake.operators.ordering import median_of_ranked, rank_rows
from barlake.operators.series import Columns, apply_per_ticker
from barlake.schemas import BAR_KEY, DOUBLE, LONG, build_schema
from barlake.sources.scratch import materialize

_GARCH_FIT_SCHEMA = build_schema(
    n_returns=LONG,
    mean_square=DOUBLE,
    alpha=DOUBLE,
    beta=DOUBLE,
    log_likelihood=DOUBLE,
    next_volatility=DOUBLE,
)
_GARCH_GRID = np.arange(100) / 100
# Alphas at which to probe the likelihood, as fractions of the maximum alpha allowed by each beta.
_PROBED_SHARES = (0, 0.1, 0.25, 0.45, 0.62, 0.77, 0.9, 1)


def forecast_volatility(daily: DataFrame, test_year: int) -> Forecast:
    """Forecast the volatility of the next seven bars for each bar in ``test_year``.

    Fits a log-log regression on current volatility and short-, medium- and long-run mean absolute
    returns, using bars whose label is known before the test year. Outlier labels caused by bad
    ticks or stale prices are excluded from training but included in evaluation. Each bar's
    trailing volatilities serve as baselines.
    """
    features = {
        "own_volatility": _clamped_log(F.col("volatility_7")),
        "short_run": _clamped_log(mean_abs_return(trailing_window(FAST))),
        "medium_run": _clamped_log(mean_abs_return(trailing_window(SLOW))),
        "long_run": _clamped_log(mean_abs_return(expanding_window())),
    }
    label_columns = {
        "actual": F.lead("volatility_7", FAST).over(ticker_window()),
        "outcome_year": F.lead("year", FAST).over(ticker_window()),
    }
    baselines = ["volatility_7", "volatility_30"]
    actual = F.col("actual")
    dataset = materialize(
        daily.withColumns(features | label_columns)
        .filter(actual.isNotNull() & F.col("volatility_7").isNotNull())
        .filter(F.col("year") <= test_year)
        .select("ticker", "date", "year", *baselines, *features, *label_columns)
    )
    has_valid_label = actual.between(MIN_MOVE, MAX_VALID_RETURN / 2)
    train_df = dataset.filter((F.col("outcome_year") < test_year) & has_valid_label)
    estimator = LinearRegression(regParam=1.0, solver="normal")
    fitted_model = LinearScore.fit(estimator, train_df, list(features), F.log(actual))
    model = fitted_model or LinearScore(weights={"medium_run": 1.0})

    test_df = dataset.filter(F.col("year") == test_year)
    predictions = test_df.withColumn("forecast", F.exp(model.column()))
    errors = (
        predictions.withColumnRenamed("forecast", "model")
        .unpivot([*BAR_KEY, "actual"], ["model", *baselines], "predictor", "value")
        .select(*BAR_KEY, "predictor", F.abs(F.col("value") - actual).alias("error"))
    )
    median_error = median_of_ranked("error").alias("median_absolute_error")
    ranked = rank_rows(errors, ["predictor"], ["error", *BAR_KEY])
    metrics = ranked.groupBy("predictor").agg(
        F.count("*").alias("n_rows"), median_error
    )
    return Forecast(
        model, predictions.select("ticker", "date", "actual", "forecast"), metrics
    )


def _clamped_log(value: Column) -> Column:
    return F.log(clamp(value, MIN_MOVE, MAX_VALID_RETURN / 2))


def fit_garch(silver: DataFrame, min_returns: int = 250) -> DataFrame:
    """Fit a GARCH(1, 1) model per ticker and forecast next-day volatility.

    Uses variance targeting: the long-run variance is fixed at the mean squared return. The
    likelihood often has several local maxima, so a grid search covers every stationary pair of
    ``alpha`` and ``beta`` in steps of 0.01.
    """

    def fit_ticker(daily_return: np.ndarray) -> Columns | None:
        mean_square = np.mean(daily_return**2)
        if len(daily_return) < min_returns or mean_square == 0:
            return None
        shocks = daily_return**2 / mean_square
        decayed_sums = _decayed_excess(shocks)
        alpha_idx, beta_idx = _maximise_likelihood(
            shocks.astype(np.float32), decayed_sums[:, :-1].astype(np.float32)
        )
        variance = mean_square * (1 + _GARCH_GRID[alpha_idx] * decayed_sums[beta_idx])
        log_likelihood = -0.5 * np.sum(
            np.log(variance[:-1]) + daily_return**2 / variance[:-1]
        )
        parameters = (mean_square, _GARCH_GRID[alpha_idx], _GARCH_GRID[beta_idx])
        values = (len(shocks), *parameters, log_likelihood, np.sqrt(variance[-1]))
        return {name: [value] for name, value in zip(_GARCH_FIT_SCHEMA.names, values)}

    return apply_per_ticker(
        filter_valid_returns(silver), ["daily_return"], fit_ticker, _GARCH_FIT_SCHEMA
    )


def _decayed_excess(shocks: np.ndarray) -> np.ndarray:
    """Sum the prior ``shock - 1`` values for each beta and day, with a daily decay factor of beta.

    For any alpha, the ratio of conditional to long-run variance is 1 + alpha times this sum. The
    summed span doubles on each iteration, which avoids a Python loop over the days.
    """
    decayed_sums = np.tile(np.r_[0.0, shocks - 1], (len(_GARCH_GRID), 1))
    span = 1
    while span < decayed_sums.shape[1]:
        decayed_sums[:, span:] += _GARCH_GRID[:, None] ** span * decayed_sums[:, :-span]
        span *= 2
    return decayed_sums


def _maximise_likelihood(
    shocks: np.ndarray, decayed_sums: np.ndarray
) -> tuple[int, int]:
    """Return the grid indices of the maximum-likelihood alpha and beta, with alpha + beta < 1.

    Grid points whose lower bound exceeds the loss of a good initial candidate are pruned.
    """

    def compute_losses(alpha_idx: np.ndarray, beta_idx: np.ndarray) -> np.ndarray:
        variance = (
            1
            + _GARCH_GRID[alpha_idx, None].astype(decayed_sums.dtype)
            * decayed_sums[beta_idx]
        )
        return (np.log(variance) + shocks / variance).sum(axis=1)

    lower_bounds = _loss_lower_bounds(shocks, decayed_sums)
    upper_bound = compute_losses(
        lower_bounds.argmin(axis=0), np.arange(len(decayed_sums))
    ).min()
    # Bounds are tight at the probes, so add a tolerance to stop rounding from pruning the optimum.
    alpha_idx, beta_idx = np.nonzero(lower_bounds <= upper_bound + 1e-4 * len(shocks))
    best_idx = compute_losses(alpha_idx, beta_idx).argmin()
    return alpha_idx[best_idx], beta_idx[best_idx]


def _loss_lower_bounds(shocks: np.ndarray, decayed_sums: np.ndarray) -> np.ndarray:
    """Compute a lower bound on ``sum(log(variance)) + sum(shocks / variance)`` per alpha and beta.

    The first sum is concave in alpha, so it lies above its chords between the probed alphas. The
    second is convex, so it lies above its tangents at those points.
    """
    max_alphas = _GARCH_GRID[::-1]
    probes = np.outer(_PROBED_SHARES, max_alphas)
    concave, convex, slopes = np.empty((3, *probes.shape))
    for i, alphas in enumerate(probes.astype(decayed_sums.dtype)):
        variance = 1 + alphas[:, None] * decayed_sums
        scaled_shocks = shocks / variance
        concave[i], convex[i] = np.log(variance).sum(axis=1), scaled_shocks.sum(axis=1)
        slopes[i] = -np.einsum("ij,ij->i", scaled_shocks / variance, decayed_sums)
    chords = np.transpose(
        [np.interp(_GARCH_GRID, *curve) for curve in zip(probes.T, concave.T)]
    )
    tangents = (convex + slopes * (_GARCH_GRID[:, None, None] - probes)).max(axis=1)
    return np.where(_GARCH_GRID[:, None] <= max_alphas, chords + tangents, np.inf)
