"""Market-wide volatility regime detection."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.models.features import mean_abs_return
from barlake.operators.indicators import has_valid_return
from barlake.schemas import DATE, DOUBLE, INT, LONG, STRING, build_schema
from barlake.sources.table import create_empty_df

REGIME_SCHEMA = build_schema(
    date=DATE,
    n_returns=LONG,
    market_return=DOUBLE,
    stress=DOUBLE,
    p_turbulent=DOUBLE,
    regime=STRING,
    spell=INT,
)

# Variance of one ticker's absolute return divided by its mean, assuming roughly normal returns.
_SINGLE_MOVE_VARIANCE = np.pi / 2 - 1
_STRESS_RANGE = (0.1, 10.0)
_MIN_VARIANCE = 1e-4
_MAX_ITERATIONS = 5000
# Cap each day's likelihood ratio, because real data has heavier tails than a Gaussian.
_MAX_ODDS_PER_DAY = 200


def detect_volatility_regimes(silver: DataFrame) -> DataFrame:
    """Label each date ``calm`` or ``turbulent`` and number the consecutive runs of a regime.

    Daily ``stress`` is the average of absolute returns, each scaled by its ticker's mean absolute
    return, so it does not depend on which tickers trade that day. Spark aggregates the bars to one
    row per date, and a two-state hidden Markov model is fitted to that small series on the driver.
    Labels use the full history, so they are retrospective and must not be treated as forecasts.
    """
    valid_return = F.when(has_valid_return(), F.col("daily_return"))
    daily_stats = (
        silver.withColumn(
            "size", F.abs(valid_return) / mean_abs_return(Window.partitionBy("ticker"))
        )
        .groupBy("date")
        .agg(
            F.count(valid_return).alias("n_returns"),
            F.avg(valid_return).alias("market_return"),
            F.avg("size").alias("stress"),
        )
        .toArrow()
        .sort_by("date")
    )
    if not len(daily_stats):
        return create_empty_df(silver.sparkSession, REGIME_SCHEMA)
    log_stress = np.log(
        daily_stats["stress"].fill_null(1.0).to_numpy().clip(*_STRESS_RANGE)
    )
    # Downweight days with few returns; a day with none gets effectively zero weight.
    noise_var = _SINGLE_MOVE_VARIANCE / daily_stats["n_returns"].to_numpy().clip(
        min=1e-6
    )
    p_turbulent = _high_state_probability(log_stress, noise_var)
    is_turbulent = p_turbulent > 0.5
    run_ids = np.r_[1, np.diff(is_turbulent)].cumsum(dtype=np.int32)
    regime_cols = [p_turbulent, np.where(is_turbulent, "turbulent", "calm"), run_ids]
    labelled = pa.table([*daily_stats.columns, *regime_cols], names=REGIME_SCHEMA.names)
    return silver.sparkSession.createDataFrame(labelled, REGIME_SCHEMA)


def _high_state_probability(values: np.ndarray, noise_var: np.ndarray) -> np.ndarray:
    """Fit a two-state Gaussian HMM with Baum-Welch and return the high-mean state's posterior.

    Each observation adds its own known variance, ``noise_var``, to the state variance.
    """
    values = values[:, None]
    noise_var = noise_var[:, None]
    overall_mean = np.average(values, weights=1 / noise_var)
    overall_var = np.average((values - overall_mean) ** 2, weights=1 / noise_var)
    if overall_var < _MIN_VARIANCE:
        return np.zeros(len(values))
    means = overall_mean + np.sqrt(overall_var) * np.array([-0.5, 1.0])
    variances = np.full(2, overall_var)
    transitions = np.array([[0.95, 0.05], [0.05, 0.95]])
    for _ in range(_MAX_ITERATIONS):
        total_var = variances + noise_var
        log_density = -0.5 * (np.log(total_var) + (values - means) ** 2 / total_var)
        likelihoods = np.exp(log_density - log_density.max(axis=1, keepdims=True))
        posteriors, transition_counts = _smooth_states(
            likelihoods.clip(min=1 / _MAX_ODDS_PER_DAY), transitions
        )
        # Laplace smoothing keeps every transition probability above zero.
        transitions = (transition_counts + 1) / (transition_counts + 1).sum(
            axis=1, keepdims=True
        )
        weights = posteriors / total_var + np.finfo(float).tiny
        prev_means = means
        means = (weights * values).sum(axis=0) / weights.sum(axis=0)
        excess_var = np.average(
            (values - means) ** 2 - noise_var, axis=0, weights=weights / total_var
        )
        variances = excess_var.clip(min=_MIN_VARIANCE)
        if abs(means - prev_means).max() < 1e-5:
            return posteriors[:, means.argmax()]
    raise ArithmeticError(f"the regimes did not converge in {_MAX_ITERATIONS} passes")


def _smooth_states(
    likelihoods: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward and return daily state posteriors and expected transition counts."""
    forward = np.empty_like(likelihoods)
    backward = np.ones_like(likelihoods)
    prior = np.full(2, 0.5)
    for day, likelihood in enumerate(likelihoods):
        forward[day] = prior * likelihood / (prior @ likelihood)
        prior = forward[day] @ transitions
    for day in range(len(likelihoods) - 1, 0, -1):
        message = transitions @ (likelihoods[day] * backward[day])
        backward[day - 1] = message / message.sum()
    posteriors = forward * backward
    pair_posteriors = (
        forward[:-1, :, None] * transitions * (likelihoods * backward)[1:, None, :]
    )
    transition_counts = (
        pair_posteriors / pair_posteriors.sum(axis=(1, 2), keepdims=True)
    ).sum(axis=0)
    return posteriors / posteriors.sum(axis=1, keepdims=True), transition_counts
