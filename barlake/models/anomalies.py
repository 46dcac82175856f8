"""Anomaly scoring to prioritise bars for manual review."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.numbers import relative_change
from barlake.functions.windows import previous_close
from barlake.models.features import clamp
from barlake.schemas import PRICES
from barlake.sources.scratch import materialize

# The features to score, each with a floor on its estimated standard deviation.
_MIN_SPREADS = {"return": 0.005, "gap": 0.005, "range": 0.005, "volume": 0.1}
_IQR_PER_STDDEV = 1.349
_MAX_INLIER_DEVIATIONS = 4.0
_MAX_DEVIATIONS = 100.0


def score_bars(silver: DataFrame, review_threshold: float = 10.0) -> DataFrame:
    """Compute each bar's ``anomaly_score`` and ``main_cause``, and flag scores above the threshold.

    Return, opening gap, range and volume are converted to robust z-scores per ticker. The daily
    peer mean is subtracted, so market-wide moves are not flagged. The score is the Mahalanobis
    distance of the residuals, with the covariance estimated from all inliers. An invalid bar, such
    as one with its high below its low, scores at least 100.
    """
    z_scores = materialize(_compute_robust_z_scores(silver))
    z_cols = [F.col(f"{name}_z") for name in _MIN_SPREADS]
    residuals = _subtract_peer_mean(z_scores)
    whitening = np.linalg.inv(
        np.linalg.cholesky(_estimate_inlier_covariance(residuals, z_cols))
    )
    whitened = [
        sum(value * weight for value, weight in zip(z_cols, row))
        for row in whitening.tolist()
    ]
    penalty = F.when(F.col("is_impossible"), _MAX_DEVIATIONS).otherwise(0.0)
    causes = [
        F.struct(F.abs(value), F.lit(name)) for value, name in zip(z_cols, _MIN_SPREADS)
    ]
    cause = F.when(F.col("is_impossible"), "impossible").otherwise(
        F.greatest(*causes)["col2"]
    )
    scored = residuals.select(
        "ticker",
        "date",
        *z_cols,
        (F.sqrt(sum(value * value for value in whitened)) + penalty).alias(
            "anomaly_score"
        ),
        cause.alias("main_cause"),
    )
    return scored.withColumn("needs_review", F.col("anomaly_score") > review_threshold)


def _compute_robust_z_scores(silver: DataFrame) -> DataFrame:
    """Standardise each feature using its per-ticker median and interquartile range."""
    features = {
        "return": F.col("daily_return"),
        "gap": relative_change(F.col("open"), previous_close()),
        "range": F.try_divide("price_range", F.abs("close")),
        "volume": F.log1p(F.greatest("volume", F.lit(0))),
    }
    is_impossible = (
        (F.least(*PRICES) <= 0)
        | (F.least(*PRICES) < F.col("low"))
        | (F.greatest(*PRICES) > F.col("high"))
        | (F.col("volume") < 0)
    )
    quartiles = {
        f"{name}_q": F.percentile(name, [0.25, 0.5, 0.75]).over(
            Window.partitionBy("ticker")
        )
        for name in features
    }

    def compute_z_score(name: str) -> Column:
        q1, median, q3 = (F.get(f"{name}_q", i) for i in range(3))
        robust_stddev = (q3 - q1) / _IQR_PER_STDDEV
        z_score = (F.col(name) - median) / F.greatest(
            robust_stddev, F.lit(_MIN_SPREADS[name])
        )
        return clamp(z_score, -_MAX_DEVIATIONS, _MAX_DEVIATIONS).alias(f"{name}_z")

    with_features = silver.withColumns({"is_impossible": is_impossible, **features})
    with_quartiles = with_features.withColumns(quartiles)
    return with_quartiles.select(
        "ticker", "date", "is_impossible", *map(compute_z_score, features)
    )


def _subtract_peer_mean(z_scores: DataFrame) -> DataFrame:
    """Subtract the daily mean z-score of the other tickers, shrunk toward 0 when there are few."""
    names = [f"{name}_z" for name in _MIN_SPREADS]
    limit = _MAX_INLIER_DEVIATIONS
    clamped = {name: clamp(F.col(name), -limit, limit) for name in names}
    sums = [F.sum(value).alias(f"{name}_sum") for name, value in clamped.items()]
    # One row per date, so the broadcast does not grow with the number of tickers.
    daily_totals = F.broadcast(
        z_scores.groupBy("date").agg(F.count("*").alias("n_bars"), *sums)
    )
    peer_means = {
        name: (F.col(f"{name}_sum") - clamped[name]) / (F.col("n_bars") + 2)
        for name in names
    }
    return z_scores.join(daily_totals, "date").withColumns(
        {name: F.col(name) - peer_means[name] for name in names}
    )


def _estimate_inlier_covariance(df: DataFrame, z_cols: list[Column]) -> np.ndarray:
    """Estimate the uncentred covariance of inlier rows, with shrinkage to keep it invertible."""
    pairs = list(combinations_with_replacement(range(len(z_cols)), 2))
    inliers = df.filter(F.greatest(*map(F.abs, z_cols)) <= _MAX_INLIER_DEVIATIONS)
    moments = inliers.agg(*(F.avg(z_cols[i] * z_cols[j]) for i, j in pairs)).first()
    covariance = np.zeros((len(z_cols), len(z_cols)))
    for (i, j), moment in zip(pairs, moments):
        covariance[i, j] = covariance[j, i] = moment or 0.0
    return 0.9 * covariance + 0.1 * np.eye(len(z_cols))
