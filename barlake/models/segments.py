"""Cluster tickers by return, volatility and volume."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.concurrency import run_concurrently
from barlake.operators.indicators import filter_valid_returns
from barlake.operators.market import is_non_constant
from barlake.sources.scratch import materialize

_FEATURES = ("mean_return", "volatility", "log_volume")
_MAX_ITERATIONS = 500


def cluster_tickers(
    silver: DataFrame, year: int, k: int = 5, min_returns: int = 60, restarts: int = 6
) -> DataFrame:
    """Return each ticker's features for ``year`` and its k-means ``cluster`` after standardisation.

    K-means can converge to a poor local optimum, so the lowest-cost of several restarts is used.
    """
    features = materialize(
        filter_valid_returns(silver, year)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_returns"),
            F.avg("daily_return").alias("mean_return"),
            F.stddev_samp("daily_return").alias("volatility"),
            F.avg(F.log1p(F.abs(F.col("volume").cast("double")))).alias("log_volume"),
        )
        .filter(F.col("n_returns") >= min_returns)
        .select("ticker", *_FEATURES)
        # A few sorted partitions keep iterations cheap and seeded initialisation reproducible.
        .hint("rebalance", "ticker")
        .sortWithinPartitions("ticker")
    )
    if features.isEmpty():
        return features.withColumn("cluster", F.lit(0))
    vectors = features.withColumn(
        "features", array_to_vector(F.array(_standardise_features(features)))
    )
    estimators = [
        KMeans(k=k, seed=seed, tol=0.01, maxIter=_MAX_ITERATIONS)
        for seed in range(restarts)
    ]
    models = run_concurrently(
        silver.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the clusters did not converge in {_MAX_ITERATIONS} passes"
        )
    return best_model.transform(vectors).select(
        "ticker", *_FEATURES, F.col("prediction").alias("cluster")
    )


def _standardise_features(features: DataFrame) -> list[Column]:
    """Return a z-score expression for each feature, or 0 if the feature is constant."""
    moments = [
        F.array(F.avg(name), F.when(is_non_constant(F.col(name)), F.stddev_pop(name)))
        for name in _FEATURES
    ]
    return [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_FEATURES, features.agg(*moments).first())
    ]
