"""Queries for models trained on bar data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from barlake.models import anomalies, direction, factors, regimes, segments, volatility
from barlake.models.features import Forecast
from barlake.queries.inputs import REPORT_YEAR, Inputs

log = logging.getLogger(__name__)


def next_day_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each report-year bar's probability of a higher next close, training on prior years."""
    return _log_metrics_and_get_predictions(
        direction.forecast_direction(Inputs(spark, data_dir).silver(), REPORT_YEAR)
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven-bar forward volatility for each report-year bar, training on prior years."""
    return _log_metrics_and_get_predictions(
        volatility.forecast_volatility(Inputs(spark, data_dir).daily(), REPORT_YEAR)
    )


def direction_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the direction model and its two baselines on the report year."""
    return direction.forecast_direction(
        Inputs(spark, data_dir).silver(), REPORT_YEAR
    ).quality


def volatility_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the volatility model and its two baselines on the report year."""
    return volatility.forecast_volatility(
        Inputs(spark, data_dir).daily(), REPORT_YEAR
    ).quality


def ticker_garch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per ticker and forecast next-day volatility."""
    return volatility.fit_garch(Inputs(spark, data_dir).silver())


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into five clusters by return, volatility and volume in the report year."""
    return segments.cluster_tickers(Inputs(spark, data_dir).silver(), REPORT_YEAR)


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's exposure to the top three common return factors in the report year."""
    return factors.compute_return_factors(Inputs(spark, data_dir).silver(), REPORT_YEAR)


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trading day with its volatility regime: calm or turbulent."""
    return regimes.detect_volatility_regimes(Inputs(spark, data_dir).silver())


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's anomaly score and reason, relative to its ticker's history and peers."""
    return anomalies.score_bars(Inputs(spark, data_dir).silver())


def _log_metrics_and_get_predictions(forecast: Forecast) -> DataFrame:
    """Log evaluation metrics for the model and its two baselines, and return the predictions."""
    log.info("test quality: %s", [row.asDict() for row in forecast.quality.collect()])
    return forecast.predictions
