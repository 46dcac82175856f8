"""Ticker similarity, correlation and portfolio queries."""

from pyspark.sql import DataFrame, SparkSession

from barlake.queries.inputs import REPORT_YEAR, Inputs
from barlake.similarity import groups, patterns, peers, portfolios


def selection_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth of an investment of 100 split equally across each selection's tickers."""
    inputs = Inputs(spark, data_dir)
    return portfolios.compute_selection_growth(
        inputs.silver(), inputs.read("dashboard_selections")
    )


def selection_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of each selection's daily returns."""
    inputs = Inputs(spark, data_dir)
    return portfolios.compute_selection_correlations(
        inputs.silver(), inputs.read("dashboard_selections")
    )


def selection_risk_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk parity weights so that each ticker in a selection contributes equal risk."""
    inputs = Inputs(spark, data_dir)
    selections = inputs.read("dashboard_selections")
    return portfolios.compute_selection_risk_parity(
        inputs.silver(), selections, REPORT_YEAR
    )


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated tickers into connected components, including transitive links."""
    return groups.correlation_groups(Inputs(spark, data_dir).silver(), REPORT_YEAR)


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five of each ticker's most highly correlated peers."""
    return peers.find_correlated_peers(Inputs(spark, data_dir).silver(), REPORT_YEAR)


def approx_similar_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ticker's latest 30 bars to a similar window of another, with its forward return."""
    return patterns.find_similar_patterns(Inputs(spark, data_dir).bars())
