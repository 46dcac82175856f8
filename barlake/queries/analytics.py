"""Indicators, backtests, and market and risk statistics."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import market, risk, rollups, sketches, strategies, technical
from barlake.queries.inputs import Inputs


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to weekly, monthly, quarterly and yearly bars with period-over-period change."""
    return rollups.resample_bars(Inputs(spark, data_dir).bars())


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar exponential moving averages and MACD lines for each bar."""
    return technical.compute_ema_macd(Inputs(spark, data_dir).bars())


def rsi_and_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) and average true range (ATR) per bar."""
    return technical.compute_rsi_and_atr(Inputs(spark, data_dir).bars())


def band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect closes more than two standard deviations from their 30-bar moving average."""
    return technical.detect_band_breakouts(Inputs(spark, data_dir).bars())


def year_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 52-week high and low for each bar and flag new highs and lows."""
    return technical.compute_rolling_high_low(Inputs(spark, data_dir).bars())


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a ticker traded at least three times its baseline volume."""
    return technical.detect_volume_spikes(Inputs(spark, data_dir).silver())


def crossover_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect crossovers of the 7- and 30-bar moving averages, with their forward returns."""
    return strategies.detect_crossover_events(Inputs(spark, data_dir).daily())


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding only while the signal is bullish against buy-and-hold, per ticker."""
    return strategies.backtest_crossover(Inputs(spark, data_dir).daily())


def crossover_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the crossover backtest over all tickers for sixteen pairs of moving-average lengths."""
    return strategies.sweep_crossover_lengths(Inputs(spark, data_dir).silver())


def trailing_stop_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate trades that enter on a new bullish signal and exit on a 10% trailing stop."""
    return strategies.simulate_trailing_stop_trades(Inputs(spark, data_dir).daily())


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers, losers and most traded tickers."""
    return market.get_daily_top_movers(Inputs(spark, data_dir).silver())


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancing, declining, bullish and bearish counts and the advance-decline line."""
    return market.compute_market_breadth(Inputs(spark, data_dir).daily())


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weight index of all tickers."""
    return market.compute_market_index(Inputs(spark, data_dir).silver())


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market beta per ticker and year."""
    return market.compute_market_beta(Inputs(spark, data_dir).silver())


def momentum_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's median return by decile of prior three-month momentum."""
    return market.compute_momentum_deciles(Inputs(spark, data_dir).monthly())


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market-wide daily return quantiles per month, per year and overall."""
    return sketches.estimate_return_quantiles(Inputs(spark, data_dir).silver())


def ticker_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize return, volatility, Sharpe ratio and tail losses per ticker and year."""
    return risk.summarize_risk(Inputs(spark, data_dir).silver())


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    return risk.max_drawdown(Inputs(spark, data_dir).bars())


def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ticker's returns, price range and volume by day of the week."""
    return risk.compute_weekday_seasonality(Inputs(spark, data_dir).silver())
