"""Dashboard views computed for all saved selections in one batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.concurrency import run_concurrently
from barlake.operators import dashboard, selections
from barlake.operators.imports import union_with_source_label
from barlake.operators.indicators import add_rolling_volatility
from barlake.plans.serving import build_dashboard_pages
from barlake.queries.inputs import REPORT_YEAR, Inputs
from barlake.sources.scratch import materialize


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available tickers, default tickers and default date range."""
    return dashboard.build_filter_options(Inputs(spark, data_dir).bars())


def dashboard_selection_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each saved selection and report how much data it matches."""
    inputs = Inputs(spark, data_dir)
    return selections.validate_selections(
        inputs.bars(), inputs.read("dashboard_selections")
    )


def dashboard_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a KPI card per selection and ticker: latest close, price change and display labels."""
    inputs = Inputs(spark, data_dir)
    selection_tickers = _read_selection_tickers(inputs)
    latest_bars = selections.get_latest_selected_bars(
        inputs.silver(selection_tickers), selection_tickers, 2
    )
    return dashboard.add_kpi_labels(dashboard.build_kpi_snapshot(latest_bars))


def dashboard_candlestick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices and moving averages for each selection's chart ticker and date range."""
    inputs = Inputs(spark, data_dir)
    chart_tickers = selections.resolve_chart_tickers(
        inputs.read("dashboard_selections")
    )
    return dashboard.build_candlestick_series(
        selections.get_selected_bars(inputs.daily(chart_tickers), chart_tickers)
    )


def dashboard_return_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily return series for each selection's tickers and date range."""
    inputs = Inputs(spark, data_dir)
    selection_tickers = _read_selection_tickers(inputs)
    return dashboard.build_return_series(
        selections.get_selected_bars(
            inputs.silver(selection_tickers), selection_tickers
        )
    )


def dashboard_volatility_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 30-bar rolling volatility series for each selection's tickers and date range."""
    inputs = Inputs(spark, data_dir)
    selection_tickers = _read_selection_tickers(inputs)
    daily = add_rolling_volatility(inputs.silver(selection_tickers))
    return dashboard.build_volatility_series(
        selections.get_selected_bars(daily, selection_tickers)
    )


def dashboard_return_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each selection's dense ticker-by-month return grid over the full history."""
    inputs = Inputs(spark, data_dir)
    selection_tickers = _read_selection_tickers(inputs)
    return dashboard.build_selection_heatmaps(
        inputs.monthly(selection_tickers), selection_tickers
    )


def dashboard_latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close, moving averages and trend badge per selection and ticker."""
    inputs = Inputs(spark, data_dir)
    selection_tickers = _read_selection_tickers(inputs)
    return dashboard.get_latest_signals(
        selections.get_latest_selected_bars(
            inputs.daily(selection_tickers), selection_tickers, 1
        )
    )


def dashboard_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize every selection's six views from the gold tables and summarize per KPI card."""
    inputs = Inputs(spark, data_dir)
    views = build_dashboard_pages(
        spark, inputs.gold_lake().root, inputs.read("dashboard_selections")
    )
    materialized_views = run_concurrently(
        spark, *(partial(materialize, view) for view in views.values())
    )
    views, join_keys = dict(zip(views, materialized_views)), ["selection_id", "ticker"]
    count_columns = {
        "n_candles": "candlestick",
        "n_returns": "returns",
        "n_volatility": "volatility",
        "n_cells": "heatmap",
    }
    view_rows = union_with_source_label(
        {name: views[view].select(join_keys) for name, view in count_columns.items()},
        "view",
    )
    counts = view_rows.groupBy(join_keys).agg(
        *(F.count_if(F.col("view") == name).alias(name) for name in count_columns)
    )
    sort_keys = ["selection_id", "position"]
    return (
        views["kpi_cards"]
        .join(views["signals"].select(*join_keys, "signal"), join_keys)
        .join(counts, join_keys)
        .select(
            *sort_keys, "ticker", "value_label", "delta_label", "signal", *count_columns
        )
        .orderBy(sort_keys)
    )


def monthly_return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot all tickers' monthly returns for the report year into ``pYYYY_MM`` columns."""
    periods = [f"{REPORT_YEAR}-{month:02d}" for month in range(1, 13)]
    monthly = Inputs(spark, data_dir).months_of(REPORT_YEAR)
    matrix = dashboard.build_return_heatmap(monthly, periods=periods)
    return matrix.withColumnsRenamed(
        {period: "p" + period.replace("-", "_") for period in periods}
    )


def _read_selection_tickers(inputs: Inputs) -> DataFrame:
    return selections.explode_selection_tickers(inputs.read("dashboard_selections"))
