"""Datasets for dashboard filters, KPI cards and charts.

A ``selection`` is a filtered daily gold DataFrame (see :mod:`barlake.operators.selections`). If it
has a ``selection_id`` column, it holds multiple selections and each view is computed per selection.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import period_label
from barlake.functions.labels import signal_badge, format_two_decimals
from barlake.operators.ordering import order_rows, rank_rows
from barlake.operators.reports import round_display_prices
from barlake.operators.selections import salted_join_on_ticker
from barlake.schemas import PRICES

DEFAULT_TICKER_COUNT = 3


def list_tickers(daily: DataFrame) -> DataFrame:
    """Return the distinct tickers in sorted order."""
    return order_rows(daily.select("ticker").distinct(), "ticker")


def get_default_tickers(daily: DataFrame, n: int = DEFAULT_TICKER_COUNT) -> DataFrame:
    """Return the first ``n`` tickers, which are selected by default."""
    return list_tickers(daily).limit(n)


def get_date_bounds(daily: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the minimum and maximum date, overall or per group, for the default date range."""
    return daily.groupBy(*group_cols).agg(
        F.min("date").alias("min_date"), F.max("date").alias("max_date")
    )


def build_filter_options(
    daily: DataFrame, n_default: int = DEFAULT_TICKER_COUNT
) -> DataFrame:
    """Build the ticker options with their position, default flag and the default date range."""
    ranked = rank_rows(get_date_bounds(daily, ["ticker"]), [], ["ticker"])
    bounds = ranked.agg(
        F.struct(F.min("min_date").alias("min"), F.max("max_date").alias("max"))
    )
    return ranked.withColumn("bounds", bounds.scalar()).select(
        "ticker",
        F.col("rank").alias("position"),
        (F.col("rank") <= n_default).alias("is_default"),
        F.col("bounds.min").alias("min_date"),
        F.col("bounds.max").alias("max_date"),
    )


def build_kpi_snapshot(selection: DataFrame) -> DataFrame:
    """Return each ticker's latest selected bar with its ``delta`` from the previous selected close.

    ``delta`` is 0 if the selection has no earlier bar. ``daily_return`` is not recomputed, so it
    can be non-zero when ``delta`` is 0.
    """
    group_cols = [*_get_selection_keys(selection), "ticker"]
    date_window = Window.partitionBy(*group_cols).orderBy("date")
    delta = F.col("close") - F.coalesce(F.lag("close").over(date_window), "close")
    with_delta = selection.withColumns(
        {"delta": delta, "next_date": F.lead("date").over(date_window)}
    )
    latest = with_delta.filter(F.col("next_date").isNull())
    return latest.select(*group_cols, "date", "close", "daily_return", "delta")


def add_kpi_labels(snapshot: DataFrame) -> DataFrame:
    """Add a card's texts: ``$118.80``, and ``19.80 (20.00%)`` or, without a return, ``N/A``."""
    percent = format_two_decimals(F.col("daily_return") * 100)
    delta_label = F.concat(
        format_two_decimals(F.col("delta")), F.lit(" ("), percent, F.lit("%)")
    )
    return snapshot.withColumns(
        {
            "value_label": F.concat(F.lit("$"), format_two_decimals(F.col("close"))),
            "delta_label": F.coalesce(delta_label, F.lit("N/A")),
        }
    )


def build_candlestick_series(
    selection: DataFrame, ticker: str | None = None
) -> DataFrame:
    """Return OHLC prices and moving averages by date, for ``ticker`` or the whole selection."""
    filtered = (
        selection if ticker is None else selection.filter(F.col("ticker") == ticker)
    )
    return _build_series(filtered, *PRICES, "ma_7", "ma_30")


def build_return_series(selection: DataFrame) -> DataFrame:
    """Return daily returns by date and ticker, keeping nulls as gaps in the chart."""
    return _build_series(selection, "daily_return")


def build_volatility_series(selection: DataFrame) -> DataFrame:
    """Return 30-bar volatility by date and ticker, keeping nulls as gaps in the chart."""
    return _build_series(selection, "volatility_30")


def get_latest_signals(selection: DataFrame) -> DataFrame:
    """Return each ticker's latest non-null close and moving averages, with its trend badge."""
    group_cols = [*_get_selection_keys(selection), "ticker"]
    latest_non_null = [
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("date"))).alias(name)
        for name in ("date", "close", "ma_7", "ma_30")
    ]
    badge = signal_badge(F.col("ma_7"), F.col("ma_30")).alias("signal")
    latest = selection.groupBy(*group_cols).agg(*latest_non_null)
    return order_rows(
        latest.select(*group_cols, "date", *round_display_prices(), badge), *group_cols
    )


def build_return_heatmap(
    monthly: DataFrame,
    tickers: Sequence[str] | None = None,
    periods: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot monthly returns into one row per ticker and one ``YYYY-MM`` column per period.

    Tickers with no returns are excluded. If ``periods`` is omitted, Spark runs an extra scan to
    find the pivot values.
    """
    cells = _select_heatmap_cells(monthly)
    if tickers is not None:
        cells = cells.filter(F.col("ticker").isin(list(tickers)))
    if periods is not None:
        periods = list(periods)
        cells = cells.filter(F.col("period").isin(periods))
    pivoted = (
        cells.groupBy("ticker").pivot("period", periods).agg(F.avg("monthly_return"))
    )
    return order_rows(pivoted, "ticker")


def build_selection_heatmaps(
    monthly: DataFrame, selected_tickers: DataFrame
) -> DataFrame:
    """Return :func:`build_return_heatmap` data per selection in long format, with empty cells."""
    # Both collections are bounded: ticker maps and period lists hold at most one entry per month.
    returns_by_period = F.map_from_entries(
        F.collect_list(F.struct("period", "monthly_return"))
    ).alias("cells")
    heatmap_rows = salted_join_on_ticker(
        selected_tickers,
        _select_heatmap_cells(monthly).groupBy("ticker").agg(returns_by_period),
    )
    periods = (
        heatmap_rows.select(
            "selection_id", F.explode(F.map_keys("cells")).alias("period")
        )
        .distinct()
        .groupBy("selection_id")
        .agg(F.collect_list("period").alias("periods"))
    )
    return (
        heatmap_rows.join(periods, "selection_id")
        .withColumn("period", F.explode("periods"))
        .withColumn("monthly_return", F.try_element_at("cells", F.col("period")))
        .select("selection_id", "ticker", "period", "monthly_return")
    )


def _select_heatmap_cells(monthly: DataFrame) -> DataFrame:
    period = period_label(F.col("year"), F.col("month")).alias("period")
    return monthly.select("ticker", period, "monthly_return").dropna(
        subset="monthly_return"
    )


def _build_series(selection: DataFrame, *metric_cols: str) -> DataFrame:
    selection_keys = _get_selection_keys(selection)
    series = selection.select(*selection_keys, "ticker", "date", *metric_cols)
    return order_rows(series, *selection_keys, "date", "ticker")


def _get_selection_keys(selection: DataFrame) -> list[str]:
    return [name for name in selection.columns if name == "selection_id"]
