"""Reports and dashboard views over the gold tables. All are lazy; collect only those displayed."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import dashboard, reports
from barlake.operators.selections import (
    resolve_chart_tickers,
    filter_selection,
    get_latest_selected_bars,
    explode_selection_tickers,
    get_ticker_positions,
    get_selected_bars,
    find_selections_without_tickers,
)
from barlake.sources.lake import ExternalTablePaths, Lake
from barlake.sources.table import with_min_shuffle_partitions

# Each (selection, ticker) pair can add a full ticker history to the rows a task has to sort.
_SELECTION_TICKERS_PER_TASK = 4_000


def build_standard_reports(
    spark: SparkSession,
    root: str,
    year: int,
    as_of: dt.date | None = None,
    external_paths: ExternalTablePaths | None = None,
) -> dict[str, DataFrame]:
    """Build the eight standard reports for ``year`` and ``as_of`` (default: today), keyed by name."""
    lake = Lake(spark, root, adopted=external_paths)
    daily = lake.read_daily_by_year()
    monthly = lake.read("gold_monthly")
    return {
        "preview": reports.preview(daily),
        "latest_close": reports.latest_close(daily),
        "top_volatile": reports.top_volatile(daily, as_of=as_of),
        "monthly_returns": reports.build_monthly_return_report(monthly, year),
        "quarterly_returns": reports.quarterly_returns(monthly, year),
        "ma_signals": reports.ma_signals(daily, as_of=as_of),
        "return_summary": reports.return_summary(daily, year),
        "volume_share": reports.volume_share(monthly, year),
    }


def build_dashboard_views(
    spark: SparkSession,
    root: str,
    tickers: Sequence[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    chart_ticker: str | None = None,
    external_paths: ExternalTablePaths | None = None,
) -> dict[str, DataFrame]:
    """Build one selection's six dashboard views by name, reading only its tickers' partitions.

    If ``tickers`` is None, the default tickers are used, so a lake without gold returns empty
    views. Partially written gold or an empty ticker list raises an error. KPI cards follow the
    order of ``tickers``. The chart shows ``chart_ticker`` if selected, otherwise the first ticker.
    """
    lake = Lake(spark, root, adopted=external_paths)
    daily, monthly = lake.source("gold_daily"), lake.source("gold_monthly")
    if daily.exists() or monthly.exists():
        daily, monthly = daily.checked(), monthly.checked()
    if tickers is None:
        # An empty lake has no default tickers, so use a placeholder that matches no rows.
        tickers = [
            row.ticker for row in dashboard.get_default_tickers(daily.read()).collect()
        ] or [""]
    selected_bars = filter_selection(daily.read_tickers(tickers), tickers, start, end)
    resolved_chart_ticker = chart_ticker if chart_ticker in tickers else tickers[0]
    position = F.array_position(F.lit(list(tickers)), F.col("ticker"))
    return {
        "kpi_cards": dashboard.add_kpi_labels(
            dashboard.build_kpi_snapshot(selected_bars)
        ).orderBy(position),
        "candlestick": dashboard.build_candlestick_series(
            selected_bars, resolved_chart_ticker
        ),
        "returns": dashboard.build_return_series(selected_bars),
        "volatility": dashboard.build_volatility_series(selected_bars),
        "heatmap": dashboard.build_return_heatmap(monthly.read_tickers(tickers)),
        "signals": dashboard.get_latest_signals(selected_bars),
    }


def build_dashboard_pages(
    spark: SparkSession,
    root: str,
    selections: DataFrame,
    external_paths: ExternalTablePaths | None = None,
) -> dict[str, DataFrame]:
    """Build the six dashboard views for all saved ``selections`` in one batch, keyed by name.

    KPI cards include and are ordered by the ticker's ``position`` in its selection. Selections
    without tickers are returned under ``rejected``. Raises if gold is missing or partially written.
    """
    lake = Lake(spark, root, adopted=external_paths)
    num_partitions = max(
        lake.buckets,
        explode_selection_tickers(selections).count() // _SELECTION_TICKERS_PER_TASK,
    )
    selections = with_min_shuffle_partitions(spark, selections, num_partitions)
    selection_tickers = explode_selection_tickers(selections)
    tickers = selection_tickers.select("ticker").distinct()
    daily = lake.read("gold_daily").join(tickers, "ticker", "left_semi")
    monthly = lake.read("gold_monthly").join(tickers, "ticker", "left_semi")
    cards = dashboard.add_kpi_labels(
        dashboard.build_kpi_snapshot(
            get_latest_selected_bars(daily, selection_tickers, 2)
        )
    )
    cards = cards.join(get_ticker_positions(selections), ["selection_id", "ticker"])
    selected_bars = get_selected_bars(daily, selection_tickers)
    return {
        "kpi_cards": cards.orderBy("selection_id", "position"),
        "candlestick": dashboard.build_candlestick_series(
            get_selected_bars(daily, resolve_chart_tickers(selections))
        ),
        "returns": dashboard.build_return_series(selected_bars),
        "volatility": dashboard.build_volatility_series(selected_bars),
        "heatmap": dashboard.build_selection_heatmaps(monthly, selection_tickers),
        "signals": dashboard.get_latest_signals(
            get_latest_selected_bars(daily, selection_tickers, 1)
        ),
        "rejected": find_selections_without_tickers(selections),
    }
