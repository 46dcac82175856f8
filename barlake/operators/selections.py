"""Apply dashboard filters to the gold tables, individually or from a table of saved selections.

A saved selection is a row of :data:`barlake.schemas.SELECTIONS`. A *selection ticker* is a row
holding one of its tickers and its date range.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.windows import ticker_window
from barlake.sources.scratch import materialize

SELECTIONS_PER_SALT = 256


def filter_selection(
    daily: DataFrame,
    tickers: Sequence[str],
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Filter bars to ``tickers`` from ``start`` through ``end``; ``None`` means unbounded."""
    if not tickers:
        raise ValueError("select at least one ticker")
    in_range = _is_in_date_range(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return daily.filter(F.col("ticker").isin(list(tickers)) & in_range)


def explode_selection_tickers(selections: DataFrame) -> DataFrame:
    """Explode each selection into one row per distinct, non-null ticker."""
    return _project_selection_tickers(selections, F.explode(_distinct_tickers()))


def get_ticker_positions(selections: DataFrame) -> DataFrame:
    """Return the 1-based ``position`` of each ticker from :func:`explode_selection_tickers`.

    Tickers are ordered by first occurrence in the selection's list.
    """
    positions = selections.select("selection_id", F.posexplode(_distinct_tickers()))
    return positions.selectExpr("selection_id", "col AS ticker", "pos + 1 AS position")


def find_selections_without_tickers(selections: DataFrame) -> DataFrame:
    """Return selections that have no tickers and therefore cannot be displayed."""
    return selections.filter(F.get(_distinct_tickers(), 0).isNull())


def resolve_chart_tickers(selections: DataFrame) -> DataFrame:
    """Resolve each selection to its ``chart_ticker`` if listed, otherwise to its first ticker."""
    is_listed = F.array_contains("tickers", F.col("chart_ticker"))
    first_ticker = F.get(F.array_compact("tickers"), 0)
    return _project_selection_tickers(
        selections, F.when(is_listed, F.col("chart_ticker")).otherwise(first_ticker)
    )


def salted_join_on_ticker(
    selection_tickers: DataFrame,
    df: DataFrame,
    picks_per_copy: int = SELECTIONS_PER_SALT,
) -> DataFrame:
    """Join ``selection_tickers`` to ``df`` on ``ticker``, salting hot keys across many tasks.

    A ticker that most users watch skews the join *output*, which adaptive query execution cannot
    detect. Its selection rows are therefore salted, about ``picks_per_copy`` per salt, and its rows
    in ``df`` are replicated once per salt.
    """
    n_copies = F.ceil(F.count("*") / picks_per_copy).cast("int").alias("_copies")
    # Materialize so that Spark has size statistics and broadcasts the result only if it is small.
    hot_keys = materialize(
        selection_tickers.groupBy("ticker").agg(n_copies).filter(F.col("_copies") > 1)
    )
    n_salts = F.coalesce("_copies", F.lit(1))
    salt = F.pmod(F.hash("selection_id"), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted = (
        selection_tickers.join(hot_keys, "ticker", "left")
        .withColumn("_salt", salt)
        .drop("_copies")
    )
    replicated = (
        df.join(hot_keys, "ticker", "left")
        .withColumn("_salt", all_salts)
        .drop("_copies")
    )
    # Repartition explicitly, or broadcasting the salted side would leave all replicas in one task.
    return salted.join(
        replicated.repartition("ticker", "_salt"), ["ticker", "_salt"]
    ).drop("_salt")


def get_selected_bars(daily: DataFrame, selection_tickers: DataFrame) -> DataFrame:
    """Apply :func:`filter_selection` in bulk, tagging each row with its ``selection_id``."""
    return salted_join_on_ticker(selection_tickers, daily).filter(
        _is_in_date_range(F.col("start_date"), F.col("end_date"))
    )


def get_latest_selected_bars(
    daily: DataFrame, selection_tickers: DataFrame, n: int
) -> DataFrame:
    """Return the latest ``n`` bars in the date range of each selection ticker.

    Bars are looked up once per distinct ticker and end date, however many selections share them.
    """
    selection_tickers = selection_tickers.withColumn(
        "end_date", F.coalesce("end_date", F.lit("9999-12-31").cast("date"))
    )
    lookup_keys = selection_tickers.select("ticker", "end_date").distinct()
    is_latest = (F.col("date") <= F.col("end_date")) & _is_lead_date_out_of_range()
    latest_bars = (
        lookup_keys.join(_add_lead_date(daily, n), "ticker")
        .filter(is_latest)
        .drop("_later_date")
    )
    bars = selection_tickers.join(latest_bars, ["ticker", "end_date"])
    return bars.filter(_is_in_date_range(F.col("start_date"), F.col("end_date")))


def validate_selections(daily: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each selection's counts and status: ``rejected`` (no tickers), ``empty`` or ``ok``."""
    match_stats = (
        get_selected_bars(
            _add_lead_date(daily, 1), explode_selection_tickers(selections)
        )
        .groupBy("selection_id")
        .agg(
            F.count_if(_is_lead_date_out_of_range()).alias("n_tickers"),
            F.count("*").alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    n_listed = F.array_size(_distinct_tickers()).cast("long").alias("n_listed")
    count_columns = ["n_listed", "n_tickers", "n_rows"]
    status = F.when(F.col("n_listed") == 0, "rejected").when(
        F.col("n_rows") == 0, "empty"
    )
    return (
        selections.select("selection_id", n_listed)
        .join(match_stats, "selection_id", "left")
        .fillna(0, count_columns)
        .withColumn("status", status.otherwise("ok"))
        .select("selection_id", "status", *count_columns, "first_date", "last_date")
    )


def _project_selection_tickers(selections: DataFrame, ticker: Column) -> DataFrame:
    selection_tickers = selections.withColumn("ticker", ticker).drop(
        "tickers", "chart_ticker"
    )
    return selection_tickers.filter(F.col("ticker").isNotNull())


def _distinct_tickers() -> Column:
    return F.array_distinct(F.array_compact("tickers"))


def _is_in_date_range(start: Column, end: Column) -> Column:
    date = F.col("date")
    return (start.isNull() | (date >= start)) & (end.isNull() | (date <= end))


def _add_lead_date(daily: DataFrame, offset: int) -> DataFrame:
    return daily.withColumn("_later_date", F.lead("date", offset).over(ticker_window()))


def _is_lead_date_out_of_range() -> Column:
    return F.col("_later_date").isNull() | (F.col("_later_date") > F.col("end_date"))
