"""Upsert incoming bars into stored history and recompute the affected rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.imports import union_with_source_label
from barlake.operators.indicators import SLOW, add_bar_metrics, to_gold_daily
from barlake.operators.joins import MAX_TICKER_BROADCAST_BYTES, broadcast_if_small
from barlake.operators.ordering import get_top_k_per_group
from barlake.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES
from barlake.sources.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def upsert_bars(
    stored: DataFrame,
    incoming: DataFrame,
    replace: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` by ticker and date, adding an ``action`` column.

    Both inputs must be unique on that key. On conflict the incoming bar is kept, or the stored one
    if ``replace=False``. Using a per-ticker window instead of a join lets downstream per-ticker
    windows reuse the shuffle and sort.

    If set, ``partitions`` fixes the number of shuffle partitions, so AQE does not coalesce them.
    """
    combined = stored.withColumn("_is_new", F.lit(False)).unionByName(
        incoming.withColumn("_is_new", F.lit(True)), allowMissingColumns=True
    )
    if partitions:
        combined = combined.repartition(partitions, "ticker")
    is_new = F.col("_is_new")
    precedence = is_new.asc() if replace else is_new.desc()
    precedence_window = Window.partitionBy("ticker").orderBy("date", precedence)
    is_matched = F.lag("date").over(precedence_window) == F.col("date")
    flagged = combined.withColumns(
        {
            "action": F.when(~is_new, KEPT)
            .when(is_matched, UPDATED)
            .otherwise(INSERTED),
            "_loses": F.lead("date").over(precedence_window).eqNullSafe(F.col("date")),
        }
    )
    return flagged.filter(~F.col("_loses")).drop("_is_new", "_loses")


def combine_sources(
    bronze_bars: DataFrame,
    feed_bars: DataFrame,
    imported_bars: DataFrame,
    fetch_times: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Merge three sources into one bar per ticker and date, recording its ``origin``.

    Each source must be unique on that key. Precedence is ``feed``, then ``bronze``, then
    ``import``. However, a fetch restates history, so a message sent at or before its ticker's last
    fetch is only used where bronze has no bar.

    If ``partitions`` is set, each source is repartitioned by ticker into that many partitions. A
    source that already has this partitioning is not shuffled again.
    """
    is_restated = F.col("sent_at") <= F.col("fetched_at")
    feed_bars = feed_bars.join(fetch_times, "ticker", "left")
    sources = {
        "feed": feed_bars.withColumn("rank", F.when(is_restated, 3).otherwise(1)),
        "bronze": bronze_bars.withColumn("rank", F.lit(2)),
        "import": imported_bars.withColumn("rank", F.lit(4)),
    }
    if partitions:
        sources = {
            name: df.repartition(partitions, "ticker") for name, df in sources.items()
        }
    preferred_bar = F.min(F.struct("rank", "origin", *BAR_VALUES)).alias("best")
    bars = (
        union_with_source_label(sources, "origin").groupBy(*BAR_KEY).agg(preferred_bar)
    )
    return bars.select(*BAR_KEY, *(f"best.{name}" for name in (*BAR_VALUES, "origin")))


def get_changed_silver_rows(
    stored: DataFrame, incoming: DataFrame, replace: bool = True
) -> DataFrame:
    """Return the silver rows to write when upserting ``incoming`` into ``stored``.

    Includes the upserted bars and, with action ``kept``, stored bars whose daily return changes.
    """
    return _get_changed_rows(
        stored, incoming, add_bar_metrics, run_up=1, replace=replace
    )


def filter_through_next_bar(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep each incoming ticker's ``stored`` bars through the first after its last incoming date.

    Later returns cannot change, so a backfill does not need to shuffle the rest of the history.
    """
    date, until = F.col("date"), F.col("_until")
    cutoff_date = F.coalesce(F.min(F.when(date > until, date)), F.max(until)).alias(
        "_reach"
    )
    cutoffs = materialize(
        stored.join(_get_date_ranges(incoming), "ticker")
        .groupBy("ticker")
        .agg(cutoff_date)
    )
    with_cutoff = stored.join(
        broadcast_if_small(cutoffs, MAX_TICKER_BROADCAST_BYTES), "ticker"
    )
    return with_cutoff.filter(date <= F.col("_reach")).select(stored.columns)


def get_changed_gold_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Like :func:`get_changed_silver_rows` for daily gold; a bar affects up to 30 later rows."""
    return _get_changed_rows(
        stored, incoming, lambda bars: to_gold_daily(add_bar_metrics(bars)), SLOW
    )


def add_merge_actions(bars: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each bar's ``action`` from the materialized ``changes``, defaulting to ``kept``.

    Only bars within their ticker's range of changed dates are joined on ticker and date.
    """
    with_range = bars.join(_get_date_ranges(changes), "ticker", "left")
    is_in_range = F.col("date").between(F.col("_since"), F.col("_until"))
    bars_in_range = with_range.filter(is_in_range).join(
        changes.select(*BAR_KEY, "action"), list(BAR_KEY), "left"
    )
    with_action = bars_in_range.unionByName(
        with_range.filter(~is_in_range.eqNullSafe(True)), allowMissingColumns=True
    )
    return with_action.drop("_since", "_until").fillna({"action": KEPT})


def _get_first_dates(bars: DataFrame) -> DataFrame:
    """Return each ticker's first date as ``_since``.

    The result is broadcast if small enough, so history can be filtered before any shuffle.
    """
    first_dates = bars.groupBy("ticker").agg(F.min("date").alias("_since"))
    return broadcast_if_small(first_dates, MAX_TICKER_BROADCAST_BYTES)


def _get_date_ranges(bars: DataFrame) -> DataFrame:
    """Like :func:`_get_first_dates`, but also return each ticker's last date as ``_until``."""
    date_ranges = bars.groupBy("ticker").agg(
        F.min("date").alias("_since"), F.max("date").alias("_until")
    )
    return broadcast_if_small(date_ranges, MAX_TICKER_BROADCAST_BYTES)


def _get_changed_rows(
    stored: DataFrame,
    incoming: DataFrame,
    add_metrics: Callable[[DataFrame], DataFrame],
    run_up: int,
    replace: bool = True,
) -> DataFrame:
    """Recompute metrics from each ticker's first incoming date and return new or changed rows.

    The metrics only need a lookback of ``run_up`` closes before that date.
    """
    date, since = F.col("date"), F.col("_since")
    first_dates = _get_first_dates(incoming)
    prior_closes = (
        stored.select(*BAR_KEY, "close")
        .join(first_dates, "ticker")
        .filter(date < since)
    )
    lookback_closes = get_top_k_per_group(prior_closes, ["ticker"], ["-date"], run_up)
    metrics = F.struct(*(name for name in stored.columns if name not in BAR_COLUMNS))
    rows_to_recompute = (
        stored.filter(F.col("year") >= incoming.agg(F.year(F.min(date))).scalar())
        .join(first_dates, "ticker")
        .filter(date >= since)
        .withColumn("_before", metrics)
    )
    history = rows_to_recompute.unionByName(lookback_closes, allowMissingColumns=True)
    merged = add_metrics(upsert_bars(history, incoming, replace))
    has_changed_metrics = (date >= since) & (metrics != F.col("_before"))
    return merged.filter((F.col("action") != KEPT) | has_changed_metrics).select(
        *stored.columns, "action"
    )
