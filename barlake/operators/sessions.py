"""Check ticker histories for gaps against their exchanges' trading calendars."""

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.windows import ticker_window
from barlake.operators.shaping import filter_history

_CALENDAR_ROWS_PER_TASK = 200_000


def get_current_exchanges(listings: DataFrame) -> DataFrame:
    """Return the latest non-null ``exchange_id`` for each ticker."""
    with_exchange = listings.filter(F.col("exchange_id").isNotNull())
    return with_exchange.groupBy("ticker").agg(
        F.max_by("exchange_id", "listing_id").alias("exchange_id")
    )


def find_missing_sessions(
    bars: DataFrame,
    listings: DataFrame,
    calendar: DataFrame,
    start: dt.date,
    today: dt.date,
) -> DataFrame:
    """Find missing trading sessions between consecutive bars, or between the last bar and ``today``.

    Returns one row per gap. A ticker with no exchange, or whose exchange has no sessions, gets one
    row for its last bar with a null count.

    Gap sizes are differences of cumulative session counts, so each end of a gap joins to a single
    calendar row, and the date in the join key prevents skew on large exchanges. Only tickers and
    dates are sorted, and bars followed by another on the next day are filtered out before the joins.
    """
    session_lookup = _build_session_lookup(calendar, start, today)
    date = F.col("date")
    n_missing = F.col("n_missing")
    is_last = F.isnull("next_date")
    gap_start_lookup = session_lookup.select(
        "exchange_id", date.alias("last_date"), "count_through", "next_session"
    )
    gap_end_lookup = session_lookup.select(
        "exchange_id", date.alias("until"), "count_before", "last_session"
    )
    return (
        filter_history(bars, start, today)
        .select("ticker", "date", F.lead(date).over(ticker_window()).alias("next_date"))
        .withColumnRenamed("date", "last_date")
        .filter(is_last | (F.datediff("next_date", "last_date") > 1))
        .withColumn("until", F.coalesce("next_date", F.lit(today)))
        .join(get_current_exchanges(listings), "ticker", "left")
        .join(gap_start_lookup, ["exchange_id", "last_date"], "left")
        .join(gap_end_lookup, ["exchange_id", "until"], "left")
        .select(
            "ticker",
            "exchange_id",
            "last_date",
            "next_date",
            (F.col("count_before") - F.col("count_through")).alias("n_missing"),
            F.col("next_session").alias("first_missing"),
            F.col("last_session").alias("last_missing"),
        )
        .filter((n_missing > 0) | (n_missing.isNull() & is_last))
    )


def _build_session_lookup(
    calendar: DataFrame, start: dt.date, today: dt.date
) -> DataFrame:
    """Build a lookup of cumulative session counts and previous/next sessions per exchange and date.

    Covers every exchange with sessions and every day from ``start`` through ``today``.
    """
    sessions = calendar.filter(F.col("is_open") & F.col("date").isNotNull())
    sessions = sessions.select(
        "exchange_id", "date", F.col("date").alias("session")
    ).distinct()
    all_dates = F.explode(F.sequence(F.lit(start), F.lit(today))).alias("date")
    exchanges = sessions.select("exchange_id").distinct()
    # Spark sizes partitions from the small pre-explode input and would otherwise use a single task.
    n_rows = exchanges.count() * ((today - start).days + 1)
    n_partitions = max(1, math.ceil(n_rows / _CALENDAR_ROWS_PER_TASK))
    date_spine = exchanges.repartition(n_partitions, "exchange_id").select(
        "exchange_id", all_dates
    )

    preceding_window = Window.partitionBy("exchange_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    lookback_window = preceding_window.orderBy("date")
    lookahead_window = preceding_window.orderBy(F.desc("date"))
    count_before = F.count("session").over(lookback_window)
    prev_session = F.max("session").over(lookback_window)
    return date_spine.join(sessions, ["exchange_id", "date"], "left").select(
        "exchange_id",
        "date",
        count_before.alias("count_before"),
        prev_session.alias("last_session"),
        (count_before + F.col("session").isNotNull().cast("long")).alias(
            "count_through"
        ),
        F.min("session").over(lookahead_window).alias("next_session"),
    )
