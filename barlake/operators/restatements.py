"""Detect restatements of stored history caused by splits, dividends and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.windows import ticker_window
from barlake.operators.cleaning import PRECEDENCE, parse_complete_rows
from barlake.operators.imports import union_with_source_label
from barlake.schemas import BAR_KEY

# Close-ratio steps below the minimum are rounding noise; those outside the dividend range are splits.
_MIN_ADJUSTMENT_STEP = 0.001 + 1e-9
_DIVIDEND_FACTOR_RANGE = (0.85, 1.15)


def align_old_and_new_bars(
    stored: DataFrame, fetched: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Align stored and fetched bronze rows for ``tickers`` by date, as ``old`` and ``new`` structs.

    A single aggregation deduplicates and aligns both sides, replacing two aggregations and a full
    outer join. It runs before the join on ticker, so a skewed ticker's raw rows are never shuffled
    into a single task.
    """
    sides = {"old": stored, "new": fetched}
    version = F.struct(*PRECEDENCE)
    dedup_exprs = [
        F.max(F.when(F.col("side") == side, version)).alias(side) for side in sides
    ]
    bars = (
        parse_complete_rows(union_with_source_label(sides, "side"))
        .groupBy(*BAR_KEY)
        .agg(*dedup_exprs)
    )
    return bars.join(tickers, "ticker", "left_semi")


def summarize_restatements(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged bars per ticker.

    ``bars`` is the output of :func:`align_old_and_new_bars`. ``median_ratio``, the median ratio of
    new to old close among changed bars, indicates the size of the adjustment.
    """
    old, new = F.col("old"), F.col("new")
    is_changed = old != new
    count_conditions = {
        "n_added": old.isNull(),
        "n_removed": new.isNull(),
        "n_changed": is_changed,
        "n_same": ~is_changed,
    }
    per_ticker = bars.groupBy("ticker").agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.min(F.when(is_changed, F.col("date"))).alias("first_changed"),
        F.max(F.when(is_changed, F.col("date"))).alias("last_changed"),
        F.median(F.when(is_changed, F.try_divide("new.close", "old.close"))).alias(
            "median_ratio"
        ),
    )
    return (
        tickers.select("ticker")
        .join(per_ticker, "ticker", "left")
        .fillna(0, list(count_conditions))
    )


def detect_adjustment_events(stored: DataFrame, refetched: DataFrame) -> DataFrame:
    """Detect splits and dividends from step changes in the ratio of refetched to stored closes.

    ``level`` is the centred three-row rolling median of the ratio, which suppresses isolated bad
    prices. Both ratio and level default to 1 after the last date. ``factor`` is the level on
    ``last_date`` divided by the level on ``ex_date``, the next date on which both closes are
    positive (null if there is none).
    """
    old, new = (
        bars.filter(F.col("close") > 0).select(*BAR_KEY, F.col("close").alias(name))
        for name, bars in (("old", stored), ("new", refetched))
    )
    ratio, factor = F.col("ratio"), F.col("factor")
    prev_ratio = F.lag(ratio).over(ticker_window())
    next_ratio = F.lead(ratio, 1, 1.0).over(ticker_window())
    median = F.greatest(
        F.least(prev_ratio, ratio), F.least(F.greatest(prev_ratio, ratio), next_ratio)
    )
    next_level = F.lead("level", 1, 1.0).over(ticker_window())
    kind = F.when(~factor.between(*_DIVIDEND_FACTOR_RANGE), "split").when(
        factor < 1, "dividend"
    )
    return (
        old.join(new, list(BAR_KEY))
        .withColumn("ratio", F.col("new") / F.col("old"))
        .withColumn("level", F.when(prev_ratio.isNotNull(), median))
        .select(
            "ticker",
            F.col("date").alias("last_date"),
            F.lead("date").over(ticker_window()).alias("ex_date"),
            F.try_divide("level", next_level).alias("factor"),
        )
        .filter(F.abs(factor - 1) > _MIN_ADJUSTMENT_STEP)
        .withColumn("kind", kind.otherwise("other"))
    )
