"""Property-based tests for invariants that hold for any raw input."""

from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barlake.functions.dates import format_date
from barlake.operators.cleaning import clean_bars
from barlake.operators.indicators import to_gold_daily, to_silver
from barlake.operators.reports import volume_share
from barlake.operators.rollups import to_gold_monthly
from barlake.queries.inputs import RUN_TIME
from barlake.schemas import RAW_BAR
from tests.builders import day, create_df, collect_tuples
from tests.comparison import assert_same_rows

DATES = ["2025-01-30", "2025-01-31", "2025-02-03", "2025-02-04", "2025-02-30", None]
valid_prices = st.sampled_from([1.0, 2.5])
close = st.sampled_from([1.0, 2.5, 7.25, 0.0, -1.0, nan, inf, None])
volume = st.sampled_from([1, 5, 5, 20, None])
row = st.tuples(
    st.sampled_from("AaB"),
    st.sampled_from(DATES),
    valid_prices,
    valid_prices,
    valid_prices,
    close,
    volume,
)
raw_rows = st.lists(row, min_size=15, max_size=60)
fast_settings = settings(max_examples=4, deadline=None, database=None, derandomize=True)


def daily(bronze):
    return to_gold_daily(to_silver(clean_bars(bronze), RUN_TIME))


def to_raw_bars(bars):
    return bars.withColumn("date", format_date(F.col("date")))


@fast_settings
@given(rows=raw_rows, data=st.data())
def test_gold_daily_is_invariant_to_order_duplicates_and_partitioning(
    spark, rows, data
):
    shuffled_df = create_df(
        spark, RAW_BAR, data.draw(st.permutations(rows + rows[:5]))
    ).repartition(5)
    assert_same_rows(daily(shuffled_df), daily(create_df(spark, RAW_BAR, rows)))


@fast_settings
@given(rows=raw_rows)
def test_clean_bars_is_idempotent(spark, rows):
    bars = clean_bars(create_df(spark, RAW_BAR, rows))
    assert_same_rows(clean_bars(to_raw_bars(bars)), bars)


@fast_settings
@given(rows=raw_rows)
def test_gold_daily_rows_are_independent_of_other_tickers_and_future_bars(spark, rows):
    bronze = create_df(spark, RAW_BAR, rows)
    subset_df = bronze.filter(
        (F.col("ticker") == "A") & (F.col("date") <= "2025-02-03")
    )
    in_subset = (F.col("ticker") == "A") & (F.col("date") <= day("2025-02-03"))
    assert_same_rows(daily(subset_df), daily(bronze).filter(in_subset))


@fast_settings
@given(rows=raw_rows)
def test_monthly_rollup_accounts_for_all_bars_and_volume(spark, rows):
    silver = to_silver(clean_bars(create_df(spark, RAW_BAR, rows)))
    monthly = to_gold_monthly(silver)
    assert (
        sum(days for (days,) in collect_tuples(monthly, "trading_days"))
        == silver.count()
    )
    for _, total in collect_tuples(
        volume_share(monthly, 2025).groupBy("month").sum("volume_share_pct")
    ):
        assert total == pytest.approx(100, abs=0.02)
