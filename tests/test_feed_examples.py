"""Tests for the streaming jobs, using two feed micro-batches with hand-computed results."""

import datetime as dt

import pytest
from pytest import approx

from barlake.operators.indicators import to_gold_daily, to_silver
from barlake.schemas import FEED
from barlake.sources.lake import Lake
from barlake.sources.scratch import Scratch
from barlake.streaming.alerts import CorrectionAlerts
from barlake.streaming.bars import CurrentBars, GoldDaily, MonthlyBars, SignalBoard
from barlake.streaming.landing import FeedHealth, FeedLanding
from tests.builders import make_bars, day, create_df, collect_tuples

parse_timestamp = dt.datetime.fromisoformat


def make_message(message_id, sent_at, date, close, ticker="A", volume=1):
    return (
        message_id,
        parse_timestamp(sent_at),
        ticker,
        date,
        *[float(close)] * 4,
        volume,
    )


BAD_PRICE_MESSAGE = make_message(2, "2026-01-06 09:59:59", "2026-01-06", 30)
BATCHES = [
    [
        make_message(1, "2026-01-05 09:00", "2026-01-05", 10),
        BAD_PRICE_MESSAGE,
        BAD_PRICE_MESSAGE,
        make_message(3, "2026-01-06 09:30", "2026-01-06", 5, ticker=""),
        make_message(4, "2026-01-06 09:30", "2026-02-30", 5),
    ],
    [
        BAD_PRICE_MESSAGE,
        make_message(6, "2026-01-06 10:00", "2026-01-06", 12),
        make_message(5, "2026-01-06 10:00", "2026-01-06", 99),
        make_message(7, "2026-01-06 10:30", "2026-01-02", 8, volume=3),
    ],
]


@pytest.fixture
def lake(spark, root):
    return Lake(spark, root, buckets=2)


@pytest.fixture
def published(spark):
    """Return silver rows for 1 and 2 January."""
    return to_silver(make_bars(spark, {"A": [4, 16]}, start="2026-01-01"))


def process_batches(job):
    spark = job.lake.spark
    for batch_id, messages in enumerate(BATCHES):
        with Scratch(spark) as scratch:
            job.apply(create_df(spark, FEED, messages), batch_id, scratch)
    return job.read()


def test_landing_deduplicates_redelivered_messages(lake):
    assert sorted(
        collect_tuples(process_batches(FeedLanding(lake)), "outcome", "message_id")
    ) == [
        ("bad_date", 4),
        *(("landed", message_id) for message_id in (1, 2, 5, 6, 7)),
        ("no_ticker", 3),
    ]


def test_hourly_window_includes_first_and_last_second(lake):
    assert sorted(collect_tuples(process_batches(FeedHealth(lake)))) == [
        (parse_timestamp("2026-01-05 09:00"), 1, 1, 0, 0, 1),
        (parse_timestamp("2026-01-06 09:00"), 5, 3, 2, 0, 1),
        (parse_timestamp("2026-01-06 10:00"), 3, 3, 0, 1, 1),
    ]


def test_current_bars_break_timestamp_ties_by_highest_message_id(lake):
    assert sorted(
        collect_tuples(
            process_batches(CurrentBars(lake)), "date", "close", "message_id"
        )
    ) == [
        (day("2026-01-02"), 8, 7),
        (day("2026-01-05"), 10, 1),
        (day("2026-01-06"), 12, 6),
    ]


def test_correction_lowers_monthly_high_and_late_bar_updates_open(lake):
    assert collect_tuples(process_batches(MonthlyBars(lake))) == [
        ("A", 2026, 1, 8, 12, 8, 12, 5, 3, 0.5)
    ]


def test_signal_board_uses_latest_bar_date_not_latest_message(lake):
    assert collect_tuples(process_batches(SignalBoard(lake))) == [
        ("A", day("2026-01-06"), 12, 2, approx(0.2), 10, 10, "NEUTRAL")
    ]


def test_corrected_close_recomputes_subsequent_gold_rows(lake, published):
    lake.gold_daily.overwrite(to_gold_daily(published))
    gold = process_batches(GoldDaily(lake)).orderBy("date")
    assert collect_tuples(gold, "close", "daily_return", "ma_7") == [
        (4, None, 4),
        (8, 1, 6),
        (10, 0.25, approx(22 / 3)),
        (12, approx(0.2), 8.5),
    ]


def test_correction_alerts_fire_only_for_published_bars(lake, published):
    lake.silver.overwrite(published)
    assert collect_tuples(process_batches(CorrectionAlerts(lake))) == [
        (7, "A", day("2026-01-02"), 16, 8, -0.5, -97)
    ]
