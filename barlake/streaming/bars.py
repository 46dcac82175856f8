"""Streaming jobs that keep bars and their derived metrics up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from barlake.functions.labels import signal_label
from barlake.functions.numbers import relative_change
from barlake.operators.cleaning import add_ingestion_timestamp
from barlake.operators.feed import get_latest_versions, filter_valid_messages
from barlake.operators.indicators import FAST, SLOW
from barlake.operators.merging import get_changed_gold_rows
from barlake.operators.ordering import get_top_k_per_group
from barlake.operators.rollups import MONTH_KEY, monthly_bars
from barlake.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_VERSION,
    DATE,
    DOUBLE,
    LONG,
    MONTHLY_BAR,
    STRING,
    build_schema,
)
from barlake.sources.lake import Lake
from barlake.sources.scratch import Scratch
from barlake.streaming.runner import FeedJob

LIVE_MONTHLY = build_schema(MONTHLY_BAR, trading_days=LONG, monthly_return=DOUBLE)
SIGNAL_BOARD = build_schema(
    ticker=STRING,
    date=DATE,
    close=DOUBLE,
    delta=DOUBLE,
    daily_return=DOUBLE,
    ma_7=DOUBLE,
    ma_30=DOUBLE,
    signal=STRING,
    recent_bars=ArrayType(BAR_VERSION),
)


class CurrentBars(FeedJob):
    """Maintains the latest valid message for each ticker and date."""

    name = "current_bars"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.versions = lake.versions("feed/current_bars")

    def apply(self, batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        self.versions.merge(batch, scratch)

    def read(self) -> DataFrame:
        return self.versions.read()


class MonthlyBars(FeedJob):
    """Maintains month-to-date bars.

    An incremental aggregate cannot retract a corrected high, so affected months are recomputed
    from their current daily bars.
    """

    name = "monthly_bars"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.versions = lake.versions(f"state/{self.name}")
        layout = {"partition_by": ("year", "month"), "sort_by": ("ticker",)}
        self.months = lake.table("feed/monthly_bars", LIVE_MONTHLY, **layout)

    def apply(self, batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        month_keys = self.versions.merge(batch, scratch).select(*MONTH_KEY).distinct()
        self.months.replace(
            month_keys, monthly_bars(self.versions.table.read_matching(month_keys))
        )

    def read(self) -> DataFrame:
        return self.months.read()


class GoldDaily(FeedJob):
    """Upserts new and corrected bars into daily gold and recomputes the later rows they affect.

    The bars are also persisted in the lake, so the next refresh propagates them to all layers.
    """

    name = "gold_daily"

    def apply(self, batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        gold = self.lake.gold_daily.open()
        bars = add_ingestion_timestamp(
            self.lake.fed_bars.merge(batch, scratch).select(*BAR_COLUMNS)
        )
        changes = scratch.materialize(
            get_changed_gold_rows(gold.read_partitions(bars), bars)
        )
        gold.upsert(changes, BAR_KEY)

    def read(self) -> DataFrame:
        return self.lake.gold_daily.read()


class SignalBoard(FeedJob):
    """Maintains each ticker's latest close, price change, moving averages and signal.

    Each row stores the ticker's last 30 bars, which is the only state required. Bars can be
    updated but never deleted, so older bars cannot re-enter the window.
    """

    name = "signal_board"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.board = lake.table("feed/signal_board", SIGNAL_BOARD, sort_by=("ticker",))

    def apply(self, batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        incoming_bars = scratch.materialize(
            get_latest_versions(filter_valid_messages(batch))
        )
        tickers = incoming_bars.select("ticker").distinct()
        existing_bars = (
            self.board.open(create=True)
            .read_matching(tickers)
            .select(F.inline("recent_bars"))
        )
        self.board.replace(
            tickers,
            _build_board_rows(
                get_latest_versions(incoming_bars.unionByName(existing_bars))
            ),
        )

    def read(self) -> DataFrame:
        return self.board.read().drop("recent_bars")


def _build_board_rows(versions: DataFrame) -> DataFrame:
    recency_rank = F.col("position")
    close = F.col("close")
    recent_by_ticker = get_top_k_per_group(
        versions, ["ticker"], ["-date"], SLOW
    ).groupBy("ticker")
    board_df = recent_by_ticker.agg(
        F.max("date").alias("date"),
        F.max_by(close, "date").alias("close"),
        F.max(F.when(recency_rank == 2, close)).alias("previous"),
        F.avg(F.when(recency_rank <= FAST, close)).alias("ma_7"),
        F.avg(close).alias("ma_30"),
        F.collect_list(F.struct(*BAR_VERSION.names)).alias("recent_bars"),
    )
    return board_df.withColumns(
        {
            "delta": close - F.coalesce("previous", close),
            "daily_return": relative_change(close, F.col("previous")),
            "signal": signal_label(F.col("ma_7"), F.col("ma_30")),
        }
    )
