"""Streaming results are unaffected by micro-batching, late messages, crashes and restarts."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barlake.queries.inputs import Inputs
from barlake.queries.statements import load_statements
from barlake.streaming.alerts import CorrectionAlerts, CrossoverAlerts
from barlake.streaming.bars import CurrentBars, GoldDaily, MonthlyBars, SignalBoard
from barlake.streaming.landing import FeedHealth, FeedLanding
from barlake.streaming.runner import read_feed
from tests.builders import day
from tests.comparison import assert_same_rows, run_sql

NEW_YEAR = day("2026-01-01")
JOBS = {
    "stream_gold_daily": (GoldDaily, partial(Inputs.gold_lake, monthly=False)),
    "stream_crossover_alerts": (
        partial(CrossoverAlerts, since=NEW_YEAR),
        Inputs.silver_lake,
    ),
    "stream_correction_alerts": (CorrectionAlerts, Inputs.silver_lake),
    "stream_feed_landing": (FeedLanding, Inputs.empty_lake),
    "stream_feed_health": (FeedHealth, Inputs.empty_lake),
    "stream_current_bars": (CurrentBars, Inputs.empty_lake),
    "stream_monthly_bars": (MonthlyBars, Inputs.empty_lake),
    "stream_latest_signals": (SignalBoard, Inputs.empty_lake),
}


def run_with_batch_replay(inputs, name, inbox):
    """Run a job on three out-of-order micro-batches, replaying the second after a crash."""
    make_job, make_lake = JOBS[name]
    lake = make_lake(inputs)
    messages = pq.read_table(inputs.path("bar_feed"))
    for file_index in range(3):
        pq.write_table(messages[file_index::3], inbox / f"{file_index}.parquet")
    feed = read_feed(inputs.spark, str(inbox), files_per_batch=1)

    failing_job = make_job(lake)
    original_apply = failing_job.apply

    def apply_then_crash(batch, batch_id, scratch):
        original_apply(batch, batch_id, scratch)
        if batch_id == 1:
            raise InterruptedError("crash before the checkpoint")

    failing_job.apply = apply_then_crash
    with pytest.raises(StreamingQueryException, match="crash before the checkpoint"):
        failing_job.catch_up(feed)
    return make_job(lake).catch_up(feed).toArrow()


@pytest.fixture(scope="module")
def outcomes(spark, odd_dir, tmp_path_factory):
    inputs = Inputs(spark, odd_dir)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                run_with_batch_replay, inputs, name, tmp_path_factory.mktemp("inbox")
            )
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_streaming_with_replay_matches_batch_result(outcomes, odd_dir, name):
    expected = run_sql(load_statements()[name], odd_dir)
    assert_same_rows(outcomes[name].result().select(expected.column_names), expected)
