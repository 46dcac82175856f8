"""Tests for the physical plan properties that determine whether queries scale."""

import re

import pytest

from barlake.operators.indicators import add_bar_metrics
from barlake.operators.merging import (
    get_changed_silver_rows,
    combine_sources,
    filter_through_next_bar,
    add_merge_actions,
)
from barlake.plans.serving import build_standard_reports
from barlake.queries import analytics, audits, dashboard, ingestion, reports
from barlake.queries.inputs import TODAY, Inputs
from tests.builders import make_bars, day, create_df, collect_tuples
from tests.comparison import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def test_gold_shuffles_once_for_deduplication_and_once_for_all_windows(
    spark, odd_dir, plan_of
):
    plan = plan_of(Inputs(spark, odd_dir).daily())
    assert re.findall(r"Exchange \w+\((.*?), \d+\)", plan) == ["ticker", "ticker, date"]
    assert "partial_max" in plan.split("Exchange")[-1]


@pytest.mark.parametrize(
    "query",
    [
        reports.report_top_volatile,
        reports.report_volume_share,
        reports.report_ma_signals,
        reports.top_volatile_history,
        dashboard.dashboard_kpi_cards,
        dashboard.dashboard_return_heatmap,
        ingestion.history_restatements,
    ],
)
def test_reports_avoid_python_udfs_single_partitions_and_cross_joins(
    spark, odd_dir, plan_of, query
):
    plan = plan_of(query(spark, odd_dir))
    assert not re.search(
        "Python|InArrow|InPandas|SinglePartition|Cartesian|NestedLoop", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.report_monthly_returns,
        reports.report_quarterly_returns,
        reports.report_volume_share,
        dashboard.monthly_return_matrix,
    ],
)
def test_monthly_reports_push_down_year_filter(spark, odd_dir, plan_of, query):
    pushed_filters = re.findall(
        "PushedFilters: .*", plan_of(query(spark, odd_dir), "formatted")
    )
    year_filter = (
        "GreaterThanOrEqual(date,2025-01-01), LessThanOrEqual(date,2025-12-31)"
    )
    assert pushed_filters and all(year_filter in filters for filters in pushed_filters)


def test_dashboard_filters_selected_tickers_before_windows(spark, odd_dir, plan_of):
    plan = plan_of(dashboard.dashboard_candlestick(spark, odd_dir))
    assert "LeftSemi" in plan.split("Window")[-1]


def test_rolling_indicator_filters_keep_constraint_propagation_bounded(spark, odd_dir):
    filtered_df = Inputs(spark, odd_dir).daily().where("volatility_30 > 0.01")
    assert filtered_df._jdf.queryExecution().optimizedPlan().constraints().size() < 50


def test_daily_top_movers_applies_window_group_limit_before_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(analytics.daily_top_movers(spark, odd_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_reports_on_stored_gold_prune_partitions_and_columns(spark, odd_dir, plan_of):
    root = Inputs(spark, odd_dir).gold_lake().root
    plan = plan_of(
        build_standard_reports(spark, root, 2025, TODAY)["top_volatile"], "formatted"
    )
    assert re.search(r"PartitionFilters: .*year >= 2025", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(date,2025-12-03\)", plan)
    assert "ReadSchema: struct<ticker:string,date:date,volatility_30:double>" in plan


def test_merge_actions_use_broadcast_join_to_skip_bars_before_first_change(
    spark, plan_of
):
    bars = make_bars(spark, {"A": [1.0, 2.0, 3.0], "B": [4.0], None: [5.0]})
    change = ("A", day("2025-01-02"), "updated")
    actions_df = add_merge_actions(
        bars, create_df(spark, "ticker string, date date, action string", [change])
    )
    assert re.search(
        r"BroadcastHashJoin \[ticker\].*date >= _since", plan_of(actions_df)
    )
    actions = [
        action for _, action in sorted(collect_tuples(actions_df, "close", "action"))
    ]
    assert actions == ["kept", "updated", "kept", "kept", "kept"]


def test_combine_sources_matches_silver_write_partitioning(spark, plan_of):
    fetched_df = make_bars(spark, {"A": [1.0, 2.0]}).repartition(5, "ticker")
    feed_df = make_bars(spark, {"A": [3.0], "B": [4.0]}).selectExpr("*", "1 AS sent_at")
    imported_df = make_bars(spark, {"A": [5.0, 6.0, 7.0]})
    fetch_times_df = create_df(spark, "ticker string, fetched_at int", [("A", 0)])
    bars = combine_sources(
        fetched_df, feed_df, imported_df, fetch_times_df, 5
    ).repartition(5, "ticker")
    assert (
        re.findall(r"Exchange hashpartitioning\((.*?)\)", plan_of(bars))
        == ["ticker, 5"] * 3
    )
    expected = [(2.0, "bronze"), (3.0, "feed"), (4.0, "feed"), (7.0, "import")]
    assert sorted(collect_tuples(bars, "close", "origin")) == expected


def test_missing_sessions_sorts_bars_before_calendar_join(spark, odd_dir, plan_of):
    plan = plan_of(audits.missing_sessions(spark, odd_dir), "formatted")
    sorted_columns = re.findall(
        r"Input .*: \[(.*)\]\nArguments: \[ticker ASC \w+ \w+, date", plan
    )
    assert sorted_columns == ["ticker, date"]


def test_backfill_shuffles_history_only_through_next_stored_bar(spark, plan_of):
    gap = float("nan")
    closes = {"A": [1.0, gap, 3.0, gap, 5.0, 6.0, 7.0], "B": [8.0], "C": [9.0]}
    stored_df = add_bar_metrics(make_bars(spark, closes))
    incoming_df = make_bars(
        spark, {"A": [gap, 2.0, 0.5, 4.0], "B": [gap, 10.0], "D": [11.0]}
    )
    pruned_df = filter_through_next_bar(stored_df, incoming_df)
    assert sorted(close for (close,) in collect_tuples(pruned_df, "close")) == [
        1.0,
        3.0,
        5.0,
        8.0,
    ]
    changes_df = get_changed_silver_rows(pruned_df, incoming_df, replace=False)
    assert_same_rows(
        changes_df, get_changed_silver_rows(stored_df, incoming_df, replace=False)
    )
    actions_df = add_merge_actions(
        stored_df, incoming_df.selectExpr("*", "'inserted' AS action")
    )
    assert re.search(
        r"BroadcastHashJoin \[ticker\].*date <= _until", plan_of(actions_df)
    )
