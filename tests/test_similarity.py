"""Tests for similarity search and portfolio weights against brute-force results."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from barlake.queries.inputs import Inputs
from barlake.queries.statements import load_statements
from barlake.schemas import SELECTIONS
from barlake.similarity import search
from barlake.similarity.groups import correlation_groups
from barlake.similarity.patterns import find_similar_patterns
from barlake.similarity.peers import find_correlated_peers
from barlake.similarity.portfolios import (
    compute_selection_correlations,
    compute_selection_risk_parity,
)
from barlake.sources.scratch import materialize
from tests.builders import (
    make_bars,
    create_df,
    make_silver,
    collect_tuples,
    build_returns_matrix,
)
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def families(spark):
    """Build correlated ticker groups with late listings, duplicate series and one constant series."""
    rng = np.random.default_rng(3)
    market_returns = rng.normal(0, 0.005, 250)
    returns = {"FLAT": np.zeros(250)}
    for group in range(70):
        group_returns = market_returns + rng.normal(0, 0.015, 250)
        for member in range(4):
            series = group_returns + rng.normal(0, rng.uniform(0.004, 0.009), 250)
            series[: rng.choice([0, 0, 0, 60, 125])] = np.nan
            returns[f"F{group:02d}-{member}"] = series
    returns |= {f"COPY{n:02d}": returns["F00-0"] for n in range(30)}
    return materialize(make_silver(spark, returns))


def assert_peer_accuracy(silver, **options):
    """Assert that every returned row is exact and recall is at least 90%.

    Return the number of true positives and the number of expected pairs.
    """
    matrix = build_returns_matrix(silver)
    correlation = matrix.corr(min_periods=120)
    has_return = matrix.notna().astype(int)
    overlap_days = has_return.T @ has_return
    expected_pairs = set()
    for ticker, ticker_correlations in correlation.round(12).items():
        candidates = ticker_correlations.drop(ticker).loc[lambda values: values >= 0.8]
        ranked = sorted(zip(-candidates, candidates.index))
        expected_pairs |= {(ticker, peer) for _, peer in ranked[:5]}

    actual = collect_tuples(find_correlated_peers(silver, 2025, **options))

    for ticker, peer, n_days, value in actual:
        assert n_days == overlap_days[ticker][peer] >= 120
        assert 0.8 <= value == pytest.approx(correlation[ticker][peer], abs=1e-12)
    assert len({row[:2] for row in actual}) == len(actual)
    max_peers = max(Counter(ticker for ticker, _ in expected_pairs).values())
    assert max(Counter(row[0] for row in actual).values()) == max_peers
    n_true_positives = len(expected_pairs & {row[:2] for row in actual})
    assert n_true_positives >= 0.9 * len(expected_pairs)
    return n_true_positives, len(expected_pairs)


def test_peer_search_with_late_listings_and_duplicate_series(families):
    assert_peer_accuracy(families, block_size=6)


def test_peer_search_on_synthetic_market_data(spark, data_dir):
    assert_peer_accuracy(Inputs(spark, data_dir).silver())


def test_lsh_params_prune_most_candidate_pairs():
    n_bits, n_tables = search.choose_lsh_params(50, 0.7, 0.03)
    assert n_tables / 2**n_bits < 0.25
    n_bits, n_tables = search.choose_lsh_params(10**7, 0.7, 0.03)
    assert n_tables / 2**n_bits < 0.02


def test_correlation_groups_are_independent_of_block_size(spark, data_dir):
    groups = correlation_groups(Inputs(spark, data_dir).silver(), 2025, block_size=8)
    assert_matches_sql(groups, load_statements()["correlation_groups"], data_dir)


def test_link_counts_are_exact_with_duplicate_series(families):
    adjacency = build_returns_matrix(families).corr(min_periods=120) >= 0.85
    result_df = correlation_groups(families, 2025)
    groups = result_df.toArrow().to_pandas().set_index("ticker")
    assert groups.n_links.to_dict() == (adjacency.sum() - np.diag(adjacency)).to_dict()
    assert set(groups.group_ticker.filter(like="COPY")) == {"COPY00"}
    assert tuple(groups.loc["FLAT"]) == ("FLAT", 1, 0)


@pytest.mark.parametrize("block_size", [100, 1000])
def test_large_selection_correlations_match_pandas(spark, families, block_size):
    matrix = build_returns_matrix(families)
    selections = create_df(
        spark, SELECTIONS, [(1, list(matrix.columns), None, None, None)]
    )
    pairs = compute_selection_correlations(
        families, selections, block_size=block_size
    ).toArrow()
    actual = pairs.sort_by([("ticker_a", "ascending"), ("ticker_b", "ascending")])[
        "correlation"
    ]
    expected = matrix.corr().to_numpy()[np.triu_indices(matrix.shape[1], 1)]
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_risk_parity_equalises_contributions(spark, families):
    matrix = build_returns_matrix(families).fillna(0)
    selections = [
        ["F01-0"],
        ["FLAT", "F01-0", "F02-1"],
        ["COPY01", "COPY02"],
        list(matrix.columns),
    ]
    rows = [
        (n, [*tickers, None, "UNKNOWN"], None, None, None)
        for n, tickers in enumerate(selections)
    ]
    weights = compute_selection_risk_parity(
        families, create_df(spark, SELECTIONS, rows), 2025
    ).toArrow()
    by_selection = (
        weights.to_pandas().set_index("ticker").groupby("selection_id").weight
    )
    for selection_id, tickers in enumerate(selections):
        weight = by_selection.get_group(selection_id)
        assert sorted(weight.index) == sorted(tickers)
        returns = matrix[weight.index]
        contributions = weight * (returns.T @ returns @ weight + 1e-4 * weight)
        assert weight.min() > 0 and weight.sum() == pytest.approx(1)
        np.testing.assert_allclose(contributions, contributions.mean(), rtol=1e-9)


def compute_all_shapes(bars):
    """Return every non-constant 30-bar window of closes, z-normalised, and its metadata.

    The metadata holds the ticker, end date, number of remaining bars and forward return.
    """
    shapes, metadata = [], []
    for ticker, rows in (
        bars.toArrow().to_pandas().sort_values("date").groupby("ticker")
    ):
        closes = rows.close.to_numpy()
        dates = rows.date.to_numpy()
        for end, window in enumerate(
            sliding_window_view(closes, 30) if len(rows) >= 30 else [], 29
        ):
            if np.ptp(window):
                n_remaining = len(closes) - 1 - end
                forward_return = (
                    closes[end + 7] / window[-1] - 1
                    if n_remaining >= 7 and window[-1]
                    else np.nan
                )
                shapes.append((window - window.mean()) / window.std())
                metadata.append((ticker, dates[end], n_remaining, forward_return))
    return np.array(shapes), pd.DataFrame(
        metadata, columns=["ticker", "date", "left", "forward"]
    )


def assert_match_accuracy(bars, **options):
    shapes, metadata = compute_all_shapes(bars)
    matches = {
        row.ticker: row for row in find_similar_patterns(bars, **options).collect()
    }
    queries = metadata[metadata.left == 0]
    assert set(matches) == set(queries.ticker)
    is_near_optimal = []
    for query_idx, ticker in queries.ticker.items():
        match = matches[ticker]
        distances = np.linalg.norm(shapes - shapes[query_idx], axis=1)
        candidates = metadata[(metadata.left >= 7) & (metadata.ticker != ticker)]
        is_match = (candidates.ticker == match.match_ticker) & (
            candidates.date == match.match_date
        )
        ((match_idx, forward_return),) = candidates.forward[is_match].items()
        assert match.distance == pytest.approx(distances[match_idx], abs=1e-9)
        assert match.forward_7 == (
            None if np.isnan(forward_return) else pytest.approx(forward_return)
        )
        is_near_optimal.append(
            match.distance <= 1e-6 + 1.25 * distances[candidates.index].min()
        )
    assert np.mean(is_near_optimal) >= 0.9


def test_pattern_search_is_near_optimal_when_probing_few_cells(spark, data_dir):
    assert_match_accuracy(Inputs(spark, data_dir).bars(), cell_size=100)


def test_pattern_search_on_edge_case_data(spark, odd_dir):
    assert_match_accuracy(Inputs(spark, odd_dir).bars())


def test_pattern_search_with_cell_skew_from_linear_series(spark):
    rng = np.random.default_rng(4)
    linear_series = {
        f"LINE{n}": 10 + n + np.arange(40) + rng.normal(0, 0.01, 40) for n in range(90)
    }
    random_walks = {f"WALK{n}": 100 + rng.normal(size=45).cumsum() for n in range(5)}
    duplicates = {f"COPY{n}": np.arange(1, 41) for n in range(90)}
    assert_match_accuracy(
        make_bars(spark, linear_series | random_walks | duplicates),
        cell_size=5,
        cells_visited=60,
    )


def test_pattern_search_returns_match_for_outlier_query(spark):
    random_walk = 100 + np.random.default_rng(5).normal(size=300).cumsum()
    bars = make_bars(
        spark, {"LONG": [*random_walk, *range(100, 130)], "SHORT": range(99, 62, -1)}
    )
    matches = collect_tuples(
        find_similar_patterns(bars, cell_size=5, cells_visited=1),
        "ticker",
        "match_ticker",
    )
    assert sorted(matches) == [("LONG", "SHORT"), ("SHORT", "LONG")]
