"""Tests for models and sketches against brute force, holdout data and synthetic ground truth."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barlake.models.anomalies import score_bars
from barlake.models.direction import forecast_direction
from barlake.models.factors import compute_return_factors
from barlake.models.regimes import detect_volatility_regimes
from barlake.models.segments import cluster_tickers
from barlake.models.volatility import fit_garch, forecast_volatility
from barlake.operators.indicators import to_gold_daily, to_silver
from barlake.operators.sketches import (
    estimate_active_tickers,
    estimate_return_quantiles,
)
from barlake.queries.inputs import Inputs
from barlake.schemas import BAR, BRONZE
from barlake.sources.scratch import materialize
from tests.builders import (
    day,
    create_df,
    make_silver,
    collect_tuples,
    build_returns_matrix,
)
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def daily(spark, data_dir):
    return materialize(Inputs(spark, data_dir).daily())


@pytest.fixture(scope="module")
def table(daily):
    return to_pandas(daily).sort_values(["ticker", "date"], ignore_index=True)


def to_pandas(df):
    return df.toArrow().to_pandas()


def roc_auc(score, went_up):
    n_pos, n_neg = went_up.sum(), (~went_up).sum()
    return (score.rank()[went_up].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_direction_forecast_is_competitive_with_baselines(daily, table):
    forecast = forecast_direction(daily, 2025)
    labeled = table.assign(next=table.groupby("ticker").close.shift(-1)).dropna(
        subset="next"
    )
    label_year = table.groupby("ticker").year.shift(-1)[labeled.index]
    base_rate = (labeled.next > labeled.close)[label_year < 2025].mean()
    holdout = labeled[labeled.year == 2025].merge(
        to_pandas(forecast.predictions), how="outer"
    )
    assert (
        holdout.went_up.equals(holdout.next > holdout.close)
        and holdout.p_up.between(0, 1).all()
    )
    auc = roc_auc(holdout.p_up, holdout.went_up)
    brier = ((holdout.p_up - holdout.went_up) ** 2).mean()
    baseline_auc = roc_auc(holdout.daily_return.fillna(0), holdout.went_up)
    baseline_brier = ((base_rate - holdout.went_up) ** 2).mean()
    assert auc >= baseline_auc - 0.01 and brier < baseline_brier
    assert {row.predictor: row[1:] for row in forecast.quality.collect()} == {
        "model": pytest.approx((len(holdout), auc, brier), abs=1e-12),
        "daily_return": pytest.approx((len(holdout), baseline_auc, None), abs=1e-12),
        "base_rate": pytest.approx((len(holdout), 0.5, baseline_brier), abs=1e-12),
    }


def test_volatility_forecast_outperforms_baselines(daily, table):
    forecast = forecast_volatility(daily, 2025)
    labeled = table.assign(later=table.groupby("ticker").volatility_7.shift(-7))
    labeled = labeled[labeled.year == 2025].dropna(subset=["later", "volatility_7"])
    holdout = labeled.merge(to_pandas(forecast.predictions), how="outer")
    assert holdout.actual.equals(holdout.later) and holdout.forecast.between(0, 1).all()
    predictions = holdout[["forecast", "volatility_7", "volatility_30"]]
    errors = (
        predictions.sub(holdout.actual, axis=0)
        .abs()
        .median()
        .rename({"forecast": "model"})
    )
    assert errors.idxmin() == "model"
    reported_errors = dict(
        collect_tuples(forecast.quality, "predictor", "median_absolute_error")
    )
    assert reported_errors == pytest.approx(errors.to_dict(), rel=1e-12)


@pytest.mark.parametrize("model", [forecast_direction, forecast_volatility])
def test_forecasts_have_no_lookahead_bias(spark, odd_dir, model):
    bars = Inputs(spark, odd_dir).bars()
    cutoff_date = day("2025-01-01")
    perturbation = F.when(
        F.col("date") > cutoff_date, 1 + F.dayofmonth("date") / 50
    ).otherwise(1)
    forecasts = [
        model(to_gold_daily(to_silver(df)), 2025).predictions.where(
            F.col("date") == cutoff_date
        )
        for df in (bars, bars.withColumn("close", F.col("close") * perturbation))
    ]
    assert not forecasts[0].isEmpty()
    assert_same_rows(*(df.drop("went_up", "actual") for df in forecasts))


def test_garch_fit_matches_exhaustive_grid_search(spark):
    rng = np.random.default_rng(2)
    clustered, variance = [], 4e-4
    for shock in rng.normal(size=600):
        clustered.append(shock * np.sqrt(variance))
        variance = 2e-5 + 0.15 * clustered[-1] ** 2 + 0.8 * variance
    spiky = np.r_[np.zeros(150), 0.45, rng.normal(0, 0.001, 150), 3.0]
    returns = {
        "CLUSTERED": clustered,
        "SPIKY": spiky,
        "FLAT": np.zeros(300),
        "SHORT": spiky[:250],
    }
    # Without volatility clustering, the likelihood is nearly flat and often peaks on the grid boundary.
    noise = {f"NOISE{n}": 0.01 * rng.standard_t(4, 300) for n in range(30)}
    silver = make_silver(spark, returns | noise)
    fits = {row.ticker: row for row in fit_garch(silver).collect()}
    assert set(fits) == {"CLUSTERED", "SPIKY", *noise}

    inliers = to_pandas(silver.where("abs(daily_return) <= 0.5").orderBy("date"))
    alpha, beta = np.array([(a, b) for a in range(100) for b in range(100 - a)]).T / 100
    for ticker, fit in fits.items():
        squares = inliers.daily_return[inliers.ticker == ticker] ** 2
        variance = np.full(len(alpha), squares.mean())
        log_likelihood = 0
        for square in squares:
            log_likelihood -= (np.log(variance) + square / variance) / 2
            variance = (
                (1 - alpha - beta) * squares.mean() + alpha * square + beta * variance
            )
        (grid_idx,) = np.flatnonzero((alpha == fit.alpha) & (beta == fit.beta))
        assert (fit.n_returns, fit.mean_square) == pytest.approx(
            (len(squares), squares.mean())
        )
        assert fit.log_likelihood == pytest.approx(log_likelihood[grid_idx], rel=1e-10)
        assert fit.next_volatility == pytest.approx(
            np.sqrt(variance[grid_idx]), rel=1e-10
        )
        assert fit.log_likelihood > log_likelihood.max() - 0.01


def test_cluster_inertia_is_close_to_best_kmeans_restart(daily):
    features = to_pandas(cluster_tickers(daily, 2025)).set_index("ticker").sort_index()
    returns = build_returns_matrix(daily, min_returns=60)
    np.testing.assert_allclose(features.mean_return, returns.mean())
    np.testing.assert_allclose(features.volatility, returns.std())
    clusters = features.pop("cluster").to_numpy()
    points = ((features - features.mean()) / features.std()).to_numpy()

    def compute_centroids(labels):
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_inertia(labels):
        return (
            (
                points
                - compute_centroids(labels)[np.unique(labels, return_inverse=True)[1]]
            )
            ** 2
        ).sum()

    def run_kmeans(seed):
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(30):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = compute_centroids(labels)
        return labels

    assert set(clusters) == set(range(5))
    assert compute_inertia(clusters) <= 1.2 * min(
        compute_inertia(run_kmeans(seed)) for seed in range(50)
    )


def test_identical_tickers_form_one_cluster_and_one_factor(spark):
    series = np.random.default_rng(0).normal(0, 0.01, 130)
    silver = make_silver(spark, dict.fromkeys("ABC", series))
    assert len(set(collect_tuples(cluster_tickers(silver, 2025), "cluster"))) == 1
    factors = collect_tuples(
        compute_return_factors(silver, 2025), "factor", "explained_share"
    )
    assert factors == [(1, pytest.approx(1))] * 3


def test_factors_match_numpy_svd(daily):
    matrix = build_returns_matrix(daily).fillna(0).T
    _, singular_values, vt = np.linalg.svd(matrix, full_matrices=False)
    components = np.array(
        [vector * np.sign(vector[abs(vector).argmax()]) for vector in vt[:3]]
    )
    actual = to_pandas(compute_return_factors(daily, 2025)).pivot(
        index="ticker", columns="factor"
    )
    np.testing.assert_allclose(actual.exposure, matrix @ components.T, atol=1e-10)
    np.testing.assert_allclose(
        actual.explained_share.max(), singular_values[:3] ** 2 / sum(singular_values**2)
    )


def test_regime_detection_recovers_simulated_high_volatility_periods(spark):
    rng = np.random.default_rng(6)
    is_turbulent = np.repeat([False, True, False, True], [90, 40, 120, 30])
    scale = np.where(is_turbulent, 2.0, 1.0)
    returns = {f"T{n}": rng.normal(0, 0.002 * n * scale) for n in range(1, 25)}
    regimes = to_pandas(
        detect_volatility_regimes(make_silver(spark, returns)).orderBy("date")
    )
    assert ((regimes.regime == "turbulent") == is_turbulent).mean() > 0.98
    assert regimes.spell.max() == 4


def test_flags_injected_anomalies_but_not_market_wide_moves(spark):
    rng = np.random.default_rng(9)
    dates = pd.bdate_range("2025-01-01", periods=150).date
    rows = {}
    for ticker in range(30):
        returns = rng.normal(0, 0.01, 150)
        returns[70] -= 0.035
        returns[100] += 0.3 * (ticker == 0)
        closes = 50 * np.cumprod(1 + returns)
        for i, (open_price, close) in enumerate(zip([50, *closes], closes)):
            high = max(open_price, close) * 1.004
            low = min(open_price, close) * 0.996
            volume = int(rng.lognormal(10, 0.3))
            rows[ticker, i] = [
                f"T{ticker}",
                dates[i],
                open_price,
                high,
                low,
                close,
                volume,
            ]
    rows[1, 30][6] *= 500
    rows[2, 40][3] *= 1.5
    rows[3, 50][4] *= 1.2
    scores = to_pandas(score_bars(to_silver(create_df(spark, BAR, rows.values()))))
    assert len(scores) == len(rows) and np.isfinite(scores.anomaly_score).all()
    flagged = scores[scores.needs_review].sort_values("ticker")
    assert list(zip(flagged.ticker, flagged.date)) == [
        (f"T{ticker}", dates[i]) for ticker, i in enumerate([100, 30, 40, 50])
    ]
    assert list(flagged.main_cause[1:]) == ["volume", "range", "impossible"]
    assert abs(scores.return_z[scores.date == dates[70]].mean()) < 1


def test_quantile_rank_error_is_within_tolerance(daily, table):
    returns = table.dropna(subset="daily_return")
    iso_dates = returns.date.astype(str)
    labels = pd.concat(
        [iso_dates.str[:7], iso_dates.str[:4], iso_dates.str[:0] + "all"]
    )
    returns_by_period = returns.daily_return[labels.index].groupby(labels.to_numpy())
    rows = collect_tuples(estimate_return_quantiles(daily.repartition(9)))
    assert sorted(row[0] for row in rows) == sorted(returns_by_period.groups)
    for period, n_returns, *estimates in rows:
        values = returns_by_period.get_group(period)
        assert n_returns == len(values) and estimates == sorted(estimates)
        for probability, estimate in zip((0.01, 0.05, 0.5, 0.95, 0.99), estimates):
            ranks = np.flatnonzero(np.sort(values) == estimate) + 1
            assert abs(ranks - probability * n_returns).min() <= 0.001 * n_returns + 1


def test_active_ticker_estimates_are_within_five_percent_and_ignore_duplicates(spark):
    def make_rows(date, ticker_ids, volume=1):
        return [
            (f"T{n}", date, None, None, None, None, volume, None, None)
            for n in ticker_ids
        ]

    active_rows = (
        make_rows("2025-01-02", range(30_000))
        + make_rows("2025-02-03", range(29_998, 30_003)) * 2
    )
    ignored_rows = make_rows("2025-02-30", range(9)) + make_rows(
        "2024-01-02", range(9), volume=0
    )
    estimates = estimate_active_tickers(
        create_df(spark, BRONZE, active_rows + ignored_rows)
    )
    actual = {row[0]: row[1:] for row in collect_tuples(estimates)}
    approx_count = pytest.approx(30_000, rel=0.05)
    assert actual == {
        **dict.fromkeys(["2025-01-02", "2025-01"], (30_000, approx_count)),
        **dict.fromkeys(["2025-02-03", "2025-02"], (10, 5)),
        **dict.fromkeys(["2025", "all"], (30_010, approx_count)),
    }
    duplicated_df = create_df(
        spark, BRONZE, active_rows[::-1] + active_rows[:999]
    ).coalesce(1)
    assert_same_rows(
        estimate_active_tickers(duplicated_df).drop("n_rows"), estimates.drop("n_rows")
    )
