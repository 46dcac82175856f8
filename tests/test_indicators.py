"""Tests for rolling indicators against their mathematical definitions."""

import numpy as np
import pytest

from barlake.operators.indicators import (
    daily_return,
    add_moving_averages,
    add_rolling_volatility,
)
from tests.builders import make_bars, create_df, collect_tuples


@pytest.mark.parametrize("length", [1, 2, 7, 8, 28, 30])
def test_rolling_stats_match_numpy_with_nulls_offset_and_outlier(spark, length):
    values = (1e4 + np.random.default_rng(0).normal(size=120)).tolist()
    values[0], values[10], values[50:62] = None, 1e18, [None] * 12
    schema = "ticker string, date int, close double, daily_return double"
    df = create_df(
        spark, schema, [("A", i, value, value) for i, value in enumerate(values)]
    )
    result_df = add_rolling_volatility(add_moving_averages(df, [length]), [length])
    for i, mean, stddev in collect_tuples(
        result_df, "date", f"ma_{length}", f"volatility_{length}"
    ):
        non_null = [x for x in values[max(0, i + 1 - length) : i + 1] if x is not None]
        assert mean == (
            pytest.approx(np.mean(non_null), rel=1e-14) if non_null else None
        )
        expected = (
            pytest.approx(np.std(non_null, ddof=1), rel=1e-9)
            if len(non_null) > 1
            else None
        )
        assert stddev == expected


def test_volatility_is_exactly_zero_for_constant_prices_after_outlier(spark):
    bars = daily_return(make_bars(spark, {"A": [10.1, 1010, 10.3] + [10.3] * 30}))
    assert collect_tuples(
        add_rolling_volatility(bars, [30]).orderBy("date"), "volatility_30"
    )[-1] == (0.0,)
