"""Trend signal labels and display formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.numbers import round_value

# Trend states and the badges that prefix them on the dashboard.
BULLISH = "BULLISH"
BEARISH = "BEARISH"
NEUTRAL = "NEUTRAL"
BADGES = {BULLISH: "🟢", BEARISH: "🔴", NEUTRAL: "🟡"}

# Moving averages of a flat price differ by floating-point error, so treat tiny spreads as neutral.
SIGNAL_TOLERANCE = 1e-9


def signal_label(fast: Column, slow: Column) -> Column:
    """Return bullish if the fast average is above the slow one, bearish if below, else neutral."""
    return _label_by_trend(fast, slow, BULLISH, BEARISH, NEUTRAL)


def signal_badge(fast: Column, slow: Column) -> Column:
    """Return :func:`signal_label` prefixed with its coloured badge."""
    return _label_by_trend(
        fast, slow, *(f"{badge} {state}" for state, badge in BADGES.items())
    )


def _label_by_trend(
    fast: Column, slow: Column, bullish: str, bearish: str, neutral: str
) -> Column:
    spread = F.nanvl(fast - slow, F.lit(0.0))
    trend = F.when(spread > SIGNAL_TOLERANCE, bullish).when(
        spread < -SIGNAL_TOLERANCE, bearish
    )
    return trend.otherwise(neutral)


def format_two_decimals(value: Column) -> Column:
    """Format to two decimal places, preserving nulls and the sign of tiny negatives (``-0.00``)."""
    sign = F.when(value < 0, "-").when(value >= 0, "")
    return F.concat(sign, F.format_string("%.2f", round_value(F.abs(value), 2)))
