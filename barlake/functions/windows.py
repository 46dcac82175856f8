"""Window specifications over each ticker's history.

Cleaned bars are unique per ticker and date, so a window partition has at most one row per day,
however large or skewed the raw data is. All windows share the same partitioning and ordering,
which lets Spark evaluate any number of them with a single shuffle and sort.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date")


def trailing_window(length: int) -> WindowSpec:
    """Return a window over the current row and up to ``length - 1`` preceding rows (not days)."""
    return ticker_window().rowsBetween(1 - length, 0)


def expanding_window() -> WindowSpec:
    """Return a window over the current row and all preceding rows."""
    return ticker_window().rowsBetween(Window.unboundedPreceding, 0)


def full_history_window() -> WindowSpec:
    """Return a window over all of a ticker's rows."""
    return ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def previous_close() -> Column:
    """Return the close of the ticker's previous bar, regardless of date gaps."""
    return F.lag("close").over(ticker_window())
