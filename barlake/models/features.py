"""Shared forecasting utilities: backward-looking features and linear model scoring."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barlake.operators.indicators import has_valid_return

# Keeps logarithms and ratios finite for a ticker whose price has not moved.
MIN_MOVE = 1e-4
# Default absolute daily return for a ticker with no valid returns yet.
_PRIOR_MOVE = 0.015


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to [``low``, ``high``], treating null as 0 and NaN as the upper bound."""
    return F.greatest(F.least(F.coalesce(value, F.lit(0.0)), F.lit(high)), F.lit(low))


def mean_abs_return(window: WindowSpec) -> Column:
    """Compute the mean absolute value of valid returns over ``window``; always positive."""
    abs_return = F.when(has_valid_return(), F.abs("daily_return"))
    return F.coalesce(F.avg(abs_return).over(window), F.lit(_PRIOR_MOVE)) + MIN_MOVE


@dataclass(frozen=True)
class LinearScore:
    """The coefficients of a linear model, applied as a native column expression."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, estimator: Estimator, df: DataFrame, features: Sequence[str], label: Column
    ) -> "LinearScore | None":
        """Train a linear MLlib ``estimator`` on ``df``, or return ``None`` if ``df`` is empty.

        The ridge penalty is divided by the row count, so it weakens as the training set grows.
        """
        n_rows = df.count()
        if not n_rows:
            return None
        vector = array_to_vector(F.array(*features))
        examples = df.select(vector.alias("features"), label.alias("label"))
        model = estimator.fit(
            examples, {estimator.regParam: estimator.getRegParam() / n_rows}
        )
        if model.summary.totalIterations >= estimator.getMaxIter():
            raise ArithmeticError(
                f"the fit did not converge in {estimator.getMaxIter()} steps"
            )
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    def column(self) -> Column:
        """Return the linear score as a column expression."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


@dataclass(frozen=True)
class Forecast:
    """A fitted model, its test-year predictions, and evaluation metrics against the baselines."""

    model: LinearScore
    predictions: DataFrame
    quality: DataFrame
