"""Forecast the probability that a ticker's next close is higher."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.windows import ticker_window, expanding_window
from barlake.models.features import Forecast, LinearScore, clamp, mean_abs_return
from barlake.operators.indicators import has_valid_return
from barlake.operators.ordering import add_running_total
from barlake.sources.scratch import materialize


def forecast_direction(silver: DataFrame, test_year: int) -> Forecast:
    """Fit one logistic regression on bars before ``test_year`` and predict ``p_up`` for that year.

    To avoid leakage, features are backward-looking and training labels must also predate the test
    year. The baselines are the same-day return for ranking and the historical base rate for error.
    """
    daily_return = F.col("daily_return")
    scaled_return = F.when(has_valid_return(), daily_return) / mean_abs_return(
        expanding_window()
    )
    is_flat = (daily_return == 0).cast("double")
    features = {
        "move": clamp(scaled_return, -4.0, 4.0),
        "small_move": clamp(scaled_return, -1.0, 1.0),
        "raw_move": clamp(daily_return, -0.05, 0.05),
        "move_before": clamp(F.lag(daily_return).over(ticker_window()), -0.05, 0.05),
        "bad_print": clamp(
            F.when(~has_valid_return(), F.signum(daily_return)), -1.0, 1.0
        ),
        "is_flat": clamp(is_flat, 0.0, 1.0),
        "stays_flat": clamp(is_flat * F.lag(is_flat).over(ticker_window()), 0.0, 1.0),
        "flat_share": clamp(F.avg(is_flat).over(expanding_window()), 0.0, 1.0),
    }
    label_cols = {
        "went_up": F.lead("close").over(ticker_window()) > F.col("close"),
        "outcome_year": F.lead("year").over(ticker_window()),
    }
    examples = materialize(
        silver.withColumns(features | label_cols)
        .filter(F.col("went_up").isNotNull() & (F.col("year") <= test_year))
        .select("ticker", "date", "year", "daily_return", *features, *label_cols)
    )
    train_df = examples.filter(F.col("outcome_year") < test_year)
    label = F.col("went_up").cast("double")
    estimator = LogisticRegression(regParam=500.0, maxIter=500, family="binomial")
    model = LinearScore.fit(estimator, train_df, list(features), label) or LinearScore()

    test_df = examples.filter(F.col("year") == test_year)
    scored = test_df.withColumn("p_up", 1 / (1 + F.exp(-model.column())))
    predictor_scores = scored.select(
        label.alias("rise"),
        F.col("p_up").alias("model"),
        F.coalesce(daily_return, F.lit(0.0)).alias("daily_return"),
        train_df.agg(F.avg(label)).scalar().alias("base_rate"),
    )
    metrics = _evaluate_predictors(
        predictor_scores.unpivot("rise", None, "predictor", "score").dropna()
    )
    return Forecast(model, scored.select("ticker", "date", "went_up", "p_up"), metrics)


def _evaluate_predictors(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC per predictor, plus mean squared error for those that output probabilities.

    The AUC is exact: the fraction of positive-negative pairs that are ranked correctly.
    """
    score_totals = scores.groupBy("predictor", "score").agg(
        F.sum("rise").alias("rises"),
        F.sum(1 - F.col("rise")).alias("others"),
        F.sum((F.col("score") - F.col("rise")) ** 2).alias("squared_error"),
    )
    n_rows = F.sum("rises") + F.sum("others")
    is_probability = F.col("predictor") != "daily_return"
    return (
        add_running_total(score_totals, ["predictor"], ["score"], "others")
        .withColumn(
            "wins", F.col("rises") * (F.col("total_before") + F.col("others") / 2)
        )
        .groupBy("predictor")
        .agg(
            n_rows.cast("long").alias("n_rows"),
            F.try_divide(F.sum("wins"), F.sum("rises") * F.sum("others")).alias(
                "roc_auc"
            ),
            F.when(is_probability, F.sum("squared_error") / n_rows).alias(
                "mean_squared_error"
            ),
        )
    )
