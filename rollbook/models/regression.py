"""Fit and evaluate the small linear models used by the forecasts.

``examples_df`` has non-null feature columns, a nullable label and a ``held_out`` flag. Models are
trained with MLlib on the labelled rows that are not held out and returned as plain column
expressions, so scoring is just a projection.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

# Minimal regularization to keep the weights finite when the classes are linearly separable.
_LOGISTIC_PENALTY = 1e-3


class Forecast(NamedTuple):
    """Scored rows and the model's evaluation metrics on the held-out set."""

    rows: DataFrame
    quality: dict[str, float | None]


def fit_linear_regression(
    examples_df: DataFrame, features: Sequence[str], label_col: str, prior: float
) -> Column:
    """Fit a linear regression and return its prediction, or ``prior`` without training data."""
    training_df = _prepare_training_data(examples_df, features, label_col)
    min_label, max_label = training_df.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        return lit(prior if min_label is None else min_label)
    model = LinearRegression(solver="normal").fit(training_df)
    return _weighted_sum(model.intercept, model.coefficients, features)


def fit_logistic_regression(
    examples_df: DataFrame, features: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return the probability of the positive class.

    Fall back to the Laplace-smoothed base rate unless the training data contains both classes.
    """
    training_df = _prepare_training_data(examples_df, features, label_col)
    num_rows, num_positives = training_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_positives in (0, num_rows):
        return lit((num_positives + 1) / (num_rows + 2))
    model = LogisticRegression(regParam=_LOGISTIC_PENALTY, tol=1e-5).fit(training_df)
    return 1 / (1 + exp(-_weighted_sum(model.intercept, model.coefficients, features)))


def evaluate_regression(
    scored_df: DataFrame, prediction_col: str, label_col: str
) -> dict[str, float | None]:
    """Return the row count and RMSE for the labelled held-out rows."""
    errors_df = scored_df.filter("held_out").selectExpr(
        f"{prediction_col} - {label_col} AS error"
    )
    metrics_df = errors_df.selectExpr(
        "count(error) AS held_out_rows", "sqrt(avg(error * error)) AS rmse"
    )
    return metrics_df.first().asDict()


def evaluate_classifier(
    scored_df: DataFrame, probability_col: str, label_col: str
) -> dict[str, float | None]:
    """Return the row count, Brier score and ROC AUC for the labelled held-out rows."""
    held_out_df = scored_df.filter(f"held_out AND {label_col} IS NOT NULL").selectExpr(
        f"{probability_col} AS score", f"double({label_col}) AS label"
    )
    num_rows, num_positives, brier_score = held_out_df.selectExpr(
        "count(*)", "count_if(label = 1)", "avg(pow(score - label, 2))"
    ).first()
    auc = None
    if 0 < num_positives < num_rows:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            held_out_df
        )
    return {
        "held_out_rows": num_rows,
        "brier_score": brier_score,
        "area_under_roc": auc,
    }


def _prepare_training_data(
    examples_df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    labelled_df = examples_df.filter(f"NOT held_out AND {label_col} IS NOT NULL")
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled_df)
    return assembled_df.selectExpr("features", f"double({label_col}) AS label")


def _weighted_sum(
    intercept: float, weights: Sequence[float], features: Sequence[str]
) -> Column:
    terms = (float(weight) * col(name) for weight, name in zip(weights, features))
    return sum(terms, lit(intercept))
