"""Shared model utilities: the reference date, the plausible step range, and MLlib training helpers."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

from pacemark.programme import Programme
from pacemark.sources.schemas import STEPS

# Daily totals outside this range come from corrections or faulty trackers rather than real activity.
MAX_PLAUSIBLE_STEPS = 50_000
IS_PLAUSIBLE_STEPS = f"steps BETWEEN 1 AND {MAX_PLAUSIBLE_STEPS}"


def with_age_in_days(daily_df: DataFrame, programme: Programme) -> DataFrame:
    """Add ``age``, the days from ``activity_date`` to the latest arrival date, and drop future-dated rows."""
    reference_date = (
        programme.feed(STEPS).selectExpr("CAST(max(arrival_ts) AS DATE)").scalar()
    )
    return daily_df.withColumn("age", datediff(reference_date, "activity_date")).filter(
        "age >= 0"
    )


def fit_logistic_regression(
    train_df: DataFrame, features: Mapping[str, str], label: str
) -> Column:
    """Fit a logistic regression of ``label`` on ``train_df`` and return the predicted probability as a column.

    Falls back to the Laplace-smoothed positive rate if the training data doesn't contain both classes.
    """
    num_rows, num_positives = train_df.selectExpr(
        "count(*)", f"count_if({label})"
    ).first()
    if num_positives in (0, num_rows):
        return lit((num_positives + 1) / (num_rows + 2))
    # Regularization acts as a fixed prior on the weights, so its strength decreases as the training set grows.
    model = LogisticRegression(regParam=3 / num_rows, maxIter=25, tol=1e-4).fit(
        _build_training_set(train_df, features, label)
    )
    return F.expr(f"1 / (1 + exp(-({_linear_predictor_sql(model, features)})))")


def fit_ridge_regression(
    train_df: DataFrame, features: Mapping[str, str], label: str
) -> Column:
    """Fit a ridge regression of ``label`` on ``train_df`` in one pass and return the prediction as a column.

    Falls back to the label's value if it is constant, or to 0 if there are no labels.
    """
    num_rows, min_label, max_label = train_df.selectExpr(
        "count(*)", f"min({label})", f"max({label})"
    ).first()
    if min_label == max_label:
        return lit(float(min_label or 0))
    model = LinearRegression(solver="normal", regParam=10 / num_rows).fit(
        _build_training_set(train_df, features, label)
    )
    return F.expr(_linear_predictor_sql(model, features))


def _feature_exprs(features: Mapping[str, str]) -> list[str]:
    return [f"nvl(double({feature}), 0)" for feature in features.values()]


def _build_training_set(
    train_df: DataFrame, features: Mapping[str, str], label: str
) -> DataFrame:
    feature_vector = array_to_vector(
        F.expr(f"array({', '.join(_feature_exprs(features))})")
    )
    return train_df.select(
        feature_vector.alias("features"), F.expr(f"double({label}) AS label")
    )


def _linear_predictor_sql(
    model: LinearRegressionModel | LogisticRegressionModel, features: Mapping[str, str]
) -> str:
    """Render the linear predictor as SQL, which benefits from codegen and avoids shipping the model to executors."""
    terms = [
        f"{weight}D * {expr}"
        for weight, expr in zip(
            model.coefficients, _feature_exprs(features), strict=True
        )
    ]
    return " + ".join([f"{model.intercept}D", *terms])
