"""Forecast daily steps one week ahead."""

from pyspark.sql import DataFrame, SparkSession

from pacemark.functions.times import is_weekend
from pacemark.models.learning import (
    MAX_PLAUSIBLE_STEPS,
    IS_PLAUSIBLE_STEPS,
    fit_ridge_regression,
    with_age_in_days,
)
from pacemark.operators.totals import DAY_KEY
from pacemark.programme import Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import materialize

MIN_HISTORY_DAYS = 7

_PRIOR_WEEKS_FRAME = "ORDER BY week RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_HISTORY_WINDOW = f"PARTITION BY person_key {_PRIOR_WEEKS_FRAME}"

# Windows over a customer's history that may predict a day better than their overall mean.
_SEASONAL_WINDOWS = {
    "same_part_of_week": f"PARTITION BY person_key, weekend {_PRIOR_WEEKS_FRAME}",
    "same_weekday": f"PARTITION BY person_key, weekday {_PRIOR_WEEKS_FRAME}",
    "last_week": "PARTITION BY person_key ORDER BY week RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING",
    "last_month": "PARTITION BY person_key ORDER BY week RANGE BETWEEN 4 PRECEDING AND 1 PRECEDING",
}


def daily_steps_forecast(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each customer's daily steps for the latest week from prior weeks, alongside the actuals.

    Earlier weeks supply training examples built the same way. The model predicts the residual of a
    day's log steps from the customer's historical mean (``level``), so it targets the median, which
    keeps the absolute error low.
    """
    programme = Programme.load(spark, source, settings)
    features_df = materialize(
        with_age_in_days(programme.daily_steps.filter(IS_PLAUSIBLE_STEPS), programme)
        .withColumn("weekend", is_weekend("activity_date"))
        .selectExpr(
            "*",
            "-int(age DIV 7) AS week",
            "weekday(activity_date) AS weekday",
            "ln(steps) AS log_steps",
        )
        .selectExpr(
            *DAY_KEY,
            "steps",
            "log_steps",
            "week",
            "weekday",
            f"count(*) OVER ({_HISTORY_WINDOW}) AS history_days",
            f"avg(steps) OVER ({_HISTORY_WINDOW}) AS baseline",
            f"avg(log_steps) OVER ({_HISTORY_WINDOW}) AS level",
            *(
                f"struct(sum(log_steps) OVER ({window}) AS total, count(*) OVER ({window}) AS days) AS {name}"
                for name, window in _SEASONAL_WINDOWS.items()
            ),
        )
        .filter(f"history_days >= {MIN_HISTORY_DAYS}")
    )
    features = {
        name: f"({name}.total - {name}.days * level) / ({name}.days + 1)"
        for name in _SEASONAL_WINDOWS
    }
    features |= {f"weekday_{day}": f"weekday = {day}" for day in range(1, 7)}
    # Clip the residual so that partial uploads and outliers don't distort the fit.
    residual_expr = "least(greatest(log_steps - level, -1), 1)"
    forecast_df = features_df.filter("week = 0").withColumn(
        "surprise",
        fit_ridge_regression(features_df.filter("week < 0"), features, residual_expr),
    )
    return forecast_df.selectExpr(
        *DAY_KEY,
        "steps",
        "baseline",
        f"least(exp(level + surprise), {MAX_PLAUSIBLE_STEPS}) AS predicted",
    )
