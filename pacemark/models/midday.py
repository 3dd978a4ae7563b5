"""Predict at noon whether a customer will earn points that day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pacemark.functions.times import is_weekend
from pacemark.models.learning import (
    MAX_PLAUSIBLE_STEPS,
    fit_logistic_regression,
    with_age_in_days,
)
from pacemark.operators.totals import DAY_KEY
from pacemark.programme import Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import materialize

TEST_DAYS = 14

# What-if scenarios: each day is scored with these multiples of the customer's average afternoon steps.
_AFTERNOON_MULTIPLIERS = {"none": 0, "half": 0.5, "usual": 1, "double": 2}

_SIMILAR_DAYS_WINDOW = "PARTITION BY person_key, weekend ORDER BY activity_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FEATURES = {
    "morning": f"ln(1 + least(greatest(morning_steps, 0), {MAX_PLAUSIBLE_STEPS}))",
    "habit": "ln((earned_before + 1) / (days_before - earned_before + 1))",
    "weekend": "weekend",
    **{f"earns_with_{name}": f"earns_with_{name}" for name in _AFTERNOON_MULTIPLIERS},
}


def midday_award_chance(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict from morning steps the probability of earning points on each day of the last two weeks.

    Days with a mid-range probability are the ones where a nudge can change the outcome. The model is
    trained on earlier dates.
    """
    programme = Programme.load(spark, source, settings)
    mornings_df = programme.of_customers(
        programme.timely_readings.groupBy(*DAY_KEY)
        .agg(
            expr("sum(steps_count) AS steps"),
            expr(
                "sum(steps_count) FILTER (WHERE hour(recorded_at) < 12) AS morning_steps"
            ),
        )
        .filter("morning_steps IS NOT NULL")
        .withColumn("weekend", is_weekend("activity_date"))
    )
    afternoon_steps_expr = (
        f"least(greatest(steps - morning_steps, 0), {MAX_PLAUSIBLE_STEPS})"
    )
    features_df = programme.tiers.score(
        with_age_in_days(mornings_df, programme)
    ).selectExpr(
        "*",
        "points > 0 AS earned",
        f"count(*) OVER ({_SIMILAR_DAYS_WINDOW}) AS days_before",
        f"count_if(points > 0) OVER ({_SIMILAR_DAYS_WINDOW}) AS earned_before",
        f"nvl(avg({afternoon_steps_expr}) OVER ({_SIMILAR_DAYS_WINDOW}), 0) AS afternoon",
    )
    for name, multiplier in _AFTERNOON_MULTIPLIERS.items():
        scenario_df = features_df.withColumn(
            "steps", expr(f"morning_steps + bigint(afternoon * {multiplier})")
        )
        features_df = programme.tiers.score(scenario_df).withColumn(
            f"earns_with_{name}", expr("points > 0")
        )
    features_df = materialize(
        features_df.drop("steps", "matches", "rule_key", "points", "reason")
    )
    probability = fit_logistic_regression(
        features_df.filter(f"age >= {TEST_DAYS}"), _FEATURES, "earned"
    )
    return features_df.filter(f"age < {TEST_DAYS}").select(
        *DAY_KEY, "morning_steps", "earned", probability.alias("chance")
    )
