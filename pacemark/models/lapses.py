"""Predict churn: which customers are about to stop recording steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pacemark.models.learning import (
    MAX_PLAUSIBLE_STEPS,
    fit_logistic_regression,
    with_age_in_days,
)
from pacemark.programme import Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import materialize

RECENT_WEEKS = 2
LAPSE_WEEKS = 3

_FEATURES = {
    "recent_days": "recent_days",
    "silence": "ln(1 + silent_days)",
    "unusual_silence": "-silent_days * ln(1 - active_days / (known_days - silent_days + 1))",
    "recent_against_usual": f"ln(recent_days / least(known_days, {7 * RECENT_WEEKS}) * known_days / active_days)",
    "slowing_down": "recent_level - level",
    "slowing_down_this_week": "last_week_level - level",
}


def lapse_risk(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict, as of three weeks ago, the probability that each active customer records no further steps to date.

    The model is trained on every earlier weekly cutoff whose label was already known three weeks ago.
    Days are pre-aggregated by week, so the cost grows linearly with the length of the history.
    """
    programme = Programme.load(spark, source, settings)
    # Inactive weeks also need a row if the customer still counts as recently active at that cutoff.
    weekly_df = (
        with_age_in_days(programme.daily_steps.filter("steps > 0"), programme)
        .selectExpr(
            "*", f"explode(sequence(age DIV 7 - {RECENT_WEEKS - 1}, age DIV 7)) AS week"
        )
        .selectExpr(
            "person_key", "week", "IF(week = age DIV 7, age, NULL) AS age", "steps"
        )
        .groupBy("person_key", "week")
        .agg(
            expr("count(age) AS days"),
            expr("min(age) AS newest"),
            expr("max(age) AS oldest"),
            expr(
                f"sum(ln(least(steps, {MAX_PLAUSIBLE_STEPS}))) FILTER (WHERE age IS NOT NULL) AS log_steps"
            ),
        )
    )

    def over_clause(frame: str) -> str:
        return f"OVER (PARTITION BY person_key ORDER BY week DESC RANGE {frame})"

    history_window = over_clause("UNBOUNDED PRECEDING")
    recent_window = over_clause(f"{RECENT_WEEKS - 1} PRECEDING")
    features_df = materialize(
        weekly_df.selectExpr(
            "person_key",
            "week",
            f"int(sum(days) {recent_window}) AS recent_days",
            f"sum(days) {history_window} AS active_days",
            f"max(oldest) {history_window} - 7 * week + 1 AS known_days",
            f"min(newest) {history_window} - 7 * week AS silent_days",
            f"sum(log_steps) {history_window} / sum(days) {history_window} AS level",
            f"sum(log_steps) {recent_window} / sum(days) {recent_window} AS recent_level",
            "try_divide(log_steps, days) AS last_week_level",
            f"nvl(sum(days) {over_clause(f'BETWEEN 1 FOLLOWING AND {LAPSE_WEEKS} FOLLOWING')}, 0) = 0 AS lapsed",
        )
    )
    risk = fit_logistic_regression(
        features_df.filter(f"week >= {2 * LAPSE_WEEKS}"), _FEATURES, "lapsed"
    )
    return features_df.filter(f"week = {LAPSE_WEEKS}").select(
        "person_key", "recent_days", "lapsed", risk.alias("risk")
    )
