"""Estimate the effect of tier rule changes on daily steps using difference-in-differences.

A new rule applies to everyone at once, so a before/after comparison would mostly measure seasonality.
However, a change only affects customers whose totals fall in a range where the payout changed, so all
others serve as the control group. Groups are assigned from a period before the two being compared,
so that regression to the mean isn't mistaken for an effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pacemark.functions.labels import payable_points
from pacemark.models.learning import IS_PLAUSIBLE_STEPS
from pacemark.operators.ranges import range_join
from pacemark.operators.tiers import TierScorer, build_rule_versions
from pacemark.programme import Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.schemas import RULES


def rule_change_effect(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    period_days: int = 14,
) -> DataFrame:
    """Return one row per rule record that added or changed a rule, with its effect on daily steps.

    ``effect_steps`` is the change in mean daily steps for affected customers minus that for controls, with
    a 95% confidence interval. ``gainer_effect`` and ``loser_effect`` are the same estimate for customers who
    would have earned more and fewer points, respectively. Group assignment uses all days, whereas growth uses
    only days with plausible totals; customers with such days both before and after count as ``compared``.
    An effect is null if either group has no such customers, e.g. for rules that predate the step data. Rules
    with the same arrival timestamp share an estimate, and changes less than a period apart confound each other.
    """
    programme = Programme.load(spark, source, settings)
    return estimate_effects(programme.daily_steps, programme.feed(RULES), period_days)


def estimate_effects(
    daily_steps_df: DataFrame, rules_df: DataFrame, period_days: int
) -> DataFrame:
    """Compute the ``rule_change_effect`` output from the given daily totals and rule records."""
    versions_df = build_rule_versions(rules_df)
    rule_struct = "struct(steps_from, steps_to, points)"
    changes_df = (
        versions_df.selectExpr(
            "*",
            f"lag({rule_struct}) OVER (PARTITION BY rule_key ORDER BY valid_from, seq) AS earlier",
        )
        .filter(f"NOT {rule_struct} <=> earlier")
        .selectExpr(
            "seq",
            "rule_key",
            "valid_from AS changed_at",
            "steps_from",
            "steps_to",
            "points",
        )
    )
    change_times_df = changes_df.selectExpr(
        "changed_at", "unix_date(CAST(changed_at AS DATE)) AS change_day"
    ).distinct()
    daily_df = daily_steps_df.selectExpr(
        "person_key", "steps", "unix_date(activity_date) AS day"
    )
    event_window_df = range_join(
        daily_df,
        change_times_df,
        "day",
        f"change_day - {2 * period_days}",
        f"change_day + {period_days}",
    )

    scorer = TierScorer(versions_df, "arrival_ts")
    old_scores_df = scorer.score(
        event_window_df.withColumn(
            "arrival_ts", expr("changed_at - INTERVAL 1 MICROSECOND")
        )
    )
    new_scores_df = scorer.score(
        old_scores_df.withColumns(
            {"old_pay": payable_points(), "arrival_ts": col("changed_at")}
        )
    )
    customers_df = (
        new_scores_df.withColumns(
            {
                "offset": expr("day - change_day"),
                "gain": payable_points() - col("old_pay"),
            }
        )
        .groupBy("changed_at", "person_key")
        .agg(
            expr(f"max(gain != 0) FILTER (WHERE offset < -{period_days}) AS affected"),
            expr(f"sum(gain) FILTER (WHERE offset < -{period_days}) AS gain"),
            expr(
                f"avg(steps) FILTER (WHERE {IS_PLAUSIBLE_STEPS} AND offset > 0)"
                f" - avg(steps) FILTER (WHERE {IS_PLAUSIBLE_STEPS} AND offset BETWEEN -{period_days} AND -1) AS growth"
            ),
        )
        .filter("affected IS NOT NULL")
    )
    group_filters = {
        "affected": "affected",
        "control": "NOT affected",
        "gainer": "gain > 0",
        "loser": "gain < 0",
    }
    aggregations = {
        "persons": "count(*)",
        "compared": "count(growth)",
        "growth": "avg(growth)",
        "variance": "var_samp(growth)",
    }
    group_stats_df = customers_df.groupBy("changed_at").agg(
        *(
            expr(f"{agg_expr} FILTER (WHERE {predicate}) AS {group}_{name}")
            for group, predicate in group_filters.items()
            for name, agg_expr in aggregations.items()
        )
    )
    return (
        changes_df.join(group_stats_df, "changed_at", "left")
        .selectExpr(
            *changes_df.columns,
            "nvl(affected_persons, 0) AS affected_persons",
            "nvl(control_persons, 0) AS control_persons",
            "nvl(affected_compared, 0) AS affected_compared",
            "nvl(control_compared, 0) AS control_compared",
            "gainer_growth - control_growth AS gainer_effect",
            "loser_growth - control_growth AS loser_effect",
            "affected_growth - control_growth AS effect_steps",
            "sqrt(try_divide(affected_variance, affected_compared)"
            " + try_divide(control_variance, control_compared)) AS standard_error",
        )
        .selectExpr(
            "*",
            "effect_steps - 1.96 * standard_error AS effect_low",
            "effect_steps + 1.96 * standard_error AS effect_high",
        )
    )
