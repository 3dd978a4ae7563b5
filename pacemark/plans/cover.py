"""Checks on policy effective dates, which points scoring itself ignores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pacemark.operators.customers import get_current_memberships
from pacemark.operators.ranges import (
    CELL_COLUMNS,
    explode_interval_cells,
    explode_point_cells,
)
from pacemark.operators.skew import lookup_join, tiled_join
from pacemark.operators.totals import DAY_KEY
from pacemark.programme import Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import materialize
from pacemark.sources.inputs import read_table
from pacemark.sources.schemas import POLICIES

_IS_COVERED = "nvl(effective_from <= activity_date, true) AND nvl(activity_date <= effective_to, true)"


def overlapping_cover(spark: SparkSession, source: str) -> DataFrame:
    """Return each person's pairs of current policies with overlapping cover periods.

    Points are credited only to the most recently sent policy. Two periods overlap if and only if the
    later start date falls within the other period, so start dates are range-joined to periods instead
    of comparing every pair of a person's policies.
    """
    periods = get_current_memberships(read_table(spark, source, POLICIES)).selectExpr(
        "person_key",
        "struct(nvl(unix_date(effective_from), -2147483648) AS first_day, policy_key,"
        " nvl(unix_date(effective_to), 2147483647) AS last_day, effective_from, effective_to) AS a",
    )
    periods = periods.filter("a.first_day <= a.last_day")
    multi_policy_persons = (
        periods.groupBy("person_key").agg(expr("count(*) AS held")).filter("held > 1")
    )
    periods = materialize(
        lookup_join(periods, multi_policy_persons, ["person_key"], ["a"])
    )
    interval_cells = explode_interval_cells(periods, "a.first_day", "a.last_day")
    start_cells = explode_point_cells(
        periods.withColumnRenamed("a", "b"), "b.first_day", interval_cells
    )
    return (
        tiled_join(
            start_cells,
            interval_cells,
            ["person_key", *CELL_COLUMNS],
            "held",
            "b.policy_key",
        )
        .filter("a < b AND b.first_day <= a.last_day")
        .selectExpr(
            "person_key",
            "least(a.policy_key, b.policy_key) AS policy_a",
            "greatest(a.policy_key, b.policy_key) AS policy_b",
            "b.effective_from AS overlap_from",
            "least(a.effective_to, b.effective_to) AS overlap_to",
        )
    )


def points_outside_cover(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return points credited outside a policy's effective dates, with the policy in force that day, if any."""
    programme = Programme.load(spark, source, settings)
    daily_steps = programme.daily_steps_with(
        "policy_id", "effective_from", "effective_to"
    )
    uncovered_days = materialize(
        programme.tiers.score(daily_steps.filter(f"NOT ({_IS_COVERED})"))
        .filter("points > 0")
        .selectExpr(
            *DAY_KEY,
            "policy_id",
            "points",
            "IF(activity_date < effective_from, 'before_start', 'after_end') AS problem",
        )
    )
    memberships = get_current_memberships(programme.feed(POLICIES))
    covering_policies = (
        lookup_join(
            memberships, uncovered_days.select(*DAY_KEY), ["person_key"], ["policy_seq"]
        )
        .filter(_IS_COVERED)
        .groupBy(*DAY_KEY)
        .agg(expr("max_by(policy_key, policy_seq) AS covering_policy_key"))
    )
    return uncovered_days.join(covering_policies, list(DAY_KEY), "left")
