"""Tier rule analysis: current coverage and the cost of alternative rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from pacemark.functions.labels import payable_points
from pacemark.operators.frames import union
from pacemark.operators.ranges import range_join
from pacemark.operators.skew import (
    SkewSplitter,
    running_first,
    lookup_join,
    running_sum,
)
from pacemark.operators.tiers import (
    TierScorer,
    assign_ranges,
    select_winning_rules,
    get_current_rules,
    match_rules,
    get_rule_bounds,
    build_rule_versions,
    build_step_ranges,
)
from pacemark.operators.totals import DAY_KEY
from pacemark.programme import Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import materialize, stash
from pacemark.sources.inputs import read_table
from pacemark.sources.schemas import DRAFTS, RULES


def rule_history(spark: SparkSession, source: str) -> DataFrame:
    """Return every valid version of each rule with its effective period in a live run."""
    return build_rule_versions(read_table(spark, source, RULES))


def tier_coverage(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flatten the rules into disjoint step ranges and count person-days in each, showing gaps and overlaps."""
    programme = Programme.load(spark, source, settings)
    ranges = build_step_ranges(programme.tiers.rules)
    range_counts = (
        assign_ranges(programme.daily_steps, ranges)
        .groupBy("range_no")
        .agg(
            expr("count(*) AS person_days"),
            expr("count(DISTINCT person_key) AS persons"),
        )
    )
    return (
        programme.tiers.score(ranges)
        .select("range_no", "range_from", "range_to", "matches", "rule_key", "points")
        .join(range_counts, "range_no", "left")
        .fillna(0, ["person_days", "persons"])
    )


def near_miss_days(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    reach: int = 500,
) -> DataFrame:
    """Find days that ended at most ``reach`` steps short of more points, to identify customers to encourage."""
    programme = Programme.load(spark, source, settings)
    thresholds = programme.tiers.score(
        get_rule_bounds(programme.tiers.rules).selectExpr("bound + 1L AS goal"), "goal"
    )
    thresholds = thresholds.filter("points > 0").selectExpr("goal", "points AS prize")
    daily_scores = programme.daily_tiers.select(*DAY_KEY, "steps", "points")
    return (
        range_join(daily_scores, thresholds, "steps", f"goal - {reach}", "goal - 1")
        .filter("prize > points")
        .groupBy(*daily_scores.columns)
        .agg(
            expr("min(goal - steps) AS steps_short"),
            expr("min_by(prize, goal) AS points_in_reach"),
        )
    )


def draft_rules_impact(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest each draft rule set on the full history: points paid, and how many people gain or lose.

    History is read once and aggregated to day counts per person and step range. Each draft is joined
    only to the ranges that it pays for; losses are derived from the current totals.
    """
    programme = Programme.load(spark, source, settings)
    drafts = read_table(spark, source, DRAFTS)
    draft_rules = get_current_rules(drafts, ["draft_name"])
    ranges = build_step_ranges(union(programme.tiers.rules, draft_rules))
    draft_payouts = stash(
        select_winning_rules(
            match_rules(ranges, draft_rules), ["draft_name", "range_no"]
        )
        .selectExpr("draft_name", "range_no", "winner.points AS offered")
        .filter("offered > 0")
    )
    person_range_counts = materialize(
        assign_ranges(
            programme.daily_tiers.select(
                "person_key", "steps", payable_points().alias("paid")
            ),
            ranges,
        )
        .groupBy("person_key", "range_no", "paid")
        .agg(expr("count(*) AS days"))
        .selectExpr("*", "sum(days * paid) OVER (PARTITION BY person_key) AS earned")
    )
    baseline_exprs = [
        "nvl(sum(days * paid), 0) AS points",
        "nvl(sum(days), 0) AS days",
        "count(DISTINCT person_key) AS earners",
    ]
    baseline = (
        person_range_counts.filter("paid > 0").selectExpr(*baseline_exprs).first()
    )
    person_impact = (
        lookup_join(person_range_counts, draft_payouts, ["range_no"], ["person_key"])
        .groupBy("draft_name", "person_key", "earned")
        .agg(
            expr("sum(days * offered) AS would_earn"),
            expr("sum(days * (int(paid = 0) - int(paid = offered))) AS new_less_kept"),
        )
    )
    return (
        union(person_impact, drafts.select("draft_name"))
        .groupBy("draft_name")
        .agg(
            expr(f"{baseline.points}L AS current_points"),
            expr("nvl(sum(would_earn), 0) AS draft_points"),
            expr(f"{baseline.days}L + nvl(sum(new_less_kept), 0) AS changed_days"),
            expr("count_if(would_earn > earned) AS gainers"),
            expr(
                f"{baseline.earners}L - count_if(earned > 0 AND would_earn >= earned) AS losers"
            ),
        )
    )


def tier_budget_shift(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    budgets: Sequence[int] = (95, 90, 75, 50),
) -> DataFrame:
    """Find the smallest increase in all tier bounds that meets each budget, as a percentage of current points paid.

    Gaps and overlaps make the cost non-monotonic, so binary search would be incorrect. A daily total's
    payout changes only at shifts where a bound crosses it, so a running sum of those deltas gives
    the exact cost of every shift up to an upper bound that is guaranteed to meet the budget.
    """
    programme = Programme.load(spark, source, settings)
    tiers = programme.tiers
    step_histogram = materialize(
        programme.daily_steps.groupBy("steps").agg(expr("count(*) AS days"))
    )
    bounds = get_rule_bounds(tiers.rules).selectExpr(
        "bigint(bound) AS bound", "bound + 1L AS beyond"
    )
    bounds = tiers.score(bounds, "bound").withColumn("below", payable_points())
    bounds = tiers.score(bounds, "beyond").select(
        "bound", "beyond", "below", payable_points().alias("above")
    )
    max_shifted_bound = f"nvl(try_add(bound, {_find_shift_upper_bound(step_histogram, tiers, min(budgets))}L), {2**63 - 1})"
    crossings = range_join(
        step_histogram,
        bounds.filter("below != above"),
        "steps",
        "beyond",
        max_shifted_bound,
    ).selectExpr(
        "steps - bound AS shift",
        "days * (below - above) AS cost",
        "days * (int(below > 0) - int(above > 0)) AS earning",
    )
    baseline = (
        tiers.score(step_histogram)
        .filter("points > 0")
        .selectExpr(
            "0L AS shift",
            "nvl(sum(days * points), 0) AS cost",
            "nvl(sum(days), 0) AS earning",
        )
    )
    deltas = materialize(
        union(baseline, crossings)
        .groupBy("shift")
        .agg(expr("sum(cost) AS cost"), expr("sum(earning) AS earning"))
    )
    return (
        SkewSplitter(deltas, [], ["shift"])
        .scan(
            deltas,
            current_points=running_first("cost"),
            cost=running_sum("cost"),
            earning=running_sum("earning"),
        )
        .withColumn("budget_percent", explode(lit(list(budgets))))
        .filter("cost * 100BD <= current_points * decimal(budget_percent)")
        .groupBy("budget_percent", "current_points")
        .agg(
            expr("min(shift) AS shift"),
            expr("min_by(cost, shift) AS shifted_points"),
            expr("min_by(earning, shift) AS earning_days"),
        )
    )


def _find_shift_upper_bound(
    step_histogram: DataFrame, tiers: TierScorer, budget_percent: int
) -> int:
    """Return a shift that meets the budget even if every day still above the lowest paying bound earns maximum points."""
    min_bound, max_points = (
        tiers.rules.filter("points > 0")
        .selectExpr("nvl(min(steps_from), 0)", "nvl(max(points), 0)")
        .first()
    )
    magnitude_buckets = (
        tiers.score(step_histogram.filter(f"steps > {min_bound}"))
        .groupBy(expr(f"length(bin(steps - ({min_bound}))) AS bits"))
        .agg(
            F.sum("days").alias("days"),
            F.sum(col("days") * payable_points()).alias("paid"),
        )
        .collect()
    )
    budget = budget_percent * sum(row.paid for row in magnitude_buckets)
    within_budget = (
        100 * max_points * sum(row.days for row in magnitude_buckets if row.bits > bits)
        <= budget
        for bits in range(63)
    )
    return 2 ** [*within_budget, True].index(True) - 1
