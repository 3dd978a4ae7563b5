"""Daily points, the cumulative award feed, and views for downstream consumers of that feed.

An award holds its day's running total and supersedes the day's earlier awards, so summing the feed
overcounts. Use ``daily_points``, ``award_day_latest`` or ``points_ledger`` for sums.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from pacemark.functions.labels import award_key
from pacemark.operators.frames import union
from pacemark.operators.gates import (
    AWARD_DAY_KEYS,
    observe_counts,
    with_filter_flags,
    nonzero,
)
from pacemark.operators.ledger import postings, with_running_balance
from pacemark.operators.messages import get_incomplete_records
from pacemark.operators.totals import DAY_KEY
from pacemark.programme import AWARD_COLUMNS, LIVE_AWARD_COLUMNS, Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import materialize
from pacemark.sources.schemas import POLICIES, RULES
from pacemark.sources.store import Store, publish


def daily_points(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the points each customer earned per day, excluding days that score 0."""
    return publish(
        "daily_points", Programme.load(spark, source, settings).daily_points, output
    )


def daily_tiers(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every daily total with the rule that scored it and the number of rules that matched."""
    return Programme.load(spark, source, settings).daily_tiers.select(
        *DAY_KEY, "policy_id", "steps", "matches", "rule_key", "points", "reason"
    )


def awards_changelog(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill the award feed, and quarantine the records that lack a required field.

    With the ``audit`` setting, metrics for the totals and points before and after the zero-points
    filter are observed during the write and saved in the store's marks.
    """
    programme = Programme.load(spark, source, settings)
    observations = (
        {"before_gate": Observation(), "after_gate": Observation()}
        if settings.audit
        else {}
    )
    scored_df = observe_counts(
        programme.scored_totals("entity_id", "policy_id").select(*AWARD_COLUMNS),
        observations.get("before_gate"),
    )
    incomplete_dfs = [
        get_incomplete_records(programme.feed(feed), feed) for feed in (POLICIES, RULES)
    ]
    store = Store(spark, output)
    with store.change() as txn:
        txn.replace(
            "awards", observe_counts(nonzero(scored_df), observations.get("after_gate"))
        )
        txn.replace("quarantine", union(programme.census.incomplete, *incomplete_dfs))
        txn.flush()
        txn.marks.update(
            {name: observation.get for name, observation in observations.items()}
        )
    return store.read("awards")


def awards_replay(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the awards a live run would emit, using the customers and rules as of each step record's arrival."""
    awards_df = Programme.load(spark, source, settings).replayed_awards()
    return publish("replayed_awards", awards_df.select(*LIVE_AWARD_COLUMNS), output)


def awards_capped(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the award feed with the daily cap applied: a day emits no more awards once it reaches the cap."""
    return Programme.load(spark, source, settings).awards("capped")


def awards_on_change(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the capped award feed, filtered to the awards that change a day's points."""
    return Programme.load(spark, source, settings).awards("on_change")


def gate_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return award counts, point sums and person counts per date, before filtering and after each award filter."""
    programme = Programme.load(spark, source, settings)
    totals_df = programme.scored_totals("entity_id", "policy_id")
    scored_df = materialize(
        totals_df.select("seq", "person_key", *AWARD_DAY_KEYS, "points")
    )
    flagged_df = with_filter_flags(
        nonzero(scored_df), programme.census.by_person.total, settings.daily_cap
    )
    all_awards_df = union(flagged_df, scored_df.filter("points = 0"))
    stage_predicates = {
        "scored": "true",
        "nonzero": "points != 0",
        "capped": "capped",
        "on_change": "on_change",
    }
    person_aggs, date_aggs = [], []
    for stage, predicate in stage_predicates.items():
        person_aggs += [
            f"count_if({predicate}) AS {stage}_awards",
            f"sum(IF({predicate}, points, 0)) AS {stage}_points",
            f"count_if({predicate} AND points < 0) AS {stage}_negative",
        ]
        date_aggs.append(
            f"struct('{stage}' AS stage, sum({stage}_awards) AS awards,"
            f" sum({stage}_points) AS points_sum, sum({stage}_negative) AS negative_awards,"
            f" count_if({stage}_awards > 0) AS persons)"
        )
    return (
        all_awards_df.groupBy(*DAY_KEY)
        .agg(*map(expr, person_aggs))
        .groupBy("activity_date")
        .agg(expr(f"array({', '.join(date_aggs)}) AS stages"))
        .selectExpr("activity_date", "inline(stages)")
    )


def award_day_latest(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest award for each award day, which is the state a consumer of the feed should hold."""
    return (
        Programme.load(spark, source, settings)
        .awards()
        .groupBy(*AWARD_DAY_KEYS)
        .agg(
            expr("max_by(struct(seq, person_key, steps, points), seq) AS held"),
            expr("count(*) AS awards"),
        )
        .select(
            "held.seq",
            award_key(*AWARD_DAY_KEYS).alias("award_key"),
            "held.person_key",
            "activity_date",
            "held.steps",
            "held.points",
            "awards",
        )
    )


def points_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write an additive ledger of credits and debits, including the withdrawals that the feed omits."""
    programme = Programme.load(spark, source, settings)
    postings_df = postings(programme.running_totals(), programme.tiers)
    return publish(
        "ledger", with_running_balance(postings_df, programme.census.by_person), output
    )


def points_restatement(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the days on which the points announced live differ from those recomputed with current metadata."""
    programme = Programme.load(spark, source, settings)
    compared_cols = ("policy_id", "steps", "points")
    value_struct = f"struct({', '.join(compared_cols)})"
    announced_df = (
        programme.replayed_awards()
        .groupBy(*DAY_KEY)
        .agg(expr(f"max_by({value_struct}, struct(arrival_ts, seq)) AS announced"))
    )
    restated_df = programme.daily_points.selectExpr(
        *DAY_KEY, f"{value_struct} AS restated"
    )
    return (
        announced_df.join(restated_df, list(DAY_KEY), "full")
        .selectExpr(
            *DAY_KEY,
            """CASE WHEN announced IS NULL THEN 'added'
                    WHEN restated IS NULL THEN 'withdrawn'
                    WHEN announced.points != restated.points THEN 'rescored'
                    WHEN NOT announced.policy_id <=> restated.policy_id THEN 'moved' END AS kind""",
            *(
                f"{side}.{c} AS {side}_{c}"
                for side in ("announced", "restated")
                for c in compared_cols
            ),
        )
        .filter("kind IS NOT NULL")
    )
