"""Awards computed from the step stream with preloaded metadata, and the jobs derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pacemark.functions.labels import payable_points
from pacemark.functions.times import month_of
from pacemark.operators.frames import get_latest_per_key, union
from pacemark.operators.gates import AWARD_DAY_KEYS, with_filter_flags, nonzero
from pacemark.operators.ledger import postings, with_running_balance
from pacemark.operators.state import KeyedTable, OpenDaysUpdater
from pacemark.operators.totals import DAY_KEY
from pacemark.programme import AWARD_COLUMNS
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import materialize
from pacemark.sources.store import Transaction
from pacemark.streaming.job import replay
from pacemark.streaming.totals import StepCountingJob

GATE_STATE = KeyedTable("gate_state", AWARD_DAY_KEYS, "activity_date")
AWARDED_DAYS = KeyedTable("awarded_days", DAY_KEY, "activity_date")
BALANCES = KeyedTable("balances", ("policy_id", "month"))
ACCOUNTS = KeyedTable("accounts", ("person_key",))


class Awards(StepCountingJob):
    """Appends an award for each counted reading with nonzero points."""

    carried = ("entity_id", "policy_id")

    def count(self, open_days: OpenDaysUpdater, txn: Transaction) -> None:
        self.consume(
            nonzero(self.tiers.score(open_days.running_totals())).select(
                *AWARD_COLUMNS
            ),
            open_days,
            txn,
        )

    def consume(
        self, awards_df: DataFrame, open_days: OpenDaysUpdater, txn: Transaction
    ) -> None:
        txn.append("awards", awards_df)

    def result(self) -> DataFrame:
        return self.store.read("awards")


class GatedAwards(Awards):
    """Appends the awards that pass the ``capped`` filter and those that pass the ``on_change`` filter."""

    def consume(
        self, awards_df: DataFrame, open_days: OpenDaysUpdater, txn: Transaction
    ) -> None:
        flagged_df = with_filter_flags(
            awards_df,
            open_days.by_person.total,
            self.settings.daily_cap,
            open_days.recall(GATE_STATE, awards_df),
        )
        passed_df = materialize(flagged_df.filter("capped"))
        open_days.remember(
            GATE_STATE,
            get_latest_per_key(passed_df, AWARD_DAY_KEYS).select(
                *AWARD_DAY_KEYS, "points"
            ),
        )
        gate_expr = "explode(IF(on_change, array('capped', 'on_change'), array('capped'))) AS gate"
        txn.append("awards", passed_df.selectExpr(gate_expr, *AWARD_COLUMNS))


class PolicyBalances(Awards):
    """Upserts monthly balances per policy. Each award supersedes earlier awards for the same day."""

    def consume(
        self, awards_df: DataFrame, open_days: OpenDaysUpdater, txn: Transaction
    ) -> None:
        open_days.remember(
            AWARDED_DAYS,
            apply_awards_to_balances(
                awards_df, open_days.recall(AWARDED_DAYS, awards_df), txn
            ),
        )

    def result(self) -> DataFrame:
        return BALANCES.read(self.store)


class Ledger(StepCountingJob):
    """Appends a credit or debit whenever a day's points change, and upserts each person's balance."""

    def count(self, open_days: OpenDaysUpdater, txn: Transaction) -> None:
        entries_df = postings(open_days.running_totals(), self.tiers)
        entries_df = materialize(
            with_running_balance(
                entries_df, open_days.by_person, ACCOUNTS.read(txn.base, entries_df)
            )
        )
        txn.append("ledger", entries_df)
        ACCOUNTS.upsert(
            txn,
            get_latest_per_key(entries_df, ACCOUNTS.key).select(
                "person_key", "balance"
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read("ledger")


def apply_awards_to_balances(
    awards_df: DataFrame, stored_df: DataFrame | None, txn: Transaction
) -> DataFrame:
    """Apply the point deltas from ``awards_df`` to the balances, and return the new ``AWARDED_DAYS`` rows.

    An award is ignored unless it is newer than the one in ``stored_df`` for the same day.
    """
    incoming_df = awards_df.filter("policy_id IS NOT NULL").select(
        *DAY_KEY, "policy_id", "seq", payable_points().alias("points")
    )
    changed_days_df = materialize(
        union(incoming_df.selectExpr("*", "true AS offered"), stored_df)
        .groupBy(*DAY_KEY, "policy_id")
        .agg(
            expr("max(seq) AS seq"),
            expr("max_by(points, seq) AS points"),
            expr("max(seq) FILTER (WHERE offered IS NULL) AS held_seq"),
            expr("max(points) FILTER (WHERE offered IS NULL) AS held_points"),
        )
        .filter("NOT seq <=> held_seq")
    )
    deltas_df = changed_days_df.withColumn(
        "month", month_of("activity_date")
    ).selectExpr(
        *BALANCES.key,
        "bigint(points) - nvl(held_points, 0) AS points",
        "bigint(held_seq IS NULL) AS awarded_days",
        "seq AS last_seq",
    )
    balances_df = (
        union(deltas_df, BALANCES.read(txn.base, deltas_df))
        .groupBy(*BALANCES.key)
        .agg(
            expr("sum(points) AS points"),
            expr("sum(awarded_days) AS awarded_days"),
            expr("max(last_seq) AS last_seq"),
        )
    )
    BALANCES.upsert(txn, balances_df)
    return changed_days_df.select(*incoming_df.columns)


def awards_stream(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load rules, policies and entities, then award points continuously as steps arrive."""
    return replay(Awards, spark, source, settings)


def stream_gate_awards(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Apply the daily cap and the on-change filter to the award stream."""
    return replay(GatedAwards, spark, source, settings)


def stream_policy_balances(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the cumulative awards into monthly balances per policy, counting each day once."""
    return replay(PolicyBalances, spark, source, settings)


def stream_points_ledger(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Post credits and debits as steps arrive, for a payment system that only accepts deltas."""
    return replay(Ledger, spark, source, settings)
