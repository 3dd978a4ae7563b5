"""Awards computed while persons, policies and rules keep changing. An update affects only later steps."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pacemark.operators.census import StepCounter, PointInTimeStepCounter
from pacemark.operators.customers import (
    PERSON_COLUMNS,
    get_latest_parties,
    filter_customers,
)
from pacemark.operators.frames import get_latest_per_key, union
from pacemark.operators.gates import nonzero
from pacemark.operators.messages import encode_awards, encode_policy_payloads
from pacemark.operators.skew import is_broadcastable
from pacemark.operators.state import OPEN_DAYS, KeyedTable, OpenDaysUpdater
from pacemark.operators.tiers import (
    RULE_COLUMNS,
    TierScorer,
    build_rule_versions,
    filter_valid_rules,
)
from pacemark.programme import LIVE_AWARD_COLUMNS, PINNED_METADATA_COLUMNS, Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources import kafka
from pacemark.sources.files import materialize
from pacemark.sources.schemas import (
    AWARDS_TOPIC,
    ENTITIES,
    POLICIES,
    RULES,
    STEPS,
    Feed,
)
from pacemark.sources.store import Transaction
from pacemark.streaming.aligned import TimeAlignedJob
from pacemark.streaming.job import replay

PARTIES = KeyedTable("parties", ("person_key",))
POLICY_PAYLOADS = KeyedTable("policy_payloads", ("policy_seq",))


class FeedBatch:
    """One batch of ``updates`` from all four feeds, ordered by ``order_col``. Its metadata is stored on construction.

    Stored metadata has no ordering value, so it precedes all of ``updates``. With ``metadata_first``, so
    does the batch's own metadata, and ordering values are never compared across feeds.
    """

    def __init__(
        self,
        updates: Programme,
        order_col: str,
        txn: Transaction,
        metadata_first: bool = False,
    ):
        self._news = updates
        self._clock = order_col
        self._change = txn
        self._metadata_first = metadata_first
        changes_df = self._history = updates.party_changes
        if PARTIES.name in txn.names:
            stored_df = PARTIES.read(txn.base, union(changes_df, updates.readings))
            self._history = materialize(union(changes_df, stored_df).hint("rebalance"))
        self._parties = get_latest_parties(self._history, order_col)
        PARTIES.upsert(txn, self._parties.filter("changed").drop("changed"))

        self._rules = union(
            filter_valid_rules(updates.feed(RULES)), txn.base.find("rules")
        )
        self._current_rules = get_latest_per_key(
            self._rules, ["rule_key"], f"struct({order_col}, seq)"
        ).select(*RULE_COLUMNS)
        txn.replace("rules", self._current_rules)

    def awards(self, pinned: Sequence[str]) -> DataFrame:
        """Compute the batch's awards. Each day keeps the ``pinned`` customer columns as of its first counted step.

        Also appends a row to ``gate_counts`` with the number of awards before and after the zero-points filter.
        """
        steps_df = self._news.feed(STEPS)
        if self._metadata_first:
            step_counter = StepCounter(
                steps_df,
                filter_customers(self._parties),
                is_broadcastable(self._history),
            )
            scorer = TierScorer(self._current_rules)
        else:
            step_counter = PointInTimeStepCounter(steps_df, self._history, self._clock)
            scorer = TierScorer(
                build_rule_versions(self._rules, self._clock), self._clock
            )
        open_days = OpenDaysUpdater(
            self._change, step_counter, self._news.settings.grace_days, pinned
        )
        scored_df = scorer.score(open_days.running_totals(*pinned))
        count_exprs = ["count(*) AS before_gate", "count_if(points != 0) AS after_gate"]
        self._change.append(
            "gate_counts",
            scored_df.selectExpr(f"{self._change.version}L AS version", *count_exprs),
        )
        return nonzero(scored_df)

    def store_policies(self) -> DataFrame:
        """Store the new policy versions as JSON and return them. Compaction drops unreferenced versions."""
        base = self._change.base

        def filter_referenced(stored_df: DataFrame) -> DataFrame:
            referenced_df = (
                union(PARTIES.read(base), base.find(OPEN_DAYS.name))
                .select("policy_seq")
                .distinct()
            )
            return stored_df.join(referenced_df.hint("merge"), "policy_seq", "semi")

        new_policies_df = encode_policy_payloads(self._news.feed(POLICIES))
        POLICY_PAYLOADS.upsert(self._change, new_policies_df, filter_referenced)
        return new_policies_df

    def publish(self) -> None:
        """Append the awards to the output feed, each enriched with its full policy and person records."""
        settings = self._news.settings
        awards_df = self.awards((*PERSON_COLUMNS, "policy_seq"))
        policies_df = union(
            self.store_policies(), POLICY_PAYLOADS.read(self._change.base, awards_df)
        )
        send_awards(
            encode_awards(awards_df, policies_df, settings), self._change, settings
        )


def send_awards(messages_df: DataFrame, txn: Transaction, settings: Settings) -> None:
    """Write messages to the stored award feed (exactly once) and, if configured, to Kafka (at least once)."""
    txn.append(AWARDS_TOPIC, messages_df, settings.feed_format)
    if settings.kafka:
        kafka.send(messages_df, settings.kafka)


class LiveAwards(TimeAlignedJob):
    """Appends typed awards from four separate streams."""

    streamed = (STEPS, ENTITIES, POLICIES, RULES)

    def advance(
        self, get_feed: Callable[[Feed], DataFrame], watermark: int, txn: Transaction
    ) -> None:
        awards_df = FeedBatch(
            Programme(get_feed, self.settings), self.clock, txn
        ).awards(PINNED_METADATA_COLUMNS)
        txn.append("awards", awards_df.select(*LIVE_AWARD_COLUMNS))

    def result(self) -> DataFrame:
        return self.store.read("awards")


class LiveAwardMessages(LiveAwards):
    """Appends serialized award messages from four separate streams, such as four Kafka topics."""

    def advance(
        self, get_feed: Callable[[Feed], DataFrame], watermark: int, txn: Transaction
    ) -> None:
        FeedBatch(Programme(get_feed, self.settings), self.clock, txn).publish()

    def result(self) -> DataFrame:
        return self.store.read(AWARDS_TOPIC).select("seq", "record_key", "payload")


def stream_live_awards(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Award points from four separate streams, using the metadata as of each step's arrival."""
    return replay(LiveAwards, spark, source, settings)


def stream_award_messages(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Produce the keyed JSON feed of activity points from four separate streams."""
    return replay(LiveAwardMessages, spark, source, settings)
