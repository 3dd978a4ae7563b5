"""A totally ordered award feed, and a consumer that tracks its own offset.

The feed is a folder with one immutable ``batch=<n>`` subfolder per commit, published atomically.
Its messages have a contiguous, zero-based ``feed_offset``, so a consumer needs only a Parquet or
JSON Lines reader and a saved offset.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, unix_date, when

from pacemark.operators.frames import get_latest_per_key, union
from pacemark.operators.gates import nonzero
from pacemark.operators.messages import awards_of, encode_awards, encode_policy_payloads
from pacemark.operators.skew import SkewSplitter, previous_non_null, running_sum
from pacemark.operators.state import KeyedTable, OpenDaysUpdater, prefilter_by_keys
from pacemark.programme import Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import create_scratch_folder, stashed
from pacemark.sources.schemas import AWARDS_TOPIC, POLICIES
from pacemark.sources.store import BATCH_COLUMN, Transaction, Store
from pacemark.streaming.job import replay_in_batches
from pacemark.streaming.live import send_awards
from pacemark.streaming.totals import StepCountingJob

LAST_OFFSETS = KeyedTable(
    "last_offsets", ("record_key", "activity_date"), "activity_date"
)

_FEED_SCHEMA = (
    f"feed_offset bigint, record_key string, payload string, {BATCH_COLUMN} bigint"
)


class AwardFeed(StepCountingJob):
    """Appends serialized awards to a single feed, assigning offsets in ``seq`` order."""

    carried = ("policy_seq", "entity_id", "gender", "date_of_birth")

    def snapshot(self, programme: Programme) -> dict[str, DataFrame]:
        referenced_policies = programme.customers.select("policy_seq").distinct()
        policies = encode_policy_payloads(programme.feed(POLICIES)).join(
            referenced_policies.hint("merge"), "policy_seq", "semi"
        )
        return super().snapshot(programme) | {"policies": policies}

    def count(self, open_days: OpenDaysUpdater, txn: Transaction) -> None:
        awards = nonzero(self.tiers.score(open_days.running_totals()))
        start_offset = txn.marks.get("published", 0)
        award_count = awards.count()
        txn.marks["published"] = start_offset + award_count
        numbered = SkewSplitter(awards, [], ["seq"], lambda: award_count).scan(
            awards, place=running_sum("1L")
        )
        numbered = numbered.withColumn("feed_offset", col("place") + (start_offset - 1))
        policies = prefilter_by_keys(
            self.store.read("policies"), awards, ["policy_seq"]
        )
        messages = encode_awards(
            numbered, policies, self.settings, "feed_offset", like=awards
        )
        send_awards(messages, txn, self.settings)

    def result(self) -> DataFrame:
        return self.store.read(AWARDS_TOPIC)


def consume_award_feed(
    spark: SparkSession, feed_path: str, output: str, feed_format: str = "parquet"
) -> DataFrame:
    """Append new messages from ``feed_path`` to the ``awards`` table at ``output``, resuming from the saved offset.

    ``replaces_offset`` points to the previous award for the same key and date. The rows and the new
    offset are committed atomically, so an interrupted consumer neither loses nor duplicates a message.
    """
    store = Store(spark, output)
    offset = store.marks.get("next_offset", 0)
    batch_id = store.marks.get("feed_batch", 0)
    messages = spark.read.load(feed_path, feed_format, _FEED_SCHEMA).filter(
        f"{BATCH_COLUMN} > {batch_id} AND feed_offset >= {offset}"
    )
    new_awards = awards_of(messages, "feed_offset", BATCH_COLUMN).selectExpr(
        "feed_offset",
        "person_key AS record_key",
        "activity_date",
        "steps",
        "points",
        BATCH_COLUMN,
    )
    with stashed(new_awards) as awards:
        _link_and_commit_awards(awards, offset, batch_id, store, feed_path)
    return store.read("awards")


def _link_and_commit_awards(
    awards: DataFrame, offset: int, batch_id: int, store: Store, feed_path: str
) -> None:
    """Set ``replaces_offset`` on the ``awards`` read from ``offset`` on, in batches after ``batch_id``, and commit."""
    epoch_day = unix_date("activity_date")
    overlapping_days_expr = collect_set(
        when(epoch_day.isin(list(store.parts(LAST_OFFSETS.name))), epoch_day)
    )
    summary = awards.agg(
        F.count("*"), F.max("feed_offset"), F.max(BATCH_COLUMN), overlapping_days_expr
    )
    award_count, last_offset, last_batch_id, overlapping_days = summary.first()
    if award_count and last_offset != offset + award_count - 1:
        raise ValueError(
            f"{feed_path} has {award_count} messages for the offsets from {offset} to {last_offset}"
        )
    if award_count or not store.names:
        awards = awards.drop(BATCH_COLUMN)
        timeline = union(awards, LAST_OFFSETS.read(store, awards, overlapping_days))
        splitter = SkewSplitter(
            awards, LAST_OFFSETS.key, ["feed_offset"], lambda: award_count
        )
        linked = splitter.scan(
            timeline, replaces_offset=previous_non_null("feed_offset")
        )
        latest_offsets = get_latest_per_key(
            awards.select(*LAST_OFFSETS.key, "feed_offset"),
            LAST_OFFSETS.key,
            "feed_offset",
        )
        with store.change() as txn:
            txn.append("awards", linked.filter(f"feed_offset >= {offset}"))
            LAST_OFFSETS.upsert(txn, latest_offsets)
            txn.marks.update(
                next_offset=offset + award_count, feed_batch=last_batch_id or batch_id
            )


def award_feed_subscription(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    num_batches: int = 3,
) -> DataFrame:
    """Publish the award feed and consume it after each batch, linking every award to the one it supersedes."""
    consumer_dir = create_scratch_folder(spark)
    for producer in replay_in_batches(AwardFeed, spark, source, settings, num_batches):
        awards = consume_award_feed(
            spark,
            f"{producer.store.root}/{AWARDS_TOPIC}",
            consumer_dir,
            settings.feed_format,
        )
    return awards
