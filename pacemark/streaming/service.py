"""End-to-end services that read raw JSON messages and write a keyed JSON feed of activity points.

An invalid message is quarantined, or fails its whole batch in ``strict`` mode. Redelivered messages
are deduplicated.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pacemark.operators.frames import union
from pacemark.operators.messages import (
    decode,
    deduplicate_messages,
    records_of,
    get_rejects,
    require_valid,
)
from pacemark.programme import Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import materialize, run_concurrently, create_scratch_folder
from pacemark.sources.inputs import read_table
from pacemark.sources.schemas import (
    AWARDS_TOPIC,
    ENTITIES,
    MESSAGES,
    POLICIES,
    RULES,
    STEPS,
    TOPICS,
)
from pacemark.sources.store import BATCH_COLUMN, Transaction
from pacemark.streaming.inboxes import FileStreamSource
from pacemark.streaming.job import StreamJob, replay
from pacemark.streaming.live import FeedBatch
from pacemark.streaming.ordering import OUT_OF_ORDER, MessageDeduplicator


class ActivityPointsService(StreamJob):
    """Reads one ordered capture of the four JSON topics and appends serialized awards."""

    streamed = (MESSAGES,)

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        deduplicator = MessageDeduplicator(batch, txn, lit(MESSAGES.name))
        late = batch.filter(deduplicator.is_behind()).withColumn(
            "reason", lit(OUT_OF_ORDER)
        )
        decoded = materialize(
            deduplicator.unseen(
                deduplicate_messages(
                    union(decode(batch.filter(~deduplicator.is_behind())), late)
                )
            )
        )
        deduplicator.note(decoded)
        FeedBatch(self._news(decoded, txn), self.clock, txn).publish()

    def result(self) -> DataFrame:
        return self.store.read(AWARDS_TOPIC).select("seq", "record_key", "payload")

    def _news(self, decoded: DataFrame, txn: Transaction) -> Programme:
        if self.settings.strict:
            require_valid(decoded)
        txn.append("quarantine", get_rejects(decoded))
        return Programme(partial(records_of, decoded), self.settings)


class LiveTopicsService(ActivityPointsService):
    """Reads four separate JSON topics and appends serialized awards, without blocking on an idle topic.

    Each topic has its own offsets. A batch applies its metadata before its steps, so each step
    sees all the metadata that the job has read so far.
    """

    streamed = tuple(TOPICS.values())

    def stream(self) -> DataFrame:
        return union(
            *(
                self.inbox(topic).withColumn("topic", lit(topic.name))
                for topic in self.streamed
            )
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        deduplicator = MessageDeduplicator(batch, txn, col("topic"))
        if self.inbox.keeps_order:
            decoded = materialize(decode(batch))
        else:
            decoded = materialize(
                deduplicator.unseen(deduplicate_messages(decode(batch), "topic"))
            )
            deduplicator.note(decoded)
        feed_batch = FeedBatch(
            self._news(decoded, txn), self.clock, txn, metadata_first=True
        )
        if STEPS.topic in deduplicator.logs or AWARDS_TOPIC not in txn.names:
            feed_batch.publish()
        else:
            feed_batch.store_policies()


def activity_points_service(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the award feed from a capture of the four JSON topics, using the metadata as of each step."""
    return replay(ActivityPointsService, spark, source, settings)


def live_topics_service(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    round_starts: Sequence[str] = ("2024-02-01", "2024-03-01"),
) -> DataFrame:
    """Replay a capture into four separate topics of a running job, and tag each award with the round that emitted it.

    ``round_starts`` splits the capture into rounds by arrival time. Each round sends its metadata, and then
    its steps while the other topics are idle. The feed is read from its folder, as an external consumer would.
    """
    root = create_scratch_folder(spark)
    stream_source = FileStreamSource(spark, f"{root}/inbox")
    round_started_flags = [
        (col("arrival_ts") >= lit(start).cast("timestamp_ntz")).cast("int")
        for start in round_starts
    ]
    capture = read_table(spark, source, MESSAGES)
    reader = spark.read.schema(f"{MESSAGES.schema}, {BATCH_COLUMN} bigint").format(
        settings.feed_format
    )
    awards_by_round, last_read_batch = [], 0
    job = LiveTopicsService(
        spark, stream_source, f"{root}/output", f"{root}/checkpoint", settings=settings
    )
    query = job.start("100 milliseconds")
    try:
        for round_no in range(1, len(round_starts) + 2):
            round_messages = capture.filter(
                sum(round_started_flags, lit(1)) == round_no
            )
            for feeds in ((RULES, POLICIES, ENTITIES), (STEPS,)):
                by_topic = {
                    TOPICS[feed]: round_messages.filter(col("topic") == feed.topic)
                    for feed in feeds
                }
                run_concurrently(
                    spark,
                    [
                        partial(stream_source.deliver, *delivery)
                        for delivery in by_topic.items()
                    ],
                )
                query.processAllAvailable()
            new_awards = reader.load(f"{root}/output/{AWARDS_TOPIC}").filter(
                col(BATCH_COLUMN) > last_read_batch
            )
            last_read_batch = (
                new_awards.agg(F.max(BATCH_COLUMN)).first()[0] or last_read_batch
            )
            awards_by_round.append(
                new_awards.select(
                    "seq", "record_key", "payload", lit(round_no).alias("round_no")
                )
            )
    finally:
        query.stop()
    return union(*awards_by_round)
