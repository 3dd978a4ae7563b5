"""Decode, validate and deduplicate streams ahead of aggregation."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    timestamp_micros,
)

from pacemark.functions.times import date_of, epoch_micros
from pacemark.operators.frames import union
from pacemark.operators.messages import (
    decode,
    deduplicate_messages,
    records_of,
    get_rejects,
)
from pacemark.operators.totals import IS_COMPLETE_READING
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import materialize
from pacemark.sources.schemas import FEEDS, MESSAGES, STEPS
from pacemark.sources.store import Transaction
from pacemark.streaming.job import StreamJob, replay
from pacemark.streaming.ordering import MessageDeduplicator, out_of_order

_OUTPUT_TABLES = {feed.topic: feed.name for feed in FEEDS} | {
    "quarantine": "quarantine"
}

# Spark's watermark starts at the Unix epoch and drops older rows. Shift event times about 9,000 years ahead to avoid that.
_EVENT_TIME_OFFSET_MICROS = 2**58


class IngestTopics(StreamJob):
    """Routes raw messages, arriving in any order, to the four typed tables and a quarantine table.

    The output can serve as the ``source`` of the batch jobs.
    """

    streamed = (MESSAGES,)

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        deduplicator = MessageDeduplicator(batch_df, txn, lit(MESSAGES.name))
        new_messages_df = materialize(
            deduplicator.unseen(deduplicate_messages(decode(batch_df)))
        )
        deduplicator.note(new_messages_df)
        txn.append("quarantine", get_rejects(new_messages_df))
        for feed in FEEDS:
            txn.append(feed.name, records_of(new_messages_df, feed))

    def result(self) -> DataFrame:
        return (
            self._stored()
            .groupBy("destination", date_of("arrival_ts").alias("arrival_date"))
            .agg(
                expr("count(*) AS messages"),
                expr("count_if(record_key IS NULL) AS null_keys"),
                expr("min(seq) AS first_seq"),
                expr("max(seq) AS last_seq"),
            )
        )

    def _stored(self) -> DataFrame:
        return union(
            *(
                self.store.read(table).selectExpr(
                    f"'{destination}' AS destination", "seq", "record_key", "arrival_ts"
                )
                for destination, table in _OUTPUT_TABLES.items()
            )
        )


class DedupSteps(StreamJob):
    """Appends each distinct reading once, and evicts its state when a duplicate would be dropped as late anyway.

    A record so far out of order that its deduplication state may have been evicted is quarantined.
    """

    streamed = (STEPS,)
    clock = "arrival_ts"

    def stream(self) -> DataFrame:
        steps_df = self.inbox(STEPS)

        def with_watermark(df: DataFrame, time_col: str) -> DataFrame:
            event_time = timestamp_micros(
                epoch_micros(time_col) + _EVENT_TIME_OFFSET_MICROS
            )
            return df.withColumn("event_time", event_time).withWatermark(
                "event_time", f"{self._kept_days} days"
            )

        # State expires by recorded time, but one tracker with its clock set to 2038 must not evict everyone's.
        # Spark uses the minimum watermark, so the unfiltered branch caps it by arrival time.
        readings_df = with_watermark(
            _deduplicate_within_batches(steps_df.filter(self._counts)), "recorded_at"
        )
        deduplicated_df = readings_df.dropDuplicates(
            ["record_key", "event_time", "steps_count"]
        )
        return union(
            deduplicated_df.withColumn("is_first", lit(True)),
            with_watermark(steps_df, "arrival_ts"),
        )

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        batch_df = materialize(batch_df)
        prev_max_arrival = txn.marks.get("reached")
        is_expired = lit(False)
        if prev_max_arrival is not None:
            is_expired = (
                epoch_micros(f"(recorded_at + INTERVAL {self._kept_days} DAYS)")
                <= prev_max_arrival
            )
        max_arrival = greatest(F.max(epoch_micros("arrival_ts")), lit(prev_max_arrival))
        is_out_of_order = isnull("is_first") & expr(self._counts) & is_expired
        txn.marks["reached"], out_of_order_count = batch_df.agg(
            max_arrival, count_if(is_out_of_order)
        ).first()
        txn.append(
            STEPS.name,
            batch_df.filter(col("is_first") & ~is_expired).select(*STEPS.columns),
        )
        if out_of_order_count:
            txn.append(
                "quarantine",
                out_of_order(batch_df.filter(is_out_of_order), STEPS, self.settings),
            )

    def result(self) -> DataFrame:
        return self.store.read(STEPS.name).select(
            "record_key", "recorded_at", "steps_count", "seq"
        )

    @property
    def _counts(self) -> str:
        days_late = "datediff(CAST(arrival_ts AS DATE), CAST(recorded_at AS DATE))"
        return f"{IS_COMPLETE_READING} AND {days_late} <= {self.settings.grace_days}"

    @property
    def _kept_days(self) -> int:
        return self.settings.grace_days + 2


def _deduplicate_within_batches(steps_df: DataFrame) -> DataFrame:
    """Drop duplicate readings within each Arrow record batch.

    Streaming deduplication has no map-side step, so a tracker stuck resending one reading would
    otherwise cause skew by sending all its duplicates to a single task.
    """

    def keep_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_table = pa.table(batch).append_column(
                "row", [np.arange(batch.num_rows)]
            )
            first_rows = indexed_table.group_by(
                ["record_key", "recorded_at", "steps_count"]
            ).aggregate([("row", "min")])
            yield batch.take(first_rows["row_min"].to_numpy())

    return steps_df.mapInArrow(keep_first_occurrences, steps_df.schema)


def stream_ingest_topics(spark: SparkSession, source: str) -> DataFrame:
    """Route the message stream to typed tables and a quarantine table, and count the messages in each."""
    return replay(IngestTopics, spark, source)


def stream_dedup_steps(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate resent readings in the step stream, using bounded state."""
    return replay(DedupSteps, spark, source, settings)
