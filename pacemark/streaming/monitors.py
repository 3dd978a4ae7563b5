"""Monitoring jobs for the step stream: volume and delay metrics, and inactivity alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, window

from pacemark.functions.times import (
    date_of,
    epoch_micros,
    from_instant,
    seconds_between,
    to_instant,
)
from pacemark.operators.frames import union
from pacemark.operators.state import KeyedTable
from pacemark.operators.totals import IS_COMPLETE_READING
from pacemark.sources.files import materialize
from pacemark.sources.schemas import STEPS
from pacemark.sources.store import Transaction
from pacemark.streaming.job import StreamJob, replay
from pacemark.streaming.ordering import OrderedBatch

HEALTH_WINDOWS = KeyedTable("windows", ("window_start",))
SENDERS = KeyedTable("senders", ("record_key",))


class FeedHealth(StreamJob):
    """Upserts metrics for six-hour arrival-time windows that slide every hour.

    Like the output, the state holds only one row per hour, so no watermark is needed and late records always count.
    """

    streamed = (STEPS,)
    clock = "arrival_ts"
    output_mode = "update"

    def stream(self) -> DataFrame:
        return (
            self.inbox(STEPS)
            .withColumn("arrived", to_instant("arrival_ts"))
            .groupBy(window("arrived", "6 hours", "1 hour"))
            .agg(
                expr("count(*) AS records"),
                expr(f"count_if(NOT ({IS_COMPLETE_READING})) AS incomplete"),
                expr(
                    "count_if(arrival_ts - recorded_at > INTERVAL 24 HOURS) AS delayed"
                ),
                expr("count_if(arrival_ts < recorded_at) AS ahead"),
                F.max(seconds_between("recorded_at", "arrival_ts")).alias(
                    "max_delay_seconds"
                ),
            )
        )

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        HEALTH_WINDOWS.upsert(
            txn,
            batch.select(from_instant("window.start").alias("window_start"), "*").drop(
                "window"
            ),
        )

    def result(self) -> DataFrame:
        return HEALTH_WINDOWS.read(self.store)


class SilenceAlerts(StreamJob):
    """Appends one alert per inactivity gap, as soon as stream time is more than ``silence`` past the gap's start.

    The threshold is longer than a day, so each sender's records are pre-aggregated to one span per day
    before they are shuffled or sorted.
    """

    streamed = (STEPS,)
    clock = "arrival_ts"
    silence = "INTERVAL 168 HOURS"

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        previous_mark = txn.marks.get("reached", -(2**63))
        ordered_batch = OrderedBatch(batch, STEPS, self.clock, txn)
        batch = ordered_batch.records
        out_of_order = ordered_batch.take(self.settings)
        if out_of_order is not None:
            txn.append("quarantine", out_of_order)
        current_mark = txn.marks.get("reached", previous_mark)
        alert_at = f"(last_seen + {self.silence})"
        is_due = (epoch_micros(alert_at) >= previous_mark) & (
            epoch_micros(alert_at) < current_mark
        )

        # Only load state for senders that appear in this batch or time out during it.
        sender_state = txn.base.find(SENDERS.name)
        affected_senders = union(
            batch, None if sender_state is None else sender_state.filter(is_due)
        )
        window_spec = "PARTITION BY record_key ORDER BY day"
        timeline = materialize(
            union(
                _aggregate_daily_spans(batch), SENDERS.read(txn.base, affected_senders)
            ).selectExpr(
                "record_key",
                "last_seen",
                f"{alert_at} AS alert_at",
                f"sum(records) OVER ({window_spec}) AS records_before",
                f"lead(first_seen) OVER ({window_spec}) AS next_seen",
            )
        )
        txn.append(
            "alerts",
            timeline.filter(is_due)
            .filter("nvl(next_seen > alert_at, true)")
            .drop("next_seen"),
        )
        senders = timeline.filter("next_seen IS NULL").selectExpr(
            "record_key", "last_seen", "records_before AS records"
        )
        SENDERS.upsert(txn, senders)

    def result(self) -> DataFrame:
        return self.store.read("alerts")


def _aggregate_daily_spans(steps: DataFrame) -> DataFrame:
    return (
        steps.filter("record_key IS NOT NULL")
        .groupBy("record_key", date_of("arrival_ts").alias("day"))
        .agg(
            expr("min(arrival_ts) AS first_seen"),
            expr("max(arrival_ts) AS last_seen"),
            expr("count(*) AS records"),
        )
    )


def stream_feed_health(spark: SparkSession, source: str) -> DataFrame:
    """Monitor volume, incomplete records and upload delay on the step stream, in sliding windows."""
    return replay(FeedHealth, spark, source)


def stream_silence_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Raise an alert when a key has sent no step record for more than seven days."""
    return replay(SilenceAlerts, spark, source)
