"""Align multiple streams by arrival time, regardless of how far one lags behind another."""

from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pacemark.functions.times import epoch_micros, is_before
from pacemark.operators.frames import union
from pacemark.operators.state import KeyedTable
from pacemark.sources.files import materialize
from pacemark.sources.schemas import STEPS, Feed
from pacemark.sources.store import VERSION_COLUMN, Transaction
from pacemark.streaming.job import StreamJob
from pacemark.streaming.ordering import out_of_order

BUFFERED_RECORDS = KeyedTable("held", ("feed", "seq"), "arrival_ts")

_MIN_TIMESTAMP_MICROS = -(2**63)
_MICROS_PER_DAY = 86_400_000_000


class TimeAlignedJob(StreamJob):
    """Buffers each record until every feed's watermark has passed its arrival time.

    An idle feed would block all others. Its producer can avoid that by sending heartbeats: records
    with an arrival time but no key or values, which only advance the watermark. Alternatively, the
    ``idle_seconds`` setting limits the wait, and records an idle feed sends later take effect from then on.
    """

    clock = "arrival_ts"

    @abstractmethod
    def advance(
        self, get_feed: Callable[[Feed], DataFrame], watermark: int, txn: Transaction
    ) -> None:
        """Process each feed's new records that arrived before ``watermark``, in epoch microseconds."""

    def stream(self) -> DataFrame:
        return union(
            *(
                self.inbox(feed).withColumn("feed", lit(feed.name))
                for feed in self.streamed
            )
        )

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        feed_watermarks = txn.marks.setdefault("reached", {})
        prev_watermark = txn.marks.get("until", _MIN_TIMESTAMP_MICROS)
        bounds_df = batch_df.groupBy("feed").agg(
            epoch_micros("min(arrival_ts)"), epoch_micros("max(arrival_ts)")
        )
        bounds_by_feed = {name: bounds for name, *bounds in bounds_df.collect()}
        quarantine_dfs = []
        for feed in (feed for feed in self.streamed if feed.name in bounds_by_feed):
            (min_ts, max_ts), prev_max_ts = bounds_by_feed[
                feed.name
            ], feed_watermarks.get(feed.name, _MIN_TIMESTAMP_MICROS)
            if min_ts < min(prev_max_ts, prev_watermark):
                is_out_of_order = (col("feed") == feed.name) & is_before(
                    self.clock, min(prev_max_ts, prev_watermark)
                )
                quarantine_dfs.append(
                    out_of_order(batch_df.filter(is_out_of_order), feed, self.settings)
                )
                batch_df = batch_df.filter(~is_out_of_order)
            feed_watermarks[feed.name] = max(max_ts, prev_max_ts)
        if quarantine_dfs:
            txn.append("quarantine", union(*quarantine_dfs))

        feed_times = [
            feed_watermarks.get(feed.name, _MIN_TIMESTAMP_MICROS)
            for feed in self.streamed
        ]
        idle_timeout_micros = int(min(self.settings.idle_seconds * 1e6, 2**64))
        watermark = max(
            prev_watermark, min(feed_times), max(feed_times) + 1 - idle_timeout_micros
        )
        if watermark == txn.marks.get("until") and all(
            min_ts >= watermark for min_ts, _ in bounds_by_feed.values()
        ):
            BUFFERED_RECORDS.upsert(txn, batch_df)
        else:
            self._release(batch_df, watermark, txn)

    def finish(self) -> None:
        self.catch_up()
        if BUFFERED_RECORDS.name in self.store.names:
            with self.store.change() as txn:
                final_watermark = (
                    max(txn.marks["reached"].values(), default=_MIN_TIMESTAMP_MICROS)
                    + 1
                )
                txn.marks["reached"] = {
                    feed.name: final_watermark for feed in self.streamed
                }
                self._release(None, final_watermark, txn)

    def _release(
        self, batch_df: DataFrame | None, watermark: int, txn: Transaction
    ) -> None:
        """Process the records before ``watermark``. Later buffer partitions are neither read nor rewritten."""
        days = [
            day
            for day in txn.parts(BUFFERED_RECORDS.name)
            if day * _MICROS_PER_DAY < watermark
        ]
        pending_df = union(batch_df, txn.base.find(BUFFERED_RECORDS.name, days)).drop(
            VERSION_COLUMN
        )
        is_ready = is_before(self.clock, watermark)
        txn.marks["until"] = watermark
        txn.drop(BUFFERED_RECORDS.name, days)
        BUFFERED_RECORDS.upsert(txn, pending_df.filter(~is_ready))
        ready_df = pending_df.filter(is_ready)
        # Materialize the small feeds separately so they can be reread without scanning the steps.
        metadata_df = materialize(
            ready_df.filter(f"feed != '{STEPS.name}'").hint("rebalance")
        )

        def get_feed(feed: Feed) -> DataFrame:
            return (
                (ready_df if feed is STEPS else metadata_df)
                .filter(f"feed = '{feed.name}'")
                .select(*feed.columns)
            )

        self.advance(get_feed, watermark, txn)
