"""Handling of redelivered and out-of-order records for order-dependent jobs.

An out-of-order record can't be counted without changing output that has already been written. It is
quarantined as ``out_of_order``, or fails its batch in ``strict`` mode. It is never silently dropped.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pacemark.functions.times import clock_to_ticks
from pacemark.operators.messages import require_valid, to_rejects
from pacemark.settings import Settings
from pacemark.sources.schemas import Feed
from pacemark.sources.store import Transaction

OUT_OF_ORDER = "out_of_order"


def out_of_order(records: DataFrame, feed: Feed, settings: Settings) -> DataFrame:
    """Convert typed out-of-order records to quarantine rows. In ``strict`` mode, raise if there are any."""
    rejects = to_rejects(records, feed, OUT_OF_ORDER)
    if settings.strict:
        require_valid(rejects)
    return rejects


class OrderedBatch:
    """A micro-batch of a feed that must be ordered by ``order_column``. ``records`` excludes out-of-order rows."""

    def __init__(
        self, batch: DataFrame, feed: Feed, order_column: str, txn: Transaction
    ):
        self._batch = batch
        self._feed = feed
        self._position = clock_to_ticks(order_column, order_column)
        self._marks = txn.marks
        high_water_mark = txn.marks.get("reached")
        # Arrival times may tie across batches, but seq is unique per record.
        self._passed = (
            high_water_mark
            if high_water_mark is None or order_column == "seq"
            else high_water_mark - 1
        )
        self.records = (
            batch
            if high_water_mark is None
            else batch.filter(self._position > self._passed)
        )

    def take(self, settings: Settings) -> DataFrame | None:
        """Advance the ``reached`` high-water mark and return quarantine rows for out-of-order records, if any."""
        [(min_position, max_position)] = self._batch.agg(
            F.min(self._position), F.max(self._position)
        ).collect()
        if max_position is not None:
            self._marks["reached"] = max(
                max_position, self._marks.get("reached", max_position)
            )
        if None in (min_position, self._passed) or min_position > self._passed:
            return None
        return out_of_order(
            self._batch.filter(self._position <= self._passed), self._feed, settings
        )


class MessageDeduplicator:
    """Deduplicates a batch's messages against earlier batches, by ``seq`` within each ``log``.

    Every processed ``seq`` is recorded in the ``receipts`` table. The table is read only when a batch starts at
    or below a log's high-water mark, and then only the row groups in the overlapping range are scanned.
    """

    def __init__(self, batch: DataFrame, txn: Transaction, log: Column):
        self._change, self._log = txn, log.alias("log")
        high_water_marks = txn.marks.setdefault("reached", {})
        seq_ranges = batch.groupBy(self._log).agg(F.min("seq"), F.max("seq")).collect()
        self.logs = [name for name, _, _ in seq_ranges]
        self._revisited = [
            (name, min_seq, min(max_seq, high_water_marks[name]))
            for name, min_seq, max_seq in seq_ranges
            if name in high_water_marks and min_seq <= high_water_marks[name]
        ]
        high_water_marks.update(
            {
                name: max(max_seq, high_water_marks.get(name, max_seq))
                for name, _, max_seq in seq_ranges
            }
        )

    def is_behind(self, log: Column | None = None) -> Column:
        """Return a predicate for messages at or below the high-water mark of earlier batches."""
        log = self._log if log is None else log
        conditions = [
            (log == name) & col("seq").between(min_seq, max_seq)
            for name, min_seq, max_seq in self._revisited
        ]
        return reduce(or_, conditions, lit(False))

    def unseen(self, messages: DataFrame) -> DataFrame:
        """Filter the batch's distinct ``messages`` to those not seen in an earlier batch."""
        if not self._revisited:
            return messages
        seen = self._change.base.read("receipts").filter(self.is_behind(col("log")))
        return (
            messages.select("*", self._log)
            .join(seen.hint("merge"), ["log", "seq"], "anti")
            .drop("log")
        )

    def note(self, messages: DataFrame) -> None:
        self._change.append("receipts", messages.select(self._log, "seq"))
