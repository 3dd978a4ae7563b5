"""State that incremental and streaming jobs persist between batches, as tables in their store.

Spark's own state store doesn't fit: whether a reading is late depends on every reading before it,
even within its batch, while a watermark only advances between batches, and a stateful processor
receives all rows of a hot key in one task. Tables also commit atomically with the job's output.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pacemark.operators.census import StepCounter
from pacemark.operators.frames import get_latest_per_key, union
from pacemark.operators.skew import has_next_row, is_estimated_broadcastable
from pacemark.operators.totals import DAY_KEY, running_totals
from pacemark.sources.files import materialize
from pacemark.sources.store import VERSION_COLUMN, Transaction, StoreSnapshot

# Session config: a table, or one of its day partitions, is compacted into one part once it has this many parts.
COMPACT_AFTER = "spark.pacemark.foldAfter"

_DEFAULT_COMPACT_AFTER = 16
_MAX_BROADCAST_HASHES = 1_000_000


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, in which null keys compare equal.

    An upsert writes only the changed rows, and a read returns the latest row for each key. With a ``date``
    column, the table is partitioned by day, so that days can be read, compacted and dropped independently.
    """

    name: str
    key: Sequence[str]
    date: str | None = None

    def read(
        self,
        tables: StoreSnapshot,
        keys_df: DataFrame | None = None,
        days: Iterable[int] | None = None,
    ) -> DataFrame | None:
        """Read the table, optionally limited to ``days`` and prefiltered by ``keys_df``. Return None before the first write."""
        stored_df = tables.find(self.name, days)
        if stored_df is None:
            return None
        filtered_df = prefilter_by_keys(stored_df, keys_df, self.key)
        is_compacted = all(
            len(folders) == 1 for folders in tables.parts(self.name).values()
        )
        return (
            filtered_df
            if is_compacted
            else get_latest_per_key(filtered_df, self.key, VERSION_COLUMN).select(
                *filtered_df.columns
            )
        ).drop(VERSION_COLUMN)

    def upsert(
        self,
        txn: Transaction,
        rows: DataFrame,
        retention_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert ``rows``. During compaction, ``retention_filter`` selects the stored rows that are still needed."""
        max_parts = int(txn.spark.conf.get(COMPACT_AFTER, str(_DEFAULT_COMPACT_AFTER)))
        if days_to_compact := [
            day
            for day, folders in txn.parts(self.name).items()
            if len(folders) >= max_parts
        ]:
            stored_df = txn.base.find(self.name, days_to_compact)
            rows = self._over(
                retention_filter(stored_df) if retention_filter else stored_df,
                rows,
                txn,
            )
            txn.drop(self.name, days_to_compact)
        txn.update(self.name, rows, self.key, self.date)

    def merged(
        self, txn: Transaction, rows: DataFrame, keys_df: DataFrame
    ) -> DataFrame:
        """Return what ``read`` would return after upserting ``rows``, without writing them."""
        stored_df = txn.base.find(self.name)
        return (
            rows
            if stored_df is None
            else self._over(prefilter_by_keys(stored_df, keys_df, self.key), rows, txn)
        )

    def release(self, txn: Transaction, before_day: int, rows: DataFrame) -> DataFrame:
        """Drop the day partitions before ``before_day``, and return their contents with ``rows`` merged in."""
        expired_days = [day for day in txn.parts(self.name) if day < before_day]
        txn.drop(self.name, expired_days)
        return (
            self._over(txn.base.find(self.name, expired_days), rows, txn)
            if expired_days
            else rows
        )

    def _over(
        self, stored_df: DataFrame, rows: DataFrame, txn: Transaction
    ) -> DataFrame:
        return get_latest_per_key(
            union(txn.stamped(rows), stored_df), self.key, VERSION_COLUMN
        ).select(*rows.columns)


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame | None, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows of ``table`` whose ``key`` occurs in ``keys_df``.

    A small batch is broadcast to filter a large table during its scan, without a shuffle. Filtering isn't worth
    it if the table is small, or if it has far fewer rows than a batch whose keys would have to be shuffled.
    """
    if keys_df is None or is_estimated_broadcastable(table):
        return table
    batch_size = keys_df.count()
    if batch_size > _MAX_BROADCAST_HASHES and batch_size >= 2 * table.count():
        return table
    key_hash = f"xxhash64({', '.join(key)})"
    hashes_df = keys_df.selectExpr(f"{key_hash} AS _wanted").distinct()
    join_strategy = "broadcast" if batch_size <= _MAX_BROADCAST_HASHES else "merge"
    return table.join(
        hashes_df.hint(join_strategy), expr(f"{key_hash} = _wanted"), "semi"
    )


OPEN_DAYS = KeyedTable("open_days", DAY_KEY, "activity_date")


class OpenDaysUpdater:
    """Applies one batch of step records, enriched with ``customer_cols``, to the days that are still open.

    The latest date seen is saved in the store's marks, so the lateness cutoff persists across batches. Only the
    state for the batch's own ``dates`` is read and written. Call either ``totals`` or ``running_totals``,
    once; both save the new totals, and set ``closed`` to the final totals of the days that this batch closed.
    """

    def __init__(
        self,
        txn: Transaction,
        step_counter: StepCounter,
        grace_days: int,
        customer_cols: Sequence[str] = (),
    ):
        self._change = txn
        self._census = step_counter
        calendar = step_counter.calendar
        self.dates = calendar.periods
        self.by_person = step_counter.by_person
        self.closed: DataFrame | None = None
        previous_max_day = txn.marks.get("newest_day")
        on_time_df = calendar.within_grace(
            step_counter.readings.drop("recorded_at"), grace_days
        )
        if previous_max_day is not None:
            on_time_df = on_time_df.filter(
                f"unix_date(activity_date) >= {previous_max_day - grace_days}"
            )
        self._timely = on_time_df
        self._carried = customer_cols
        max_day = max(
            (day for day in (previous_max_day, calendar.newest) if day is not None),
            default=None,
        )
        txn.marks["newest_day"] = max_day
        self.closes_days = previous_max_day is None or max_day > previous_max_day
        self._first_open_day = (max_day or 0) - grace_days

    def totals(self, *pinned: str) -> DataFrame:
        """Save and return the new ``steps`` and ``records`` totals of each day that the batch updated.

        The ``pinned`` columns keep the values of the day's first reading.
        """
        enriched_df = self._census.with_customer(self._timely, *self._carried)
        increments_df = enriched_df.selectExpr(
            "*", "bigint(steps_count) AS steps", "1L AS records"
        )
        sort_key = f"struct({', '.join(self._census.order)})"
        updated_df = materialize(
            union(increments_df, self.recall(OPEN_DAYS, self._census.readings))
            .groupBy(*DAY_KEY)
            .agg(
                *(
                    expr(f"min_by({column}, {sort_key}) AS {column}")
                    for column in pinned
                ),
                expr("sum(steps) AS steps"),
                expr("sum(records) AS records"),
                expr("count(seq) AS added"),
            )
            .filter("added > 0")
            .drop("added")
        )
        self.closed = self.remember(OPEN_DAYS, updated_df)
        return updated_df

    def running_totals(self, *pinned: str) -> DataFrame:
        """Return each counted reading with its day's running total and the day's first ``pinned`` values.

        The result is readable until the transaction ends, and scanning a few of its columns is cheap.
        """
        opening_df = self.recall(OPEN_DAYS, self._census.readings)
        add_running_totals = partial(
            running_totals,
            split=self.by_person,
            pinned=pinned,
            opening=opening_df,
            _followed=has_next_row(),
        )
        if pinned:
            totals_df = add_running_totals(
                self._census.with_customer(self._timely, *self._carried)
            )
        else:
            totals_df = self._census.scan_customers(
                self._timely, add_running_totals, *self._carried
            )
        totals_df = self._change.stash(totals_df)
        daily_totals_df = totals_df.filter("_followed IS NULL").select(
            *DAY_KEY, *pinned, "steps", "records"
        )
        self.closed = self.remember(OPEN_DAYS, daily_totals_df)
        return totals_df.drop("_followed")

    def recall(self, table: KeyedTable, keys_df: DataFrame) -> DataFrame | None:
        """Read the state that earlier batches saved in ``table`` for this batch's dates, prefiltered by ``keys_df``."""
        return table.read(self._change.base, keys_df, self.dates)

    def remember(self, table: KeyedTable, rows: DataFrame) -> DataFrame:
        """Upsert the state of open days, by ``activity_date``; evict and return the state of closed days."""
        is_open = f"unix_date(activity_date) >= {self._first_open_day}"
        closed_df = table.release(
            self._change, self._first_open_day, rows.filter(f"NOT {is_open}")
        )
        table.upsert(self._change, rows.filter(is_open))
        return closed_df
