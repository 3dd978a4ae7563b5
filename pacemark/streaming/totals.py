"""Daily totals from the step stream, with customers and rules loaded before the stream starts."""

from abc import abstractmethod
from functools import cached_property, partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pacemark.operators.census import StepCounter
from pacemark.operators.frames import union
from pacemark.operators.skew import is_broadcastable
from pacemark.operators.state import OPEN_DAYS, OpenDaysUpdater, prefilter_by_keys
from pacemark.operators.tiers import TierScorer
from pacemark.operators.totals import DAY_KEY, filter_complete_readings
from pacemark.programme import DAILY_POINTS_COLUMNS, Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import run_concurrently, stash
from pacemark.sources.schemas import STEPS
from pacemark.sources.store import Transaction
from pacemark.streaming.job import StreamJob, replay
from pacemark.streaming.ordering import OrderedBatch


class StepCountingJob(StreamJob):
    """Base class for jobs that aggregate the step stream against a metadata snapshot.

    The snapshot is taken on the first start and persisted, so restarts reuse it.
    Readings are enriched with the customer columns listed in ``carried``. Incomplete and out-of-order
    records are quarantined.
    """

    streamed = (STEPS,)
    carried: ClassVar[tuple[str, ...]] = ()
    needs_rules = True

    @abstractmethod
    def count(self, open_days: OpenDaysUpdater, txn: Transaction) -> None:
        """Aggregate one batch of readings and write the output."""

    def snapshot(self, programme: Programme) -> dict[str, DataFrame]:
        """Return the metadata tables to persist on the first start."""
        rules = {"rules": programme.tiers.rules} if self.needs_rules else {}
        return {
            "customers": programme.customers.select("person_key", *self.carried),
            **rules,
        }

    def start(self, interval: str | None = None) -> StreamingQuery:
        if "customers" not in self.store.names:
            if self.metadata is None:
                raise ValueError(
                    f"the first start of {type(self).__name__} needs a metadata folder"
                )
            with self.store.change() as txn:
                for name, df in self.snapshot(
                    Programme.load(self.spark, self.metadata, self.settings)
                ).items():
                    txn.replace(name, df)
                txn.marks["few_customers"] = is_broadcastable(txn.read("customers"))
        return super().start(interval)

    def apply(self, batch: DataFrame, txn: Transaction) -> None:
        ordered_batch = OrderedBatch(batch, STEPS, self.clock, txn)
        step_counter = StepCounter(
            ordered_batch.records, *self._customers_of(ordered_batch.records)
        )
        tasks = [
            partial(
                OpenDaysUpdater,
                txn,
                step_counter,
                self.settings.grace_days,
                self.carried,
            )
        ]
        if not self.inbox.keeps_order:
            tasks.append(partial(ordered_batch.take, self.settings))
        open_days, *out_of_order = run_concurrently(self.spark, tasks)
        txn.append("quarantine", union(step_counter.incomplete, *out_of_order))
        self.count(open_days, txn)

    @cached_property
    def tiers(self) -> TierScorer:
        return TierScorer(self.store.read("rules"))

    def _customers_of(self, steps: DataFrame) -> tuple[DataFrame, bool]:
        """Return a superset of the customers who sent ``steps``, and whether it is small enough to broadcast."""
        if self.store.marks["few_customers"]:
            return self.store.read("customers"), True
        senders = stash(
            prefilter_by_keys(
                self.store.read("customers"),
                filter_complete_readings(steps),
                ["person_key"],
            )
        )
        return senders, is_broadcastable(senders)


class DailySteps(StepCountingJob):
    """Upserts the totals of open days, and moves a day to ``closed_days`` when it closes."""

    needs_rules = False

    def count(self, open_days: OpenDaysUpdater, txn: Transaction) -> None:
        open_days.totals()
        if open_days.closes_days:
            txn.append("closed_days", open_days.closed)

    def result(self) -> DataFrame:
        return union(
            self.store.read("closed_days"), OPEN_DAYS.read(self.store)
        ).selectExpr(
            "person_key",
            "CAST(activity_date AS TIMESTAMP_NTZ) AS window_start",
            "CAST(activity_date + 1 AS TIMESTAMP_NTZ) AS window_end",
            "steps",
            "records",
        )


class RunningSteps(StepCountingJob):
    """Appends one cumulative total per counted reading."""

    needs_rules = False

    def count(self, open_days: OpenDaysUpdater, txn: Transaction) -> None:
        txn.append(
            "running_steps",
            open_days.running_totals().select("seq", *DAY_KEY, "steps_count", "steps"),
        )

    def result(self) -> DataFrame:
        return self.store.read("running_steps")


class ClosedDays(StepCountingJob):
    """Appends each day's final score exactly once, when its grace period expires."""

    carried = ("policy_id",)

    def count(self, open_days: OpenDaysUpdater, txn: Transaction) -> None:
        open_days.totals("policy_id")
        if open_days.closes_days:
            txn.append(
                "settlements",
                self.tiers.score(open_days.closed).select(*DAILY_POINTS_COLUMNS),
            )

    def result(self) -> DataFrame:
        return self.store.read("settlements")


def stream_daily_steps(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally update each customer's step total per one-day tumbling window."""
    return replay(DailySteps, spark, source, settings)


def stream_running_steps(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Emit the changelog of the daily totals: one cumulative total for each counted reading."""
    return replay(RunningSteps, spark, source, settings)


def stream_closed_days(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Emit one final, payable score per customer and day, once the day has closed."""
    return replay(ClosedDays, spark, source, settings)
