"""Single-pass profiling of step records before they are aggregated.

The pass shuffles only one row per date, a small sample and the incomplete records. These provide
the watermark calendar, the split points for hot keys and the records to quarantine.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame

from pacemark.operators.customers import (
    join_customer_as_of,
    get_enrolments,
    plan_timeline_split,
)
from pacemark.operators.grace import WatermarkCalendar, WatermarkSources
from pacemark.operators.messages import get_incomplete_records, is_incomplete
from pacemark.operators.skew import (
    BLOCK_COLUMN,
    SkewSplitter,
    is_broadcastable,
    with_join_hint,
    get_max_sample_fraction,
)
from pacemark.operators.totals import IS_COMPLETE_READING, filter_complete_readings
from pacemark.sources.files import materialize, run_concurrently, stash
from pacemark.sources.schemas import STEPS


class StepCounter:
    """Prepares step records for aggregation in ``seq`` order, for ``customers`` who predate all of them.

    ``broadcastable`` indicates whether the customers have been measured as small enough to broadcast.
    """

    order: Sequence[str] = ("seq",)
    _pacer_columns: Sequence[str] = ("person_key",)

    def __init__(self, steps: DataFrame, customers: DataFrame, broadcastable: bool):
        self.readings = filter_complete_readings(steps)
        self._steps = steps
        self._customers = customers
        self._few = broadcastable
        self._share = get_max_sample_fraction(steps.sparkSession)

    @cached_property
    def calendar(self) -> WatermarkCalendar:
        """The daily watermark calendar. Callers also need the split points, so those are computed concurrently."""
        tasks = [
            partial(self._pacers.calendar, self.readings, self._findings),
            self.by_person.find_cuts,
        ]
        return run_concurrently(self._steps.sparkSession, tasks)[0]

    @cached_property
    def by_person(self) -> SkewSplitter:
        """The skew splitter for the readings of hot person keys."""
        return SkewSplitter(
            filter_complete_readings(self._picked),
            ["person_key"],
            self.order,
            share=self._share,
        )

    @property
    def incomplete(self) -> DataFrame:
        """The records that are missing a required field, formatted as rejects."""
        return get_incomplete_records(self._picked, STEPS)

    def with_customer(self, readings: DataFrame, *columns: str) -> DataFrame:
        """Inner join readings to customers, adding the given customer columns."""
        customers = self._customers.select("person_key", *columns)
        if self._few:
            return readings.join(with_join_hint(customers, self._few), "person_key")
        return self.by_person.join(readings, customers)

    def scan_customers(
        self, readings: DataFrame, scan: Callable[[DataFrame], DataFrame], *columns: str
    ) -> DataFrame:
        """Apply a ``scan`` partitioned by ``by_person`` and add the customer ``columns``, which it must not read.

        The customers are joined last, reusing the scan's partitioning to save a shuffle.
        """
        return self.with_customer(scan(self.by_person.mark(readings)), *columns).drop(
            BLOCK_COLUMN
        )

    @cached_property
    def _pacers(self) -> WatermarkSources:
        keys = self._customers.select(*self._pacer_columns)
        return WatermarkSources(
            keys if self._few else stash(keys), self._few, self.order
        )

    @cached_property
    def _findings(self) -> DataFrame:
        is_sampled = f"pmod(xxhash64(seq), {2**32}) < {int(self._share * 2**32)}"
        records = self._steps.selectExpr(
            *self.order,
            "record_key AS person_key",
            f"IF({IS_COMPLETE_READING}, CAST(recorded_at AS DATE), NULL) AS activity_date",
            f"IF({is_sampled} OR {is_incomplete(STEPS)}, struct({', '.join(STEPS.columns)}), NULL) AS picked",
        )
        return materialize(self._pacers.sight(records, "picked"))

    @cached_property
    def _picked(self) -> DataFrame:
        return self._findings.filter("picked IS NOT NULL").select("picked.*")


class PointInTimeStepCounter(StepCounter):
    """Prepares step records in ``time_col`` order, joining each to only the party ``changes`` that precede it."""

    _pacer_columns = ("person_key", "since")

    def __init__(self, steps: DataFrame, changes: DataFrame, time_col: str):
        super().__init__(
            steps,
            get_enrolments(changes, time_col),
            is_broadcastable(changes.select("person_key", time_col)),
        )
        self.order = ("seq",) if time_col == "seq" else (time_col, "seq")
        self._changes, self._clock = changes, time_col

    @cached_property
    def by_person(self) -> SkewSplitter:
        sampled_changes = self._changes.sample(self._share, seed=0)
        return plan_timeline_split(
            filter_complete_readings(self._picked),
            sampled_changes,
            self._clock,
            self._share,
        )

    def with_customer(self, readings: DataFrame, *columns: str) -> DataFrame:
        return join_customer_as_of(readings, self._changes, columns, self.by_person)

    def scan_customers(
        self, readings: DataFrame, scan: Callable[[DataFrame], DataFrame], *columns: str
    ) -> DataFrame:
        """Join the customers before applying ``scan``, which must not see readings that predate enrolment."""
        return scan(self.with_customer(readings, *columns))
