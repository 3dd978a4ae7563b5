"""The programme's batch dataflow, from the four feeds to daily points and awards::

entities --> persons --+
                       +--> customers --+
policies --> members --+                +--> within grace --> totals --> tiers --> award filter
steps -----> readings ------------------+                                  ^
rules ---------------------------------------------------------------------+
"""

from collections.abc import Callable
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from pacemark.operators.census import StepCounter, PointInTimeStepCounter
from pacemark.operators.customers import (
    get_latest_parties,
    filter_customers,
    party_changes,
)
from pacemark.operators.gates import apply_award_filter, nonzero
from pacemark.operators.grace import (
    DAY_PERIOD_EXPR,
    WatermarkCalendar,
    WatermarkSources,
)
from pacemark.operators.skew import BLOCK_COLUMN, is_broadcastable, with_join_hint
from pacemark.operators.tiers import TierScorer, get_current_rules, build_rule_versions
from pacemark.operators.totals import (
    DAY_KEY,
    filter_complete_readings,
    aggregate_daily_totals,
    running_totals,
)
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import stash
from pacemark.sources.inputs import read_table
from pacemark.sources.schemas import ENTITIES, POLICIES, RULES, STEPS, Feed

SCORE_COLUMNS = ("steps", "points", "reason")
DAILY_POINTS_COLUMNS = (*DAY_KEY, "policy_id", *SCORE_COLUMNS)
AWARD_COLUMNS = (
    "seq",
    "person_key",
    "entity_id",
    "policy_id",
    "activity_date",
    *SCORE_COLUMNS,
)
PINNED_METADATA_COLUMNS = ("entity_seq", "policy_seq", "entity_id", "policy_id")
LIVE_AWARD_COLUMNS = (
    "seq",
    "person_key",
    *PINNED_METADATA_COLUMNS,
    "activity_date",
    *SCORE_COLUMNS,
)


class Programme:
    """Exposes each stage of the dataflow as a DataFrame.

    ``feed`` returns a feed's records and is called only for the feeds that a stage needs. All stages
    except ``replayed_awards`` treat the metadata as fully loaded before the first step record.
    """

    def __init__(
        self, feed: Callable[[Feed], DataFrame], settings: Settings = DEFAULT_SETTINGS
    ):
        self.feed = cache(feed)
        self.settings = settings

    @classmethod
    def load(
        cls, spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
    ) -> "Programme":
        """Create a programme that reads the typed tables in the ``source`` folder."""
        return cls(partial(read_table, spark, source), settings)

    @cached_property
    def party_changes(self) -> DataFrame:
        return party_changes(
            self.feed(ENTITIES), self.feed(POLICIES), self.settings.person_type
        )

    @cached_property
    def customers(self) -> DataFrame:
        return filter_customers(get_latest_parties(self.party_changes))

    @cached_property
    def few_customers(self) -> bool:
        """Whether customers can be broadcast. Their changelog is an upper bound on size and needs no shuffle to measure."""
        return is_broadcastable(self.party_changes)

    @cached_property
    def customer_keys(self) -> DataFrame:
        """Customer keys. If too large to broadcast, they are read several times and so are written to Parquet."""
        keys = self.customers.select("person_key")
        return keys if self.few_customers else stash(keys)

    def of_customers(self, aggregates: DataFrame, *columns: str) -> DataFrame:
        """Join to customers like ``with_customer``, for input without key skew."""
        return aggregates.join(
            with_join_hint(
                self.customers.select("person_key", *columns), self.few_customers
            ),
            "person_key",
        )

    @cached_property
    def tiers(self) -> TierScorer:
        return TierScorer(get_current_rules(self.feed(RULES)))

    @cached_property
    def readings(self) -> DataFrame:
        """Complete step records, including late records and those of non-customers."""
        return filter_complete_readings(self.feed(STEPS))

    @cached_property
    def census(self) -> StepCounter:
        return StepCounter(self.feed(STEPS), self.customers, self.few_customers)

    def with_customer(self, readings: DataFrame, *columns: str) -> DataFrame:
        """Inner join readings to customers, adding the given customer columns."""
        return self.census.with_customer(readings, *columns)

    @cached_property
    def calendar(self) -> WatermarkCalendar:
        """Equivalent to ``census.calendar`` but built from fewer columns, for jobs that need only the watermarks."""
        return self.calendar_of(DAY_PERIOD_EXPR)

    def calendar_of(self, period_expr: str) -> WatermarkCalendar:
        return WatermarkSources(
            self.customer_keys, self.few_customers, period=period_expr
        ).calendar(self.readings)

    @cached_property
    def timely_readings(self) -> DataFrame:
        """Readings within the grace period. Includes non-customers, which are filtered out after aggregation."""
        return self.calendar.within_grace(self.readings, self.settings.grace_days)

    @cached_property
    def daily_steps(self) -> DataFrame:
        return self.daily_steps_with("policy_id")

    def daily_steps_with(self, *columns: str) -> DataFrame:
        """Return each customer's daily totals with the given customer columns."""
        daily_totals = self.of_customers(
            aggregate_daily_totals(self.timely_readings), *columns
        )
        return daily_totals.select(
            *DAY_KEY, *columns, "steps", "records", "first_seq", "last_seq"
        )

    @cached_property
    def daily_tiers(self) -> DataFrame:
        return self.tiers.score_when_ready(
            lambda: self.daily_steps.select(*DAY_KEY, "policy_id", "steps")
        )

    @cached_property
    def daily_points(self) -> DataFrame:
        return nonzero(self.daily_tiers).select(*DAILY_POINTS_COLUMNS)

    def running_totals(self, *columns: str) -> DataFrame:
        """Return each counted reading with its day's running total and the given customer columns."""
        splitter = self.census.by_person
        timely_readings = self.census.calendar.within_grace(
            self.readings, self.settings.grace_days
        )
        return self.with_customer(
            running_totals(splitter.mark(timely_readings), splitter), *columns
        ).drop(BLOCK_COLUMN)

    def scored_totals(self, *columns: str) -> DataFrame:
        """Return ``running_totals`` with their scores, including rows with zero points."""
        return self.tiers.score_when_ready(partial(self.running_totals, *columns))

    def awards(self, award_filter: str = "nonzero") -> DataFrame:
        """Return the cumulative awards that pass ``award_filter``."""
        scored = self.scored_totals("entity_id", "policy_id").select(*AWARD_COLUMNS)
        return apply_award_filter(
            scored, self.census.by_person.total, award_filter, self.settings.daily_cap
        )

    def replayed_awards(self) -> DataFrame:
        """Reproduce the awards of a live run, processing each step record as of its arrival time."""
        tiers = TierScorer(build_rule_versions(self.feed(RULES)), "arrival_ts")
        return nonzero(tiers.score_when_ready(self._replayed_totals))

    def _replayed_totals(self) -> DataFrame:
        step_counter = PointInTimeStepCounter(
            self.feed(STEPS), self.party_changes, "arrival_ts"
        )
        timely_readings = step_counter.calendar.within_grace(
            self.readings, self.settings.grace_days
        )
        return running_totals(
            step_counter.with_customer(timely_readings, *PINNED_METADATA_COLUMNS),
            step_counter.by_person,
            PINNED_METADATA_COLUMNS,
        )
