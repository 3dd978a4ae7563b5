"""Watermarking for late readings: a day closes once any customer reports a date beyond its grace period.

The watermark is a running maximum over the whole feed, which would normally need a global sort. But only
the first reading of each date can advance it, so a calendar with one row per date gives the watermark
at any position, and every reading can be checked within its partition, without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
)

from pacemark.functions.times import JSON_TIMESTAMP_OPTIONS
from pacemark.operators.frames import binary_search, union
from pacemark.operators.skew import SkewSplitter, get_broadcast_threshold, preceding_max
from pacemark.sources.files import materialize

# The period in which a reading was recorded, in days or hours since the Unix epoch.
DAY_PERIOD_EXPR = "unix_date(activity_date)"
HOUR_PERIOD_EXPR = f"24L * {DAY_PERIOD_EXPR} + hour(recorded_at)"

# Session config: a calendar of up to this many periods is inlined in the plan; a longer one is unioned with the feed.
MAX_CALENDAR_PERIODS_CONF = "spark.pacemark.maxCalendarPeriods"

_DEFAULT_MAX_CALENDAR_PERIODS = 50_000
_SHORT_KEY_BYTES = 96
_SHORT_ROW_BYTES = 128


class WatermarkCalendar:
    """Tracks the watermark, the latest ``period`` reported by any customer, at each ``position`` of the step feed.

    ``first_seen`` has those two columns for at least the first customer reading of each period. ``periods`` lists
    the periods, or is None if there are too many to collect, and ``newest`` is the latest one.
    """

    def __init__(self, first_seen: DataFrame, position: Column):
        self._position = position
        self._firsts = first_seen.groupBy(expr("period AS _period")).agg(
            expr("min(position) AS _at")
        )
        max_periods = _get_max_calendar_periods(first_seen)
        ordered = self._firsts.orderBy("_at").limit(max_periods + 1)
        self.periods = []
        self.newest = None
        self._advances = []
        for period, row_json in ordered.select(
            "_period", to_json(struct("*"), JSON_TIMESTAMP_OPTIONS)
        ).collect():
            self.periods.append(period)
            if self.newest is None or period > self.newest:
                self.newest = period
                self._advances.append(row_json)
        if len(self.periods) > max_periods:
            self.periods, self._firsts = None, materialize(self._firsts)
            self.newest = self._firsts.selectExpr("max(_period)").first()[0]

    def with_newest(self, readings: DataFrame) -> DataFrame:
        """Add ``newest``: the latest period reported by any customer as of each reading."""
        if self.periods is None:
            # A calendar row has a null _is_reading, so it sorts before the reading it was derived from.
            timeline = union(
                readings.withColumns({"_at": self._position, "_is_reading": lit(True)}),
                self._firsts,
            )
            watermarked = SkewSplitter(timeline, [], ["_at", "_is_reading"]).scan(
                timeline, newest=preceding_max("_period")
            )
            return watermarked.filter("_is_reading").select(*readings.columns, "newest")
        schema = f"array<{self._firsts.schema.simpleString()}>"
        watermarks = from_json(
            lit(f"[{','.join(self._advances)}]"), schema, JSON_TIMESTAMP_OPTIONS
        )
        indexed = binary_search(
            readings, "newest", watermarks["_at"], len(self._advances), self._position
        )
        return indexed.withColumn(
            "newest", get(watermarks["_period"], expr("newest - 1"))
        )

    def with_days_behind(self, readings: DataFrame) -> DataFrame:
        """Add ``days_behind``: how far each reading lags the watermark, or 0. Requires a ``DAY_PERIOD_EXPR`` calendar."""
        return self.with_newest(readings).selectExpr(
            "* EXCEPT (newest)", f"greatest(newest - {DAY_PERIOD_EXPR}, 0) days_behind"
        )

    def within_grace(self, readings: DataFrame, grace_days: int) -> DataFrame:
        """Keep the readings that are at most ``grace_days`` behind the watermark."""
        return (
            self.with_days_behind(readings)
            .filter(f"days_behind <= {grace_days}")
            .drop("days_behind")
        )


class WatermarkSources:
    """Builds a watermark calendar for the given ``period`` that only customers' readings can advance.

    ``customers`` has ``person_key`` and optionally ``since``, the value of the first ``order`` column from which
    the key is a customer. Unless they are ``broadcastable``, a size-limited subset is broadcast to get an upper
    bound on each period's first position. Only readings up to that bound, and all readings in periods without
    one, are then shuffled to join with all customers. The choice of subset doesn't affect the calendar.
    """

    def __init__(
        self,
        customers: DataFrame,
        broadcastable: bool,
        order: Sequence[str] = ("seq",),
        period: str = DAY_PERIOD_EXPR,
    ):
        self._customers = customers.selectExpr("*", "true AS _listed")
        self._few = broadcastable
        self._clock = order[0]
        self._period = expr(f"{period} AS period")
        self._position = col(order[0]) if len(order) == 1 else struct(*order)
        self._counts = (
            f"_listed AND nvl(since <= {order[0]}, true)"
            if "since" in customers.columns
            else "_listed"
        )

    def sight(self, readings: DataFrame, *group_cols: str) -> DataFrame:
        """Return the first ``position`` reported by a broadcast customer, per ``period`` and ``group_cols``.

        If only a subset is broadcast, this is an upper bound and uses just the first order column,
        whose minimum can be aggregated without sorting the readings.
        """
        customers = self._customers
        position = self._position
        if not self._few:
            max_rows = (
                max(get_broadcast_threshold(customers.sparkSession), 0)
                // _SHORT_ROW_BYTES
            )
            customers = customers.filter(
                f"octet_length(person_key) <= {_SHORT_KEY_BYTES}"
            ).limit(max_rows)
            position = col(self._clock)
        first_position = F.min(when(expr(self._counts), position)).alias("position")
        return (
            readings.join(broadcast(customers), "person_key", "left")
            .groupBy(self._period, *group_cols)
            .agg(first_position)
        )

    def calendar(
        self, readings: DataFrame, first_positions: DataFrame | None = None
    ) -> WatermarkCalendar:
        """Build the calendar for ``readings``. Pass ``first_positions`` to reuse the result of ``sight`` for them."""
        first_seen = (
            self.sight(readings) if first_positions is None else first_positions
        ).dropna(subset=["period", "position"])
        if not self._few:
            bounds = (
                first_seen.groupBy("period")
                .agg(expr("min(position) AS bound"))
                .limit(_get_max_calendar_periods(readings))
            )
            candidates = materialize(
                readings.select(
                    "person_key",
                    self._clock,
                    self._period,
                    self._position.alias("position"),
                )
                .join(broadcast(bounds), "period", "left")
                .filter(f"nvl({self._clock} <= bound, true)")
            )
            first_seen = (
                SkewSplitter(candidates, ["person_key"], ["position"])
                .join(candidates, self._customers)
                .filter(self._counts)
            )
        return WatermarkCalendar(first_seen, self._position)


def _get_max_calendar_periods(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            MAX_CALENDAR_PERIODS_CONF, str(_DEFAULT_MAX_CALENDAR_PERIODS)
        )
    )
