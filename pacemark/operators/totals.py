"""Aggregate readings per person and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from pacemark.operators.frames import union
from pacemark.operators.skew import (
    BLOCK_COLUMN,
    RunningAggregate,
    SkewSplitter,
    running_first,
    running_sum,
)

DAY_KEY = ("person_key", "activity_date")
IS_COMPLETE_READING = (
    "record_key IS NOT NULL AND recorded_at IS NOT NULL AND steps_count IS NOT NULL"
)


def filter_complete_readings(steps_df: DataFrame) -> DataFrame:
    """Return the complete step records, attributed to their record key regardless of the ID in the payload."""
    return steps_df.filter(IS_COMPLETE_READING).selectExpr(
        "seq",
        "arrival_ts",
        "record_key AS person_key",
        "recorded_at",
        "CAST(recorded_at AS DATE) AS activity_date",
        "steps_count",
    )


def aggregate_daily_totals(readings: DataFrame) -> DataFrame:
    """Aggregate readings to one row per person and day. The sum is 64-bit to avoid overflow."""
    return readings.groupBy(*DAY_KEY).agg(
        expr("sum(steps_count) AS steps"),
        expr("count(*) AS records"),
        expr("min(seq) AS first_seq"),
        expr("max(seq) AS last_seq"),
    )


def running_totals(
    readings: DataFrame,
    split: SkewSplitter,
    pinned: Sequence[str] = (),
    opening: DataFrame | None = None,
    **more: RunningAggregate,
) -> DataFrame:
    """Add the day's running ``steps`` and ``records`` totals to each reading, including the reading itself.

    The ``pinned`` columns keep the values of the day's first reading. ``opening`` holds each day's ``steps``,
    ``records`` and pinned columns from earlier batches. ``more`` adds further running aggregates over each day.
    """
    if opening is not None and BLOCK_COLUMN in readings.columns:
        null_order_cols = {
            column: lit(None).cast(readings.schema[column].dataType)
            for column in split.order
        }
        opening = split.mark(opening.withColumns(null_order_cols))
    combined_df = union(
        readings.selectExpr("*", "bigint(steps_count) AS steps", "1L AS records"),
        opening,
    )
    measures = {
        "steps": running_sum("steps"),
        "records": running_sum("records"),
        **more,
    }
    if pinned:
        measures["_pinned"] = running_first(f"struct({', '.join(pinned)})")
    totals_df = split.scan(combined_df, ["activity_date"], **measures)
    if pinned:
        totals_df = totals_df.withColumns(
            {c: expr(f"_pinned.{c}") for c in pinned}
        ).drop("_pinned")
    return totals_df if opening is None else totals_df.filter("seq IS NOT NULL")
