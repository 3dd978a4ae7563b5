"""Approximate aggregations using mergeable sketches, which take one pass and shuffle only fixed-size summaries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import expr

from pacemark.functions.times import (
    date_of,
    is_weekend,
    month_of,
    seconds_between,
    week_of,
)
from pacemark.programme import Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.inputs import read_table
from pacemark.sources.schemas import STEPS

# 2**14 registers give distinct counts a standard error of 0.8 percent.
_HLL_PRECISION_BITS = 14

# With this many counters, the error in a key's count is less than 0.1 percent of all records.
_SKETCH_COUNTERS = 5_000


def active_keys_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct step record keys over rolling 1-, 7- and 30-day windows."""
    # Hash the keys first because the HLL sketch ignores empty strings.
    daily_sketches = (
        _read_keyed_steps(spark, source)
        .groupBy(date_of("arrival_ts").alias("day"))
        .agg(
            expr("count(*) AS records"),
            expr(
                f"hll_sketch_agg(xxhash64(record_key), {_HLL_PRECISION_BITS}) AS senders"
            ),
        )
    )
    window_sizes = {f"keys_{days}d": days for days in (1, 7, 30)}
    merge_exprs = [
        f"hll_union_agg(senders) FILTER (WHERE age < {days}) AS {name}"
        for name, days in window_sizes.items()
    ]
    # Union each sketch with itself, because the estimate of an unmerged sketch depends on input order.
    estimate_exprs = [
        f"hll_sketch_estimate(hll_union({name}, {name})) AS {name}"
        for name in window_sizes
    ]
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(window_sizes.values()) - 1})) AS age"
        )
        .groupBy(expr("day + age AS arrival_date"))
        .agg(
            expr("sum(records) FILTER (WHERE age = 0) AS records"),
            *map(expr, merge_exprs),
        )
        .filter("records IS NOT NULL")
        .selectExpr("arrival_date", "records", *estimate_exprs)
    )


def hot_keys_approx(spark: SparkSession, source: str) -> DataFrame:
    """Return the keys that account for roughly one percent or more of a week's step records."""
    return (
        _read_keyed_steps(spark, source)
        .groupBy(week_of("arrival_ts").alias("week_start"))
        .agg(
            expr("count(*) AS week_records"),
            expr(f"approx_top_k(record_key, 125, {_SKETCH_COUNTERS}) AS top"),
        )
        .selectExpr(
            "week_start",
            "week_records",
            "inline(top) AS (record_key, estimated_records)",
        )
        .filter("estimated_records >= 0.009 * week_records")
        .select("week_start", "record_key", "week_records", "estimated_records")
    )


def upload_delay_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate weekly quantiles of the delay between recording and arrival, in seconds."""
    delays_by_week = (
        read_table(spark, source, STEPS)
        .filter("recorded_at IS NOT NULL")
        .withColumn("delay", seconds_between("recorded_at", "arrival_ts"))
        .groupBy(week_of("arrival_ts").alias("week_start"))
    )
    return _approx_quantiles(
        delays_by_week,
        "delay",
        "records",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999},
        0.0001,
    )


def daily_steps_quantiles(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate quantiles of daily step totals per month, separately for weekdays and weekends."""
    grouped_steps = Programme.load(spark, source, settings).daily_steps.groupBy(
        month_of("activity_date").alias("month"),
        is_weekend("activity_date").alias("weekend"),
    )
    probabilities = {
        f"p{percent}": percent / 100 for percent in (10, 25, 50, 75, 90, 99)
    }
    return _approx_quantiles(
        grouped_steps, "steps", "person_days", probabilities, 0.001
    )


def _read_keyed_steps(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, STEPS).filter("record_key IS NOT NULL")


def _approx_quantiles(
    grouped: GroupedData,
    value_column: str,
    count_alias: str,
    probabilities: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    probabilities_sql = ", ".join(map(str, probabilities.values()))
    return grouped.agg(
        expr(f"count(*) AS {count_alias}"),
        expr(
            f"approx_percentile({value_column}, array({probabilities_sql}), {int(1 / rank_error)}) AS quantiles"
        ),
    ).selectExpr(
        "* EXCEPT (quantiles)",
        *(f"quantiles[{i}] AS {name}" for i, name in enumerate(probabilities)),
    )
