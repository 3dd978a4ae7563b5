"""Jobs that aggregate step records into daily totals and report on dropped records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from pacemark.functions.labels import payable_points
from pacemark.functions.times import date_of
from pacemark.operators.census import PointInTimeStepCounter
from pacemark.operators.frames import union
from pacemark.operators.grace import DAY_PERIOD_EXPR, HOUR_PERIOD_EXPR
from pacemark.operators.skew import SkewSplitter, preceding_max, lookup_join
from pacemark.operators.totals import IS_COMPLETE_READING, DAY_KEY, running_totals
from pacemark.programme import Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import materialize
from pacemark.sources.schemas import STEPS
from pacemark.sources.store import publish


def steps_enriched(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join complete step records to current customer attributes, dropping non-customers."""
    programme = Programme.load(spark, source, settings)
    customer_columns = ("policy_id", "gender", "date_of_birth")
    return programme.with_customer(programme.readings, *customer_columns).select(
        "seq",
        "person_key",
        "recorded_at",
        "activity_date",
        "steps_count",
        *customer_columns,
    )


def steps_enriched_asof(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join complete step records to customers as of arrival time, dropping unmatched records."""
    programme = Programme.load(spark, source, settings)
    customer_columns = ("entity_seq", "policy_seq", "policy_id")
    step_counter = PointInTimeStepCounter(
        programme.feed(STEPS), programme.party_changes, "arrival_ts"
    )
    return step_counter.with_customer(programme.readings, *customer_columns).select(
        "seq", *DAY_KEY, "steps_count", *customer_columns
    )


def daily_steps(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return total steps per customer and day, excluding readings that arrived after the grace period."""
    return Programme.load(spark, source, settings).daily_steps


def running_steps(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the changelog of daily totals: each counted reading with its day's running total."""
    totals = Programme.load(spark, source, settings).running_totals()
    return totals.select("seq", *DAY_KEY, "steps_count", "steps")


def late_steps(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the readings dropped for arriving after the grace period, with their lag in days."""
    late_readings = _with_stream_time(Programme.load(spark, source, settings)).filter(
        "late"
    )
    return publish(
        "late_steps",
        late_readings.select(
            "seq", *DAY_KEY, "steps_count", "stream_time", "days_behind"
        ),
        output,
    )


def clock_jumps(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find future-dated readings that advanced stream time and count the readings dropped under each."""
    is_clock_jump = "nvl(recorded_at > previous_time, true) AND recorded_at - arrival_ts > INTERVAL 24 HOURS"
    arrived_on_time = (
        f"datediff(CAST(arrival_ts AS DATE), activity_date) <= {settings.grace_days}"
    )
    jump_struct = "struct(seq, person_key, recorded_at, arrival_ts, previous_time)"
    # Group by stream time, which a clock jump shares with the readings that it made late.
    return (
        _with_stream_time(Programme.load(spark, source, settings))
        .filter(f"late OR ({is_clock_jump})")
        .groupBy("stream_time")
        .agg(
            expr(f"max({jump_struct}) FILTER (WHERE NOT late) AS jump"),
            expr("count_if(late) AS dropped_records"),
            expr(f"count_if(late AND {arrived_on_time}) AS wrongly_dropped"),
        )
        .filter("jump IS NOT NULL")
        .select("jump.*", "dropped_records", "wrongly_dropped")
    )


def step_funnel(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count all step records by arrival date and outcome: awarded, or the first check that they failed."""
    programme = Programme.load(spark, source, settings)
    splitter = programme.census.by_person
    readings_with_lag = programme.census.calendar.with_days_behind(programme.readings)
    # A day's late readings come after all its counted ones, so they can stay in the running sum.
    totals = running_totals(splitter.mark(readings_with_lag), splitter)
    customers = programme.customers.selectExpr("person_key", "true AS is_customer")
    complete_records = programme.tiers.score(
        splitter.join(totals, customers, "left")
    ).selectExpr(
        "arrival_ts",
        "person_key AS record_key",
        "steps_count",
        f"CASE WHEN is_customer IS NULL THEN 'not_customer' WHEN days_behind > {settings.grace_days} THEN 'late'"
        " WHEN points != 0 THEN 'awarded' ELSE 'zero_points' END AS outcome",
    )
    invalid_records = (
        programme.feed(STEPS)
        .filter(f"NOT ({IS_COMPLETE_READING})")
        .selectExpr("*", "IF(record_key IS NULL, 'no_key', 'incomplete') AS outcome")
    )
    return (
        union(complete_records, invalid_records)
        .groupBy(date_of("arrival_ts").alias("arrival_date"), "outcome")
        .agg(
            expr("count(*) AS records"),
            expr("nvl(sum(steps_count), 0) AS steps"),
            expr("count(DISTINCT record_key) AS distinct_keys"),
        )
    )


def resend_inflation(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the customer days with duplicate readings, scored before and after deduplication."""
    programme = Programme.load(spark, source, settings)
    days_with_duplicates = programme.of_customers(
        programme.timely_readings.groupBy(*DAY_KEY, "recorded_at", "steps_count")
        .agg(expr("count(*) AS copies"))
        .groupBy(*DAY_KEY)
        .agg(
            expr("sum(copies - 1) AS extra_records"),
            expr("sum(copies * steps_count) AS steps"),
            expr("sum(steps_count) AS distinct_steps"),
        )
        .filter("extra_records > 0")
    )
    deduplicated_scores = programme.tiers.score(
        days_with_duplicates, "distinct_steps"
    ).withColumnRenamed("points", "distinct_points")
    return programme.tiers.score(deduplicated_scores).select(
        *DAY_KEY,
        "extra_records",
        "steps",
        "points",
        "distinct_steps",
        "distinct_points",
    )


def grace_sensitivity(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    graces: Sequence[int] = (0, 1, 3, 7, 14, 30, 60),
) -> DataFrame:
    """Compare records dropped and points paid across grace periods, using one shared aggregation."""
    programme = Programme.load(spark, source, settings)
    step_sum_exprs = [
        f"sum(steps_count) FILTER (WHERE days_behind <= {days}) AS steps_{days}"
        for days in graces
    ]
    drop_count_exprs = [
        f"count_if(days_behind > {days}) AS dropped_{days}" for days in graces
    ]
    stack_args = ", ".join(f"{days}, steps_{days}, dropped_{days}" for days in graces)
    per_day = (
        programme.calendar.with_days_behind(programme.readings)
        .groupBy(*DAY_KEY)
        .agg(*map(expr, step_sum_exprs + drop_count_exprs))
    )
    totals = programme.of_customers(per_day).selectExpr(
        "person_key",
        f"stack({len(graces)}, {stack_args}) AS (grace_days, steps, dropped)",
    )
    grace_periods = spark.tvf.explode(lit(list(graces))).toDF("grace_days")
    return (
        union(programme.tiers.score(totals), grace_periods)
        .groupBy("grace_days")
        .agg(
            expr("nvl(sum(dropped), 0) AS dropped_records"),
            expr(
                "count(DISTINCT IF(dropped > 0, person_key, NULL)) AS affected_persons"
            ),
            expr("count(steps) AS person_days"),
            F.sum(payable_points()).alias("points"),
        )
    )


def _with_stream_time(programme: Programme) -> DataFrame:
    """Return customer readings that are late or in the latest hour so far (only those can advance stream time).

    Adds the running maximum of ``recorded_at`` excluding (``previous_time``) and including (``stream_time``) each row.
    """
    flagged_readings = (
        programme.calendar_of(HOUR_PERIOD_EXPR)
        .with_newest(programme.readings)
        .selectExpr(
            "*", f"int((newest - 24L * {DAY_PERIOD_EXPR}) DIV 24) AS days_behind"
        )
        .selectExpr("*", f"days_behind > {programme.settings.grace_days} AS late")
    )
    candidates = materialize(
        flagged_readings.filter(f"late OR newest = {HOUR_PERIOD_EXPR}")
    )
    customer_readings = lookup_join(
        candidates, programme.customer_keys, ["person_key"], ["seq"]
    )
    with_previous_time = SkewSplitter(candidates, [], ["seq"]).scan(
        customer_readings, previous_time=preceding_max("recorded_at")
    )
    return with_previous_time.selectExpr(
        "*", "greatest(previous_time, recorded_at) AS stream_time"
    )
