"""Reports on daily steps and points.

The input has one row per customer and date, so per-customer window partitions are bounded by the
number of days, regardless of how many readings a customer sent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from pacemark.functions.labels import payable_points
from pacemark.functions.times import age_in_years, month_of, week_of
from pacemark.operators.skew import lookup_join
from pacemark.operators.totals import DAY_KEY
from pacemark.programme import Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import materialize
from pacemark.sources.store import publish

_PERSON_DATE_WINDOW = "PARTITION BY person_key ORDER BY unix_date(activity_date)"


def policy_monthly_statement(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each policy's monthly participation, steps, points and top-earning member."""
    programme = Programme.load(spark, source, settings)
    daily_tiers = programme.daily_tiers.filter("policy_id IS NOT NULL")
    monthly_totals = (
        _aggregate_days(
            daily_tiers,
            "policy_id",
            month_of("activity_date").alias("month"),
            "person_key",
        )
        .groupBy("policy_id", "month")
        .agg(
            expr("count(*) AS active_members"),
            expr("sum(earning_days) AS earning_days"),
            expr("sum(steps) AS steps"),
            expr("sum(points) AS points"),
            expr(
                "min_by(person_key, struct(-points, person_key)) FILTER (WHERE points > 0) AS top_member"
            ),
        )
    )
    customer_counts = programme.customers.groupBy("policy_id").agg(
        expr("count(*) AS customers")
    )
    statements = monthly_totals.join(customer_counts, "policy_id").select(
        "policy_id", "month", "customers", *monthly_totals.columns[2:]
    )
    return publish("policy_statements", statements, output)


def member_weekly_balance(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's weekly points, change from the previous calendar week and running balance."""
    daily_tiers = Programme.load(spark, source, settings).daily_tiers
    week_window = "PARTITION BY person_key ORDER BY unix_date(week_start)"
    previous_week_points = (
        f"sum(points) OVER ({week_window} RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)"
    )
    return _aggregate_days(
        daily_tiers, "person_key", week_of("activity_date").alias("week_start")
    ).selectExpr(
        "person_key",
        "week_start",
        "steps",
        "points",
        f"points - nvl({previous_week_points}, 0) AS points_change",
        f"sum(points) OVER ({week_window}) AS balance",
    )


def policy_leaderboard(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    places: int = 3,
) -> DataFrame:
    """Return the top members per policy and week, ranked by points and then steps, including ties.

    Distinct scores are ranked rather than members, and each task emits only its top scores, so
    neither a very large policy nor a very large tie causes task skew.
    """
    daily_tiers = Programme.load(spark, source, settings).daily_tiers.filter(
        "policy_id IS NOT NULL"
    )
    group_columns = ["policy_id", "week_start"]
    score_columns = ["points", "steps"]
    member_scores = materialize(
        _aggregate_days(
            daily_tiers,
            "policy_id",
            week_of("activity_date").alias("week_start"),
            "person_key",
        )
        .filter("points > 0")
        .select(*group_columns, "person_key", *score_columns)
    )
    score_counts = member_scores.groupBy(*group_columns, *score_columns).agg(
        expr("count(*) AS tied")
    )
    rank_window = "PARTITION BY policy_id, week_start ORDER BY points DESC, steps DESC"
    top_scores = (
        score_counts.selectExpr("*", f"row_number() OVER ({rank_window}) AS score_rank")
        .filter(f"score_rank <= {places}")
        .selectExpr("*", f"sum(tied) OVER ({rank_window}) - tied + 1 AS place")
        .filter(f"place <= {places}")
        .join(
            score_counts.groupBy(*group_columns).agg(expr("sum(tied) AS competitors")),
            group_columns,
        )
    )
    return lookup_join(
        member_scores, top_scores, group_columns + score_columns, ["person_key"]
    ).selectExpr(
        *group_columns,
        "person_key",
        "int(place) AS place",
        *score_columns,
        "competitors",
    )


def earning_streaks(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's streaks of consecutive days that earned points."""
    streak_length_window = "PARTITION BY person_key ORDER BY days DESC, start_date"
    return (
        Programme.load(spark, source, settings)
        .daily_tiers.filter("points > 0")
        .selectExpr(
            "*",
            f"unix_date(activity_date) - row_number() OVER ({_PERSON_DATE_WINDOW}) AS streak",
        )
        .groupBy("person_key", "streak")
        .agg(
            expr("min(activity_date) AS start_date"),
            expr("max(activity_date) AS end_date"),
            expr("int(count(*)) AS days"),
            expr("sum(points) AS points"),
        )
        .selectExpr(
            "* EXCEPT (streak)",
            f"row_number() OVER ({streak_length_window}) = 1 AS is_longest",
        )
    )


def rolling_steps(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's rolling step totals over 7 and 28 calendar days, flagging personal bests."""
    day_window = "PARTITION BY person_key ORDER BY day_number"
    previous_max_steps = f"max(steps) OVER ({day_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        Programme.load(spark, source, settings)
        .daily_steps.selectExpr(
            *DAY_KEY, "steps", "unix_date(activity_date) AS day_number"
        )
        .selectExpr(
            *DAY_KEY,
            "steps",
            f"sum(steps) OVER ({day_window} RANGE 6 PRECEDING) AS steps_7d",
            f"sum(steps) OVER ({day_window} RANGE 27 PRECEDING) AS steps_28d",
            f"int(count(*) OVER ({day_window} RANGE 27 PRECEDING)) AS days_28d",
            f"nvl(steps > {previous_max_steps}, true) AS is_best",
        )
        .selectExpr("* EXCEPT (is_best)", "steps_28d / days_28d AS mean_28d", "is_best")
    )


def points_by_demographics(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate participation and points by gender, age band and month, including all subtotals."""
    programme = Programme.load(spark, source, settings)
    scored_days = (
        programme.tiers.score(programme.daily_steps_with("gender", "date_of_birth"))
        .withColumn("age", age_in_years("date_of_birth", "activity_date"))
        .withColumns(
            {
                "age_band": expr("int(age DIV 10 * 10)"),
                "month": month_of("activity_date"),
            }
        )
    )
    # Pre-aggregate per person, because the cube expands each row into eight grouping sets.
    return (
        _aggregate_days(scored_days, "person_key", "gender", "age_band", "month")
        .cube("gender", "age_band", "month")
        .agg(
            expr("int(grouping_id()) AS level"),
            expr("count(DISTINCT person_key) AS persons"),
            expr("sum(days) AS person_days"),
            expr("sum(earning_days) AS earning_days"),
            expr("sum(points) AS points"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def cohort_retention(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return weekly retention for cohorts of customers grouped by their first active week."""
    return (
        Programme.load(spark, source, settings)
        .daily_steps.filter("steps > 0")
        .groupBy("person_key")
        .agg(collect_set(week_of("activity_date")).alias("weeks"))
        .selectExpr("array_min(weeks) AS cohort_week", "weeks")
        .selectExpr("cohort_week", "explode(weeks) AS week")
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS week_no")
        )
        .agg(expr("count(*) AS active_persons"))
        .selectExpr(
            "cohort_week",
            "week_no",
            "max(active_persons) OVER (PARTITION BY cohort_week) AS cohort_size",
            "active_persons",
        )
        .selectExpr("*", "active_persons / cohort_size AS retention")
    )


def unusual_days(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    min_days: int = 14,
    spreads: int = 6,
) -> DataFrame:
    """Return outlier days with steps more than ``spreads`` median absolute deviations above the customer's median."""
    return (
        Programme.load(spark, source, settings)
        .daily_tiers.selectExpr(
            *DAY_KEY,
            "steps",
            "points",
            "count(*) OVER (PARTITION BY person_key) AS days",
            "median(steps) OVER (PARTITION BY person_key) AS median_steps",
        )
        .filter(f"days >= {min_days}")
        .selectExpr(
            "* EXCEPT (days)",
            "median(abs(steps - median_steps)) OVER (PARTITION BY person_key) AS spread",
        )
        .filter(f"spread > 0 AND steps - median_steps > {spreads} * spread")
        .selectExpr("*", "(steps - median_steps) / spread AS score")
    )


def award_audit_sample(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    per_stratum: int = 25,
) -> DataFrame:
    """Sample scored days, stratified by month and points and ordered by SHA-256 hash for reproducibility."""
    daily_points = Programme.load(spark, source, settings).daily_points.withColumn(
        "month", month_of("activity_date")
    )
    stratum_sizes = daily_points.groupBy("month", "points").agg(
        expr("count(*) AS stratum_size")
    )
    # Spark applies the rank limit within each task, so only the rows with the lowest hashes are shuffled.
    return (
        daily_points.selectExpr(
            "*", "sha2(concat(person_key, '|', string(activity_date)), 256) AS ticket"
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY month, points ORDER BY ticket) AS draw",
        )
        .filter(f"draw <= {per_stratum}")
        .join(stratum_sizes, ["month", "points"])
        .selectExpr(
            *DAY_KEY,
            "policy_id",
            "steps",
            "points",
            "ticket",
            "stratum_size",
            f"stratum_size / least(stratum_size, {per_stratum}) AS weight",
        )
    )


def _aggregate_days(daily_df: DataFrame, *group_columns) -> DataFrame:
    return daily_df.groupBy(*group_columns).agg(
        expr("count(*) AS days"),
        expr("count_if(points > 0) AS earning_days"),
        expr("sum(steps) AS steps"),
        F.sum(payable_points()).alias("points"),
    )
