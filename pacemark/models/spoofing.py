"""Rank customers by how likely their step readings are to be spoofed.

There are no fraud labels, so this is unsupervised anomaly detection. For each spoofing signal, the
model estimates its mean rate and its variance between customers. Outliers are excluded and the
model is refitted, so that fraudulent customers don't distort the baseline.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from pacemark.functions.labels import payable_points
from pacemark.models.learning import MAX_PLAUSIBLE_STEPS
from pacemark.operators.sharing import READING_COLUMNS, get_distinct_readings
from pacemark.operators.skew import SkewSplitter, lookup_join, running_sum
from pacemark.operators.totals import DAY_KEY
from pacemark.programme import Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import materialize, stash
from pacemark.sources.schemas import STEPS

# Maps each signal's count column to the denominator of its rate.
SPOOFING_SIGNALS = {
    "shared_readings": "readings",
    "resent_readings": "readings",
    "whole_hundreds": "readings",
    "night_readings": "readings",
    "extra_readings": "days",
    "impossible_days": "days",
    "barely_earning_days": "days",
    "repeated_totals": "days",
}

NEAR_THRESHOLD_STEPS = 200
OUTLIER_THRESHOLD = 4
FIT_ITERATIONS = 4


def step_spoofing_scores(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per customer who recorded steps, with ``rank`` 1 the most suspicious.

    ``score`` is the distance from the baseline in standard deviations, counting only signals with an
    above-average rate. ``main_sign`` is its largest contributor, and ``points`` is what the customer was paid.
    """
    signal_counts = materialize(_count_signals(Programme.load(spark, source, settings)))
    scored = signal_counts.withColumn("score", lit(0.0))
    for iteration in range(FIT_ITERATIONS):
        z_scores = _fit_z_scores(
            scored.filter(f"score <= {OUTLIER_THRESHOLD}"), alike=iteration == 0
        )
        scored = signal_counts.withColumn("excesses", z_scores).selectExpr(
            "*",
            f"sqrt({' + '.join(f'pow(excesses[{i}].excess, 2)' for i in range(len(SPOOFING_SIGNALS)))}) AS score",
        )
    scored = scored.selectExpr(
        "person_key",
        "days",
        "readings",
        "points",
        "score",
        "IF(score > 0, array_max(excesses).sign, NULL) AS main_sign",
        "-score AS innocence",
    )
    return (
        SkewSplitter(scored, [], ["innocence", "person_key"])
        .scan(scored, rank=running_sum("1"))
        .drop("innocence")
    )


def _count_signals(programme: Programme) -> DataFrame:
    shared_readings = stash(
        get_distinct_readings(programme.feed(STEPS))
        .groupBy(*READING_COLUMNS)
        .agg(expr("count(*) AS reporters"))
        .filter("reporters > 1")
    )
    readings = (
        lookup_join(
            programme.timely_readings, shared_readings, READING_COLUMNS, ["seq"], "left"
        )
        .groupBy(*DAY_KEY, *READING_COLUMNS, "reporters")
        .agg(expr("count(*) AS copies"))
    )
    daily = programme.of_customers(
        readings.groupBy(*DAY_KEY).agg(
            expr("sum(copies * steps_count) AS steps"),
            expr("sum(copies) AS readings"),
            expr("count(reporters) AS shared_readings"),
            expr("sum(copies - 1) AS resent_readings"),
            expr(
                "count_if(steps_count > 0 AND steps_count % 100 = 0) AS whole_hundreds"
            ),
            expr(
                "count_if(steps_count > 0 AND hour(recorded_at) < 5) AS night_readings"
            ),
        )
    )
    scored = programme.tiers.score(daily).withColumns(
        {"paid": payable_points(), "fewer": expr(f"steps - {NEAR_THRESHOLD_STEPS}")}
    )
    previous_steps = "lag(steps) OVER (PARTITION BY person_key ORDER BY activity_date)"
    return (
        programme.tiers.score(scored, "fewer")
        .withColumns(
            {
                "extra_readings": expr("readings - 1"),
                "impossible_days": expr(f"int(steps > {MAX_PLAUSIBLE_STEPS})"),
                "barely_earning_days": (col("paid") > payable_points()).cast("int"),
                "repeated_totals": expr(
                    f"int(nvl(abs(steps - {previous_steps}) < steps / 100, false))"
                ),
            }
        )
        .groupBy("person_key")
        .agg(
            expr("count(*) AS days"),
            expr("sum(paid) AS points"),
            *(
                expr(f"sum({column}) AS {column}")
                for column in ("readings", *SPOOFING_SIGNALS)
            ),
        )
    )


def _fit_z_scores(inliers: DataFrame, alike: bool) -> Column:
    """Fit a baseline on ``inliers`` and return an array of per-signal z-scores, floored at 0.

    Counts are modelled as Poisson with a rate that varies between customers. After a square-root transform,
    their variance is the sampling variance, which falls with sample size, plus the overdispersion.
    Set ``alike`` to assume no overdispersion while ``inliers`` still contains the outliers: a single
    outlier could otherwise inflate the variance enough to mask itself.
    """
    moments = inliers.selectExpr(
        *(
            f"array(avg({signal} / {denom}), var_pop({signal} / {denom}), avg(1 / {denom}))"
            for signal, denom in SPOOFING_SIGNALS.items()
        )
    ).first()
    z_scores = []
    for (signal, denom), (rate, variance, sampling_var) in zip(
        SPOOFING_SIGNALS.items(), moments, strict=True
    ):
        overdispersion = (
            max(variance / rate - sampling_var, 0) if rate and not alike else 0
        )
        z_score = f"2 * (sqrt({signal} / {denom}) - sqrt({rate or 0}D)) / sqrt(1 / {denom} + {overdispersion}D)"
        z_scores.append(f"struct(greatest({z_score}, 0) AS excess, '{signal}' AS sign)")
    return expr(f"array({', '.join(z_scores)})")
