"""Models for the partner app's step feed, where audits provide fraud labels for a subset of users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pacemark.functions.labels import payable_points
from pacemark.models.learning import fit_logistic_regression
from pacemark.models.rule_effects import estimate_effects
from pacemark.models.spoofing import NEAR_THRESHOLD_STEPS
from pacemark.operators.sharing import READING_COLUMNS, get_distinct_readings
from pacemark.operators.skew import lookup_join
from pacemark.operators.tiers import TierScorer, build_rule_versions
from pacemark.operators.totals import DAY_KEY
from pacemark.programme import Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import materialize, stash
from pacemark.sources.inputs import read_table
from pacemark.sources.schemas import AUDITS, PARTNER_STEPS, RULES, STEPS

# SQL predicates that flag a day as matching each fraud pattern.
FRAUD_PATTERNS = {
    "topped_up": "paid > paid_for_fewer",
    "machine_paced": "readings_at_one_pace >= 3",
    "uploaded_again": "count(*) OVER (PARTITION BY person_key, fingerprint) > 1",
    "bought": "most_reporters >= 3",
}

# Log-scale buckets: step counts within about 10% of each other are treated as the same pace.
_PACE_BUCKET = "floor(10 * ln(steps_count))"


def partner_fraud_risk(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    held_out_share: float = 0.25,
) -> DataFrame:
    """Predict the probability that an audit finds each partner app user fraudulent, to prioritize audits.

    The features are the shares of a user's days that match each fraud pattern. The label, ``faked``, is the
    user's latest conclusive audit verdict. Users marked ``held_out`` are excluded from training and can be used
    for evaluation. Suspicious users are audited more often (selection bias), so ``risk`` is suitable for
    ranking but overestimates the fraud rate.
    """
    return _score_fraud_risk(
        _load_partner_programme(spark, source, settings),
        read_table(spark, source, AUDITS),
        held_out_share,
    )


def partner_rule_effect(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    period_days: int = 14,
) -> DataFrame:
    """Compute ``rule_change_effect`` for the partner app, excluding likely fraudsters, who would mask the effect."""
    programme = _load_partner_programme(spark, source, settings)
    low_risk_df = (
        _score_fraud_risk(programme, read_table(spark, source, AUDITS), 0)
        .filter("risk <= 0.5")
        .select("person_key")
    )
    return estimate_effects(
        programme.daily_steps.join(low_risk_df, "person_key"),
        programme.feed(RULES),
        period_days,
    )


def _load_partner_programme(
    spark: SparkSession, source: str, settings: Settings
) -> Programme:
    return Programme(
        lambda feed: read_table(
            spark, source, PARTNER_STEPS if feed is STEPS else feed
        ),
        settings,
    )


def _score_fraud_risk(
    programme: Programme, audits_df: DataFrame, held_out_share: float
) -> DataFrame:
    labels_df = (
        audits_df.filter("verdict IN ('faked', 'genuine')")
        .groupBy(expr("record_key AS person_key"))
        .agg(expr("max_by(verdict = 'faked', seq) AS faked"))
    )
    users_df = materialize(
        programme.of_customers(_compute_fraud_pattern_shares(programme))
        .join(labels_df, "person_key", "left")
        .withColumn(
            "held_out", expr("pmod(xxhash64(person_key), 1000)") < 1000 * held_out_share
        )
    )
    features = {pattern: pattern for pattern in FRAUD_PATTERNS} | {
        f"any_{pattern}": f"sqrt({pattern})" for pattern in FRAUD_PATTERNS
    }
    return users_df.withColumn(
        "risk",
        fit_logistic_regression(
            users_df.filter("faked IS NOT NULL AND NOT held_out"), features, "faked"
        ),
    )


def _compute_fraud_pattern_shares(programme: Programme) -> DataFrame:
    """Return each user's number of ``days`` with steps and the smoothed share matching each fraud pattern."""
    readings_df = stash(get_distinct_readings(programme.feed(STEPS)))
    shared_readings_df = stash(
        readings_df.groupBy(*READING_COLUMNS)
        .agg(expr("count(*) AS reporters"))
        .filter("reporters > 1")
    )
    time_of_day = "recorded_at - CAST(activity_date AS TIMESTAMP_NTZ)"
    daily_df = (
        lookup_join(
            readings_df, shared_readings_df, READING_COLUMNS, ["record_key"], "left"
        )
        .selectExpr(
            "*",
            "record_key AS person_key",
            "CAST(recorded_at AS DATE) AS activity_date",
        )
        .groupBy(*DAY_KEY, expr(_PACE_BUCKET))
        .agg(
            expr("count(*) AS readings"),
            expr("sum(steps_count) AS steps"),
            expr("max(nvl(reporters, 1)) AS reporters"),
            expr(f"bit_xor(xxhash64({time_of_day}, steps_count)) AS fingerprint"),
        )
        .groupBy(*DAY_KEY)
        .agg(
            expr("max(readings) AS readings_at_one_pace"),
            expr("sum(steps) AS steps"),
            expr("max(reporters) AS most_reporters"),
            expr("bit_xor(fingerprint) AS fingerprint"),
        )
        .selectExpr(
            "*",
            f"steps - {NEAR_THRESHOLD_STEPS} AS fewer",
            "CAST(activity_date + 1 AS TIMESTAMP_NTZ) AS arrival_ts",
        )
    )
    scorer = TierScorer(build_rule_versions(programme.feed(RULES)), "arrival_ts")
    scored_df = scorer.score(
        scorer.score(daily_df).withColumn("paid", payable_points()), "fewer"
    ).withColumn("paid_for_fewer", payable_points())
    # Additive smoothing: add seven unflagged days per user so that one anomaly in a short history carries little weight.
    share_cols = [
        expr(f"count_if({pattern}) / (count(*) + 7) AS {pattern}")
        for pattern in FRAUD_PATTERNS
    ]
    return (
        scored_df.withColumns(
            {pattern: expr(predicate) for pattern, predicate in FRAUD_PATTERNS.items()}
        )
        .groupBy("person_key")
        .agg(expr("count(*) AS days"), *share_cols)
    )
