"""Test that models beat simple baselines on held-out days, avoid data leakage and detect injected signals."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from pacemark.models.forecast import daily_steps_forecast
from pacemark.models.lapses import lapse_risk
from pacemark.models.midday import midday_award_chance
from pacemark.models.partner import partner_fraud_risk, partner_rule_effect
from pacemark.models.rule_effects import rule_change_effect
from pacemark.models.segments import activity_segments
from pacemark.models.spoofing import step_spoofing_scores
from pacemark.sources.schemas import STEPS
from pacemark.statements import load_statement
from tests.support import INPUT_TABLES, Story, connect_duckdb

AGE_SQL = "(SELECT max(arrival_ts)::DATE FROM step_records) - activity_date"
DAYS_SQL = f"(SELECT *, {AGE_SQL} AS age FROM ({load_statement('daily_tiers')}))"


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


def collect_and_verify(result_df, source, sql) -> pd.DataFrame:
    """Collect the result to pandas, asserting that its leading columns match the DuckDB output of ``sql``."""
    expected = connect_duckdb(source).sql(sql)
    rows = sorted(result_df.collect())
    assert [row[: len(expected.columns)] for row in rows] == sorted(expected.fetchall())
    return pd.DataFrame(rows, columns=result_df.columns)


def copy_with_modified_counts(source, output_dir, condition, count_expr) -> str:
    """Copy the input tables, setting ``steps_count`` to ``count_expr`` for readings that match ``condition``."""
    connection = connect_duckdb(source)
    for table in INPUT_TABLES:
        replace_clause = (
            f" REPLACE (if({condition}, {count_expr}, steps_count) AS steps_count)"
            if table is STEPS
            else ""
        )
        query = f"SELECT *{replace_clause} FROM {table.name}".replace(
            "activity_date", "recorded_at::DATE"
        )
        connection.sql(query).write_parquet(f"{output_dir}/{table.name}.parquet")
    return str(output_dir)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (
        np.sign(scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()).mean()
        + 1
    ) / 2


def test_forecast_beats_mean_baseline_without_leaking_holdout_week(
    spark, sample, tmp_path
):
    predictions = collect_and_verify(
        daily_steps_forecast(spark, sample),
        sample,
        f"""SELECT person_key, activity_date, steps, avg(steps) FILTER (age >= 7) OVER own
            FROM {DAYS_SQL} WHERE steps BETWEEN 1 AND 50000 WINDOW own AS (PARTITION BY person_key)
            QUALIFY age BETWEEN 0 AND 6 AND count(*) FILTER (age >= 7) OVER own >= 7""",
    )
    assert (predictions.predicted - predictions.steps).abs().mean() < 0.85 * (
        predictions.baseline - predictions.steps
    ).abs().mean()
    halved_source = copy_with_modified_counts(
        sample, tmp_path, f"{AGE_SQL} < 7", "steps_count // 2"
    )
    joined = predictions.merge(
        daily_steps_forecast(spark, halved_source).toPandas(),
        on=["person_key", "activity_date"],
    )
    assert len(joined) > 500 and np.allclose(joined.predicted_x, joined.predicted_y)


def test_lapse_risk_beats_recent_days_baseline_without_leaking_post_cutoff_data(
    spark, sample, tmp_path
):
    predictions = collect_and_verify(
        lapse_risk(spark, sample),
        sample,
        f"""SELECT person_key, count(*) FILTER (age BETWEEN 21 AND 34) AS recent, NOT bool_or(age BETWEEN 0 AND 20)
            FROM {DAYS_SQL} WHERE steps > 0 GROUP BY 1 HAVING recent > 0""",
    )
    assert predictions.risk.between(0, 1).all()
    assert area_under_curve(predictions.risk, predictions.lapsed) > area_under_curve(
        -predictions.recent_days, predictions.lapsed
    )
    zeroed_source = copy_with_modified_counts(
        sample, tmp_path, f"{AGE_SQL} < 21", "steps_count * 0"
    )
    assert np.allclose(
        predictions.risk,
        [row.risk for row in sorted(lapse_risk(spark, zeroed_source).collect())],
        atol=1e-6,
    )


def test_midday_award_chance_beats_base_rate_without_leaking_afternoon_data(
    spark, sample, tmp_path
):
    predictions = collect_and_verify(
        midday_award_chance(spark, sample),
        sample,
        f"""SELECT person_key, activity_date, sum(steps_count), points > 0
            FROM {DAYS_SQL} JOIN ({load_statement("timed_steps")}) USING (person_key, activity_date)
            WHERE age BETWEEN 0 AND 13 AND days_behind <= 30 AND hour(recorded_at) < 12 GROUP BY ALL""",
    )
    assert (
        (predictions.chance - predictions.earned) ** 2
    ).mean() < 0.6 * predictions.earned.var()
    zeroed_source = copy_with_modified_counts(
        sample,
        tmp_path,
        f"{AGE_SQL} = 0 AND hour(recorded_at) >= 12",
        "steps_count * 0",
    )
    rerun_rows = sorted(midday_award_chance(spark, zeroed_source).collect())
    assert np.allclose(
        predictions.chance, [row.chance for row in rerun_rows], atol=1e-6
    )


def test_segment_clustering_converges_and_beats_quintile_baseline(spark, sample):
    segments = collect_and_verify(
        activity_segments(spark, sample),
        sample,
        f"""SELECT person_key, avg(steps) FILTER (NOT weekend), avg(steps) FILTER (weekend)
            FROM (SELECT *, isodow(activity_date) > 5 AS weekend FROM {DAYS_SQL} WHERE steps BETWEEN 1 AND 50000)
            GROUP BY 1 HAVING count_if(NOT weekend) >= 5 AND count_if(weekend) >= 2""",
    )
    features = segments[["weekday_mean", "weekend_mean"]]
    centroids = segments[["centre_weekday", "centre_weekend"]].to_numpy()
    assert set(segments.segment) == set(range(5))
    assert np.allclose(
        centroids, features.groupby(segments.segment).transform("mean"), rtol=0.02
    )
    sq_distances = ((features.to_numpy() - centroids) ** 2).sum(axis=1)
    assert np.allclose(
        sq_distances,
        ((features.to_numpy()[:, None] - np.unique(centroids, axis=0)) ** 2)
        .sum(axis=2)
        .min(axis=1),
    )
    quintiles = pd.qcut(segments.weekday_mean.rank(method="first"), 5, labels=False)
    assert (
        sq_distances.sum()
        < ((features - features.groupby(quintiles).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def test_customers_with_identical_activity_form_one_segment(spark, tmp_path):
    story = Story.family("ann", "bob")
    for day in range(1, 8):
        story.walk("ann", f"2024-01-0{day}T10:00", 5000).walk(
            "bob", f"2024-01-0{day}T10:00", 5000
        )
    assert [
        row[3:] for row in activity_segments(spark, story.write(tmp_path)).collect()
    ] == [(0, 5000, 5000)] * 2


def test_dominant_cluster_and_four_outliers_form_five_segments(spark, tmp_path):
    steps_by_key = {
        f"walker{n}": steps
        for n, steps in enumerate([*[5000] * 100, 5002, 5060, 6500, 45000])
    }
    story = Story.family(*steps_by_key)
    for day in range(1, 8):
        for key, steps in steps_by_key.items():
            story.walk(key, f"2024-01-0{day}T10:00", steps)
    segments_df = activity_segments(spark, story.write(tmp_path)).select(
        "segment", "weekday_mean", "centre_weekday"
    )
    assert set(segments_df.collect()) == {
        (n, steps, steps) for n, steps in enumerate(sorted(set(steps_by_key.values())))
    }


def test_partner_fraud_risk_predicts_held_out_audit_labels(spark, data_dir):
    users = (
        partner_fraud_risk(spark, str(data_dir / "sf0.1"))
        .where("held_out AND faked IS NOT NULL")
        .toPandas()
    )
    assert len(users) > 150 and area_under_curve(users.risk, users.faked) > 0.95


def test_partner_rule_effect_finds_900_step_effect_only_for_announced_changes(
    spark, data_dir
):
    changes = (
        partner_rule_effect(spark, str(data_dir / "sf0.1"))
        .where("affected_compared > 100")
        .collect()
    )
    announced = [change for change in changes if change.rule_key in ("band_2", "Boost")]
    assert [change.effect_steps for change in sorted(announced)] == pytest.approx(
        [900, 900, -900], abs=250
    )
    assert all(
        abs(change.effect_steps) < 450 for change in changes if change not in announced
    )


def test_rule_change_for_implausible_totals_identifies_affected_customers(
    spark, tmp_path
):
    story = (
        Story.family("shaker", "walker")
        .at("2024-03-01T12:00")
        .rule("review", 60_000, 90_000, 0)
    )
    for day in range(-30, 16):
        for key, steps in (("shaker", 70_000), ("walker", 8000)):
            story.add(STEPS, key, key, datetime(2024, 3, 1, 18) + timedelta(day), steps)
    [change] = (
        rule_change_effect(spark, story.write(tmp_path))
        .where("rule_key = 'review'")
        .collect()
    )
    assert (change.affected_persons, change.control_persons) == (1, 1)


def test_injected_spoofers_rank_highest_with_expected_signal(spark, tmp_path):
    rng = random.Random(2)
    honest_keys = [f"walker{n}" for n in range(150)]
    expected_signals = {
        "shaker": "impossible_days",
        "skimmer": "barely_earning_days",
        "typist": "whole_hundreds",
    }
    story = Story.family(*honest_keys, *expected_signals)
    for day in range(40):
        counts = {key: rng.randrange(2000, 15000) for key in honest_keys}
        counts["shaker"] = rng.randrange(60_000, 90_000)
        counts["skimmer"] = (7000, 10000, 12500)[day % 3] + rng.randrange(1, 99)
        counts["typist"] = 100 * rng.randrange(20, 150)
        for key, steps in counts.items():
            story.add(
                STEPS,
                key,
                key,
                datetime(2024, 1, 1, 8) + timedelta(day, rng.uniform(0, 50_000)),
                steps,
            )
    top_df = step_spoofing_scores(spark, story.write(tmp_path)).where("rank <= 3")
    assert dict(top_df.select("person_key", "main_sign").collect()) == expected_signals


def test_injected_rule_effect_is_separated_from_seasonality(spark, tmp_path):
    rng = random.Random(4)
    baselines = {f"walker{n}": (4000, 8500)[n % 2] for n in range(120)}
    story = (
        Story.family(*baselines)
        .at("2024-03-01T12:00")
        .rule("tier_1", 7000, 10000, 4)
        .rule("tier_0", 0, 7000, 0)
    )
    for day in range(-30, 16):
        for key, baseline in baselines.items():
            seasonal_effect = 1000 * (day > 0)
            treatment_effect = 600 * (day > 0 and baseline == 8500)
            steps = int(rng.gauss(baseline + seasonal_effect + treatment_effect, 500))
            story.add(STEPS, key, key, datetime(2024, 3, 1, 18) + timedelta(day), steps)
    [change] = (
        rule_change_effect(spark, story.write(tmp_path))
        .where("changed_at > '2024-02-01'")
        .collect()
    )
    assert (change.rule_key, change.affected_persons, change.control_persons) == (
        "tier_1",
        60,
        60,
    )
    assert 400 < change.effect_low < 600 < change.effect_high < 800


@pytest.mark.parametrize(
    ("model", "sound"),
    [
        (daily_steps_forecast, "predicted BETWEEN 0 AND 50000"),
        (lapse_risk, "risk BETWEEN 0 AND 1"),
        (midday_award_chance, "chance BETWEEN 0 AND 1"),
        (activity_segments, "segment BETWEEN 0 AND 4"),
        (step_spoofing_scores, "score BETWEEN 0 AND 1000"),
        (
            rule_change_effect,
            "(effect_steps IS NULL) = (least(affected_compared, control_compared) = 0)",
        ),
        (partner_fraud_risk, "risk BETWEEN 0 AND 1"),
        (
            partner_rule_effect,
            "(effect_steps IS NULL) = (least(affected_compared, control_compared) = 0)",
        ),
    ],
)
def test_models_handle_edge_case_and_empty_tables(
    spark, strained, awkward, empty, model, sound
):
    assert model(strained, awkward).selectExpr(sound).distinct().collect() == [(True,)]
    assert model(spark, empty).isEmpty()
