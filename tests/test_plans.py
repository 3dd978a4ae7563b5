"""Tests for the physical plan properties that most affect performance on a large cluster."""

import re
from datetime import datetime

import pytest
from pacemark.operators.skew import (
    MIN_BLOCK_ROWS_CONF,
    is_broadcastable,
    is_estimated_broadcastable,
)
from pacemark.plans import awards, messages, reports, steps
from pacemark.programme import Programme
from pacemark.sources.schemas import STEPS
from pacemark.streaming.awarding import awards_stream
from tests.support import Story, assert_matches_duckdb


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def sample(data_dir):
    return str(data_dir / "sf0.01")


def find_operators(plan: str, operator_name: str) -> list[str]:
    """Return the details section of each ``operator_name`` node in a formatted plan."""
    return re.findall(rf"^\(\d+\) {operator_name} ?\n(?:.+\n)+", plan, re.MULTILINE)


def test_daily_points_prunes_columns_pushes_down_filters_and_avoids_python_udfs(
    spark, sample, plan_of
):
    plan = plan_of(Programme.load(spark, sample).daily_points)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
    for scan in find_operators(plan, "Scan parquet"):
        assert not re.search("arrival_ts|entity_id|gender|principal", scan)
        assert "IsNotNull(" in scan
    assert "EqualTo(entity_type,person)" in plan


def test_large_tables_are_not_broadcast_or_shuffled_to_single_partition(
    strained, sample, plan_of
):
    plan = plan_of(steps.daily_steps(strained, sample))
    assert "Broadcast" not in plan and "SinglePartition" not in plan


def test_running_sums_and_customer_join_share_one_shuffle_of_readings(
    strained, sample, plan_of
):
    plan = plan_of(steps.running_steps(strained, sample))
    [shuffle] = [
        exchange
        for exchange in find_operators(plan, "Exchange")
        if "steps_count" in exchange
    ]
    assert re.search(r"hashpartitioning\(person_key#\d+, _block#\d+", shuffle)


def test_payloads_are_parsed_once_and_never_shuffled(spark, sample, plan_of):
    plan = plan_of(messages.decode_steps(spark, sample).where("steps_count > 0"))
    assert plan.count("parseJson") == 1
    assert "EqualTo(topic,steps)" in plan
    assert all(
        "payload" not in exchange for exchange in find_operators(plan, "Exchange")
    )


@pytest.mark.parametrize(
    "report", [reports.award_audit_sample, reports.policy_leaderboard]
)
def test_rankings_apply_partial_window_group_limit_before_shuffle(
    spark, sample, plan_of, report
):
    limits = find_operators(plan_of(report(spark, sample)), "WindowGroupLimit")
    assert any("Partial" in limit for limit in limits)


@pytest.mark.parametrize("threshold", [1, 500, 30_000])
@pytest.mark.parametrize("job", [steps.daily_steps, awards.awards_replay])
def test_daily_window_results_are_independent_of_broadcast_threshold(
    spark, sample, job, threshold
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert not Programme.load(session, sample).few_customers
    assert_matches_duckdb(job(session, sample), job.__name__, sample)


def test_replay_shuffles_readings_once_without_hot_keys(spark, sample, plan_of):
    plan = plan_of(Programme.load(spark, sample).replayed_awards())
    assert (
        len(
            [
                exchange
                for exchange in find_operators(plan, "Exchange")
                if "steps_count" in exchange
            ]
        )
        == 1
    )


def test_customers_are_not_broadcast_when_file_size_underestimates_actual_size(
    spark, tmp_path, plan_of
):
    keys = [f"{'member ' * 400}{i}" for i in range(1000)]
    story = Story.family(*keys)
    for i in range(3000):
        story.add(STEPS, keys[i % 2 * (i % 50)], None, datetime(2024, 1, 19), 1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1_000_000)
    session.conf.set(MIN_BLOCK_ROWS_CONF, 100)
    programme = Programme.load(session, story.write(tmp_path))
    assert is_estimated_broadcastable(
        programme.party_changes
    ) and is_estimated_broadcastable(programme.customers)
    assert not is_broadcastable(programme.customers)
    enriched_df = programme.with_customer(programme.readings)
    for result_df in (programme.daily_steps, programme.running_totals(), enriched_df):
        result_df.collect()
        assert "Broadcast" not in plan_of(result_df)
    shuffles = [
        exchange
        for exchange in find_operators(plan_of(enriched_df), "Exchange")
        if "steps_count" in exchange
    ]
    assert shuffles and all(
        re.search(r"hashpartitioning\(person_key#\d+, _block#\d+", shuffle)
        for shuffle in shuffles
    )
