"""Test that streaming results are unaffected by batch boundaries, crashes and lagging streams, and that state is evicted."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from pacemark.operators.state import COMPACT_AFTER, OPEN_DAYS
from pacemark.programme import Programme
from pacemark.settings import Settings
from pacemark.sources.schemas import ENTITIES, MESSAGES, POLICIES, RULES, STEPS
from pacemark.sources.store import Store
from pacemark.streaming import (
    awarding,
    enrolment,
    ingest,
    live,
    monitors,
    service,
    totals,
)
from pacemark.streaming.job import replay
from tests.deployment import Deployment
from tests.support import (
    Story,
    assert_matches_duckdb,
    connect_duckdb,
    collect_rows,
    collect_values,
)


@pytest.mark.parametrize(
    ("job_type", "name"),
    [
        (awarding.GatedAwards, "stream_gate_awards"),
        (totals.DailySteps, "stream_daily_steps"),
        (service.ActivityPointsService, "activity_points_service"),
        (enrolment.ParkedSteps, "stream_parked_steps"),
        (monitors.SilenceAlerts, "stream_silence_alerts"),
        (monitors.FeedHealth, "stream_feed_health"),
    ],
)
def test_results_are_independent_of_micro_batch_count(spark, awkward, job_type, name):
    session = spark.newSession()
    session.conf.set(COMPACT_AFTER, 2)
    assert_matches_duckdb(
        replay(job_type, session, awkward, deliveries=5), name, awkward
    )


@pytest.mark.parametrize(
    ("job_type", "name", "first"),
    [
        (totals.RunningSteps, "stream_running_steps", "seq < 3e15"),
        (monitors.FeedHealth, "stream_feed_health", "arrival_ts < '2024-03-01'"),
    ],
)
def test_crash_after_commit_does_not_duplicate_output(
    spark, awkward, tmp_path, job_type, name, first
):
    class CrashingJob(job_type):
        def _commit(self, batch, batch_id):
            super()._commit(batch, batch_id)
            raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        Deployment(CrashingJob, spark, tmp_path, awkward).deliver(STEPS, first).run()
    deployment = Deployment(job_type, spark, tmp_path, awkward).deliver(
        STEPS, f"NOT {first}"
    )
    assert_matches_duckdb(deployment.run().result(), name, awkward)


def test_resuming_output_with_different_checkpoint_fails(spark, awkward, tmp_path):
    deployment = Deployment(monitors.SilenceAlerts, spark, tmp_path, awkward).deliver(
        STEPS
    )
    deployment.run()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        deployment.job("elsewhere").catch_up()


def test_running_query_processes_new_input(spark, awkward, tmp_path):
    deployment = Deployment(totals.ClosedDays, spark, tmp_path, awkward)
    query = deployment.job().start("100 milliseconds")
    try:
        for condition in ("seq < 3e15", "seq >= 3e15"):
            deployment.deliver(STEPS, condition)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_duckdb(deployment.job().result(), "stream_closed_days", awkward)


def test_totals_and_gate_state_are_retained_until_day_closes(spark, tmp_path):
    deployment = Deployment(awarding.GatedAwards, spark, tmp_path)
    story = Story.family("ann", "bob")
    deployment.tell(
        story.walk("ann", "2024-01-19T08:00", 8000, None).walk(
            "bob", "2024-02-18T23:59:59", 1
        )
    )
    deployment.tell(story.walk("ann", "2024-01-19T00:00", 100, 5000))
    job = deployment.tell(
        story.walk("ann", "2024-01-19T01:00", 1).walk("bob", "2024-02-19T00:00", 9000)
    )
    assert collect_values(job.result().filter("gate = 'capped'"), "steps") == [
        8000,
        8100,
        13100,
        9000,
    ]
    assert collect_values(job.result().filter("gate = 'on_change'"), "steps") == [
        8000,
        13100,
        9000,
    ]
    assert collect_values(OPEN_DAYS.read(job.store), "activity_date") == [
        date(2024, 2, 18),
        date(2024, 2, 19),
    ]
    assert collect_values(awarding.GATE_STATE.read(job.store), "activity_date") == [
        date(2024, 2, 19)
    ]
    assert collect_values(job.store.read("quarantine"), "reason") == ["missing_field"]


def test_redelivered_awards_do_not_change_balances(spark, awkward, tmp_path):
    awards_df = Programme.load(spark, awkward).awards().checkpoint()
    store = Store(spark, str(tmp_path))
    for batch_df in (awards_df.union(awards_df), awards_df.filter("seq < 3e15")):
        with store.change() as txn:
            awarded_days_df = awarding.AWARDED_DAYS.read(store)
            awarding.AWARDED_DAYS.upsert(
                txn, awarding.apply_awards_to_balances(batch_df, awarded_days_df, txn)
            )
    assert_matches_duckdb(
        awarding.BALANCES.read(store), "stream_policy_balances", awkward
    )


@pytest.mark.parametrize(
    "ahead", [[STEPS], [ENTITIES, POLICIES, RULES]], ids=["steps", "metadata"]
)
def test_live_awards_do_not_depend_on_which_stream_runs_ahead(
    spark, awkward, tmp_path, ahead
):
    deployment = Deployment(live.LiveAwards, spark, tmp_path, awkward)
    early_filter = "arrival_ts <= '2024-03-01'"
    for feed in live.LiveAwards.streamed:
        deployment.deliver(feed, "true" if feed in ahead else early_filter)
    assert not deployment.run().result().isEmpty()
    for feed in set(live.LiveAwards.streamed) - set(ahead):
        deployment.deliver(feed, f"NOT {early_filter}")
    deployment.job().finish()
    assert_matches_duckdb(deployment.job().result(), "awards_replay", awkward)


def test_steps_are_buffered_until_idle_feeds_send_heartbeats(spark, tmp_path):
    deployment = Deployment(live.LiveAwards, spark, tmp_path)
    story = Story.family("ann")
    assert (
        deployment.tell(story.walk("ann", "2024-01-01T00:00", 8000)).result().isEmpty()
    )
    assert collect_values(deployment.tell(story.heartbeats()).result(), "points") == [3]


def test_customers_do_not_depend_on_record_order(spark, awkward, tmp_path):
    deployment = Deployment(enrolment.Customers, spark, tmp_path, awkward)
    assert deployment.deliver(POLICIES, "seq >= 4e14").run().result().isEmpty()
    deployment.deliver(ENTITIES, "seq >= 2e14").run()
    job = (
        deployment.deliver(POLICIES, "seq < 4e14").deliver(ENTITIES, "seq < 2e14").run()
    )
    assert_matches_duckdb(job.result(), "customers_current", awkward)
    assert_matches_duckdb(enrolment.PERSONS.read(job.store), "persons_current", awkward)


def test_parked_steps_are_released_expired_or_retained(spark, tmp_path):
    deployment = Deployment(enrolment.ParkedSteps, spark, tmp_path)
    story = Story().person("ann")
    deployment.tell(
        story.at("2024-02-01")
        .walk("ann", "2024-02-01T00:00", 1, 2)
        .walk("nobody", "2024-02-01T00:00", 3)
    )
    story.at("2024-03-02T00:00:01").policy("home", ["ann"]).policy("flat", ["ann"])
    job = deployment.tell(
        story.walk("ann", "2024-03-02T00:00", 4).walk("nobody", "2024-03-02T00:00", 5)
    )
    job.finish()
    assert collect_rows(job.result(), "steps_count", "policy_id") == [(2, "home")]
    assert collect_values(job.store.read("expired"), "steps_count") == [1, 3]
    assert collect_values(job.store.read("parked"), "steps_count") == [5]


def test_ingest_ignores_redeliveries_and_produces_valid_batch_input(
    spark, awkward, tmp_path
):
    deployment = Deployment(ingest.IngestTopics, spark, tmp_path, awkward)
    deployment.deliver(MESSAGES, "seq >= 3e15").run()
    assert_matches_duckdb(
        deployment.deliver(MESSAGES).run().result(), "stream_ingest_topics", awkward
    )
    assert_matches_duckdb(
        Programme.load(spark, str(tmp_path / "out")).daily_points,
        "daily_points_from_messages",
        awkward,
    )


def test_service_ignores_redeliveries(spark, awkward, tmp_path):
    deployment = Deployment(service.ActivityPointsService, spark, tmp_path, awkward)
    deployment.deliver(MESSAGES, "seq < 3e15").run()
    assert_matches_duckdb(
        deployment.deliver(MESSAGES).run().result(), "activity_points_service", awkward
    )


def test_dedup_writes_each_reading_once_with_a_matching_seq(spark, awkward):
    grouped_readings = connect_duckdb(awkward).sql(
        """SELECT (record_key, recorded_at, steps_count), list(seq) FROM step_records
           WHERE record_key IS NOT NULL AND steps_count IS NOT NULL AND arrival_ts::DATE - recorded_at::DATE <= 30
           GROUP BY ALL"""
    )
    seqs_by_reading = dict(grouped_readings.fetchall())
    for *reading, seq in replay(
        ingest.DedupSteps, spark, awkward, deliveries=8
    ).collect():
        assert seq in seqs_by_reading.pop(tuple(reading))
    assert not seqs_by_reading


def test_dedup_state_expires_by_arrival_time_but_retains_future_dated_readings(
    spark, tmp_path
):
    deployment = Deployment(ingest.DedupSteps, spark, tmp_path)
    story = Story()
    deployment.tell(
        story.walk("ann", "2024-01-01T00:00", 1).walk("ann", "2038-01-01T00:00", 2)
    )
    deployment.tell(story.at("2024-03-01").walk("ann", "2024-03-01T00:00", 3))
    job = deployment.tell(
        story.walk("ann", "2038-01-01T00:00", 2).walk("ann", "2024-01-31T00:00", 4)
    )
    assert sorted(collect_values(job.result(), "steps_count")) == [1, 2, 3, 4]
    state_df = (
        spark.read.format("statestore").load(job.checkpoint).select("key.steps_count")
    )
    assert collect_values(state_df, "steps_count") == [2, 3, 4]


def test_silence_alert_fires_once_without_new_records_for_key(spark, tmp_path):
    deployment = Deployment(monitors.SilenceAlerts, spark, tmp_path)
    story = Story()
    story.walk("ann", "2024-01-01T00:00", 1).at("2024-01-08").walk(
        None, "2024-01-08T00:00", 1
    )
    assert deployment.tell(story).result().isEmpty()
    for key in (None, "ann"):
        job = deployment.tell(story.walk(key, "2024-01-08T00:00", 1))
        assert collect_rows(job.result(), "record_key", "records_before") == [
            ("ann", 1)
        ]


def test_service_reports_gate_counts_and_quarantine_or_fails_in_strict_mode(
    spark, awkward, tmp_path
):
    deployment = Deployment(
        service.ActivityPointsService, spark, tmp_path, awkward
    ).deliver(MESSAGES)
    strict_job = deployment.job()
    strict_job.settings = Settings(strict=True)
    with pytest.raises(StreamingQueryException, match="has a bad message at seq"):
        strict_job.catch_up()
    assert deployment.job().store.names == []

    job = deployment.run()
    [counts] = job.store.read("gate_counts").collect()
    assert (
        counts.before_gate
        > counts.after_gate
        == assert_matches_duckdb(job.result(), "activity_points_service", awkward)
    )
    assert_matches_duckdb(
        job.store.read("quarantine").drop("arrival_ts"), "quarantine_messages", awkward
    )
