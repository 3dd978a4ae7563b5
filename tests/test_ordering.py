"""Test that streams never silently lose records to partial deliveries, out-of-order data, watermarks or idle feeds."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from pacemark.operators.messages import decode_or_fail
from pacemark.plans import awards, steps
from pacemark.settings import Settings
from pacemark.sources.inputs import read_table
from pacemark.sources.kafka import from_kafka
from pacemark.sources.schemas import FEEDS, MESSAGES, STEPS
from pacemark.streaming import awarding, ingest, live, monitors, service
from pacemark.streaming.aligned import BUFFERED_RECORDS
from pacemark.streaming.inboxes import KafkaStreamSource
from tests.deployment import FakeKafkaConnector, Deployment
from tests.support import Story, assert_matches_duckdb, collect_rows, collect_values


def test_out_of_order_step_is_quarantined_or_fails_strict_job(spark, tmp_path):
    source = (
        Story.family("ann")
        .walk("ann", "2024-01-19T10:00", 8000, 100, 200, 400)
        .write(tmp_path / "in")
    )
    deployment = Deployment(awarding.Awards, spark, tmp_path, source)
    deployment.deliver(STEPS, "steps_count IN (8000, 200)").run()
    deployment.deliver(STEPS, "steps_count IN (100, 400)")
    with pytest.raises(StreamingQueryException, match="seq 8: out_of_order"):
        Deployment(
            awarding.Awards, spark, tmp_path, source, Settings(strict=True)
        ).run()
    job = deployment.run()
    assert collect_values(job.result(), "steps") == [8000, 8200, 8600]
    assert collect_rows(job.store.read("quarantine"), "seq", "reason") == [
        (8, "out_of_order")
    ]


def test_service_distinguishes_out_of_order_messages_from_redeliveries(
    spark, awkward, tmp_path
):
    deployment = Deployment(service.ActivityPointsService, spark, tmp_path, awkward)
    delayed_filter = "seq BETWEEN 1e15 AND 1.1e15"
    deployment.deliver(MESSAGES, f"seq < 3e15 AND NOT {delayed_filter}").run()
    quarantine_df = deployment.deliver(MESSAGES).run().store.read("quarantine")
    expected = collect_rows(
        read_table(spark, awkward, MESSAGES).filter(delayed_filter).distinct()
    )
    assert (
        collect_rows(quarantine_df.filter("reason = 'out_of_order'").drop("reason"))
        == expected
        != []
    )


@pytest.mark.parametrize(
    "job_type", [live.LiveAwards, monitors.SilenceAlerts, ingest.DedupSteps]
)
def test_record_with_arrival_time_far_behind_last_batch_is_quarantined(
    spark, tmp_path, job_type
):
    deployment = Deployment(
        job_type, spark, tmp_path, settings=Settings(idle_seconds=0)
    )
    story = Story.family("ann")
    deployment.tell(story.at("2024-06-01").walk("ann", "2024-06-01T00:00", 8000))
    job = deployment.tell(story.at("2024-02-01").walk("ann", "2024-02-01T00:00", 9000))
    assert collect_rows(job.store.read("quarantine"), "seq", "reason") == [
        (8, "out_of_order")
    ]


def test_feed_health_counts_records_regardless_of_arrival_time(spark, tmp_path):
    deployment = Deployment(monitors.FeedHealth, spark, tmp_path)
    story = Story()
    for arrival in ("1960-01-01", "2024-06-01", "2024-07-01", "2024-01-01"):
        job = deployment.tell(story.at(arrival).walk("ann", "2024-01-01T00:00", 1))
    assert collect_values(job.result(), "records") == [1] * 24


def test_pre_epoch_readings_are_deduplicated(spark, tmp_path):
    deployment = Deployment(ingest.DedupSteps, spark, tmp_path)
    story = Story().at("1960-01-01")
    deployment.tell(story.walk("ann", "1960-01-01T00:00", 1, 1))
    job = deployment.tell(story.walk("ann", "1960-01-01T00:00", 1, 2))
    assert collect_values(job.result(), "steps_count") == [1, 2]


def test_zero_idle_timeout_awards_steps_while_other_feeds_are_idle(spark, tmp_path):
    deployment = Deployment(
        live.LiveAwards, spark, tmp_path, settings=Settings(idle_seconds=0)
    )
    story = Story.family("ann")
    deployment.tell(story)
    assert collect_values(
        deployment.tell(
            story.at("2024-01-19").walk("ann", "2024-01-19T00:00", 11000)
        ).result(),
        "points",
    ) == [5]
    deployment.tell(story.at("2024-01-10").rule("tier_2", 10000, 12500, 6))
    job = deployment.tell(story.at("2024-01-19").walk("ann", "2024-01-19T00:00", 1))
    assert collect_values(job.result(), "points") == [5, 6]
    assert "quarantine" not in job.store.names


def test_idle_timeout_releases_buffered_steps_without_rewriting_later_partitions(
    spark, tmp_path
):
    deployment = Deployment(
        live.LiveAwards, spark, tmp_path, settings=Settings(idle_seconds=5 * 86_400)
    )
    story = Story.family("ann")
    epoch_day = (date(2024, 1, 14) - date(1970, 1, 1)).days
    for arrival in ("2024-01-10", "2024-01-14"):
        story.at(arrival).walk("ann", f"{arrival}T00:00", 8000)
    first_job = deployment.tell(story)
    assert first_job.result().isEmpty()
    second_job = deployment.tell(
        story.at("2024-01-16").walk("ann", "2024-01-16T00:00", 8000)
    )
    assert collect_values(second_job.result(), "activity_date") == [date(2024, 1, 10)]
    assert (
        second_job.store.parts(BUFFERED_RECORDS.name)[epoch_day]
        == first_job.store.parts(BUFFERED_RECORDS.name)[epoch_day]
    )


def test_finish_processes_ready_records_in_stream_before_flushing_buffer(
    spark, tmp_path
):
    deployment = Deployment(live.LiveAwards, spark, tmp_path)
    story = Story.family("ann")
    story.walk("ann", "2024-01-01T00:00", 8000).heartbeats().walk(
        "ann", "2024-01-01T00:00", 1, 1
    )
    job = deployment.send(story).job()
    job.finish()
    assert collect_rows(job.store.read("gate_counts"), "version", "after_gate") == [
        (1, 1),
        (2, 2),
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.topic)
def test_kafka_decoder_accepts_heartbeats(spark, feed):
    heartbeats_df = spark.sql(
        "SELECT posexplode(array(NULL, '', '{}')) AS (offset, value)"
    ).selectExpr(
        "binary(NULL) AS key",
        "binary(value)",
        f"'{feed.topic}' AS topic",
        "0 AS partition",
        "bigint(offset)",
        "timestamp_seconds(0) AS timestamp",
    )
    expected_row = (None, datetime(1970, 1, 1), *[None] * len(feed.fields))
    assert (
        collect_rows(decode_or_fail(from_kafka(heartbeats_df), feed).drop("seq"))
        == [expected_row] * 3
    )


def test_kafka_heartbeats_release_earlier_buffered_steps(spark, tmp_path, monkeypatch):
    connector = FakeKafkaConnector(spark, tmp_path, monkeypatch)
    settings = Settings(kafka={"any": "option"})
    deployment = Deployment(live.LiveAwardMessages, spark, tmp_path, settings=settings)
    deployment.inbox = KafkaStreamSource(spark, settings.kafka)
    connector.produce(
        Story.family("ann").walk("ann", "2024-01-01T00:00", 8000).heartbeats()
    )
    deployment.run()
    assert [
        (message.key, json.loads(message.value)["points"]) for message in connector.sent
    ] == [("ann", 3)]


def test_live_awards_are_correct_with_concurrent_queries_and_preserve_session_conf(
    spark, data_dir
):
    source = data_dir / "sf0.001"
    original_conf = spark.conf.getAll
    jobs = [
        live.stream_live_awards,
        awards.awards_changelog,
        live.stream_live_awards,
        steps.late_steps,
    ] * 2
    with ThreadPoolExecutor(len(jobs)) as pool:
        assert all(
            pool.map(
                lambda job: assert_matches_duckdb(
                    job(spark, str(source)), job.__name__, source
                ),
                jobs,
            )
        )
    assert spark.conf.getAll == original_conf
