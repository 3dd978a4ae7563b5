"""Tests for the command-line interface and configuration loading."""

import json
from dataclasses import replace

import pytest

from pacemark import cli
from pacemark.catalog import BATCH_JOBS, STREAM_JOBS
from pacemark.settings import DEFAULT_SETTINGS, load_settings
from pacemark.sources.inputs import read_table
from pacemark.sources.schemas import AWARDS_TOPIC
from pacemark.sources.store import Store
from tests.deployment import FakeKafkaConnector
from tests.support import Story, collect_values


@pytest.fixture
def pacemark(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "open_session", lambda settings: spark)

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def source(tmp_path):
    story = (
        Story.family("ann")
        .walk("ann", "2024-01-09T10:00", 11000)
        .walk("ann", "2024-01-01T10:00", 8000)
    )
    return story.write(tmp_path / "in")


def test_list_prints_all_jobs(pacemark):
    assert [line.split()[1] for line in pacemark("list").splitlines()] == [
        *BATCH_JOBS,
        *STREAM_JOBS,
    ]


@pytest.mark.parametrize("job", ["daily_points", "daily_tiers"])
def test_batch_job_writes_output_using_config_file(
    spark, pacemark, source, tmp_path, job
):
    (tmp_path / "strict.toml").write_text("grace_days = 7")
    pacemark(
        "run",
        job,
        "--source",
        source,
        "--output",
        tmp_path / "out",
        "--config",
        tmp_path / "strict.toml",
    )
    assert collect_values(Store(spark, str(tmp_path / "out")).read(job), "points") == [
        5
    ]


def test_deliver_stream_and_show_commands_end_to_end(pacemark, source, tmp_path):
    inbox, output, checkpoint = (
        tmp_path / name for name in ("inbox", "out", "checkpoint")
    )
    pacemark("deliver", "step_records", "--source", source, "--inbox", inbox)
    path_args = [
        "--inbox",
        inbox,
        "--metadata",
        source,
        "--output",
        output,
        "--checkpoint",
        checkpoint,
    ]
    assert "awards: " in pacemark("stream", "awards_stream", *path_args)
    assert "+10000 steps" in pacemark("show", output, "awards")


def test_service_consumes_four_multi_partition_kafka_topics(
    spark, pacemark, tmp_path, monkeypatch
):
    connector = FakeKafkaConnector(spark, tmp_path, monkeypatch)
    story = Story.family("ann", "bob")
    (tmp_path / "kafka.toml").write_text("kafka = {any = 'option'}")
    options = [
        "--output",
        tmp_path / "out",
        "--checkpoint",
        tmp_path / "restart",
        "--config",
        tmp_path / "kafka.toml",
    ]
    for key, counts in [("ann", []), ("ann", [11000]), ("bob", [8000])]:
        connector.produce(story.walk(key, "2024-01-19T10:00", *counts))
        pacemark("stream", "activity_points_service", *options)
    assert [(msg.key, json.loads(msg.value)["points"]) for msg in connector.sent] == [
        ("ann", 5),
        ("bob", 3),
    ]


def test_service_consumes_published_feeds(pacemark, source, tmp_path):
    feeds_dir, inbox, output = (tmp_path / name for name in ("feeds", "inbox", "out"))
    for job in ("publish_metadata_feeds", "publish_steps_feed"):
        pacemark("run", job, "--source", source, "--output", feeds_dir)
    pacemark(
        "deliver",
        "steps-points",
        "policies",
        "entities",
        "steps",
        "--source",
        feeds_dir,
        "--inbox",
        inbox,
    )
    path_args = [
        "--inbox",
        inbox,
        "--output",
        output,
        "--checkpoint",
        tmp_path / "restart",
    ]
    pacemark("stream", "live_topics_service", *path_args)
    assert "ann" in pacemark("show", output, AWARDS_TOPIC)


def test_follow_consumes_award_feed_and_reports_next_offset(
    spark, pacemark, source, tmp_path
):
    inbox, output, consumer_dir = (
        tmp_path / name for name in ("inbox", "out", "consumer")
    )
    pacemark("deliver", "step_records", "--source", source, "--inbox", inbox)
    path_args = [
        "--inbox",
        inbox,
        "--metadata",
        source,
        "--output",
        output,
        "--checkpoint",
        tmp_path / "restart",
    ]
    pacemark("stream", "award_feed_subscription", *path_args)
    assert "'next_offset': 2" in pacemark(
        "follow", output / AWARDS_TOPIC, "--output", consumer_dir
    )
    assert collect_values(
        spark.read.parquet(str(consumer_dir / "awards")), "points"
    ) == [5, 3]


def test_default_profile_matches_library_defaults():
    assert replace(load_settings(), spark={}) == DEFAULT_SETTINGS


@pytest.mark.parametrize("profile", ["local", "cluster"])
def test_profile_extends_default_spark_config(profile):
    assert load_settings(profile).spark.items() > load_settings().spark.items()


@pytest.mark.parametrize(
    "text", ["grace = 3", "grace_days = -1", "feed_format = 'csv'"]
)
def test_invalid_setting_is_rejected(pacemark, tmp_path, text):
    (tmp_path / "wrong.toml").write_text(text)
    with pytest.raises(SystemExit):
        pacemark("show", tmp_path, "--config", tmp_path / "wrong.toml")
