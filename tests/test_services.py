"""Test the four-topic service, the offset-based award feed and its consumers, and their state size."""

import json
from datetime import date

import pyarrow.dataset as ds
import pytest

from pacemark.operators.messages import encode
from pacemark.operators.state import COMPACT_AFTER, OPEN_DAYS
from pacemark.settings import Settings
from pacemark.sources.files import HadoopFolder
from pacemark.sources.inputs import read_table
from pacemark.sources.schemas import (
    AWARDS_TOPIC,
    ENTITIES,
    POLICIES,
    RULES,
    STEPS,
    TOPICS,
)
from pacemark.sources.store import Store, StoreSnapshot
from pacemark.streaming import awarding, live
from pacemark.streaming.service import LiveTopicsService
from pacemark.streaming.subscription import AwardFeed, consume_award_feed
from tests.deployment import Deployment
from tests.support import Story, assert_matches_duckdb, collect_rows, collect_values


def test_tracks_offsets_per_topic_and_deduplicates_across_restarts(spark, tmp_path):
    scenario = (
        Story.family("ann")
        .walk("ann", "2024-01-19T10:00", 100, 8000, None)
        .rule("tier_1", 7000, 10000, 4)
    )
    deployment = Deployment(LiveTopicsService, spark, tmp_path)
    source = scenario.write(tmp_path / "in")

    def send_records(feed, condition, seq_expr="seq"):
        records_df = (
            read_table(spark, source, feed)
            .filter(condition)
            .selectExpr(f"{seq_expr} AS seq", "* EXCEPT (seq)")
        )
        deployment.inbox.deliver(TOPICS[feed], encode(records_df, feed))

    for feed in (RULES, POLICIES, ENTITIES):
        send_records(feed, "seq < 7", "seq" if feed is RULES else "8L")
    send_records(STEPS, "seq >= 8")
    deployment.run()
    send_records(RULES, "seq = 10", "0L")
    send_records(STEPS, "true")
    job = deployment.run()
    feed = ds.dataset(tmp_path / "out" / AWARDS_TOPIC).to_table().to_pylist()
    assert [(row["seq"], json.loads(row["payload"])["points"]) for row in feed] == [
        (8, 3),
        (7, 4),
    ]
    assert collect_rows(job.store.read("quarantine"), "seq", "reason") == [
        (9, "missing_field")
    ]


@pytest.mark.parametrize("feed_format", ["parquet", "json"])
def test_consumers_get_same_rows_regardless_of_start_time_or_failure(
    spark, awkward, tmp_path, monkeypatch, feed_format
):
    deployment = Deployment(
        AwardFeed, spark, tmp_path, awkward, Settings(feed_format=feed_format)
    )

    def run_consumer(consumer):
        return consume_award_feed(
            spark,
            str(tmp_path / "out" / AWARDS_TOPIC),
            str(tmp_path / consumer),
            feed_format,
        )

    def raise_os_error(*_):
        raise OSError("power cut")

    deployment.deliver(STEPS, "seq < 3e15").run()
    run_consumer("early")
    deployment.deliver(STEPS).run()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(HadoopFolder, "create", raise_os_error)
        run_consumer("early")
    run_consumer("early")
    deployment.run()
    for consumer in ("early", "late"):
        assert_matches_duckdb(
            run_consumer(consumer), "award_feed_subscription", awkward
        )
    assert Store(spark, str(tmp_path / "early")).version == 2


def test_consumer_rejects_feed_with_offset_gap(spark, tmp_path):
    messages_df = spark.range(0, 4, 2).selectExpr(
        "id AS feed_offset", "'ann' AS record_key", "'{}' AS payload"
    )
    messages_df.write.parquet(str(tmp_path / "feed" / "batch=1"))
    with pytest.raises(ValueError, match="2 messages for the offsets from 0 to 2"):
        consume_award_feed(spark, str(tmp_path / "feed"), str(tmp_path / "consumer"))


def test_single_date_batch_reads_and_writes_only_its_state_partition(
    spark, tmp_path, monkeypatch
):
    deployment = Deployment(awarding.GatedAwards, spark, tmp_path)
    scenario = Story.family("ann")
    jan_1, jan_2, jan_3, feb_1 = (
        (date(2024, 1, 1) - date(1970, 1, 1)).days + n for n in (0, 1, 2, 31)
    )
    for day in (1, 2, 3):
        scenario.walk("ann", f"2024-01-0{day}T10:00", 8000)
    store_before = deployment.tell(scenario).store
    scanned_partitions = set()
    original_find = StoreSnapshot.find

    def spy_find(snapshot, name, days=None):
        df = original_find(snapshot, name, days)
        scanned_partitions.update(
            file.split("/")[-2] for file in df.inputFiles() if "day=" in file
        )
        return df

    with monkeypatch.context() as patch:
        patch.setattr(StoreSnapshot, "find", spy_find)
        store_after = deployment.tell(
            scenario.walk("ann", "2024-01-02T11:00", 3000)
        ).store
    assert scanned_partitions == {f"day={jan_2}"}

    store_after_eviction = deployment.tell(
        scenario.walk("ann", "2024-02-01T00:00", 8000)
    ).store
    for name in (OPEN_DAYS.name, awarding.GATE_STATE.name):
        assert [
            day
            for day in (jan_1, jan_2, jan_3)
            if store_after.parts(name)[day] != store_before.parts(name)[day]
        ] == [jan_2]
        assert store_after_eviction.parts(name).keys() == {jan_2, jan_3, feb_1}
        assert all(
            store_after_eviction.parts(name)[day] == store_after.parts(name)[day]
            for day in (jan_2, jan_3)
        )


def test_commit_file_size_and_policy_version_count_stay_bounded(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(COMPACT_AFTER, 2)
    deployment = Deployment(
        live.LiveAwardMessages,
        session,
        tmp_path,
        settings=Settings(grace_days=1, idle_seconds=0),
    )
    scenario = Story.family("ann").person("bob").policy("flat", ["bob"])
    commit_sizes = []
    version_counts = []
    for day in range(10, 20):
        scenario.policy("home", ["ann"], principal=str(day)).walk(
            "ann", f"2024-01-{day}T10:00", 8000
        )
        job = deployment.tell(scenario.walk("ann", f"2024-01-{day - 1:02}T11:00", 1))
        commit_sizes.append(
            max((tmp_path / "out" / "_versions").glob("*.json")).stat().st_size
        )
        version_counts.append(live.POLICY_PAYLOADS.read(job.store).count())
    assert (
        max(commit_sizes[6:]) < 1.02 * max(commit_sizes[:6])
        and max(version_counts) <= 5
    )

    job = deployment.tell(scenario.walk("bob", "2024-01-19T10:00", 8000))
    emitted = [
        json.loads(payload) for payload in collect_values(job.result(), "payload")
    ]
    assert len(emitted) == 20 and emitted[-1]["policy"]["policyId"] == "flat"
    assert all(
        award["policy"]["principal"] == award["date"][-2:] for award in emitted[:-1]
    )
