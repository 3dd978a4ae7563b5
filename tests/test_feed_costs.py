"""Tests for shuffle cost, parsing cost and temp file cleanup in award feed batches. All messages are synthetic."""

import re
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from pacemark.operators import state
from pacemark.operators.messages import awards_of
from pacemark.sources.store import Transaction, Store
from pacemark.streaming.subscription import AwardFeed
from tests.deployment import Deployment
from tests.support import Story, collect_rows, collect_values


def test_hot_key_readings_are_shuffled_once_for_totals_and_customer_join(
    strained, tmp_path, monkeypatch, capsys
):
    story = Story.family("ann").walk("ann", "2024-01-19T10:00", 8000)
    deployment = Deployment(AwardFeed, strained, tmp_path)
    original_stash = Transaction.stash
    deployment.tell(story)

    def explain_and_stash(txn, df):
        df.explain("formatted")
        return original_stash(txn, df)

    monkeypatch.setattr(Transaction, "stash", explain_and_stash)
    job = deployment.tell(story.walk("ann", "2024-01-19T11:00", *[1] * 12))
    shuffles = re.findall(
        r"^\(\d+\) Exchange ?\n(?:.+\n)+", capsys.readouterr().out, re.MULTILINE
    )
    [shuffle] = [shuffle for shuffle in shuffles if "steps_count" in shuffle]
    assert "_block" in shuffle
    assert collect_values(awards_of(job.result(), "feed_offset"), "steps") == list(
        range(8000, 8013)
    )


def test_score_fields_are_extracted_without_parsing_policy(spark):
    score_json = '"date":"2024-01-19","steps":8000,"points":-1,"reason":"+-1 steps"'
    payloads = [
        # Deliberately corrupted, so that parsing the policy would fail.
        '{"policy":{"people":[?]},' + score_json + "}",
        "{"
        + score_json
        + ',"policy":{"a":1,"date":"1999-01-01","steps":1,"points":1,"reason":"x"}}',
        '{"reason": "+-1 steps", "points": -1, "steps": 8000, "date": "2024-01-19"}',
    ]
    awards_df = awards_of(
        spark.createDataFrame(
            [("ann", text) for text in payloads], "record_key string, payload string"
        )
    )
    scores_df = awards_df.select("activity_date", "steps", "points", "reason")
    assert collect_rows(scores_df) == [(date(2024, 1, 19), 8000, -1, "+-1 steps")] * 3


def test_large_batch_prefilters_only_tables_of_comparable_size(strained, monkeypatch):
    monkeypatch.setattr(state, "_MAX_BROADCAST_HASHES", 10)
    table_df = strained.range(50)
    assert (
        state.prefilter_by_keys(table_df, strained.range(30, 200), ["id"]) is table_df
    )
    assert (
        state.prefilter_by_keys(table_df, strained.range(30, 60), ["id"]).count() == 20
    )


def test_transaction_deletes_temp_files_on_commit_and_on_failure(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.change() as txn:
        stashed_df = txn.stash(spark.range(3))
        temp_files = stashed_df.inputFiles()
        txn.append("numbers", stashed_df)
    with pytest.raises(OSError, match="power cut"), store.change() as txn:
        temp_files += txn.stash(spark.range(3)).inputFiles()
        raise OSError("power cut")
    assert collect_values(store.read("numbers"), "id") == [0, 1, 2]
    assert temp_files and not any(
        Path(urlparse(uri).path).exists() for uri in temp_files
    )
