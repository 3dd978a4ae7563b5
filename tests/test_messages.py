"""Tests for strict decoding and the wire format. Payloads are synthetic, and most are deliberately invalid."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from pacemark.operators.messages import (
    BadMessageError,
    decode,
    decode_or_fail,
    encode,
    records_of,
)
from pacemark.plans import messages, publishing
from pacemark.settings import Settings
from pacemark.sources.inputs import read_table
from pacemark.sources.kafka import from_kafka, to_kafka
from pacemark.sources.schemas import FEEDS, MESSAGES, STEPS
from pacemark.sources.store import Store
from tests.deployment import FakeKafkaConnector
from tests.support import (
    Story,
    assert_matches_duckdb,
    collect_rows,
    collect_values,
    write_tables,
)


def make_step_payload(time='"2024-01-19T20:00"', count="7", entity='"ann"') -> str:
    return f'{{"entityId":{entity},"dateOfRecording":{time},"stepsCount":{count}}}'


INVALID_TIMESTAMPS = [
    "2024-02-30T10:00",
    "2024-01-19T24:00",
    "2024-01-19T10:00:60",
    "2024-01-19 10:00",
    "2024-01-19",
    "2024-1-19T10:00",
    "2024-01-19T10:00Z",
    "2024-01-19T10:00:00+01:00",
    "2024-01-19T10:00.5",
    "2024-01-19T10:00:00.",
    "2024-01-19T10:00:00.0123456789",
    r"2024-01-19T10:00\n",
]
STEP_PAYLOADS = {
    None: [
        make_step_payload(),
        make_step_payload(count="-0"),
        make_step_payload(count="-2147483648"),
        make_step_payload(entity="null"),
        make_step_payload(entity='"stepsCount"'),
        make_step_payload(entity=r'"\",\"stepsCount\":1"'),
        make_step_payload(time=r'"2024-02-29T02:30:59.123456789"'),
        make_step_payload().replace("stepsCount", r"stepsCount"),
    ],
    "empty": ["", " \t\r\n", "null", " null\n"],
    "malformed": [
        "17",
        '"text"',
        "null null",
        " ",
        f"[{make_step_payload()}]",
        *(
            make_step_payload() + suffix
            for suffix in ("x", "}", "]", ",", ",1]", make_step_payload())
        ),
        make_step_payload()[:-1],
        make_step_payload()[:-1] + ",}",
        make_step_payload().replace('"', "'"),
        *(make_step_payload(count=count) for count in ("07", "+7", "NaN", "7/**/")),
        *(make_step_payload(entity=entity) for entity in ('"a\tb"', r'"\x"')),
    ],
    "unknown_field": [
        make_step_payload().replace("entityId", "EntityId"),
        '{"extra":null}',
        '{"":1,"stepsCount":true}',
    ],
    "bad_value": [
        *(
            make_step_payload(count=count)
            for count in ('"7"', "7.0", "7e0", "true", "[7]", "2147483648", "9" * 40)
        ),
        *(make_step_payload(time=f'"{time}"') for time in INVALID_TIMESTAMPS),
        make_step_payload(time="[2024,1,19,20,0]"),
        make_step_payload(entity="5"),
        make_step_payload(time="null", count="true"),
    ],
    "missing_field": [
        "{}",
        make_step_payload(time="null"),
        make_step_payload(count="null"),
    ],
}
OTHER_CASES = [
    ("steps", None, "empty"),
    ("Steps", None, "unknown_topic"),
    ("entities", "{}", None),
    ("entities", '{"dateOfBirth":"2023-02-29"}', "bad_value"),
    ("entities", '{"gender":{"code":"F"}}', "bad_value"),
    ("policies", '{"people":[]}', None),
    ("policies", '{"people":[null,"a"]}', None),
    ("policies", '{"people":["a",1]}', "bad_value"),
    ("policies", '{"people":[["a"]]}', "bad_value"),
    ("policies", '{"people":"a"}', "bad_value"),
    ("policies", '{"people":null}', "missing_field"),
    ("steps-points", '{"stepsFrom":9,"stepsTo":-1,"points":-2}', None),
    ("steps-points", '{"stepsFrom":1,"stepsTo":2}', "missing_field"),
]


def write_message_archive(directory, cases) -> str:
    rows = [
        (seq, topic, "ann", datetime(2024, 3, 10, 2, 30), payload)
        for seq, (topic, payload, *_) in enumerate(cases)
    ]
    return write_tables(directory, {MESSAGES: rows})


def test_decode_reports_first_applicable_rejection_reason(spark, tmp_path):
    # A leading space bypasses the fast path for plain payloads, so both code paths are covered.
    cases = OTHER_CASES + [
        ("steps", prefix + payload, reason)
        for reason, payloads in STEP_PAYLOADS.items()
        for payload in payloads
        for prefix in ("", " ")
    ]
    reasons = collect_values(
        decode(read_table(spark, write_message_archive(tmp_path, cases), MESSAGES)),
        "reason",
    )
    assert [
        (*case[:2], reason) for case, reason in zip(cases, reasons, strict=True)
    ] == cases


def test_event_time_is_utc_truncated_to_microseconds(spark, tmp_path):
    times = ["2024-03-10T02:30", "1969-12-31T23:59:59.999999999"]
    decoded_df = messages.decode_steps(
        spark,
        write_message_archive(
            tmp_path, [("steps", make_step_payload(f'"{time}"')) for time in times]
        ),
    )
    assert collect_rows(decoded_df, "recorded_at", "event_ms", "activity_date") == [
        (datetime(2024, 3, 10, 2, 30), 1_710_037_800_000, date(2024, 3, 10)),
        (datetime(1969, 12, 31, 23, 59, 59, 999_999), -1, date(1969, 12, 31)),
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.topic)
def test_encode_decode_round_trip(spark, awkward, feed):
    records_df = read_table(spark, awkward, feed).dropna(subset=["seq", *feed.required])
    assert collect_rows(
        records_of(decode(encode(records_df, feed, "record_key")), feed)
    ) == collect_rows(records_df)


def test_rerun_overwrites_json_lines_feed(spark, awkward, tmp_path):
    for _ in range(2):
        published_df = publishing.publish_steps_feed(
            spark, awkward, str(tmp_path), Settings(feed_format="json")
        )
    assert_matches_duckdb(published_df, "publish_steps_feed", awkward)
    line = (
        next(tmp_path.glob("steps/part-*.json"))
        .read_text(encoding="utf-8")
        .split("\n")[0]
    )
    assert list(json.loads(json.loads(line)["payload"])) == [
        "entityId",
        "dateOfRecording",
        "stepsCount",
    ]


def test_republishing_sends_only_new_messages_to_kafka(spark, tmp_path, monkeypatch):
    connector = FakeKafkaConnector(spark, tmp_path, monkeypatch)
    story = Story()
    for counts in ([1, 2], [], [3]):
        source = story.walk("ann", "2024-01-19T10:00", *counts).write(tmp_path / "in")
        publishing.publish_steps_feed(
            spark, source, str(tmp_path / "out"), Settings(kafka={"any": "option"})
        )
    assert [json.loads(message.value)["stepsCount"] for message in connector.sent] == [
        1,
        2,
        3,
    ]


def test_redrive_is_idempotent_and_recovers_only_messages_rejected_for_extra_fields(
    spark, tmp_path
):
    def add_extra_field(payload):
        return payload[:-1] + ',"app":{"version":2}}'

    cases = [
        ("entities", '{"entityType":"person"}'),
        ("policies", '{"policyId":"home","people":["ann"]}'),
        ("steps-points", '{"stepsFrom":0,"stepsTo":100,"points":0}'),
        ("steps", make_step_payload('"2024-01-01T10:00"', "101")),
        ("steps", make_step_payload('"2024-01-02T10:00"', "101")),
        *(
            (
                "steps",
                add_extra_field(make_step_payload(f'"2024-01-0{day}T10:00"', count)),
            )
            for day, count in [(1, -1), (2, 1), (3, 0)]
        ),
        ("steps", add_extra_field(make_step_payload(count='"7"'))),
        ("steps", make_step_payload().replace("stepsCount", "StepsCount")),
    ]
    source = write_message_archive(tmp_path / "in", cases)
    output = str(tmp_path / "out")
    messages.daily_points_from_messages(spark, source, output)
    assert collect_rows(
        messages.quarantine_redrive(spark, source, output),
        "change",
        "old_steps",
        "new_steps",
    ) == [
        ("removed", 101, None),
        ("updated", 101, 102),
        ("added", None, 0),
    ]
    assert messages.quarantine_redrive(spark, source, output).isEmpty()
    store = Store(spark, output)
    assert (store.version, store.read("changes").count()) == (2, 3)
    assert collect_values(store.read("daily_points"), "steps") == [102, 0]
    assert collect_rows(store.read("quarantine"), "topic", "payload") == cases[-2:]


def test_failed_strict_load_reports_bad_message_and_commits_nothing(spark, tmp_path):
    source = write_message_archive(
        tmp_path / "in",
        [
            ("entities", "{}"),
            ("steps", make_step_payload()),
            ("steps", "{}"),
            ("steps", ""),
        ],
    )
    output = str(tmp_path / "out")
    with pytest.raises(BadMessageError, match="'steps' .* seq 2: missing_field"):
        messages.strict_load(spark, source, output, "steps")
    assert Store(spark, output).names == []
    assert messages.strict_load(spark, source, output, "entities").count() == 1
    with pytest.raises(
        PySparkException, match="topic steps has a bad message at seq 2"
    ):
        decode_or_fail(read_table(spark, source, MESSAGES), STEPS).collect()


def test_kafka_schema_round_trip_preserves_messages_and_order(spark, tmp_path):
    sent_df = read_table(
        spark,
        write_message_archive(
            tmp_path, [("steps", make_step_payload(entity='"é"')), ("steps", None)]
        ),
        MESSAGES,
    )
    received_df = to_kafka(sent_df.orderBy("seq", ascending=False)).selectExpr(
        "topic",
        "binary(key) AS key",
        "binary(value) AS value",
        "timestamp",
        "3 AS partition",
        "monotonically_increasing_id() AS offset",
    )
    assert collect_rows(from_kafka(received_df), *sent_df.columns[1:]) == collect_rows(
        sent_df, *sent_df.columns[1:]
    )
