"""Programme award rules, tested against hand-computed expected values."""

import json
from datetime import date, datetime

import pytest

from pacemark.plans import awards, publishing, steps
from pacemark.programme import Programme
from pacemark.settings import Settings
from pacemark.sources.schemas import ENTITIES, STEPS
from pacemark.sources.store import Store
from tests.support import MAX_INT, Story, collect_rows, collect_values


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


def test_single_reading_produces_complete_award_payload(spark, tmp_path):
    source = (
        Story.family("ann", "bob")
        .walk("bob", "2024-01-19T20:00", 11000)
        .write(tmp_path)
    )
    [(key, payload)] = collect_rows(
        publishing.awards_json_export(spark, source), "record_key", "payload"
    )
    expected = {
        "policy": {
            "policyId": "home",
            "effectiveFrom": "2023-01-01",
            "effectiveTo": "2024-12-31",
            "principal": None,
            "people": ["ann", "bob"],
        },
        "customer": {
            "entityId": "bob",
            "entityType": "person",
            "gender": "F",
            "dateOfBirth": "1985-06-07",
        },
        "activityType": "steps",
        "date": "2024-01-19",
        "steps": 11000,
        "points": 5,
        "reason": "+10000 steps",
    }
    assert (key, payload) == ("bob", json.dumps(expected, separators=(",", ":")))


def test_tiers_exclude_lower_bound_and_unmatched_totals_score_minus_one(
    session, tmp_path
):
    tiers = Programme.load(session, Story.family().write(tmp_path)).tiers
    expected = [
        *((total, -1, "+-1 steps") for total in (-5, 0)),
        *((total, 0, "+0 steps") for total in (1, 7000)),
        *((total, 3, "+7000 steps") for total in (7001, 10000)),
        *((total, 5, "+10000 steps") for total in (10001, 12500)),
        *((total, 8, "+12500 steps") for total in (12501, MAX_INT)),
        (MAX_INT + 1, -1, "+-1 steps"),
    ]
    totals_df = session.createDataFrame([row[:1] for row in expected], "steps bigint")
    assert collect_rows(tiers.score(totals_df), "steps", "points", "reason") == expected


@pytest.mark.parametrize(
    ("rules", "score"),
    [
        ([("r2", 0, 20000, 2), ("r10", 5000, 9000, 6)], (6, "+5000 steps")),
        ([("a", 0, 9000, -2), ("b", 100, 9000, 4)], (4, "+100 steps")),
        ([("a", 0, 9000, -2), ("b", 100, 9000, -3)], (-3, "+100 steps")),
        (
            [("a", 0, 9000, 2), ("a", None, None, None), (None, 0, 9000, 7)],
            (2, "+0 steps"),
        ),
        ([], (-1, "+-1 steps")),
    ],
)
def test_rule_precedence(spark, tmp_path, rules, score):
    story = (
        Story()
        .person("ann")
        .policy("home", ["ann"])
        .walk("ann", "2024-01-19T10:00", 8000)
    )
    for rule in rules:
        story.rule(*rule)
    assert collect_rows(
        awards.daily_tiers(spark, story.write(tmp_path)), "points", "reason"
    ) == [score]


@pytest.mark.parametrize(
    ("gate", "sent"),
    [
        ("nonzero", [8000, 8500, 10500, 13500, 14500, 13000, 10000, 0, 8100, 8100]),
        ("capped", [8000, 8500, 10500, 13500, 13000, 8100, 8100]),
        ("on_change", [8000, 10500, 13500, 13000, 8100]),
    ],
)
def test_gates_filter_emitted_awards(spark, tmp_path, gate, sent):
    story = Story.family("ann")
    story.walk("ann", "2024-01-19T10:00", 4000, 4000, 500, 2000, 3000, 1000)
    story.walk("ann", "2024-01-20T10:00", 13000, -3000, -4000, -6000)
    story.walk("ann", "2024-01-21T10:00", 8100, -2000, 2000)
    assert (
        collect_values(
            Programme.load(spark, story.write(tmp_path)).awards(gate), "steps"
        )
        == sent
    )


def test_customers_are_upserted_and_never_deleted(spark, tmp_path):
    story = Story.family("retyped", "dropped", "moved")
    story.person("retyped", kind="employer", gender=None).person(
        "miscased", kind="Person"
    ).person("uninsured")
    story.policy("home", ["retyped", "miscased", "unknown"], principal="retyped")
    story.policy("flat", ["moved"]).policy("vacant", [], principal="uninsured")
    customers_df = Programme.load(spark, story.write(tmp_path)).customers
    assert collect_rows(
        customers_df, "person_key", "gender", "policy_id", "principal"
    ) == [
        ("dropped", "F", "home", None),
        ("moved", "F", "flat", None),
        ("retyped", "F", "home", "retyped"),
    ]


def test_steps_join_on_record_key_and_ignore_policy_effective_dates(spark, tmp_path):
    story = Story.family("ann", "bob").add(
        STEPS, "ann", "bob", datetime(2031, 6, 1), 8000
    )
    assert collect_rows(awards.daily_points(spark, story.write(tmp_path))) == [
        ("ann", date(2031, 6, 1), "home", 8000, 3, "+7000 steps")
    ]


def test_replay_keeps_first_policy_of_day_and_applies_new_rules_from_next_reading(
    session, tmp_path
):
    story = (
        Story.family("ann")
        .walk("bob", "2024-01-19T07:00", 9000)
        .walk("ann", "2024-01-19T08:00", 8000)
    )
    story.person("bob").policy("flat", ["ann", "bob"]).rule("tier_1", 7000, 10000, 4)
    story.walk("ann", "2024-01-19T23:59:59", 100).walk("ann", "2024-01-20T00:00", 8000)
    replayed_df = awards.awards_replay(session, story.write(tmp_path))
    expected = [("home", 8000, 3), ("home", 8100, 4), ("flat", 8000, 4)]
    assert collect_rows(replayed_df, "policy_id", "steps", "points") == expected


def test_daily_window_closes_at_midnight_after_grace_period(spark, tmp_path):
    story = Story.family("ann", "bob").walk("stranger", "2030-01-01T00:00", 1)
    story.walk("ann", "2024-01-19T08:00", 8000).walk("bob", "2024-02-18T23:59:59", 1)
    story.walk("ann", "2024-01-19T00:00", 3000).walk("bob", "2024-02-19T00:00", 1)
    source = (
        story.walk("ann", "2024-01-19T23:00", 5000)
        .walk("ann", "2024-01-20T00:00", 7001)
        .write(tmp_path)
    )
    assert collect_values(steps.running_steps(spark, source), "steps") == [
        8000,
        1,
        11000,
        1,
        7001,
    ]
    assert collect_rows(
        steps.late_steps(spark, source), "steps_count", "days_behind"
    ) == [(5000, 31)]


def test_grace_period_daily_cap_and_person_type_are_configurable(spark, tmp_path):
    story = (
        Story.family("ann", "rex")
        .person("rex", kind="dog's")
        .walk("ann", "2024-01-09T10:00", 9000)
    )
    story.walk("rex", "2024-01-03T10:00", 11000, 5000).walk(
        "rex", "2024-01-01T10:00", 9000
    )
    settings = Settings(grace_days=1, daily_cap=5, person_type="dog's")
    capped_df = awards.awards_capped(spark, story.write(tmp_path), settings)
    assert collect_rows(capped_df, "person_key", "steps") == [("rex", 11000)]


def test_backfill_is_idempotent_and_writes_quarantine_and_audit_metrics(
    spark, tmp_path
):
    story = Story.family("ann").policy("broken", None).rule("broken", 1, None, 1)
    source = story.walk("ann", "2024-01-19T10:00", 0, 100, None, 8000).write(
        tmp_path / "in"
    )
    for _ in range(2):
        awards.awards_changelog(
            spark, source, str(tmp_path / "out"), Settings(audit=True)
        )
    store = Store(spark, str(tmp_path / "out"))
    assert collect_values(store.read("awards"), "points") == [-1, 3]
    assert collect_values(store.read("quarantine"), "topic") == [
        "policies",
        "steps-points",
        "steps",
    ]
    assert store.marks["before_gate"] == {"rows": 3, "points": 2, "negative": 1}
    assert store.marks["after_gate"] == {"rows": 2, "points": 2, "negative": 1}


def test_keys_with_same_entity_and_policy_ids_share_daily_cap(spark, tmp_path):
    story = Story.family("ann", "bob").add(ENTITIES, "bob", "ann", "person", None, None)
    source = (
        story.walk("ann", "2024-01-19T10:00", 13000)
        .walk("bob", "2024-01-19T11:00", 8000)
        .write(tmp_path)
    )
    assert collect_values(awards.awards_capped(spark, source), "person_key") == ["ann"]
