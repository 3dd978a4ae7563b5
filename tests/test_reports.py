"""Test reports and analyses on synthetic feeds against hand-computed expected rows."""

import hashlib
import json
from datetime import date, datetime

import pytest

from pacemark.functions.labels import award_key
from pacemark.plans import (
    awards,
    cover,
    customers,
    messages,
    networks,
    publishing,
    reports,
    steps,
    tariffs,
    upkeep,
)
from pacemark.sources.schemas import DRAFTS, ENTITIES, MESSAGES, POLICIES, STEPS
from pacemark.streaming.awarding import stream_points_ledger
from pacemark.streaming.live import stream_award_messages
from tests.support import MAX_INT, Story, collect_rows, write_tables

# JAN_29 and FEB_12 are Mondays.
JAN_29 = date(2024, 1, 29)
JAN_30 = date(2024, 1, 30)
FEB_1 = date(2024, 2, 1)
FEB_12 = date(2024, 2, 12)

# (seq, total steps, points) for each award in the household fixture.
EXPECTED_AWARDS = [
    (9, 8000, 3),
    (10, 8500, 3),
    (11, 13500, 8),
    (12, 10500, 5),
    (14, 8000, 3),
    (15, 8000, 3),
    (16, 9000, 3),
    (18, 0, -1),
    (19, 13000, 8),
    (20, 7001, 3),
]


@pytest.fixture(scope="module")
def household(tmp_path_factory) -> str:
    """Write readings 9 to 20, covering a post-cap correction, a resend, a drop to 0 points, a gap and a delay."""
    scenario = Story.family("ann", "bob", "cy")
    scenario.walk("ann", "2024-01-29T08:00", 8000, 500, 5000, -3000).walk(
        "bob", "2024-01-29T08:00", 4000, 4000
    )
    scenario.walk("ann", "2024-01-30T08:00", 8000).walk(
        "bob", "2024-01-30T08:00", 9000, -2000
    )
    scenario.walk("cy", "2024-02-01T08:00", 0).walk(
        "ann", "2024-02-12T08:00", 13000
    ).walk("ann", "2024-02-01T08:00", 7001)
    scenario.rows[DRAFTS] = [
        (1, "flat", "a", 0, 9000, 9),
        (2, "flat", "a", 0, MAX_INT, 4),
        (3, "none", "a", 0, None, 1),
    ]
    return scenario.write(tmp_path_factory.mktemp("household"))


def test_latest_daily_award_is_kept_when_points_drop_to_zero(spark, household):
    assert collect_rows(awards.award_day_latest(spark, household)) == [
        (12, "home-ann-20240129", "ann", JAN_29, 10500, 5, 4),
        (14, "home-bob-20240129", "bob", JAN_29, 8000, 3, 1),
        (15, "home-ann-20240130", "ann", JAN_30, 8000, 3, 1),
        (16, "home-bob-20240130", "bob", JAN_30, 9000, 3, 1),
        (18, "home-cy-20240201", "cy", FEB_1, 0, -1, 1),
        (19, "home-ann-20240212", "ann", FEB_12, 13000, 8, 1),
        (20, "home-ann-20240201", "ann", FEB_1, 7001, 3, 1),
    ]


def test_award_key_stringifies_null_ids_and_can_collide(spark):
    ids_df = spark.sql(
        "VALUES (1, NULL, NULL), (2, 'a-b', 'c'), (3, 'a', 'b-c') AS ids(n, policy, entity)"
    )
    keys_df = ids_df.withColumn(
        "key", award_key("policy", "entity", "DATE '2022-01-09'")
    )
    assert collect_rows(keys_df, "key") == [
        ("null-null-20220109",),
        ("a-b-c-20220109",),
        ("a-b-c-20220109",),
    ]


def test_gate_audit_counts_awards_at_each_filter_stage(spark, household):
    stages = ("capped", "nonzero", "on_change", "scored")
    assert collect_rows(awards.gate_audit(spark, household)) == [
        (JAN_29, "capped", 4, 17, 0, 2),
        (JAN_29, "nonzero", 5, 22, 0, 2),
        (JAN_29, "on_change", 3, 14, 0, 2),
        (JAN_29, "scored", 6, 22, 0, 2),
        *((JAN_30, stage, 2, 6, 0, 2) for stage in stages[:3]),
        (JAN_30, "scored", 3, 6, 0, 2),
        *((FEB_1, stage, 2, 2, 1, 2) for stage in stages),
        *((FEB_12, stage, 1, 8, 0, 1) for stage in stages),
    ]


@pytest.mark.parametrize("ledger", [awards.points_ledger, stream_points_ledger])
def test_ledger_includes_reversals_omitted_from_award_feed(spark, household, ledger):
    assert collect_rows(ledger(spark, household)) == [
        (9, "ann", JAN_29, 3, 3, 3),
        (11, "ann", JAN_29, 5, 8, 8),
        (12, "ann", JAN_29, -3, 5, 5),
        (14, "bob", JAN_29, 3, 3, 3),
        (15, "ann", JAN_30, 3, 3, 8),
        (16, "bob", JAN_30, 3, 3, 6),
        (17, "bob", JAN_30, -3, 0, 3),
        (19, "ann", FEB_12, 8, 8, 16),
        (20, "ann", FEB_1, 3, 3, 19),
    ]


def test_awards_round_trip_through_both_json_feeds(spark, household):
    assert (
        collect_rows(
            publishing.decode_awards(spark, household), "seq", "steps", "points"
        )
        == EXPECTED_AWARDS
    )
    emitted = [
        (seq, json.loads(payload))
        for seq, payload in collect_rows(
            stream_award_messages(spark, household), "seq", "payload"
        )
    ]
    assert [
        (seq, award["steps"], award["points"]) for seq, award in emitted
    ] == EXPECTED_AWARDS
    assert {tuple(award["policy"]["people"]) for _, award in emitted} == {
        ("ann", "bob", "cy")
    }


def test_duplicate_reading_can_inflate_daily_tier(spark, household):
    assert collect_rows(steps.resend_inflation(spark, household)) == [
        ("bob", JAN_29, 1, 8000, 3, 4000, 0)
    ]


def test_reading_eleven_days_late_requires_two_week_grace_period(spark, household):
    assert collect_rows(steps.grace_sensitivity(spark, household)) == [
        *((grace_days, 1, 1, 6, 19) for grace_days in (0, 1, 3, 7)),
        *((grace_days, 0, 0, 7, 22) for grace_days in (14, 30, 60)),
    ]


def test_tier_coverage_reports_unbounded_ranges_as_gaps(spark, household):
    assert collect_rows(tariffs.tier_coverage(spark, household)) == [
        (1, None, 0, 0, None, -1, 1, 1),
        (2, 0, 7000, 1, "tier_0", 0, 1, 1),
        (3, 7000, 10000, 1, "tier_1", 3, 3, 2),
        (4, 10000, 12500, 1, "tier_2", 5, 1, 1),
        (5, 12500, MAX_INT, 1, "tier_3", 8, 1, 1),
        (6, MAX_INT, None, 0, None, -1, 0, 0),
    ]


def test_total_on_tier_boundary_is_one_step_short_of_next_tier(spark, household):
    assert collect_rows(tariffs.near_miss_days(spark, household)) == [
        ("bob", JAN_30, 7000, 0, 1, 3)
    ]


def test_budget_shift_returns_smallest_shift_within_budget(spark, household):
    assert collect_rows(tariffs.tier_budget_shift(spark, household)) == [
        (50, 22, 1000, 8, 2),
        (75, 22, 500, 14, 4),
        (90, 22, 1, 19, 4),
        (95, 22, 1, 19, 4),
    ]


def test_budget_shift_finds_tier_gap_when_cost_is_non_monotonic(spark, tmp_path):
    scenario = (
        Story()
        .person("ann")
        .policy("home", ["ann"])
        .rule("low", 0, 100, 9)
        .rule("high", 110, 200, 4)
    )
    source = scenario.walk("ann", "2024-01-19T10:00", 120).write(tmp_path)
    assert collect_rows(tariffs.tier_budget_shift(spark, source, budgets=[50])) == [
        (50, 4, 10, 0, 0)
    ]


def test_draft_replaces_all_rules_even_without_valid_rules(spark, household):
    impact_df = tariffs.draft_rules_impact(spark, household)
    assert collect_rows(impact_df) == [
        ("flat", 22, 24, 6, 1, 1),
        ("none", 22, 0, 5, 0, 2),
    ]


def test_monthly_statement_counts_inactive_customers(spark, household):
    assert collect_rows(reports.policy_monthly_statement(spark, household)) == [
        ("home", date(2024, 1, 1), 3, 2, 3, 33500, 11, "ann"),
        ("home", FEB_1, 3, 2, 2, 20001, 11, "ann"),
    ]


def test_weekly_change_uses_zero_baseline_after_inactive_week(spark, household):
    assert collect_rows(reports.member_weekly_balance(spark, household)) == [
        ("ann", JAN_29, 25501, 11, 11, 11),
        ("ann", FEB_12, 13000, 8, 8, 19),
        ("bob", JAN_29, 15000, 3, 3, 3),
        ("cy", JAN_29, 0, 0, 0, 0),
    ]


def test_missing_or_zero_point_day_ends_streak(spark, household):
    assert collect_rows(reports.earning_streaks(spark, household)) == [
        ("ann", JAN_29, JAN_30, 2, 8, True),
        ("ann", FEB_1, FEB_1, 1, 3, False),
        ("ann", FEB_12, FEB_12, 1, 8, False),
        ("bob", JAN_29, JAN_29, 1, 3, True),
    ]


def test_rolling_windows_span_calendar_days(spark, household):
    assert collect_rows(reports.rolling_steps(spark, household)) == [
        ("ann", JAN_29, 10500, 10500, 10500, 1, 10500, True),
        ("ann", JAN_30, 8000, 18500, 18500, 2, 9250, False),
        ("ann", FEB_1, 7001, 25501, 25501, 3, 25501 / 3, False),
        ("ann", FEB_12, 13000, 13000, 38501, 4, 9625.25, True),
        ("bob", JAN_29, 8000, 8000, 8000, 1, 8000, True),
        ("bob", JAN_30, 7000, 15000, 15000, 2, 7500, False),
        ("cy", FEB_1, 0, 0, 0, 1, 0, True),
    ]


def test_retention_counts_returning_customers_and_excludes_never_active(
    spark, household
):
    assert collect_rows(reports.cohort_retention(spark, household)) == [
        (JAN_29, 0, 2, 2, 1),
        (JAN_29, 2, 2, 1, 0.5),
    ]


def test_leaderboard_ties_share_rank_and_skip_next_rank(spark, tmp_path):
    totals = {
        "ann": 13000,
        "bob": 9000,
        "cy": 8000,
        "di": 8000,
        "ed": 7500,
        "flo": 7000,
    }
    scenario = Story.family(*totals)
    for key, total in totals.items():
        scenario.walk(key, "2024-02-04T23:59", total)
    leaderboard_df = reports.policy_leaderboard(spark, scenario.write(tmp_path))
    assert collect_rows(
        leaderboard_df, "week_start", "person_key", "place", "competitors"
    ) == [
        (JAN_29, "ann", 1, 5),
        (JAN_29, "bob", 2, 5),
        (JAN_29, "cy", 3, 5),
        (JAN_29, "di", 3, 5),
    ]


def test_demographics_treats_leap_day_birthday_as_march_first_and_groups_null_gender(
    spark, tmp_path
):
    scenario = Story.family("ann").add(
        ENTITIES, "ann", "ann", "person", None, date(1984, 2, 29)
    )
    source = (
        scenario.walk("ann", "2014-02-28T10:00", 8000)
        .walk("ann", "2014-03-01T10:00", 0)
        .write(tmp_path)
    )
    assert collect_rows(
        reports.points_by_demographics(spark, source).filter("level IN (0, 3, 7)")
    ) == [
        (0, None, 20, date(2014, 2, 1), 1, 1, 1, 3),
        (0, None, 30, date(2014, 3, 1), 1, 1, 0, 0),
        (3, None, None, None, 1, 2, 1, 3),
        (7, None, None, None, 1, 2, 1, 3),
    ]


def test_outlier_requires_more_than_six_deviations_and_at_least_fourteen_days(
    spark, tmp_path
):
    scenario = Story.family("ann", "bob")
    for day, total in enumerate([5701, 5700, *[5200] * 5, *[5000] * 7], 1):
        for key in ("ann", "bob") if day < 14 else ("ann",):
            scenario.walk(
                key,
                f"2024-01-{day:02}T10:00",
                total * (9 if (key, day) == ("bob", 1) else 1),
            )
    assert collect_rows(reports.unusual_days(spark, scenario.write(tmp_path))) == [
        ("ann", date(2024, 1, 1), 5701, 0, 5100, 100, 6.01)
    ]


def test_audit_sample_selects_lowest_hashes_per_stratum(spark, tmp_path):
    scenario = Story.family("ann")
    days = [date(2024, 1, day) for day in range(1, 31)]
    for day in days:
        scenario.walk("ann", f"{day}T10:00", 8000)
    sample_df = reports.award_audit_sample(
        spark, scenario.walk("ann", "2024-01-31T10:00", 0).write(tmp_path)
    )
    expected_days = sorted(
        days, key=lambda day: hashlib.sha256(f"ann|{day}".encode()).hexdigest()
    )[:25]
    assert collect_rows(
        sample_df, "activity_date", "points", "stratum_size", "weight"
    ) == [
        *((day, 3, 30, 1.2) for day in sorted(expected_days)),
        (date(2024, 1, 31), -1, 1, 1),
    ]


def test_sharing_rings_transitively_link_keys_with_five_shared_readings_including_non_customers(
    spark, tmp_path
):
    scenario = Story.family("ann", "bob", "cy", "di")
    for day, pair, shared_count in [
        (1, ("ann", "bob"), 5),
        (2, ("bob", "stranger"), 5),
        (3, ("cy", "di"), 4),
    ]:
        for key in pair:
            for hour in range(shared_count):
                scenario.walk(key, f"2024-01-0{day}T1{hour}:00", 2000)
    assert collect_rows(
        networks.device_sharing_rings(spark, scenario.write(tmp_path))
    ) == [("ann", 3, 2, 1, 9)]


def test_restatement_classifies_each_change_type(spark, tmp_path):
    scenario = (
        Story.family("ann", "bob")
        .walk("ann", "2024-01-29T10:00", 11000)
        .walk("bob", "2024-01-29T10:00", 8000)
    )
    scenario.walk("cy", "2024-01-29T10:00", 8000).walk(
        "ann", "2024-01-30T10:00", 8000, -2000
    )
    scenario.walk("ann", "2024-02-01T10:00", 8000)
    scenario.rule("tier_2", 10000, 12500, 6).policy("flat", ["bob", "cy"]).person("cy")
    assert collect_rows(awards.points_restatement(spark, scenario.write(tmp_path))) == [
        ("ann", JAN_29, "rescored", "home", 11000, 5, "home", 11000, 6),
        ("ann", JAN_30, "withdrawn", "home", 8000, 3, None, None, None),
        ("bob", JAN_29, "moved", "home", 8000, 3, "flat", 8000, 3),
        ("cy", JAN_29, "added", None, None, None, "flat", 8000, 3),
    ]


def test_customer_history_merges_simultaneous_changes_and_adds_version_on_resend(
    spark, tmp_path
):
    scenario = (
        Story()
        .person("ann")
        .policy("home", ["ann"])
        .at("2024-02-01")
        .person("ann", gender="M")
    )
    scenario.at("2024-02-01").policy("flat", ["ann"]).person("ann", kind="employer")
    scenario.at("2024-03-01").policy("flat", ["ann"])
    february = datetime(2024, 2, 1)
    march = datetime(2024, 3, 1)
    birth_date = date(1985, 6, 7)
    assert collect_rows(
        customers.customer_history(spark, scenario.write(tmp_path))
    ) == [
        (
            "ann",
            1,
            datetime(2024, 1, 1, 0, 0, 1),
            february,
            1,
            2,
            "F",
            birth_date,
            "home",
        ),
        ("ann", 2, february, march, 3, 4, "M", birth_date, "flat"),
        ("ann", 3, march, None, 3, 6, "M", birth_date, "flat"),
    ]


def test_roster_deduplicates_members_clears_on_empty_list_and_ignores_null_list(
    spark, tmp_path
):
    scenario = (
        Story()
        .policy("home", ["ann", "bob", None])
        .policy("home", ["bob", "ann", "ann"])
        .policy("home", None)
    )
    changes_df = customers.policy_roster_changes(
        spark, scenario.policy("home", ["ann"]).policy("home", []).write(tmp_path)
    )
    assert collect_rows(changes_df, "seq", "person_key", "change") == [
        (1, "ann", "added"),
        (1, "bob", "added"),
        (4, "bob", "removed"),
        (5, "ann", "removed"),
    ]


def test_stale_customers_flags_entity_type_change_or_removal_from_policy(
    spark, tmp_path
):
    source = (
        Story.family("ann", "bob", "cy")
        .person("ann", kind=None)
        .policy("home", ["ann", "cy"])
        .write(tmp_path)
    )
    stale_df = customers.stale_customers(spark, source)
    assert collect_rows(stale_df) == [
        ("ann", "home", True, False),
        ("bob", "home", False, True),
    ]


def test_unmatched_parties_counts_all_their_step_records_as_dropped(spark, tmp_path):
    scenario = (
        Story.family("ann")
        .person("solo")
        .person("firm", kind="employer")
        .policy("work", ["firm", "ghost", None])
    )
    source = scenario.walk("solo", "2024-01-19T10:00", 1, None).write(tmp_path)
    assert collect_rows(customers.unmatched_parties(spark, source)) == [
        ("firm", "not_a_person", 0),
        ("ghost", "unknown_member", 0),
        ("solo", "no_policy", 2),
    ]


def test_cover_overlap_includes_single_day_and_open_ended_but_not_inverted_ranges(
    spark, tmp_path
):
    march_1 = date(2024, 3, 1)
    march_2 = date(2024, 3, 2)
    scenario = (
        Story()
        .policy("a", ["ann", "ann"], start=None, end=march_1)
        .policy("b", ["ann"], start=march_1, end=None)
    )
    scenario.policy("c", ["ann"], start=march_2, end=march_1).policy(
        "D", ["ann"], start=march_2, end=None
    )
    assert collect_rows(cover.overlapping_cover(spark, scenario.write(tmp_path))) == [
        ("ann", "D", "b", march_2, None),
        ("ann", "a", "b", march_1, march_1),
    ]


def test_cover_period_bounds_are_inclusive(spark, tmp_path):
    scenario = Story.family("ann").policy("flat", ["ann"], start=JAN_30, end=FEB_1)
    for day in (JAN_29, JAN_30, FEB_1, "2025-01-01"):
        scenario.walk("ann", f"{day}T10:00", 8000)
    assert collect_rows(
        cover.points_outside_cover(spark, scenario.write(tmp_path))
    ) == [
        ("ann", JAN_29, "flat", 3, "before_start", "home"),
        ("ann", date(2025, 1, 1), "flat", 3, "after_end", None),
    ]


def test_only_otherwise_on_time_readings_are_attributed_to_clock_jump(spark, tmp_path):
    scenario = (
        Story.family("ann", "bob")
        .at("2024-01-10T12:00")
        .walk("ann", "2024-01-10T08:00", 1)
    )
    scenario.walk("bob", "2024-03-01T00:00", 1, 1).walk(
        "stranger", "2030-01-01T00:00", 1
    )
    source = (
        scenario.walk("ann", "2024-01-10T09:00", 1)
        .walk("ann", "2023-11-01T09:00", 1)
        .write(tmp_path)
    )
    assert collect_rows(steps.clock_jumps(spark, source)) == [
        (
            9,
            "bob",
            datetime(2024, 3, 1),
            datetime(2024, 1, 10, 12, 0, 1),
            datetime(2024, 1, 10, 8),
            2,
            1,
        )
    ]


def test_funnel_assigns_first_matching_outcome_to_each_record(spark, tmp_path):
    scenario = (
        Story.family("ann")
        .walk(None, "2024-03-01T10:00", None)
        .walk("stranger", "2024-03-01T10:00", None, 7)
    )
    source = (
        scenario.walk("ann", "2024-03-01T10:00", 100, 8000)
        .walk("ann", "2024-01-01T10:00", 9)
        .write(tmp_path)
    )
    assert collect_rows(
        steps.step_funnel(spark, source), "outcome", "records", "steps", "distinct_keys"
    ) == [
        ("awarded", 1, 8000, 1),
        ("incomplete", 1, 0, 1),
        ("late", 1, 9, 1),
        ("no_key", 1, 0, 0),
        ("not_customer", 1, 7, 1),
        ("zero_points", 1, 100, 1),
    ]


def test_incomplete_rule_record_does_not_close_current_version(spark, tmp_path):
    source = (
        Story()
        .rule("a", 0, 9, 1)
        .rule("a", None, None, None)
        .at("2024-02-01")
        .rule("a", 0, 9, 2)
        .write(tmp_path)
    )
    assert collect_rows(tariffs.rule_history(spark, source)) == [
        (1, "a", 0, 9, 1, datetime(2024, 1, 1), datetime(2024, 2, 1)),
        (3, "a", 0, 9, 2, datetime(2024, 2, 1), None),
    ]


def test_key_id_mismatches_uses_exact_comparison(spark, tmp_path):
    scenario = (
        Story().person("ann").person("").add(ENTITIES, "ann", None, None, None, None)
    )
    source = (
        scenario.add(STEPS, "ann", "Ann", None, 1)
        .add(POLICIES, None, None, None, None, None, [])
        .write(tmp_path)
    )
    assert collect_rows(upkeep.key_id_mismatches(spark, source)) == [
        ("entities", 3, "ann", None, "null_id"),
        ("policies", 5, None, None, "null_key"),
        ("steps", 4, "ann", "Ann", "different"),
    ]


def test_published_metadata_is_keyed_by_id_and_preserves_nulls(spark, tmp_path):
    scenario = (
        Story()
        .rule("a", 0, None, -2)
        .add(POLICIES, "key", "p", FEB_1, None, None, ["é", None, "é"])
    )
    source = scenario.add(ENTITIES, "key", None, 'a"\\', "\t\x1f", None).write(tmp_path)
    policy_json = '{"policyId":"p","effectiveFrom":"2024-02-01","effectiveTo":null,"principal":null,"people":["é",null,"é"]}'
    assert collect_rows(publishing.publish_metadata_feeds(spark, source)) == [
        (
            "entities",
            3,
            None,
            '{"entityId":null,"entityType":"a\\"\\\\","gender":"\\t\\u001F","dateOfBirth":null}',
        ),
        ("policies", 2, "p", policy_json),
        ("steps-points", 1, "a", '{"stepsFrom":0,"stepsTo":null,"points":-2}'),
    ]


@pytest.fixture(scope="module")
def capture(tmp_path_factory) -> str:
    """Write one message per hour, most deliberately malformed, plus one duplicate delivery."""
    payloads = [
        ("steps", '{"dateOfRecording":"2024-01-19T10:00","stepsCount":7}'),
        ("steps", '{"stepsCount":"7"}'),
        ("steps", '{"stepsCount":7.5}'),
        ("entities", '{"nick":{"gender":1}}'),
        ("other", '{"points":null}'),
        ("policies", '{"people":[]}'),
    ]
    rows = [
        (seq, topic, "ann", datetime(2024, 1, 1, seq), payload)
        for seq, (topic, payload) in enumerate(payloads, 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("capture"), {MESSAGES: [*rows, rows[1]]}
    )


def test_strict_load_stops_at_first_invalid_message_per_topic(spark, capture):
    assert collect_rows(messages.strict_feed_check(spark, capture)) == [
        ("entities", 1, 1, 4, "unknown_field", 0, False),
        ("policies", 1, 0, None, None, 1, True),
        ("steps", 3, 2, 2, "bad_value", 1, False),
        ("steps-points", 0, 0, None, None, 0, True),
    ]


def test_schema_drift_lists_top_level_fields_by_json_type(spark, capture):
    drift_rows = collect_rows(messages.payload_field_drift(spark, capture))
    assert [
        (*head, first_seen.hour, last_seen.hour, is_known)
        for *head, first_seen, last_seen, is_known in drift_rows
    ] == [
        ("entities", "nick", "object", 1, 4, 4, False),
        ("other", "points", "null", 1, 5, 5, False),
        ("policies", "people", "array", 1, 6, 6, True),
        ("steps", "dateOfRecording", "string", 1, 1, 1, True),
        ("steps", "stepsCount", "number", 2, 1, 3, True),
        ("steps", "stepsCount", "string", 1, 2, 2, True),
    ]
