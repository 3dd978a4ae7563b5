"""Generators for small synthetic tables with many ties, nulls, hot keys and boundary values."""

import json
import random
from datetime import date, datetime, timedelta

from pacemark.sources.schemas import (
    AUDITS,
    DRAFTS,
    ENTITIES,
    FEEDS,
    MESSAGES,
    PARTNER_STEPS,
    POLICIES,
    RULES,
    STEPS,
)
from tests.support import MAX_INT

# The last two sort differently in UTF-8 and UTF-16.
EDGE_CASE_KEYS = [
    "",
    " ",
    "null",
    "ann",
    "Ann",
    "ann ",
    'q"\\',
    "tab\t\x1f",
    "é",
    "é",
    "～",
    "\U0001f6b6",
]
KEYS = ["hot", *EDGE_CASE_KEYS, *(f"m{n}" for n in range(14))]
CHAINED_KEYS = [f"link{n}" for n in range(40)]
START_TIME = datetime(2024, 1, 25)
TIER_BOUNDS = [-500, 0, 1000, 3000, 5000, 8000, 12000, 20000]
BIRTH_DATES = [
    date(1984, 2, 29),
    date(1994, 3, 1),
    date(1974, 2, 28),
    date(2024, 3, 5),
    date(1500, 1, 1),
    None,
]


def generate_edge_case_tables(seed: int) -> dict:
    """Generate rows for every input table."""
    rng = random.Random(seed)
    records = {
        ENTITIES: _generate_entities(rng),
        POLICIES: _generate_policies(rng),
        STEPS: _steps(rng),
        RULES: _rules(rng),
    }
    tables = {feed: _assign_seq(rng, rows) for feed, rows in records.items()}
    tables[MESSAGES] = _generate_messages(rng, records)
    drafts = [
        (rng.choice(["lean", "Lean", "rich"]), key, *rule)
        for key, _, *rule in _rules(rng)
    ]
    drafts.append(("unfinished", "a", 0, None, 4))
    tables[DRAFTS] = [(seq, *draft) for seq, draft in enumerate(drafts)]
    tables[PARTNER_STEPS] = _assign_seq(rng, _steps(rng))
    verdicts = ["faked", "genuine", "genuine", "Faked", "", None]
    tables[AUDITS] = _assign_seq(
        rng,
        [
            (key, _random_arrival_time(rng), rng.choice(verdicts))
            for key in [*KEYS, None] * 2
        ],
    )
    return tables


def _maybe_replace(rng, value, replacement=None, chance=0.06):
    return replacement if rng.random() < chance else value


def _random_arrival_time(rng, days: int = 100) -> datetime:
    """Return a time on a 12-hour grid, or a microsecond off it, so that ties and exact gaps are common."""
    return START_TIME + timedelta(
        hours=12 * rng.randrange(2 * days), microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _assign_seq(rng, rows: list) -> list:
    """Assign each row a seq in approximate arrival order, starting below zero and with very large gaps."""
    rows = sorted(rows, key=lambda row: row[1] + timedelta(hours=rng.uniform(0, 20)))
    seq, numbered = -(2**45), []
    for row in rows:
        seq += rng.choice([1, 1, 7, 2**44])
        numbered.append((seq, *row))
    rng.shuffle(numbered)
    return numbered


def _generate_entities(rng) -> list:
    rows = []
    for key in [*KEYS[:-2], *rng.choices([*KEYS[:-1], None], k=40), *["hot"] * 30]:
        entity_type = _maybe_replace(
            rng, "person", rng.choice(["Person", "employer", None]), 0.15
        )
        entity_id = _maybe_replace(rng, key, rng.choice([None, "ann"]), 0.4)
        values = (
            entity_id,
            entity_type,
            rng.choice(["F", "M", "f ", None]),
            rng.choice(BIRTH_DATES),
        )
        rows.append(
            (
                key,
                _random_arrival_time(rng, rng.choice([5, 40, 100])),
                *_maybe_replace(rng, values, [None] * 4, 0.12),
            )
        )
    return rows


def _generate_policies(rng) -> list:
    def random_date():
        return _maybe_replace(
            rng, START_TIME.date() + timedelta(days=10 * rng.randrange(10)), chance=0.3
        )

    rows = []
    for _ in range(70):
        key = _maybe_replace(rng, rng.choice(["big", rng.choice(EDGE_CASE_KEYS)]))
        members = _maybe_replace(
            rng,
            rng.choices(
                [*KEYS[:-4], *KEYS[-2:], *["hot"] * 8, None], k=rng.randrange(6)
            ),
        )
        policy_id = _maybe_replace(rng, key, chance=0.2)
        rows.append(
            (
                key,
                _random_arrival_time(rng, rng.choice([5, 40, 100])),
                policy_id,
                random_date(),
                random_date(),
                rng.choice(KEYS),
                members,
            )
        )
    for member, principal in zip(
        CHAINED_KEYS, [*CHAINED_KEYS[1:], "outsider"], strict=True
    ):
        rows.append((member, START_TIME, member, None, None, None, [principal]))
        rows.append(
            (
                member,
                START_TIME + timedelta(days=2),
                member,
                None,
                None,
                principal,
                [member],
            )
        )
    for member, principal in [
        ("c0", "c1"),
        ("c1", "c2"),
        ("c2", "c3"),
        ("c3", "c1"),
        ("d0", "d1"),
        ("d1", "d0"),
    ]:
        rows.append((None, START_TIME, None, None, None, principal, [member]))
    return rows


def _steps(rng) -> list:
    delays = [
        timedelta(hours=hours)
        for hours in (0, 0, 0, 3, 9.5, 21.5, 24, -24, -25, 72, 696, 720, 744, 1500)
    ]
    counts = [0, 1, -1, -1000, 500, 1000, 1000, 2000, 3000, 3001, 5000, 8000]
    rows = [
        (
            "hot",
            START_TIME + timedelta(days=80),
            "hot",
            START_TIME + timedelta(days=114),
            4000,
        )
    ]
    rows.append(
        ("stranger", START_TIME + timedelta(days=3), None, datetime(2038, 1, 19), 10)
    )
    rows.append(
        ("stranger", START_TIME + timedelta(days=90), None, datetime(2038, 1, 19), 10)
    )
    for _ in range(900):
        key = _maybe_replace(
            rng,
            rng.choice(["hot", rng.choice(KEYS), rng.choice(KEYS[:8])]),
            chance=0.02,
        )
        arrival = _random_arrival_time(rng)
        recorded_at = _maybe_replace(
            rng,
            arrival - rng.choice(delays),
            datetime(1969, 12, 31, 23, 59, 59, 999_500),
            0.01,
        )
        count = _maybe_replace(
            rng, rng.choice(counts), rng.choice([MAX_INT, None]), 0.03
        )
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            rows.append(
                (
                    key,
                    arrival,
                    _maybe_replace(rng, key, rng.choice(KEYS)),
                    _maybe_replace(rng, recorded_at),
                    count,
                )
            )
            arrival += timedelta(hours=rng.choice([0, 12, 240]))
    for key_group, num_readings in [
        (KEYS, 3),
        (KEYS[5:9], 7),
        (KEYS[8:12], 2),
        (KEYS[14:20], 1),
        (KEYS[17:22], 1),
    ]:
        for _ in range(num_readings):
            timestamp, count = _random_arrival_time(rng), rng.randrange(1, 9000)
            rows += [(key, timestamp, key, timestamp, count) for key in key_group]
    return rows


def _rules(rng) -> list:
    base_tiers = zip(
        TIER_BOUNDS[1:], TIER_BOUNDS[2:], [0, 3, 8, 5, 8, 10], strict=False
    )
    rows = [(f"step_{8 + n}", START_TIME, *rule) for n, rule in enumerate(base_tiers)]
    for _ in range(18):
        low = rng.choice(TIER_BOUNDS)
        high = rng.choice([low, low - 100, low + 1, low + 1000, low + 4000])
        low, high = _maybe_replace(
            rng,
            (low, high),
            rng.choice([(20000, MAX_INT), (-MAX_INT - 1, -1000)]),
            0.15,
        )
        key = _maybe_replace(rng, rng.choice(EDGE_CASE_KEYS))
        rows.append(
            (
                key,
                _random_arrival_time(rng),
                low,
                _maybe_replace(rng, high),
                rng.choice([-3, -2, 0, 2, 8, 9]),
            )
        )
    return rows


def _generate_messages(rng, records: dict) -> list:
    rows = []
    for feed in FEEDS:
        for key, arrival, *values in records[feed]:
            json_fields = {
                field.member: value
                for field, value in zip(feed.fields, values, strict=True)
            }
            rows.append(
                (
                    key,
                    arrival,
                    _maybe_replace(rng, feed.topic, "Steps", 0.01),
                    _generate_payload(rng, json_fields),
                )
            )
    messages = [
        (seq, topic, key, arrival, payload)
        for seq, key, arrival, topic, payload in _assign_seq(rng, rows)
    ]
    return messages + rng.choices(messages, k=100) + messages[:1] * 50


def _generate_payload(rng, json_fields: dict) -> str | None:
    """Serialize a record as JSON with random formatting, occasionally corrupting it on purpose."""
    if rng.random() < 0.04:
        json_fields[rng.choice([*json_fields, "extra"])] = rng.choice(
            [True, 1.5, "7", [1], {"a": 1}, 2**31, "2023-02-29"]
        )
    format_options = rng.choice(
        [{"separators": (",", ":")}, {"indent": 1, "sort_keys": True}]
    )
    text = json.dumps(
        json_fields,
        default=lambda value: value.isoformat(),
        ensure_ascii=rng.random() < 0.3,
        **format_options,
    )
    return _maybe_replace(
        rng,
        text,
        rng.choice([None, " null ", "", text[:-1], f"[{text}]", text + text]),
        0.03,
    )
