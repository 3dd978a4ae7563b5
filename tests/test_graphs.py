"""Connected components, root resolution and shared-device pairs, tested against brute-force results."""

import random
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pytest

from pacemark.operators.graphs import connected_components, resolve_roots
from pacemark.plans.networks import shared_device_pairs
from pacemark.sources.schemas import STEPS
from tests.support import Story, collect_rows


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_connected_components_of_path_star_and_random_graphs(request, session):
    rng = random.Random(5)
    edges = [
        *pairwise(f"path{n:03}" for n in range(300)),
        *(("hub", f"leaf{n}") for n in range(300)),
    ]
    edges += [(f"n{rng.randrange(200)}", f"n{rng.randrange(200)}") for _ in range(120)]
    edges += [("", ""), ("a\0b", "x"), ("a\0c", "y")]
    rng.shuffle(edges)
    components = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    result_df = connected_components(
        request.getfixturevalue(session).createDataFrame(edges, "a string, b string")
    )
    assert collect_rows(result_df) == sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )


def test_resolve_roots_returns_root_and_depth_or_null_for_cycles(spark):
    chain = [(f"n{n:04}", f"n{n - 1:04}") for n in range(1, 1001)]
    special_cases = [
        ("alone", None),
        ("own", "own"),
        ("p", "q"),
        ("q", "p"),
        ("tail", "p"),
    ]
    result_df = resolve_roots(
        spark.createDataFrame(chain + special_cases, "node string, parent string")
    )
    assert collect_rows(result_df, "root", "depth") == [
        ("alone", 0),
        *(("n0000", depth) for depth in range(1, 1001)),
        ("own", 0),
        *[(None, None)] * 3,
    ]


def _build_story_with_readings(readings_by_key: dict) -> Story:
    story = Story()
    for key, readings in readings_by_key.items():
        for reading in readings:
            story.add(
                STEPS,
                key,
                key,
                datetime(2024, 1, 1) + timedelta(hours=8 * reading),
                100,
            )
    return story


def test_shared_device_pairs_match_all_pairs_comparison(spark, tmp_path):
    rng = random.Random(8)
    readings = {
        f"k{n:02}": set(
            rng.choices(range(30), range(30, 0, -1), k=rng.randrange(3, 16))
        )
        for n in range(60)
    }
    expected = [
        (
            a,
            b,
            len(common),
            len({reading // 3 for reading in common}),
            len(common) / len(readings[a] | readings[b]),
        )
        for a, b in combinations(readings, 2)
        if len(common := readings[a] & readings[b]) >= 5
    ]
    assert (
        collect_rows(
            shared_device_pairs(
                spark, _build_story_with_readings(readings).write(tmp_path)
            )
        )
        == expected
    )


def test_readings_shared_by_all_keys_are_counted_without_join_explosion(
    spark, tmp_path
):
    # A self-join of these keys would produce five billion rows per reading.
    readings = {f"k{n}": [0, 1, 2, 3] for n in range(100_000)}
    readings["k1"] = readings["k2"] = [0, 1, 2, 3, 4]
    assert collect_rows(
        shared_device_pairs(spark, _build_story_with_readings(readings).write(tmp_path))
    ) == [("k1", "k2", 5, 2, 1.0)]
