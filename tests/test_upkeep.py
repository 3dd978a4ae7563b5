"""Test the on-disk output of incremental loads, compaction and erasure."""

from datetime import date

import pytest

from pacemark.plans.incremental import merge_new_steps
from pacemark.plans.upkeep import compact_metadata_feeds, erase_tombstoned_keys
from pacemark.programme import Programme
from pacemark.sources.files import HadoopFolder
from pacemark.sources.inputs import read_table
from pacemark.sources.schemas import ENTITIES, POLICIES, STEPS
from pacemark.sources.store import Store
from tests.support import Story, assert_matches_duckdb, collect_rows, collect_values


def test_incremental_load_upserts_and_deletes_only_in_affected_partitions(
    spark, tmp_path
):
    story = Story.family("ann", "bob")
    output_dir = str(tmp_path / "out")

    def run_incremental_load():
        points_df = merge_new_steps(spark, story.write(tmp_path / "in"), output_dir)
        return [
            (key, day.day, points)
            for key, day, points in collect_rows(
                points_df, "person_key", "activity_date", "points"
            )
        ]

    for day in (1, 2, 3):
        story.walk("ann", f"2024-01-0{day}T10:00", 8000)
    story.walk("bob", "2024-01-02T10:00", 8000)
    assert run_incremental_load() == [
        ("ann", 1, 3),
        ("ann", 2, 3),
        ("ann", 3, 3),
        ("bob", 2, 3),
    ]
    first_day, original_partition = min(
        Store(spark, output_dir).parts("daily_points").items()
    )

    story.walk("ann", "2024-01-02T11:00", 3000).walk("ann", "2024-01-03T11:00", -2000)
    assert run_incremental_load() == [("ann", 1, 3), ("ann", 2, 5), ("bob", 2, 3)]

    story.walk("ann", "2024-01-03T12:00", 7000)
    for _ in range(2):
        assert run_incremental_load() == [
            ("ann", 1, 3),
            ("ann", 2, 5),
            ("ann", 3, 8),
            ("bob", 2, 3),
        ]
        assert Store(spark, output_dir).version == 3
    assert (
        Store(spark, output_dir).parts("daily_points")[first_day] == original_partition
    )


def test_interrupted_load_can_be_rerun(spark, tmp_path, monkeypatch):
    story = Story.family("ann").walk("ann", "2024-01-01T10:00", 8000)
    output_dir = str(tmp_path / "out")
    merge_new_steps(spark, story.write(tmp_path / "in"), output_dir)
    input_dir = story.walk("ann", "2024-01-01T11:00", 3000).write(tmp_path / "in")

    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(HadoopFolder, "create", raise_disk_full)
        merge_new_steps(spark, input_dir, output_dir)
    assert collect_rows(
        Store(spark, output_dir).read("daily_points"), "activity_date", "steps"
    ) == [(date(2024, 1, 1), 8000)]
    assert collect_values(merge_new_steps(spark, input_dir, output_dir), "steps") == [
        11000
    ]


def test_compaction_preserves_points_and_is_idempotent(spark, awkward, tmp_path):
    compacted_df = compact_metadata_feeds(spark, awkward, str(tmp_path))
    programme = Programme(
        lambda feed: read_table(
            spark, awkward if feed is STEPS else str(tmp_path), feed
        )
    )
    assert_matches_duckdb(programme.customers, "customers_current", awkward)
    assert_matches_duckdb(programme.daily_points, "daily_points", awkward)
    assert collect_rows(compact_metadata_feeds(spark, str(tmp_path))) == collect_rows(
        compacted_df
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_erasure_removes_only_tombstoned_keys(request, session, awkward, tmp_path):
    spark = request.getfixturevalue(session)
    erased_keys = set(
        collect_values(
            erase_tombstoned_keys(spark, awkward, str(tmp_path)), "person_key"
        )
    )
    assert erased_keys
    for feed in (ENTITIES, STEPS):
        expected_rows = [
            row
            for row in collect_rows(read_table(spark, awkward, feed))
            if erased_keys.isdisjoint({row[1], row[3]})
        ]
        assert collect_rows(read_table(spark, str(tmp_path), feed)) == expected_rows
    assert collect_rows(read_table(spark, str(tmp_path), POLICIES)) == [
        (
            *other_fields,
            None if principal in erased_keys else principal,
            members and [key for key in members if key not in erased_keys],
        )
        for *other_fields, principal, members in collect_rows(
            read_table(spark, awkward, POLICIES)
        )
    ]
