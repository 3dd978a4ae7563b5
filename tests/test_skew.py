"""Test that splitting skewed keys redistributes rows without changing results."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from pacemark.operators import skew
from pacemark.operators.ranges import range_join
from pacemark.operators.skew import BLOCK_COLUMN, SkewSplitter, lookup_join, tiled_join

LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(-40, 40)


@pytest.fixture(scope="module")
def events(strained):
    rng = random.Random(3)
    rows = [
        (
            seq,
            rng.choice(["hot", None, f"k{rng.randrange(60)}"]),
            rng.randrange(3),
            rng.choice([None, seq % 17]),
        )
        for seq in rng.sample(range(-(10**12), 10**12), 600)
    ]
    return strained.createDataFrame(
        rows, "seq bigint, key string, day int, value int"
    ).checkpoint()


@pytest.mark.parametrize(
    ("keys", "within"),
    [(["key"], []), (["key"], ["day"]), (["key", "day"], []), ([], [])],
)
def test_skew_split_scan_matches_standard_window(events, keys, within):
    splitter = SkewSplitter(events, keys, ["seq"])
    actual_df = splitter.scan(
        events,
        within,
        total=skew.running_sum("value"),
        best=skew.preceding_max("value"),
        opening=skew.running_first("value"),
        known=skew.running_last("value"),
        before=skew.previous_non_null("value"),
        after=skew.next_value("seq"),
    )
    window = f"PARTITION BY {', '.join([*keys, *within, 'true'])} ORDER BY seq"
    preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected_df = events.selectExpr(
        "*",
        f"sum(value) OVER ({window})",
        f"max(value) OVER ({preceding_window})",
        f"first(value, true) OVER ({window})",
        f"last(value, true) OVER ({window})",
        f"last(value, true) OVER ({preceding_window})",
        f"lead(seq) OVER ({window})",
    )
    assert splitter.mark(events).select(BLOCK_COLUMN).distinct().count() > 8
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(strained, events, how):
    lookup_df = strained.sql(
        "VALUES ('hot', 1), ('hot', 2), ('k1', 3), (NULL, 4), ('absent', 5) AS t(key, label)"
    )
    joined_df = lookup_join(events, lookup_df, ["key"], ["seq"], how)
    assert Counter(joined_df.collect()) == Counter(
        events.join(lookup_df, "key", how).collect()
    )


def test_hot_key_with_identical_timestamps_is_split_evenly(spark):
    df = spark.range(1_800_000).selectExpr(
        "id * id AS seq",
        "IF(id % 3 = 0, 'hot', string(id % 50000)) AS key",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00.000123' AS arrival_ts",
    )
    block_sizes_df = (
        SkewSplitter(df, ["key"], ["arrival_ts", "seq"])
        .mark(df)
        .groupBy("key", BLOCK_COLUMN)
        .count()
    )
    max_block_size, split_keys = block_sizes_df.selectExpr(
        "max(count)", f"collect_set(key) FILTER (WHERE {BLOCK_COLUMN} > 0)"
    ).first()
    assert max_block_size < 1_800_000 / 16
    assert split_keys == ["hot"]


def test_thousands_of_split_points_keep_plan_small_and_sums_exact(strained):
    session = strained.newSession()
    session.conf.set(skew.MIN_BLOCK_ROWS_CONF, 2)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 20_000)
    df = session.range(100_000).selectExpr("id AS seq", "string(id DIV 90000) AS key")
    splitter = SkewSplitter(df, ["key"], ["seq"])
    marked_df = splitter.mark(df)
    session.conf.set("spark.sql.shuffle.partitions", 8)
    assert marked_df.select(BLOCK_COLUMN).distinct().count() > 20_000
    assert (
        splitter.scan(df, n=skew.running_sum("1"))
        .filter("n != seq % 90000 + 1")
        .isEmpty()
    )
    assert splitter.join(df, session.sql("SELECT '0' AS key"), "semi").count() == 90_000


def test_tiled_join_distributes_single_key_across_partitions(spark):
    df = spark.range(2_000).selectExpr("id", "id DIV 2000 AS key", "2000 AS size")
    pairs_df = tiled_join(
        df, df.withColumnRenamed("id", "other"), ["key"], "size", "id"
    )
    partition_sizes = [
        row[1] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_000**2
    assert max(partition_sizes) < sum(partition_sizes) / 3


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    points=st.lists(LONGS, max_size=30),
    intervals=st.lists(st.tuples(LONGS, LONGS), max_size=30),
)
def test_range_join_matches_filtered_cross_join(spark, points, intervals):
    joined_df = range_join(
        spark.createDataFrame([(point,) for point in points], "point bigint"),
        spark.createDataFrame(intervals, "low bigint, high bigint"),
        "point",
        "low",
        "high",
    )
    expected = [
        (point, low, high)
        for point in points
        for low, high in intervals
        if low <= point <= high
    ]
    assert Counter(joined_df.collect()) == Counter(expected)
