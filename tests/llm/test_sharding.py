from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from pacemark.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_edge_case_documents,
    generate_documents,
)


def size(text):
    return len((text or "").encode()) + 1


def shard_and_validate(spark, docs, num_shards):
    """Assign shards, check that all rows are preserved and slots are contiguous, and return the rows by shard."""
    rows = assign_shards(
        create_df(spark, docs).withColumn("slot", lit("old")), num_shards
    ).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(docs) and all(
        row.key == row.row == "extra" for row in rows
    )
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert rows_by_shard.keys() <= set(range(num_shards))
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )
    return rows_by_shard


@pytest.mark.parametrize(
    "copied", ["one text that a third of all the rows in the table have", None]
)
def test_shards_are_balanced_despite_duplicate_skew(spark, copied):
    docs = generate_documents(4000, longest=20) + [
        (10_000 + n, copied, "a") for n in range(2000)
    ]
    mean_shard_size = sum(size(text) for _, text, _ in docs) / 8
    shard_sizes = [
        sum(size(row.text) for row in rows)
        for rows in shard_and_validate(spark, docs, 8).values()
    ]
    assert shard_sizes == pytest.approx([mean_shard_size] * 8, rel=0.01)


def test_small_duplicate_groups_are_colocated_regardless_of_input_order(spark):
    docs = [
        (3 * n + copy, f"{n} {text}", "a")
        for n, text, _ in generate_documents(1500, 10)
        for copy in range(3)
    ]
    rows_by_shard = shard_and_validate(spark, docs, 3)
    assert (
        sum(len({row.text for row in rows}) for rows in rows_by_shard.values()) == 1500
    )
    reordered_df = assign_shards(create_df(spark, docs[::-1], partitions=1), 3).select(
        "doc_id", "shard", "slot"
    )
    assert to_multiset(reordered_df) == to_multiset(
        (row.doc_id, row.shard, row.slot)
        for rows in rows_by_shard.values()
        for row in rows
    )


@pytest.mark.parametrize(
    ("docs", "shards"),
    [
        (generate_edge_case_documents(), 20),
        (generate_edge_case_documents(), 1),
        ([], 4),
    ],
)
def test_sharding_handles_edge_case_rows_and_empty_input(spark, docs, shards):
    shard_and_validate(spark, docs, shards)


def test_output_is_partitioned_by_shard(spark, tmp_path):
    sharded_df = assign_shards(
        create_df(spark, generate_documents(50)).select("doc_id", "text"), 2
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "out" / "shard=1"))
    ) == to_multiset(sharded_df.filter("shard = 1").drop("shard"))
