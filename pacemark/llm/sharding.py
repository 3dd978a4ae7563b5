"""Partition documents into shards of nearly equal size using sampled range boundaries.

A document's key is a hash of its text followed by a hash of its id, so shards are well shuffled and
identical texts are adjacent. Each shard consists of many small, consecutive key ranges, and slots are
numbered per range, so no task has to hold a whole shard.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    row_number,
    struct,
)

from pacemark.llm.splitters import KeyRanges, find_ranges, task_sized_parts

_ID_BITS = 24
_MAX_BOUNDARY_SPLITS = 32


def document_bytes() -> Column:
    """Return the document size: the byte length of its text plus one for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def assign_shards(docs: DataFrame, shards: int, tolerance: float = 0.01) -> DataFrame:
    """Add a zero-based ``shard`` and a zero-based, contiguous ``slot`` within that shard to each row of ``docs``.

    A shard's total ``document_bytes`` differs from the mean by at most ``tolerance`` times the mean, or by the size of
    the largest document if that is greater. Identical texts share a shard unless there are too many of them to meet
    that bound or to fit in one task.

    Null text is treated as empty and a null id as an ordinary id. Rows with the same id and text are all retained,
    count as one document and get adjacent slots. Apart from the order of such duplicates, the result is independent
    of input order. Empty input returns no rows. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    key = expr(
        f"shiftleft(xxhash64(nvl(text, '')), {_ID_BITS}) | pmod(xxhash64(doc_id), {1 << _ID_BITS})"
    )

    def compute_split_counts(ranges: KeyRanges) -> np.ndarray:
        starts, ends = _compute_shard_extents(ranges, shards)
        crosses_boundary = np.floor(starts) + 1 < ends
        tolerance_ratio = np.ceil((ends - starts) / tolerance).astype(np.int64)
        boundary_splits = np.where(
            crosses_boundary & (tolerance_ratio > 1),
            np.minimum(4 * tolerance_ratio, _MAX_BOUNDARY_SPLITS),
            1,
        )
        return np.maximum(boundary_splits, task_sized_parts(docs.sparkSession, ranges))

    ranges = find_ranges(
        docs.select(key.alias("key"), document_bytes().alias("size")),
        compute_split_counts,
        _ID_BITS,
    )
    shard_by_range = np.minimum(
        np.mean(_compute_shard_extents(ranges, shards), axis=0).astype(np.int64),
        shards - 1,
    )
    row_offsets = np.cumsum(ranges.rows) - ranges.rows
    first_slots = (
        row_offsets - row_offsets[np.searchsorted(shard_by_range, shard_by_range)]
    )

    range_info = ranges.look_up(
        col("key"), shard=shard_by_range, first_slot=first_slots
    )
    rank = row_number().over(Window.partitionBy("number").orderBy("key", "row.doc_id"))
    return (
        docs.drop("shard", "slot")
        .select(struct("*").alias("row"), key.alias("key"))
        .withColumn("place", range_info)
        .select("row", "key", "place.*")
        .select(
            "row.*",
            col("shard").cast("int"),
            (col("first_slot") + rank - 1).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of ``assign_shards`` to a new ``folder`` as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        folder, partitionBy="shard"
    )


def _compute_shard_extents(
    ranges: KeyRanges, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each range's start and end offsets, in units of the mean shard size."""
    bounds = np.append(0, np.cumsum(ranges.sizes))
    bounds = bounds / max(bounds[-1], 1) * shards
    return bounds[:-1], bounds[1:]
