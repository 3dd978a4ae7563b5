"""Range-partition a table by key using size-weighted sampling.

Sampling only proposes splitters (range boundaries). Exact range statistics are then computed over all rows,
and oversized ranges are sampled and split again. Only a few dozen keys per range are collected to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from pacemark.operators.skew import get_shuffle_partitions
from pacemark.sources.files import stash

_SAMPLES_PER_PART = 32
_RANGES_PER_PARTITION = 4
_MAX_TASK_RANGES = 16_384


@dataclass(frozen=True)
class KeyRanges:
    """Non-empty key ranges in ascending order, with their minimum and maximum keys, total sizes and row counts."""

    lows: np.ndarray
    highs: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of the range containing each key."""
        return np.searchsorted(self.lows[1:], keys, "right")

    def look_up(self, key: Column, **lookup_tables: np.ndarray) -> Column:
        """Return a struct of the key's range index (``number``) and that range's value in each integer lookup table."""
        return _lookup_by_range(self.lows[1:], key, lookup_tables)


def find_ranges(
    keyed_df: DataFrame,
    split_count_fn: Callable[[KeyRanges], np.ndarray],
    group_bits: int = 0,
) -> KeyRanges:
    """Split rows into key ranges until ``split_count_fn`` returns one for every range.

    Rows must have a bigint ``key`` and a positive ``size``. Keys that differ only in their lowest ``group_bits`` form
    a group, which is split only once it is alone in a range that is still oversized. A single key is never split.
    The result is independent of row order.
    """
    key_stats_df = stash(
        keyed_df.groupBy("key").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
    )
    ranges = _compute_range_stats(key_stats_df, lit(0))
    while len(ranges.lows):
        split_counts = np.where(ranges.lows < ranges.highs, split_count_fn(ranges), 1)
        if (split_counts <= 1).all():
            break
        splitters = np.unique(
            np.concatenate(
                [
                    ranges.lows,
                    *_sample_splitters(key_stats_df, ranges, split_counts, group_bits),
                ]
            )
        )
        ranges = _compute_range_stats(
            key_stats_df, _lookup_by_range(splitters, col("key"), {})["number"]
        )
    return ranges


def task_sized_parts(spark: SparkSession, ranges: KeyRanges) -> np.ndarray:
    """Return each range's split count so that every shuffle task gets several ranges, by both size and row count."""
    target_ranges = min(
        get_shuffle_partitions(spark) * _RANGES_PER_PARTITION, _MAX_TASK_RANGES
    )
    load = target_ranges * np.maximum(
        ranges.sizes / ranges.sizes.sum(), ranges.rows / ranges.rows.sum()
    )
    return np.where(
        (load > 2) & (ranges.rows > _SAMPLES_PER_PART), np.ceil(load), 1
    ).astype(np.int64)


def _compute_range_stats(key_stats_df: DataFrame, range_index: Column) -> KeyRanges:
    range_stats_df = key_stats_df.groupBy(range_index.alias("number")).agg(
        F.min("key"), F.max("key"), F.sum("size"), F.sum("rows")
    )
    return KeyRanges(
        *(
            column.to_numpy()
            for column in range_stats_df.toArrow().sort_by("number").columns[1:]
        )
    )


def _sample_splitters(
    key_stats_df: DataFrame,
    ranges: KeyRanges,
    split_counts: np.ndarray,
    group_bits: int,
) -> Iterator[np.ndarray]:
    """Yield size-weighted quantiles of sampled keys for each range with a split count above one."""
    # Each key is sampled with probability size / stride, so a sampled key has a weight of at least one stride.
    strides = np.where(
        split_counts > 1,
        np.maximum(ranges.sizes // (split_counts * _SAMPLES_PER_PART), 1),
        0,
    )
    sample = (
        key_stats_df.withColumn(
            "stride", ranges.look_up(col("key"), stride=strides)["stride"]
        )
        .filter("pmod(xxhash64(key), nullif(stride, 0)) < size")
        .selectExpr("key", "greatest(size, stride) AS weight")
        .toArrow()
        .sort_by("key")
    )
    sampled_keys = sample["key"].to_numpy()
    weights = sample["weight"].to_numpy()
    for low, high, count in zip(
        ranges.lows[split_counts > 1],
        ranges.highs[split_counts > 1],
        split_counts[split_counts > 1],
        strict=True,
    ):
        in_range = slice(
            np.searchsorted(sampled_keys, low),
            np.searchsorted(sampled_keys, high, "right"),
        )
        candidates = np.append(sampled_keys[in_range], high)
        cum_weights = np.cumsum(np.append(weights[in_range], 1))
        quantiles = candidates[
            np.searchsorted(
                cum_weights, cum_weights[-1] * (np.arange(1, count) / count)
            )
        ]
        shift = group_bits if low >> group_bits != high >> group_bits else 0
        groups, quantile_counts = np.unique(quantiles >> shift, return_counts=True)
        # Isolate a group that spans several quantiles, or starts the range, by also adding a splitter after it.
        isolated_groups = groups[
            ((quantile_counts > 1) | (groups == low >> shift))
            & (groups < high >> shift)
        ]
        yield np.append(groups, isolated_groups + 1) << shift


def _lookup_by_range(
    splitters: np.ndarray, key: Column, lookup_tables: dict[str, np.ndarray]
) -> Column:
    field_names = ["number", *lookup_tables]

    def search_ranges(keys: pa.Array) -> pa.Array:
        range_indices = np.searchsorted(splitters, keys.to_numpy(), "right")
        return pa.StructArray.from_arrays(
            [
                range_indices,
                *(table[range_indices] for table in lookup_tables.values()),
            ],
            field_names,
        )

    return arrow_udf(
        search_ranges, ", ".join(f"{name} bigint" for name in field_names)
    )(key)
