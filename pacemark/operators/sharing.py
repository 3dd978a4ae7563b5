"""Find pairs of keys that report the same readings, without a full self-join on the reading.

Two exact optimizations keep high-frequency readings from making the join quadratic:

* Readings with the same set of reporters are merged into one weighted bundle, so a tracker that
  feeds many accounts generates each pair once, not once per reading.
* Keys with ``n`` readings in common still have one in common when each excludes its ``n - 1``
  most frequent (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). Held-back bundles generate
  no candidate pairs; they are only looked up for the candidates that other bundles generated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pacemark.operators.frames import union
from pacemark.operators.skew import lookup_join, tiled_join
from pacemark.sources.files import materialize, stash

PAIR_COLUMNS = ("key_a", "key_b")
READING_COLUMNS = ["recorded_at", "steps_count"]

# Bundles with at most this many reporters produce no more pairs than rows, so they skip the prefix filter.
_SMALL_BUNDLE_REPORTERS = 3


def get_distinct_readings(steps_df: DataFrame) -> DataFrame:
    """Return the distinct readings with a positive step count for each key."""
    valid_df = steps_df.filter(
        "record_key IS NOT NULL AND recorded_at IS NOT NULL AND steps_count > 0"
    )
    return valid_df.select("record_key", *READING_COLUMNS).distinct()


def find_sharing_pairs(readings_df: DataFrame, min_shared: int) -> DataFrame:
    """Return the pairs of keys that have at least ``min_shared`` readings in common.

    Expects the output of ``get_distinct_readings``. Each pair includes its ``shared_readings`` and ``shared_days`` counts.
    """
    key_bundles_df = materialize(
        lookup_join(
            readings_df,
            _bundle_by_reporters(readings_df),
            READING_COLUMNS,
            ["record_key"],
        ).selectExpr(
            "record_key",
            "struct(recorded_at, steps_count) AS bundle",
            "reporters",
            "weight",
            "days",
        )
    )
    held_back_df = materialize(_select_largest_bundles(key_bundles_df, min_shared - 1))
    if held_back_df.isEmpty():
        shared_df = _generate_key_pairs(key_bundles_df)
    else:
        candidates_df = materialize(
            _generate_key_pairs(
                key_bundles_df.join(held_back_df, ["record_key", "bundle"], "anti")
            )
        )
        shared_df = union(
            candidates_df,
            _match_held_back_bundles(candidates_df, held_back_df, key_bundles_df),
        )
    return (
        shared_df.selectExpr(*PAIR_COLUMNS, "inline(days)")
        .groupBy(*PAIR_COLUMNS)
        .agg(
            expr("sum(readings) AS shared_readings"),
            expr("count(DISTINCT day) AS shared_days"),
        )
        .filter(f"shared_readings >= {min_shared}")
    )


def _select_largest_bundles(key_bundles_df: DataFrame, max_readings: int) -> DataFrame:
    """Select each key's bundles with the most reporters, up to a cumulative weight of ``max_readings``."""
    window_spec = "PARTITION BY record_key ORDER BY reporters DESC, bundle"
    return (
        key_bundles_df.filter(f"reporters > {_SMALL_BUNDLE_REPORTERS}")
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS crowd_rank")
        .filter(f"crowd_rank <= {max_readings}")
        .selectExpr("*", f"sum(weight) OVER ({window_spec}) AS withheld")
        .filter(f"withheld <= {max_readings}")
        .select("record_key", "bundle")
    )


def _generate_key_pairs(key_bundles_df: DataFrame) -> DataFrame:
    """Self-join on the bundle, returning one row per bundle and pair of its keys."""
    left_df = key_bundles_df.selectExpr(
        "record_key AS key_a", "bundle", "reporters", "days"
    )
    right_df = key_bundles_df.selectExpr("record_key AS key_b", "bundle", "reporters")
    return (
        tiled_join(left_df, right_df, ["bundle"], "reporters", "key_a")
        .filter("key_a < key_b")
        .select(*PAIR_COLUMNS, "days")
    )


def _match_held_back_bundles(
    pairs_df: DataFrame, held_back_df: DataFrame, key_bundles_df: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared bundle that was held back for either key."""
    both_directions = "stack(2, key_a, key_b, key_b, key_a) AS (record_key, other)"
    directed_pairs_df = (
        pairs_df.select(*PAIR_COLUMNS)
        .distinct()
        .selectExpr(*PAIR_COLUMNS, both_directions)
    )
    probe_df = materialize(
        lookup_join(directed_pairs_df, held_back_df, ["record_key"], ["other"])
    )
    lookup_df = key_bundles_df.selectExpr("record_key AS other", "bundle", "days")
    return (
        lookup_join(probe_df, lookup_df, ["other", "bundle"], ["record_key"])
        .select(*PAIR_COLUMNS, "bundle", "days")
        .distinct()
    )


def _bundle_by_reporters(readings_df: DataFrame) -> DataFrame:
    """Return a representative reading and daily reading counts for each set of two or more reporters.

    A set is identified by its size and a 128-bit fingerprint, so its members are never collected.
    """
    fingerprint_cols = ["reporters", "low_bits", "high_bits"]
    return stash(
        readings_df.groupBy(*READING_COLUMNS)
        .agg(
            expr("count(*) AS reporters"),
            expr("bit_xor(xxhash64(1, record_key)) AS low_bits"),
            expr("bit_xor(xxhash64(2, record_key)) AS high_bits"),
        )
        .filter("reporters > 1")
        .groupBy(*fingerprint_cols, expr("CAST(recorded_at AS DATE) AS day"))
        .agg(
            expr("count(*) AS readings"),
            expr("min(struct(recorded_at, steps_count)) AS sample"),
        )
        .groupBy(*fingerprint_cols)
        .agg(
            expr("min(sample) AS sample"),
            expr("sum(readings) AS weight"),
            expr("collect_list(struct(day, readings)) AS days"),
        )
        .select("sample.*", "reporters", "weight", "days")
    )
