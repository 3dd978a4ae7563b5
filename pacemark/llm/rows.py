"""Helpers for processing documents as narrow keyed rows and joining the results back to the full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, to_json, xxhash64

from pacemark.sources.files import stash


def row_key() -> Column:
    """Build a compact join ``key`` shared only by exact duplicate rows, even if ids are null or not unique.

    Keys sort by ``doc_id``, nulls last.
    """
    metadata_json = to_json(struct("*").dropFields("text"))
    key = struct(isnull("doc_id"), col("doc_id"), xxhash64("text", metadata_json))
    # Match the type the key has once materialized. Otherwise a join would add a cast and trigger another shuffle.
    return key.cast("struct<unnamed: boolean, doc_id: bigint, content: bigint>").alias(
        "key"
    )


def distinct_keyed_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and return each ``key`` with its columns nested in ``row`` to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row")).dropDuplicates(["key"])


def join_skewed(
    skewed_df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``skewed_df``, which may contain a hot key, to a ``lookup_df`` with one row per key.

    Adaptive query execution only splits a skewed partition if both sides come directly from a shuffle,
    which an aggregate does not, so the lookup table is materialized first.
    """
    return skewed_df.join(stash(lookup_df), on, how)
