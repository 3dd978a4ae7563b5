"""Shared helpers for the vector operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

_MAX_TILE_TASKS = 100_000


def is_finite() -> Column:
    """Return whether ``embedding`` is non-null and contains only finite values."""
    return expr("nvl(forall(embedding, x -> abs(double(x)) < double('inf')), false)")


def deduplicate_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return each non-null ``vec_id`` with its minimum finite ``embedding``, or null if it has none."""
    cleaned_df = vectors_df.select(
        col("vec_id").cast("bigint"),
        when(is_finite(), col("embedding")).alias("embedding"),
    )
    return (
        cleaned_df.filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def group_by_tile(df: DataFrame, num_tiles: int, *keys: str):
    """Group rows into tiles by ``keys``.

    Tiles are compute-bound, so an explicit partition count stops adaptive execution from coalescing them by size.
    """
    return df.repartition(max(1, min(num_tiles, _MAX_TILE_TASKS)), *keys).groupBy(*keys)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Return one matrix row per vector, truncated or zero-padded to ``width`` (default: the maximum length)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    padded_width = max(lengths.max(initial=0), width or 0)
    if (lengths == padded_width).all():
        return values.reshape(len(vectors), padded_width)[:, :width]
    matrix = np.zeros((len(vectors), padded_width), values.dtype)
    matrix[np.arange(padded_width) < lengths[:, None]] = values
    return matrix[:, :width]
