"""General-purpose DataFrame helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, try_element_at, when


def union(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and skipping ``None`` inputs."""
    inputs = [df for df in dfs if df is not None]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), inputs)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "seq"
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key. Tied rows must be exact duplicates.

    Using an aggregate lets partial aggregation shrink hot keys before the shuffle, and using one
    per column lets Spark prune unused columns from the scan.
    """
    value_cols = [column for column in df.columns if column not in keys]
    return df.groupBy(*keys).agg(
        *(expr(f"max_by({column}, {order_by}) AS {column}") for column in value_cols)
    )


def binary_search(
    df: DataFrame, output_col: str, sorted_array: Column, length: int, value: Column
) -> DataFrame:
    """Add ``output_col``: the number of elements that are at most ``value``, or 0 if ``value`` is null.

    ``sorted_array`` must be ascending and have ``length`` elements. The search is unrolled into one
    projection per step, which supports codegen; a higher-order function would be interpreted.
    """
    index, target = col("_found"), col("_sought")
    df = df.withColumns({"_found": lit(0), "_sought": value})
    for bit in reversed(range(length.bit_length())):
        next_index = expr(f"_found + {1 << bit}")
        should_advance = target >= try_element_at(sorted_array, next_index)
        df = df.withColumn("_found", when(should_advance, next_index).otherwise(index))
    # The generator stops the optimizer from inlining the search into a filter or a join condition,
    # where the expression would triple in size with every step.
    return df.selectExpr(
        "* EXCEPT (_found, _sought)", f"explode_outer(array(_found)) AS {output_col}"
    )
