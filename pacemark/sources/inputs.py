"""Helpers for reading input tables."""

from pyspark.sql import Column, DataFrame, SparkSession

from pacemark.sources.files import HadoopFolder
from pacemark.sources.schemas import Feed, InputTable
from pacemark.sources.store import VERSIONS_DIR, Store


def read_table(spark: SparkSession, source: str, table: Feed | InputTable) -> DataFrame:
    """Read ``<source>/<name>.parquet``, falling back to the versioned store at ``source``."""
    folder = HadoopFolder(spark, source)
    filename = f"{table.name}.parquet"
    if not folder.exists(filename) and folder.exists(VERSIONS_DIR):
        return Store(spark, source).read(table.name)
    return spark.read.schema(table.schema).parquet(folder.path(filename))


def compute_range_boundaries(
    df: DataFrame, position: Column, num_ranges: int
) -> list[int]:
    """Return inclusive upper bounds on ``position`` for all but the last of ``num_ranges`` similarly sized ranges."""
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    quantiles = (
        df.select(position.alias("position")).approxQuantile(
            "position", probabilities, 0.01
        )
        if probabilities
        else []
    )
    return [min(int(quantile), 2**63 - 2) for quantile in quantiles]
