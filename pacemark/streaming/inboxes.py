"""File and Kafka sources for streaming jobs."""

import uuid
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from pacemark.operators.messages import decode_or_fail
from pacemark.sources import kafka
from pacemark.sources.files import HadoopFolder
from pacemark.sources.schemas import TOPICS, Feed, InputTable


class StreamSource(Protocol):
    """Maps an input to its streaming DataFrame."""

    # Whether the transport guarantees that records are delivered exactly once and in order per key.
    keeps_order: bool

    def __call__(self, table: Feed | InputTable) -> DataFrame: ...


class FileStreamSource:
    """Streams the Parquet files that producers write anywhere under ``<root>/<name>/``.

    A micro-batch reads all available files, so it never splits a delivery, whose rows and files
    may be in any order.
    """

    keeps_order = False

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = HadoopFolder(spark, root)

    def __call__(self, table: Feed | InputTable) -> DataFrame:
        self._folder.make(table.name)
        reader = self._spark.readStream.schema(table.schema)
        return reader.parquet(self._folder.path(table.name), recursiveFileLookup=True)

    def deliver(self, table: Feed | InputTable, df: DataFrame) -> None:
        """Append rows to a stream atomically, so that a running job never sees a partial write."""
        delivery_id = uuid.uuid4().hex
        df.write.parquet(self._folder.path(f"_incoming/{delivery_id}"))
        self._folder.make(table.name)
        self._folder.move(f"_incoming/{delivery_id}", f"{table.name}/{delivery_id}")


class KafkaStreamSource:
    """Streams the four Kafka topics as raw messages or typed records. A malformed message fails a typed stream.

    A topic may have many partitions. Records from different partitions are then processed in micro-batch
    order, which can only affect whether a reading near the end of its grace period is considered late.
    """

    keeps_order = True

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self._spark, self._options = spark, options

    def __call__(self, table: Feed | InputTable) -> DataFrame:
        if isinstance(table, Feed):
            return decode_or_fail(self(TOPICS[table]), table)
        if table not in TOPICS.values():
            raise ValueError(
                f"{table.name} is not a Kafka topic; deliver it to a folder"
            )
        return kafka.from_kafka(kafka.subscribe(self._spark, table.name, self._options))
