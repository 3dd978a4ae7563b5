"""Kafka source and sink for feeds. Requires Spark's Kafka connector (``spark-sql-kafka-0-10``) on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pacemark.functions.times import from_instant, to_instant

# A record's seq packs the offset into the high bits and the partition number into this many low bits.
PARTITION_BITS = 12


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``seq`` is unique within a topic and preserves per-key ordering."""
    return records.select(
        expr(f"shiftleft(offset, {PARTITION_BITS}) + partition AS seq"),
        "topic",
        expr("string(key) AS record_key"),
        from_instant("timestamp").alias("arrival_ts"),
        expr("string(value) AS payload"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. Repartitions by key, as ordering requires a single writer per key."""
    return (
        messages.repartition(expr("nvl(record_key, string(seq))"))
        .sortWithinPartitions("seq")
        .select(
            "topic",
            expr("record_key AS key"),
            expr("payload AS value"),
            to_instant("arrival_ts").alias("timestamp"),
        )
    )


def subscribe(spark: SparkSession, topic: str, options: Mapping[str, str]) -> DataFrame:
    """Read a topic as a stream, starting from the earliest offsets unless overridden in ``options``."""
    reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
    return reader.options(**options).option("subscribe", topic).load()


def send(messages: DataFrame, options: Mapping[str, str]) -> None:
    """Write each message to its topic with at-least-once delivery."""
    to_kafka(messages).write.format("kafka").options(**options).save()
