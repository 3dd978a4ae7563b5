"""Jobs that publish records and awards as feeds of keyed JSON messages.

Feeds use the message archive schema, so the decoding jobs can read them back, and ``seq``
preserves the source order. Republishing a feed overwrites it.
"""

from pyspark.sql import DataFrame, SparkSession

from pacemark.operators.frames import union
from pacemark.operators.gates import nonzero
from pacemark.operators.messages import (
    awards_of,
    encode,
    encode_awards,
    encode_policy_payloads,
)
from pacemark.programme import Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources import kafka
from pacemark.sources.inputs import read_table
from pacemark.sources.schemas import (
    AWARDS_TOPIC,
    ENTITIES,
    POLICIES,
    RULES,
    STEPS,
    Feed,
)
from pacemark.sources.store import Store


def publish_metadata_feeds(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish rules, policies and entities, in that order, each to its own topic."""
    return _publish_tables(spark, source, output, settings, RULES, POLICIES, ENTITIES)


def publish_steps_feed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish every step record to the steps topic, keyed by person."""
    return _publish_tables(spark, source, output, settings, STEPS)


def awards_json_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the award feed in its wire format, which embeds the full policy and person records."""
    programme = Programme.load(spark, source, settings)
    awards = nonzero(
        programme.scored_totals("policy_seq", "entity_id", "gender", "date_of_birth")
    )
    messages = encode_awards(
        awards, encode_policy_payloads(programme.feed(POLICIES)), settings
    )
    published = publish_feed(Store(spark, output), AWARDS_TOPIC, messages, settings)
    return published.select("seq", "record_key", "payload")


def decode_awards(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the award feed and decode it as a consumer would, as a round-trip check."""
    return awards_of(awards_json_export(spark, source, settings=settings), "seq")


def publish_feed(
    store: Store, topic: str, messages: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Overwrite the stored feed for ``topic`` and return it.

    Kafka topics are append-only, so if Kafka is configured, only messages above this store's
    high-water mark (the highest ``seq`` already sent to the topic) are sent.
    """
    with store.change() as txn:
        txn.replace(topic, messages, settings.feed_format)
    if settings.kafka:
        _send_pending_messages(store, topic, settings)
    return store.read(topic)


def _send_pending_messages(store: Store, topic: str, settings: Settings) -> None:
    high_water_marks = store.marks.get("sent_through", {})
    pending_messages = store.read(topic).filter(
        f"seq > {high_water_marks[topic]}" if topic in high_water_marks else "true"
    )
    max_seq = pending_messages.selectExpr("max(seq)").first()[0]
    if max_seq is not None:
        kafka.send(pending_messages, settings.kafka)
        with store.change() as txn:
            txn.marks["sent_through"] = high_water_marks | {topic: max_seq}


def _publish_tables(
    spark: SparkSession,
    source: str,
    output: str | None,
    settings: Settings,
    *feeds: Feed,
) -> DataFrame:
    store = Store(spark, output)
    published = [
        publish_feed(
            store, feed.topic, encode(read_table(spark, source, feed), feed), settings
        )
        for feed in feeds
    ]
    topic_columns = ["topic"] if len(feeds) > 1 else []
    return union(*published).selectExpr(
        *topic_columns, "seq AS source_seq", "record_key AS message_key", "payload"
    )
