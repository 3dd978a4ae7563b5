"""Convert between keyed JSON messages and typed records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    inline,
    lit,
    struct,
    substr,
    substring_index,
    when,
)

from pacemark.functions.decoding import decode_payload
from pacemark.functions.encoding import encode_award_payload, encode_record_payload
from pacemark.operators.skew import lookup_join
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.schemas import AWARDS_TOPIC, FEEDS, POLICIES, Feed

MESSAGE_COLUMNS = ("seq", "topic", "record_key", "arrival_ts", "payload")

# Matches the suffix of a payload written by ``encode_awards``, starting at the date value.
_AWARD_SUFFIX_PATTERN = (
    r'\A[\d-]{10}","steps":-?\d{1,18},"points":-?\d{1,9},"reason":"[\w +-]*"\}\z'
)


class BadMessageError(ValueError):
    """Raised when a strict load encounters an invalid message."""

    def __init__(self, topic: str, seq: int, reason: str):
        super().__init__(f"topic {topic!r} has a bad message at seq {seq}: {reason}")
        self.topic = topic
        self.seq = seq
        self.reason = reason


def deduplicate_messages(messages: DataFrame, *keys: str) -> DataFrame:
    """Drop redelivered messages by ``keys`` and ``seq``. Apply after decoding to keep payloads out of the shuffle."""
    return messages.dropDuplicates([*keys, "seq"])


def decode(
    messages: DataFrame, feeds: Sequence[Feed] = FEEDS, skip_unknown: bool = False
) -> DataFrame:
    """Validate and decode a table or stream of messages, parsing each payload once.

    A valid message has a null ``reason`` and populates its feed's columns. An invalid one has the first
    reason that applies and keeps its ``payload``. Topics outside ``feeds`` are treated as unknown.
    With ``skip_unknown``, JSON fields that aren't in the feed's schema are ignored.
    """
    # The generator blocks predicate pushdown, which would make each filter parse the payload again.
    return messages.select(
        *MESSAGE_COLUMNS, inline(array(decode_payload(feeds, skip_unknown)))
    ).withColumn("payload", expr("IF(reason IS NULL, NULL, payload)"))


def records_of(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid messages of one topic, in the feed's table schema."""
    return decoded.filter(f"topic = '{feed.topic}' AND reason IS NULL").select(
        *feed.columns
    )


def get_rejects(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages in their raw form, with the rejection reason."""
    return decoded.filter("reason IS NOT NULL").select(*MESSAGE_COLUMNS, "reason")


def decode_topic(messages: DataFrame, feed: Feed) -> DataFrame:
    """Filter messages to the feed's topic and ``decode`` them."""
    return decode(messages.filter(f"topic = '{feed.topic}'"), [feed])


def decode_or_fail(messages: DataFrame, feed: Feed) -> DataFrame:
    """Decode one topic from a table or stream, failing the query on an invalid message.

    A message with no key and no values is a heartbeat, and produces a record of nulls.
    """
    all_fields_null = " AND ".join(f"{field.column} IS NULL" for field in feed.fields)
    is_heartbeat = f"record_key IS NULL AND reason IN ('empty', 'missing_field') AND {all_fields_null}"
    error_message = (
        f"concat('topic {feed.topic} has a bad message at seq ', seq, ': ', reason)"
    )
    validated = decode_topic(messages, feed).filter(
        f"assert_true(reason IS NULL OR {is_heartbeat}, {error_message}) IS NULL"
    )
    return validated.select(*feed.columns)


def require_valid(decoded: DataFrame) -> None:
    """Raise ``BadMessageError`` for the first invalid message, if there is one."""
    first_reject = (
        decoded.filter("reason IS NOT NULL")
        .select("topic", "seq", "reason")
        .orderBy("seq")
        .first()
    )
    if first_reject is not None:
        raise BadMessageError(*first_reject)


def encode(records: DataFrame, feed: Feed, key: str | None = None) -> DataFrame:
    """Encode each record as a message keyed by ``key``, which defaults to the feed's id column."""
    return records.select(
        "seq",
        lit(feed.topic).alias("topic"),
        expr(f"{key or feed.message_key} AS record_key"),
        "arrival_ts",
        encode_record_payload(feed).alias("payload"),
    )


def to_rejects(records: DataFrame, feed: Feed, reason: str) -> DataFrame:
    """Convert typed records to the ``get_rejects`` schema, so that all feeds can share one quarantine table."""
    return encode(records, feed, "record_key").withColumn("reason", lit(reason))


def is_incomplete(feed: Feed) -> str:
    """Return a SQL predicate that is true when a typed record is missing a required field."""
    return " OR ".join(f"{column} IS NULL" for column in feed.required)


def get_incomplete_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the typed records that are missing a required field, formatted as rejects."""
    return to_rejects(records.filter(is_incomplete(feed)), feed, "missing_field")


def encode_policy_payloads(policies: DataFrame) -> DataFrame:
    """Encode each policy record that has at least one member as JSON, keyed by ``policy_seq``."""
    return policies.filter("size(people) > 0").select(
        expr("seq AS policy_seq"),
        encode_record_payload(POLICIES).alias("policy_payload"),
    )


def encode_awards(
    awards: DataFrame,
    policies: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    *extra_cols: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Encode each award as a message keyed by person. The full policy payload is joined only in this final step.

    ``awards`` must have ``policy_seq`` and the person columns; ``policies`` comes from ``encode_policy_payloads``.
    ``extra_cols`` are passed through. ``like`` optionally provides the same awards in a form that is cheaper to read.
    """
    enriched = lookup_join(awards, policies, ["policy_seq"], ["seq"], like=like)
    return enriched.withColumn("entity_type", lit(settings.person_type)).select(
        "seq",
        lit(AWARDS_TOPIC).alias("topic"),
        expr("person_key AS record_key"),
        "arrival_ts",
        encode_award_payload("policy_payload", settings.activity_type).alias("payload"),
        *extra_cols,
    )


def awards_of(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Decode award messages written by ``encode_awards``, passing through ``extra_cols``.

    The date and score are extracted from the payload suffix, so a query that selects neither id never parses
    the policy, however many members it has. A payload with an unexpected suffix falls back to a full JSON parse.
    """
    suffix = col("_end")

    def extract_field(name: str, terminator: str) -> Column:
        return substring_index(substring_index(suffix, f'"{name}":', -1), terminator, 1)

    def parse_payload(schema: str) -> Column:
        return from_json("payload", schema, {"mode": "FAILFAST"})

    award_from_suffix = struct(
        substring_index(suffix, '"', 1).alias("date"),
        extract_field("steps", ",").cast("bigint").alias("steps"),
        extract_field("points", ",").cast("int").alias("points"),
        substr(extract_field("reason", '"}'), lit(2)).alias("reason"),
    )
    award_from_json = parse_payload(
        "date string, steps bigint, points int, reason string"
    )
    parsed_cols = {
        "ids": parse_payload(
            "policy struct<policyId: string>, customer struct<entityId: string>"
        ),
        "award": when(suffix.rlike(_AWARD_SUFFIX_PATTERN), award_from_suffix).otherwise(
            award_from_json
        ),
    }
    messages = messages.withColumn("_end", substring_index("payload", ',"date":"', -1))
    return messages.withColumns(parsed_cols).selectExpr(
        *extra_cols,
        "record_key AS person_key",
        "ids.customer.entityId AS entity_id",
        "ids.policy.policyId AS policy_id",
        "date(award.date) AS activity_date",
        "award.steps",
        "award.points",
        "award.reason",
    )
