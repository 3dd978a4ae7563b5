"""JSON serialization of records and awards: compact, with a fixed field order and explicit nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, struct, substr, to_json

from pacemark.sources.schemas import ENTITIES, Feed, Field

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def encode_record_payload(feed: Feed) -> Column:
    """Serialize the columns of a ``feed`` record to JSON."""
    return to_json(expr(_build_record_struct(feed)), _KEEP_NULLS_OPTIONS)


def encode_award_payload(policy_payload: str, activity_type: str) -> Column:
    """Serialize an award from the award and person columns and the policy's ``encode_record_payload`` output.

    A policy can list thousands of people, so it is encoded once and spliced into each award.
    """
    award_struct = struct(
        expr(f"{_build_record_struct(ENTITIES)} AS customer"),
        lit(activity_type).alias("activityType"),
        expr("string(activity_date) AS date"),
        "steps",
        "points",
        "reason",
    )
    members = substr(to_json(award_struct, _KEEP_NULLS_OPTIONS), lit(2))
    return concat(lit('{"policy":'), policy_payload, lit(","), members)


def _build_record_struct(feed: Feed) -> str:
    members = ", ".join(
        f"'{field.member}', {_wire_value(field)}" for field in feed.fields
    )
    return f"named_struct({members})"


def _wire_value(field: Field) -> str:
    if field.type == "timestamp_ntz":
        return f"replace(string({field.column}), ' ', 'T')"
    return f"string({field.column})" if field.type == "date" else field.column
