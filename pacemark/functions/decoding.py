"""Strict decoding of the ``payload`` column using only built-in expressions.

``from_json`` is too permissive for this: it ignores unknown fields and trailing text, and coerces any
value to a string. Payloads are parsed as variants instead, which preserve each value's type.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from pacemark.sources.schemas import Feed, Field

# The only accepted string formats for dates and timezone-naive timestamps.
_TEMPORAL_PATTERNS = {
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.][0-9]{1,9})?)?",
}

# Accepted variant types for each non-temporal column type.
_VARIANT_TYPES = {
    "string": "'STRING'",
    "int": "'BIGINT'",
    "array<string>": "'ARRAY<STRING>', 'ARRAY<VOID>'",
}

# Patterns for serialized non-null values that contain no escape sequences.
_CANONICAL_VALUE_PATTERNS = {
    "string": r'"[^"\\\x00-\x1f]*+"',
    "int": "-?(?:0|[1-9][0-9]{0,9})",
    **{type_name: f'"{pattern}"' for type_name, pattern in _TEMPORAL_PATTERNS.items()},
}

_IS_BLANK_PAYLOAD = (
    r"payload IS NULL OR payload RLIKE r'\A[ \t\n\r]*+(null)?[ \t\n\r]*+\z'"
)


def decode_payload(feeds: Sequence[Feed], skip_unknown: bool = False) -> Column:
    """Decode the payload into a struct of ``reason`` (null for a valid message) and the columns of all ``feeds``.

    The ``topic`` column selects which feed's schema applies. With ``skip_unknown``, unknown fields are ignored.
    """
    columns = list(
        dict.fromkeys(field.column for feed in feeds for field in feed.fields)
    )
    branches = []
    for feed in feeds:
        is_topic = f"topic = '{feed.topic}'"
        if all(field.type in _CANONICAL_VALUE_PATTERNS for field in feed.fields):
            branches.append(
                f"WHEN {is_topic} AND {_is_canonical_payload(feed)} THEN {_decode_canonical_payload(feed, columns)}"
            )
        branches.append(
            f"WHEN {is_topic} THEN {_decode_json_payload(feed, columns, skip_unknown)}"
        )
    otherwise = _build_result_struct("'unknown_topic'", {}, columns)
    return expr(f"CASE {' '.join(branches)} ELSE {otherwise} END")


def json_member_types() -> Column:
    """Map each top-level member to its JSON type, or return null if the payload is not a JSON object."""
    json_type = (
        "CASE substring_index(schema_of_variant(member), '<', 1) WHEN 'STRING' THEN 'string'"
        " WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' WHEN 'ARRAY' THEN 'array'"
        " WHEN 'OBJECT' THEN 'object' ELSE 'number' END"
    )
    return expr(
        f"transform_values({_parse_json_members()}, (name, member) -> {json_type})"
    )


def _is_canonical_payload(feed: Feed) -> str:
    """Build the fast-path predicate. Nearly all payloads match the published format exactly and need no JSON parser."""
    members = ",".join(
        f'"{field.member}":{_CANONICAL_VALUE_PATTERNS[field.type]}'
        for field in feed.fields
    )
    return rf"payload RLIKE r'\A\{{{members}\}}\z'"


def _decode_canonical_payload(feed: Feed, columns: Sequence[str]) -> str:
    def extract_text(field: Field) -> str:
        if field.type == "int":
            return f"""btrim(substring_index({_substring_after(f'"{field.member}":')}, ',', 1), '}}')"""
        return f"""substring_index({_substring_after(f'"{field.member}":"')}, '"', 1)"""

    values = {
        field.column: f"try_cast({extract_text(field)} AS {field.type})"
        for field in feed.fields
    }
    out_of_range = " OR ".join(f"value.{column} IS NULL" for column in values)
    return _validate_values(values, f"IF({out_of_range}, 'bad_value', NULL)", columns)


def _substring_after(marker: str) -> str:
    return f"substring_index(payload, '{marker}', -1)"


def _decode_json_payload(feed: Feed, columns: Sequence[str], skip_unknown: bool) -> str:
    known_count = " + ".join(
        f"int(members['{field.member}'] IS NOT NULL)" for field in feed.fields
    )
    has_unknown = "false" if skip_unknown else f"size(members) > {known_count}"
    has_bad_value = " OR ".join(
        f"(value.{field.column} IS NULL AND schema_of_variant(members['{field.member}']) != 'VOID')"
        for field in feed.fields
    )
    has_missing_field = (
        " OR ".join(f"value.{column} IS NULL" for column in feed.required) or "false"
    )
    reason = f"""CASE WHEN members IS NULL THEN IF({_IS_BLANK_PAYLOAD}, 'empty', 'malformed')
                      WHEN {has_unknown} THEN 'unknown_field'
                      WHEN {has_bad_value} THEN 'bad_value'
                      WHEN {has_missing_field} THEN 'missing_field' END"""
    values = {field.column: _member_value(field) for field in feed.fields}
    return _bind_once(
        "members", _parse_json_members(), _validate_values(values, reason, columns)
    )


def _parse_json_members() -> str:
    """Parse the payload into a map of variants, or null unless it is exactly one valid JSON object.

    Spark's parser stops after the first value, so the input is wrapped as ``[payload, hash of payload]``.
    The hash acts as a sentinel: it is the second element only if the payload has no trailing content.
    """
    return _bind_once(
        "sealed",
        "try_parse_json(concat('[', payload, ',', xxhash64(payload), ']'))",
        "IF(try_variant_get(sealed, '$[1]', 'bigint') = xxhash64(payload),"
        " try_variant_get(sealed, '$[0]', 'map<string, variant>'), NULL)",
    )


def _member_value(field: Field) -> str:
    """Cast the member to its field's type, or null. Types are not coerced: "7" and 7.0 are not valid integers."""
    member = f"members['{field.member}']"
    if field.type in _TEMPORAL_PATTERNS:
        text = rf"regexp_substr(try_cast({member} AS STRING), r'\A{_TEMPORAL_PATTERNS[field.type]}\z')"
        return f"try_cast({text} AS {field.type})"
    is_expected_type = f"schema_of_variant({member}) IN ({_VARIANT_TYPES[field.type]})"
    return f"IF({is_expected_type}, try_cast({member} AS {field.type}), NULL)"


def _validate_values(
    values: Mapping[str, str], reason: str, columns: Sequence[str]
) -> str:
    """Build the result struct for ``values``, which the ``reason`` expression can reference as the struct ``value``."""
    struct_fields = ", ".join(f"{sql} AS {column}" for column, sql in values.items())
    value_refs = {column: f"value.{column}" for column in values}
    return _bind_once(
        "value",
        f"struct({struct_fields})",
        _build_result_struct(reason, value_refs, columns),
    )


def _build_result_struct(
    reason: str, values: Mapping[str, str], columns: Sequence[str]
) -> str:
    struct_fields = ", ".join(
        f"{values.get(column, 'NULL')} AS {column}" for column in columns
    )
    return f"struct({reason} AS reason, {struct_fields})"


def _bind_once(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` so it is evaluated only once, however often ``body`` references it."""
    return f"transform(array({value}), {name} -> {body})[0]"
