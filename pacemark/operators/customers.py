"""Derive customers from the entity and policy feeds. A customer is a person listed on a policy.

Neither feed deletes customers. A non-person record is ignored rather than overwriting the person,
and a member who is removed from a policy keeps the last version that listed them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, expr

from pacemark.operators.frames import get_latest_per_key, union
from pacemark.operators.skew import (
    RunningAggregate,
    SkewSplitter,
    next_value,
    running_last,
    running_sum,
)

PERSON_COLUMNS = ("entity_seq", "entity_id", "gender", "date_of_birth")
POLICY_COLUMNS = (
    "policy_seq",
    "policy_id",
    "effective_from",
    "effective_to",
    "principal",
)
CUSTOMER_COLUMNS = (
    "person_key",
    "entity_seq",
    "policy_seq",
    *PERSON_COLUMNS[1:],
    *POLICY_COLUMNS[1:],
)


def get_person_changes(entities: DataFrame, person_type: str = "person") -> DataFrame:
    """Return the entity records that describe a person and have a non-null key."""
    return (
        entities.filter(col("entity_type") == person_type)
        .filter("record_key IS NOT NULL")
        .selectExpr(
            "record_key AS person_key",
            "seq",
            "arrival_ts",
            "seq AS entity_seq",
            *PERSON_COLUMNS[1:],
        )
    )


def explode_member_changes(policies: DataFrame) -> DataFrame:
    """Return one row per policy record and listed member.

    The member array is dropped: keeping it would make the output O(n^2) for a policy with n members.
    """
    return (
        policies.selectExpr(
            "people",
            "seq",
            "arrival_ts",
            "seq AS policy_seq",
            *POLICY_COLUMNS[1:],
            "record_key AS policy_key",
            "size(people) AS people_count",
        )
        .selectExpr("explode(people) AS person_key", "* EXCEPT (people)")
        .filter("person_key IS NOT NULL")
    )


def party_changes(
    entities: DataFrame, policies: DataFrame, person_type: str = "person"
) -> DataFrame:
    """Union both feeds into one changelog. Each row populates either ``PERSON_COLUMNS`` or ``POLICY_COLUMNS``."""
    changes = union(
        get_person_changes(entities, person_type), explode_member_changes(policies)
    )
    return changes.select(
        "person_key", "seq", "arrival_ts", *PERSON_COLUMNS, *POLICY_COLUMNS
    )


def get_latest_parties(changes: DataFrame, time_col: str | None = None) -> DataFrame:
    """Return the latest person record and policy record for each key. Either may be null.

    For incremental updates, union the result with later changes and pass it in again, with the ``time_col``
    that orders them; ``changed`` is false for keys that have no new changes.
    """
    aggregates = [expr("count(seq) > 0 AS changed")]
    for group in (PERSON_COLUMNS, POLICY_COLUMNS):
        order_by = group[0]
        if time_col:
            order_by = f"IF({order_by} IS NULL, NULL, struct({time_col}, {order_by}))"
        aggregates += [
            expr(f"max_by({column}, {order_by}) AS {column}") for column in group
        ]
    return changes.groupBy("person_key").agg(*aggregates)


def filter_customers(parties: DataFrame) -> DataFrame:
    """Keep the parties that have both a person record and a policy record."""
    return parties.filter("entity_seq IS NOT NULL AND policy_seq IS NOT NULL").select(
        *CUSTOMER_COLUMNS
    )


def get_current_memberships(policies: DataFrame) -> DataFrame:
    """Return one row per member of the latest valid version of each keyed policy."""
    valid_policies = policies.filter("record_key IS NOT NULL AND people IS NOT NULL")
    latest_policies = get_latest_per_key(valid_policies, ["record_key"])
    return explode_member_changes(
        latest_policies.withColumn("people", array_distinct("people"))
    )


def get_enrolments(changes: DataFrame, time_col: str) -> DataFrame:
    """Return each customer's key and ``since``, the time at which it first had both a person and a policy.

    ``since`` is null if both came from changes with a null ``time_col``, which sort before all others.
    """
    aggregates = (
        expr(f"min(struct({time_col})) FILTER (WHERE {group[0]} IS NOT NULL)")
        for group in (PERSON_COLUMNS, POLICY_COLUMNS)
    )
    first_seen = (
        changes.groupBy("person_key")
        .agg(*aggregates)
        .toDF("person_key", "person", "policy")
    )
    return first_seen.filter("person IS NOT NULL AND policy IS NOT NULL").selectExpr(
        "person_key", f"greatest(person.{time_col}, policy.{time_col}) AS since"
    )


def plan_timeline_split(
    readings: DataFrame, changes: DataFrame, time_col: str, fraction: float
) -> SkewSplitter:
    """Build a skew splitter ordered by ``time_col`` from readings and changes randomly sampled at ``fraction``."""
    order_cols = dict.fromkeys([time_col, "seq", "change_seq"])
    return SkewSplitter(
        _build_timeline(readings, changes, time_col),
        ["person_key"],
        list(order_cols),
        share=fraction,
    )


def join_customer_as_of(
    readings: DataFrame, changes: DataFrame, columns: Sequence[str], split: SkewSplitter
) -> DataFrame:
    """As-of join each reading to the customer ``columns`` known at its time, dropping unmatched readings.

    Changes sort before readings with the same time, and changes with a null time sort first.
    ``split`` comes from ``plan_timeline_split`` and can be reused on the result.
    """
    timeline = _build_timeline(readings, changes, split.order[0])
    filled = split.scan(
        timeline, valued="is_reading IS NULL", **_forward_fill_specs(columns)
    )
    return filled.filter(
        "is_reading AND person IS NOT NULL AND policy IS NOT NULL"
    ).select(*readings.columns, "change_seq", "person.*", "policy.*")


def build_customer_versions(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history: one row per customer and change time, with its version and validity period."""
    changes_by_time = changes.groupBy(
        "person_key", expr("arrival_ts AS valid_from")
    ).agg(
        *(
            expr(f"max_by({c}, {group[0]}) AS {c}")
            for group in (PERSON_COLUMNS, POLICY_COLUMNS)
            for c in group
        )
    )
    split = SkewSplitter(
        changes.withColumnRenamed("arrival_ts", "valid_from"),
        ["person_key"],
        ["valid_from"],
    )
    versions = (
        split.scan(changes_by_time, **_forward_fill_specs(columns))
        .filter("person IS NOT NULL AND policy IS NOT NULL")
        .select("person_key", "valid_from", "person.*", "policy.*")
    )
    return split.scan(
        versions, version=running_sum("1"), valid_to=next_value("valid_from")
    )


def _build_timeline(
    readings: DataFrame, changes: DataFrame, time_col: str
) -> DataFrame:
    """Union readings and changes. Unless ``time_col`` is ``seq``, changes get a null ``seq`` to sort first on ties."""
    changes = changes.withColumn("change_seq", col("seq"))
    return union(
        readings.selectExpr("*", "true AS is_reading"),
        changes if time_col == "seq" else changes.drop("seq"),
    )


def _forward_fill_specs(columns: Sequence[str]) -> dict[str, RunningAggregate]:
    def forward_fill(group: Sequence[str]) -> RunningAggregate:
        fields = [group[0], *(column for column in group[1:] if column in columns)]
        return running_last(
            f"IF({group[0]} IS NULL, NULL, struct({', '.join(fields)}))"
        )

    return {
        "person": forward_fill(PERSON_COLUMNS),
        "policy": forward_fill(POLICY_COLUMNS),
    }
