"""Jobs that build the customer table and its history, and report stale or unmatched records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from pacemark.operators.customers import (
    PERSON_COLUMNS,
    POLICY_COLUMNS,
    build_customer_versions,
    explode_member_changes,
    get_person_changes,
)
from pacemark.operators.frames import get_latest_per_key, union
from pacemark.operators.skew import SkewSplitter, previous_non_null
from pacemark.programme import Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.inputs import read_table
from pacemark.sources.schemas import ENTITIES, POLICIES, STEPS
from pacemark.sources.store import publish


def persons_current(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest person record per entity key, even if the entity later changed type or was deleted."""
    person_changes = get_person_changes(
        read_table(spark, source, ENTITIES), settings.person_type
    )
    return get_latest_per_key(person_changes, ["person_key"]).select(
        "person_key", *PERSON_COLUMNS
    )


def member_policy_current(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest policy record that lists each member, whether or not it is in force."""
    member_changes = explode_member_changes(read_table(spark, source, POLICIES))
    return get_latest_per_key(member_changes, ["person_key"]).select(
        "person_key", *POLICY_COLUMNS, "people_count"
    )


def customers_current(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the customer table: persons listed on a policy, with their latest person and policy records."""
    return publish(
        "customers", Programme.load(spark, source, settings).customers, output
    )


def customer_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write every customer version with its validity period (SCD Type 2), for point-in-time lookups."""
    attribute_columns = (
        "entity_seq",
        "policy_seq",
        "gender",
        "date_of_birth",
        "policy_id",
    )
    versions = build_customer_versions(
        Programme.load(spark, source, settings).party_changes, attribute_columns
    )
    history = versions.selectExpr(
        "person_key",
        "int(version) AS version",
        "valid_from",
        "valid_to",
        *attribute_columns
    )
    return publish("customer_history", history, output)


def policy_roster_changes(spark: SparkSession, source: str) -> DataFrame:
    """Convert full policy snapshots into a change feed of added and removed members."""
    versions = (
        read_table(spark, source, POLICIES)
        .filter("record_key IS NOT NULL AND people IS NOT NULL")
        .selectExpr("seq", "record_key AS policy_key", "people")
    )
    return (
        SkewSplitter(versions, ["policy_key"], ["seq"])
        .scan(versions, before=previous_non_null("people"))
        .selectExpr(
            "seq",
            "policy_key",
            "stack(2, 'added', array_except(people, nvl(before, array())),"
            " 'removed', array_except(before, people)) AS (change, members)",
        )
        .selectExpr("seq", "policy_key", "explode(members) AS person_key", "change")
        .filter("person_key IS NOT NULL")
    )


def stale_customers(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return customers who still earn points after an entity type change, deletion or removal from their policy."""
    policies = read_table(spark, source, POLICIES)
    person_seq = when(col("entity_type") == settings.person_type, col("seq"))
    persons = (
        read_table(spark, source, ENTITIES)
        .groupBy(expr("record_key AS person_key"))
        .agg((F.max("seq") > F.max(person_seq)).alias("retyped"))
        .filter("retyped IS NOT NULL")
    )
    member_changes = explode_member_changes(policies)
    customers = get_latest_per_key(member_changes, ["person_key"]).join(
        persons, "person_key"
    )
    latest_policy_seqs = policies.groupBy(expr("record_key AS policy_key")).agg(
        expr("max(seq) AS newest_seq")
    )
    return (
        SkewSplitter(member_changes, ["policy_key"], ["person_key"])
        .join(customers, latest_policy_seqs, "left")
        .selectExpr(
            "person_key",
            "policy_id",
            "retyped",
            "nvl(newest_seq > policy_seq, false) AS delisted",
        )
        .filter("retyped OR delisted")
    )


def unmatched_parties(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return persons and members with no match in the customer join, with their dropped step record counts."""
    key_occurrences = union(
        read_table(spark, source, ENTITIES).select(
            expr("record_key AS person_key"),
            col("entity_type").eqNullSafe(settings.person_type).alias("is_person"),
        ),
        explode_member_changes(read_table(spark, source, POLICIES)).selectExpr(
            "person_key", "true AS is_member"
        ),
        read_table(spark, source, STEPS).selectExpr(
            "record_key AS person_key", "true AS is_step"
        ),
    )
    parties = (
        key_occurrences.filter("person_key IS NOT NULL")
        .groupBy("person_key")
        .agg(
            expr("max(is_person) AS is_person"),
            expr("count(is_member) > 0 AS is_member"),
            expr("count(is_step) AS step_rows"),
        )
    )
    return parties.filter("nvl(is_person, false) != is_member").selectExpr(
        "person_key",
        "CASE WHEN is_person THEN 'no_policy' WHEN NOT is_person THEN 'not_a_person'"
        " ELSE 'unknown_member' END AS problem",
        "step_rows",
    )
