"""Graph analyses of people connected by policies, principals and shared devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pacemark.functions.labels import payable_points
from pacemark.operators.frames import union
from pacemark.operators.graphs import connected_components, resolve_roots
from pacemark.operators.sharing import (
    PAIR_COLUMNS,
    get_distinct_readings,
    find_sharing_pairs,
)
from pacemark.operators.skew import SkewSplitter, lookup_join
from pacemark.plans.customers import member_policy_current
from pacemark.programme import Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import materialize
from pacemark.sources.inputs import read_table
from pacemark.sources.schemas import POLICIES, STEPS


def policy_networks(spark: SparkSession, source: str) -> DataFrame:
    """Group people into connected components, linked by any policy they have ever shared.

    Each member is linked to the smallest member key in their record, and that key to the smallest
    across all versions of the policy, so the edge count is linear in members rather than quadratic.
    """
    policy_records = (
        read_table(spark, source, POLICIES)
        .selectExpr("seq", "record_key", "people", "array_min(people) AS a")
        .filter("a IS NOT NULL")
    )
    min_member_keys = policy_records.groupBy("record_key").agg(expr("min(a) AS b"))
    edges = union(
        policy_records.selectExpr("a", "explode(people) AS b").filter("b IS NOT NULL"),
        lookup_join(policy_records, min_member_keys, ["record_key"], ["seq"]).select(
            "a", "b"
        ),
    )
    return connected_components(edges.distinct()).toDF(
        "person_key", "network_id", "network_size"
    )


def principal_chains(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each member's chain of principals to its root, flagging cycles."""
    parent_edges = member_policy_current(spark, source).selectExpr(
        "person_key AS node", "principal AS parent"
    )
    return resolve_roots(parent_edges).selectExpr(
        "node AS person_key",
        "parent AS principal",
        "root AS root_key",
        "depth",
        "root IS NULL AS circular",
    )


def shared_device_pairs(
    spark: SparkSession, source: str, at_least: int = 5
) -> DataFrame:
    """Return pairs of keys with identical readings, such as two accounts using the same device."""
    readings = materialize(get_distinct_readings(read_table(spark, source, STEPS)))
    pairs = pairs_with_counts = materialize(find_sharing_pairs(readings, at_least))
    reading_counts = readings.groupBy("record_key").count()
    for key in PAIR_COLUMNS:
        pairs_with_counts = SkewSplitter(pairs, [key], PAIR_COLUMNS).join(
            pairs_with_counts, reading_counts.toDF(key, f"{key}_readings")
        )
    return pairs_with_counts.selectExpr(
        *pairs.columns,
        "shared_readings / (key_a_readings + key_b_readings - shared_readings) AS similarity",
    )


def device_sharing_rings(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    at_least: int = 5,
) -> DataFrame:
    """Group device-sharing pairs into rings (connected components), with policy counts and total points."""
    programme = Programme.load(spark, source, settings)
    readings = materialize(get_distinct_readings(programme.feed(STEPS)))
    edges = materialize(
        find_sharing_pairs(readings, at_least).selectExpr("key_a AS a", "key_b AS b")
    )
    node_stats = (
        union(
            edges.selectExpr("a AS person_key", "1L AS links"),
            programme.customers.select("person_key", "policy_id"),
            programme.daily_tiers.groupBy("person_key").agg(
                F.sum(payable_points()).alias("points")
            ),
        )
        .groupBy(expr("person_key AS node"))
        .agg(
            expr("sum(links) AS links"),
            expr("max(policy_id) AS policy_id"),
            expr("sum(points) AS points"),
        )
    )
    return (
        connected_components(edges)
        .join(node_stats, "node", "left")
        .groupBy(expr("component AS ring_id"))
        .agg(
            expr("count(*) AS ring_size"),
            expr("sum(links) AS links"),
            expr("count(DISTINCT policy_id) AS policies"),
            expr("nvl(sum(points), 0) AS points"),
        )
    )
