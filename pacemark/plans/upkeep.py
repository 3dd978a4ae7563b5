"""Feed maintenance jobs. They write copies of the feeds, which other jobs can use as their source."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pacemark.operators.customers import explode_member_changes
from pacemark.operators.frames import get_latest_per_key, union
from pacemark.operators.skew import lookup_join
from pacemark.operators.tiers import get_current_rules
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import stash
from pacemark.sources.inputs import read_table
from pacemark.sources.schemas import ENTITIES, POLICIES, RULES, STEPS, Feed
from pacemark.sources.store import Store

# Per feed, a SQL expression for the array of person keys that a record references.
_PERSON_KEY_EXPRS = {
    ENTITIES: "array(record_key, entity_id)",
    STEPS: "array(record_key, entity_id)",
    POLICIES: "array_append(nvl(people, array()), principal)",
}


def key_id_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Find records whose key and payload id differ or are null. Joins use the key, but awards report the id."""
    records = [
        read_table(spark, source, feed).selectExpr(
            f"'{feed.topic}' AS feed",
            "seq",
            "record_key",
            f"{feed.message_key} AS payload_id",
        )
        for feed in (ENTITIES, POLICIES, STEPS)
    ]
    return (
        union(*records)
        .filter("(record_key = payload_id) IS NOT TRUE")
        .selectExpr(
            "*",
            "CASE WHEN record_key IS NULL THEN 'null_key' WHEN payload_id IS NULL THEN 'null_id'"
            " ELSE 'different' END AS kind",
        )
    )


def compact_metadata_feeds(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write only the metadata records that are needed to rebuild the current customers and rules.

    Keeping the latest record per key is not enough: an older policy version still applies to members
    removed by later versions, as does the latest person record of a key whose entity type changed.
    """
    entities, policies, rules = (
        read_table(spark, source, feed) for feed in (ENTITIES, POLICIES, RULES)
    )
    persons = entities.filter(col("entity_type") == settings.person_type).filter(
        "record_key IS NOT NULL"
    )
    latest_policy_seqs = (
        explode_member_changes(policies)
        .groupBy("person_key")
        .agg(expr("max(seq) AS seq"))
    )
    compacted_feeds = {
        ENTITIES: get_latest_per_key(persons, ["record_key"]),
        POLICIES: policies.join(
            latest_policy_seqs.select("seq").distinct(), "seq", "semi"
        ),
        RULES: get_current_rules(rules).withColumnRenamed("rule_key", "record_key"),
    }
    store = Store(spark, output)
    with store.change() as transaction:
        for feed, records in compacted_feeds.items():
            transaction.replace(feed.name, records.select(*feed.columns))
    return union(
        *(
            store.read(feed.name).selectExpr(
                f"'{feed.topic}' AS feed", "seq", "record_key"
            )
            for feed in compacted_feeds
        )
    )


def erase_tombstoned_keys(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the feeds without the people whose latest entity record is a tombstone.

    The copies are validated before commit. Returns each erased person's record count per feed.
    """
    feeds = {feed: read_table(spark, source, feed) for feed in _PERSON_KEY_EXPRS}
    is_tombstone = " AND ".join(f"{field.column} IS NULL" for field in ENTITIES.fields)
    deleted = stash(
        feeds[ENTITIES]
        .filter("record_key IS NOT NULL")
        .groupBy(expr("record_key AS person_key"))
        .agg(expr(f"max_by({is_tombstone}, seq) AS gone"))
        .filter("gone")
        .select("person_key")
    )
    erased_counts = stash(
        deleted.join(
            _count_person_references(feeds.get, deleted), "person_key", "left"
        ).fillna(0)
    )
    with Store(spark, output).change() as transaction:
        for feed, records in feeds.items():
            remove_deleted = (
                _remove_deleted_members if feed is POLICIES else _remove_deleted_records
            )
            transaction.replace(
                feed.name, remove_deleted(records, deleted).select(*feed.columns)
            )
        if not _count_person_references(
            lambda feed: transaction.read(feed.name), deleted
        ).isEmpty():
            raise RuntimeError(
                "the cleaned feeds still name a deleted key; nothing was committed"
            )
    return erased_counts


def _extract_person_references(records: DataFrame, feed: Feed) -> DataFrame:
    return records.selectExpr(
        "seq",
        f"'{feed.topic}' AS topic",
        f"explode(array_distinct({_PERSON_KEY_EXPRS[feed]})) AS person_key",
    )


def _count_person_references(
    records: Callable[[Feed], DataFrame], deleted: DataFrame
) -> DataFrame:
    feed_by_column = {
        "entity_rows": ENTITIES,
        "step_rows": STEPS,
        "policy_rows": POLICIES,
    }
    return (
        union(
            *(
                _extract_person_references(records(feed), feed)
                for feed in feed_by_column.values()
            )
        )
        .groupBy("person_key")
        .agg(
            *(
                expr(f"count_if(topic = '{feed.topic}') AS {column}")
                for column, feed in feed_by_column.items()
            )
        )
        .join(deleted, "person_key")
    )


def _remove_deleted_records(records: DataFrame, deleted: DataFrame) -> DataFrame:
    remaining_records = records
    for column in ("record_key", "entity_id"):
        remaining_records = lookup_join(
            remaining_records, deleted.toDF(column), [column], ["seq"], "anti"
        )
    return remaining_records


def _remove_deleted_members(policies: DataFrame, deleted: DataFrame) -> DataFrame:
    # The principal is at position 0, followed by the members. The collected list is bounded by the policy's size.
    explode_people_expr = "posexplode(array_prepend(nvl(people, array()), principal)) AS (place, person_key)"
    deleted_positions = (
        lookup_join(
            policies.selectExpr("seq", explode_people_expr),
            deleted,
            ["person_key"],
            ["seq"],
            "semi",
        )
        .groupBy("seq")
        .agg(expr("collect_list(place) AS gone"))
    )
    remaining_people_expr = "transform(array_except(sequence(0, size(people)), array_append(gone, 0)), place -> people[place - 1])"
    return policies.join(deleted_positions, "seq", "left").withColumns(
        {
            "people": expr(
                f"IF(gone IS NULL OR people IS NULL, people, {remaining_people_expr})"
            ),
            "principal": expr("IF(array_contains(gone, 0), NULL, principal)"),
        }
    )
