"""Jobs that process the raw JSON message archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from pacemark.functions.decoding import json_member_types
from pacemark.functions.times import date_of, epoch_millis
from pacemark.operators.frames import union
from pacemark.operators.messages import (
    MESSAGE_COLUMNS,
    BadMessageError,
    decode,
    decode_topic,
    deduplicate_messages,
    records_of,
    get_rejects,
    require_valid,
)
from pacemark.operators.skew import lookup_join
from pacemark.operators.totals import DAY_KEY
from pacemark.programme import Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import materialize, create_scratch_folder, stash
from pacemark.sources.inputs import read_table
from pacemark.sources.schemas import (
    ENTITIES,
    FEEDS,
    MESSAGES,
    POLICIES,
    RULES,
    STEPS,
    Feed,
)
from pacemark.sources.store import Store, publish


def decode_entities(spark: SparkSession, source: str) -> DataFrame:
    """Decode valid messages from the entities topic into typed rows."""
    return _read_feed_records(spark, source, ENTITIES)


def decode_policies(spark: SparkSession, source: str) -> DataFrame:
    """Decode valid messages from the policies topic, exploded to one row per listed member."""
    return (
        _read_feed_records(spark, source, POLICIES)
        .selectExpr(
            "seq",
            "posexplode(people) AS (position, person_key)",
            "* EXCEPT (seq, people)",
        )
        .filter("person_key IS NOT NULL")
    )


def decode_steps(spark: SparkSession, source: str) -> DataFrame:
    """Decode valid messages from the steps topic, deriving event time and activity date from the payload."""
    return _read_feed_records(spark, source, STEPS).select(
        "seq",
        "record_key",
        "entity_id",
        "recorded_at",
        epoch_millis("recorded_at").alias("event_ms"),
        date_of("recorded_at").alias("activity_date"),
        "steps_count",
    )


def decode_rules(spark: SparkSession, source: str) -> DataFrame:
    """Decode valid messages from the rule topic and flag the current version of each rule."""
    rules = _read_feed_records(spark, source, RULES)
    latest_rule_seqs = rules.groupBy("record_key").agg(expr("max(seq) AS newest_seq"))
    return lookup_join(
        rules, latest_rule_seqs, ["record_key"], ["seq"], "left"
    ).selectExpr(*rules.columns, "seq <=> newest_seq AS is_current")


def quarantine_messages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write invalid messages, unmodified, to the quarantine table with their rejection reason."""
    rejects = deduplicate_messages(
        get_rejects(decode(read_table(spark, source, MESSAGES)))
    )
    return publish("quarantine", rejects, output).drop("arrival_ts")


def load_topic_strict(decoded: DataFrame, feed: Feed, store: Store) -> None:
    """Write a topic to its typed table, or raise ``BadMessageError`` and leave the store unchanged."""
    require_valid(decoded.filter(f"topic = '{feed.topic}'"))
    with store.change() as txn:
        txn.replace(feed.name, records_of(decoded, feed))


def strict_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    topic: str = STEPS.topic,
) -> DataFrame:
    """Write one topic as a typed table, failing on the first invalid message before anything is written."""
    feed = {feed.topic: feed for feed in FEEDS}[topic]
    store = Store(spark, output)
    load_topic_strict(
        materialize(
            deduplicate_messages(
                decode_topic(read_table(spark, source, MESSAGES), feed)
            )
        ),
        feed,
        store,
    )
    return store.read(feed.name)


def strict_feed_check(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load each topic in strict mode and report its first invalid message. Only valid topics are written."""
    topics = [feed.topic for feed in FEEDS]
    messages = read_table(spark, source, MESSAGES).filter(col("topic").isin(topics))
    decoded = materialize(deduplicate_messages(decode(messages).drop("payload")))
    store = Store(spark, output)
    first_failure = expr("CAST(NULL AS struct<seq: bigint, reason: string>)")
    for feed in FEEDS:
        try:
            load_topic_strict(decoded, feed, store)
        except BadMessageError as error:
            topic_failure = expr(
                f"struct({error.seq}L AS seq, '{error.reason}' AS reason)"
            )
            first_failure = when(col("topic") == error.topic, topic_failure).otherwise(
                first_failure
            )
    return (
        union(decoded, spark.tvf.explode(lit(topics)).toDF("topic"))
        .withColumn("stop", first_failure)
        .groupBy("topic")
        .agg(
            expr("count(seq) AS messages"),
            expr("count(reason) AS bad_messages"),
            expr("min(stop.seq) AS first_bad_seq"),
            expr("min(stop.reason) AS first_bad_reason"),
            expr(
                "count(seq) FILTER (WHERE stop IS NULL OR seq < stop.seq) AS readable"
            ),
            expr("count(reason) = 0 AS passes"),
        )
    )


def payload_field_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report when each topic, field and JSON type was first and last seen, to detect producer schema drift."""
    known_fields_sql = ", ".join(
        f"('{feed.topic}', '{field.member}')" for feed in FEEDS for field in feed.fields
    )
    field_types = read_table(spark, source, MESSAGES).select(
        "seq", "topic", "arrival_ts", json_member_types().alias("kinds")
    )
    return (
        deduplicate_messages(field_types)
        .selectExpr("topic", "arrival_ts", "explode(kinds) AS (field, kind)")
        .groupBy("topic", "field", "kind")
        .agg(
            expr("count(*) AS messages"),
            expr("min(arrival_ts) AS first_arrival"),
            expr("max(arrival_ts) AS last_arrival"),
        )
        .selectExpr("*", f"(topic, field) IN ({known_fields_sql}) AS known")
    )


def daily_points_from_messages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the daily points table from the raw archive and quarantine invalid messages."""
    decoded = _deduplicate_and_sort_by_topic(
        decode(read_table(spark, source, MESSAGES))
    )
    store = Store(spark, output)
    with store.change() as txn:
        txn.replace(
            "daily_points",
            Programme(partial(records_of, decoded), settings).daily_points,
        )
        txn.replace("quarantine", get_rejects(decoded))
    return store.read("daily_points")


def quarantine_redrive(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reprocess messages quarantined only for unknown fields, and correct the daily points table.

    ``output`` is the output location of ``daily_points_from_messages``, which is run first if the store is
    empty. A recovered rule, person or future-dated step can affect any day, so all days are recomputed.
    The daily points, the quarantine and the append to ``changes`` are written in a single commit.
    Returns this run's changes. If no messages are recovered, the redrive writes nothing.
    """
    output = output or create_scratch_folder(spark)
    if not Store(spark, output).names:
        daily_points_from_messages(spark, source, output, settings)
    store = Store(spark, output)
    quarantine = store.read("quarantine")
    existing_points = store.read("daily_points")
    revalidated = decode(
        quarantine.filter("reason = 'unknown_field'"), skip_unknown=True
    )
    recovered = stash(revalidated.filter("reason IS NULL"))
    if recovered.isEmpty():
        return _diff_daily_results(existing_points, existing_points).limit(0)

    # Messages recovered by earlier runs are still in the archive, so skip unknown fields there too.
    decoded = _deduplicate_and_sort_by_topic(
        union(decode(read_table(spark, source, MESSAGES), skip_unknown=True), recovered)
    )
    with store.change() as txn:
        txn.replace(
            "daily_points",
            Programme(partial(records_of, decoded), settings).daily_points,
        )
        txn.replace(
            "quarantine",
            quarantine.join(recovered, "seq", "anti").select(
                *MESSAGE_COLUMNS, "reason"
            ),
        )
        changes = stash(_diff_daily_results(existing_points, txn.read("daily_points")))
        txn.append("changes", changes)
    return changes


def _diff_daily_results(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    value_columns = ("policy_id", "steps", "points")
    value_struct = f"struct({', '.join(value_columns)}, reason)"
    return (
        old_df.selectExpr(*DAY_KEY, f"{value_struct} AS old")
        .join(
            new_df.selectExpr(*DAY_KEY, f"{value_struct} AS new"), list(DAY_KEY), "full"
        )
        .filter("NOT old <=> new")
        .selectExpr(
            *DAY_KEY,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'updated' END AS change",
            *(
                f"{side}.{column} AS {side}_{column}"
                for side in ("old", "new")
                for column in value_columns
            ),
        )
    )


def _deduplicate_and_sort_by_topic(decoded: DataFrame) -> DataFrame:
    """Deduplicate messages and sort by topic, so reads of the small feeds can skip the steps row groups."""
    return stash(deduplicate_messages(decoded).sortWithinPartitions("topic"))


def _read_feed_records(spark: SparkSession, source: str, feed: Feed) -> DataFrame:
    decoded = decode_topic(read_table(spark, source, MESSAGES), feed)
    return deduplicate_messages(records_of(decoded, feed).drop("arrival_ts"))
