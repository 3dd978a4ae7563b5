"""Maintain the customer table, and buffer the steps of people who are not enrolled yet."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pacemark.functions.times import epoch_micros
from pacemark.operators.customers import (
    PERSON_COLUMNS,
    POLICY_COLUMNS,
    get_latest_parties,
    filter_customers,
    party_changes,
)
from pacemark.operators.frames import union
from pacemark.operators.skew import lookup_join
from pacemark.operators.state import KeyedTable
from pacemark.operators.totals import DAY_KEY
from pacemark.programme import Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import materialize
from pacemark.sources.schemas import ENTITIES, POLICIES, STEPS, Feed
from pacemark.sources.store import Transaction
from pacemark.streaming.aligned import TimeAlignedJob
from pacemark.streaming.job import StreamJob, replay

PERSONS = KeyedTable("persons", ("person_key",))
MEMBER_POLICIES = KeyedTable("member_policies", ("person_key",))
CUSTOMERS = KeyedTable("customers", ("person_key",))
ENROLMENTS = KeyedTable("enrolments", ("person_key",))


class Customers(StreamJob):
    """Upserts persons, member policies and customers, regardless of the order their records arrive in.

    Runs the batch aggregation in update mode, so Spark's state store tracks which keys changed.
    """

    streamed = (ENTITIES, POLICIES)
    output_mode = "update"

    def stream(self) -> DataFrame:
        return get_latest_parties(
            party_changes(
                self.inbox(ENTITIES), self.inbox(POLICIES), self.settings.person_type
            )
        )

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        parties_df = materialize(batch_df)
        PERSONS.upsert(
            txn,
            parties_df.filter("entity_seq IS NOT NULL").select(
                "person_key", *PERSON_COLUMNS
            ),
        )
        MEMBER_POLICIES.upsert(
            txn,
            parties_df.filter("policy_seq IS NOT NULL").select(
                "person_key", *POLICY_COLUMNS
            ),
        )
        CUSTOMERS.upsert(txn, filter_customers(parties_df))

    def result(self) -> DataFrame:
        return CUSTOMERS.read(self.store)


class ParkedSteps(TimeAlignedJob):
    """Buffers readings whose key has no matching customer yet.

    A reading is appended to ``released`` if its key becomes a customer within the ``patience``
    timeout, and to ``expired`` otherwise.
    """

    streamed = (STEPS, ENTITIES, POLICIES)
    patience = "INTERVAL 720 HOURS"

    def advance(
        self, get_feed: Callable[[Feed], DataFrame], watermark: int, txn: Transaction
    ) -> None:
        updates = Programme(get_feed, self.settings)
        enrolments_df = materialize(
            _compute_enrolments(
                updates.party_changes, ENROLMENTS.read(txn.base, updates.party_changes)
            )
        )
        ENROLMENTS.upsert(txn, enrolments_df)
        readings_df = union(updates.readings, txn.base.find("parked"))
        customers_df = ENROLMENTS.merged(txn, enrolments_df, readings_df).select(
            "person_key", "released_at", "policy_id"
        )
        pre_enrolment_df = materialize(
            lookup_join(
                readings_df, customers_df, ["person_key"], ["seq"], "left"
            ).filter("nvl(arrival_ts < released_at, true)")
        )
        deadline_expr = f"(arrival_ts + {self.patience})"
        is_released = expr(f"nvl(released_at <= {deadline_expr}, false)")
        is_past_deadline = epoch_micros(deadline_expr) < watermark
        txn.append("released", pre_enrolment_df.filter(is_released))
        txn.append(
            "expired",
            pre_enrolment_df.filter(~is_released & is_past_deadline).select(
                *readings_df.columns
            ),
        )
        txn.replace(
            "parked",
            pre_enrolment_df.filter(~is_released & ~is_past_deadline).select(
                *readings_df.columns
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read("released").select(
            "seq", *DAY_KEY, "steps_count", "released_at", "policy_id"
        )


def _compute_enrolments(
    changes_df: DataFrame, stored_df: DataFrame | None
) -> DataFrame:
    """Return when each key first appeared as a person and on a policy, and its policy at the time it had both."""
    events_df = union(
        changes_df.selectExpr(
            "person_key",
            "arrival_ts",
            "seq",
            "policy_id",
            "IF(entity_seq IS NULL, NULL, arrival_ts) AS person_at",
            "IF(policy_seq IS NULL, NULL, arrival_ts) AS listed_at",
        ),
        stored_df,
    ).drop("released_at")
    is_enrolled = "count(person_at) > 0 AND count(listed_at) > 0"
    release_times_df = events_df.groupBy("person_key").agg(
        expr(
            f"IF({is_enrolled}, greatest(min(person_at), min(listed_at)), NULL) AS released_at"
        )
    )
    is_listed_at_release = (
        "listed_at IS NOT NULL AND nvl(arrival_ts <= released_at, true)"
    )
    return (
        lookup_join(events_df, release_times_df, ["person_key"], ["seq"])
        .groupBy("person_key", "released_at")
        .agg(
            expr("min(person_at) AS person_at"),
            expr("min(listed_at) AS listed_at"),
            expr(
                f"max_by(policy_id, struct(arrival_ts, seq)) FILTER (WHERE {is_listed_at_release}) AS policy_id"
            ),
        )
    )


def stream_customers(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep the stored customer table up to date from the entity and policy streams."""
    return replay(Customers, spark, source, settings)


def stream_parked_steps(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Buffer steps that arrive before their person or policy, and release them once the customer exists."""
    return replay(ParkedSteps, spark, source, settings)
