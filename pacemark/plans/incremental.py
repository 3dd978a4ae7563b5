"""Incremental batch loads of the daily points table, as an alternative to a streaming job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, unix_date

from pacemark.operators.census import StepCounter
from pacemark.operators.frames import union
from pacemark.operators.gates import nonzero
from pacemark.operators.state import OpenDaysUpdater
from pacemark.operators.totals import DAY_KEY
from pacemark.programme import DAILY_POINTS_COLUMNS, Programme
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.inputs import compute_range_boundaries
from pacemark.sources.schemas import STEPS
from pacemark.sources.store import Store


def merge_incremental_load(
    programme: Programme, store: Store, through_seq: int | None = None
) -> None:
    """Merge step records not yet loaded into ``store``, up to ``through_seq``, in a single commit.

    The table is partitioned by date, and only affected partitions are rewritten. Totals for open
    days are stored separately, so a day that dropped to 0 points can be restored by a later load.
    """
    steps = programme.feed(STEPS)
    if store.marks.get("loaded_through") is not None:
        steps = steps.filter(f"seq > {store.marks['loaded_through']}")
    if through_seq is not None:
        steps = steps.filter(f"seq <= {through_seq}")
    max_seq = steps.selectExpr("max(seq)").first()[0]
    if max_seq is None and "loaded_through" in store.marks:
        return

    step_counter = StepCounter(steps, programme.customers, programme.few_customers)
    with store.change() as txn:
        updated_totals = OpenDaysUpdater(
            txn, step_counter, programme.settings.grace_days, ["policy_id"]
        ).totals("policy_id")
        # Only open days can change once stored, so the collected partitions are bounded by the grace period.
        epoch_day = unix_date("activity_date")
        affected_partitions = (
            updated_totals.filter(epoch_day.isin(list(store.parts("daily_points"))))
            .agg(collect_set(epoch_day))
            .first()[0]
        )
        existing_points = store.find("daily_points", affected_partitions)
        unchanged_points = (
            None
            if existing_points is None
            else existing_points.join(updated_totals, list(DAY_KEY), "anti")
        )
        updated_points = nonzero(programme.tiers.score(updated_totals)).select(
            *DAILY_POINTS_COLUMNS
        )
        txn.drop("daily_points", affected_partitions)
        txn.update(
            "daily_points",
            union(updated_points, unchanged_points),
            date="activity_date",
        )
        txn.marks["loaded_through"] = max_seq


def merge_new_steps(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update the daily points table with the step records added since the last run."""
    store = Store(spark, output)
    merge_incremental_load(Programme.load(spark, source, settings), store)
    return store.read("daily_points")


def daily_points_incremental(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    loads: int = 3,
) -> DataFrame:
    """Build the daily points table in incremental loads, so an interruption loses at most one load."""
    programme = Programme.load(spark, source, settings)
    store = Store(spark, output)
    for through_seq in [
        *compute_range_boundaries(programme.feed(STEPS), col("seq"), loads),
        None,
    ]:
        merge_incremental_load(programme, store, through_seq)
    return store.read("daily_points")
