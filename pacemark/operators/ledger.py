"""Convert cumulative scores into additive ledger credits and debits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pacemark.functions.labels import payable_points
from pacemark.operators.frames import union
from pacemark.operators.skew import SkewSplitter, running_sum
from pacemark.operators.tiers import TierScorer
from pacemark.operators.totals import DAY_KEY


def postings(totals: DataFrame, tiers: TierScorer) -> DataFrame:
    """Return one row per running total that changed its day's payable points, with the change as ``delta``.

    The previous points are computed from the total minus the current reading, so no window is needed.
    """
    scored = tiers.score(totals).withColumns(
        {"day_points": payable_points(), "steps_before": expr("steps - steps_count")}
    )
    return (
        tiers.score(scored, "steps_before")
        .withColumn(
            "delta", col("day_points") - payable_points("IF(records > 1, points, 0)")
        )
        .filter("delta != 0")
        .select("seq", *DAY_KEY, "delta", "day_points")
    )


def with_running_balance(
    entries: DataFrame, splitter: SkewSplitter, opening: DataFrame | None = None
) -> DataFrame:
    """Add each person's running ``balance`` after each posting, starting from their ``opening`` balance or 0."""
    opening_entries = (
        None if opening is None else opening.withColumnRenamed("balance", "delta")
    )
    balances = splitter.scan(
        union(entries, opening_entries), balance=running_sum("delta")
    )
    return balances.filter("seq IS NOT NULL").withColumn("delta", expr("int(delta)"))
