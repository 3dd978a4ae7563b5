"""Daily award filters, which decide which scored totals are emitted as awards.

``nonzero`` emits every total with a non-zero score. ``capped`` also suppresses the rest of a day after its
first award that equals the cap. ``on_change`` also suppresses an award with the same points as the previous one.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from pacemark.operators.frames import union
from pacemark.operators.skew import SkewSplitter, preceding_max, previous_non_null
from pacemark.sources.files import materialize

AWARD_FILTERS = ("nonzero", "capped", "on_change")

# Filters partition by the ids inside the records, so record keys with the same two ids share daily state.
AWARD_DAY_KEYS = ("policy_id", "entity_id", "activity_date")


def nonzero(scored: DataFrame) -> DataFrame:
    """Drop totals that score 0. Negative scores are kept."""
    return scored.filter("points != 0")


def with_filter_flags(
    awards: DataFrame, estimated_rows: int, cap: int = 8, state: DataFrame | None = None
) -> DataFrame:
    """Add boolean ``capped`` and ``on_change`` columns that are true if a non-zero award passes that filter.

    ``awards`` is read more than once, and has up to about ``estimated_rows`` rows. ``state`` holds, per day, the
    last ``points`` to pass ``capped`` in earlier batches, which is the only state either filter needs.
    """
    with_history = SkewSplitter(
        awards, AWARD_DAY_KEYS, ["seq"], lambda: estimated_rows
    ).scan(
        union(awards, state),
        _full=preceding_max(f"points = {cap}"),
        _last=previous_non_null("points"),
    )
    cap_not_reached = "NOT nvl(_full, false)"
    flags = {
        "capped": expr(cap_not_reached),
        "on_change": expr(f"{cap_not_reached} AND NOT points <=> _last"),
    }
    return (
        with_history.filter("seq IS NOT NULL").withColumns(flags).drop("_full", "_last")
    )


def apply_award_filter(
    scored: DataFrame, estimated_rows: int, gate: str = "nonzero", cap: int = 8
) -> DataFrame:
    """Keep the totals that pass the filter named by ``gate``. ``scored`` has about ``estimated_rows`` rows."""
    if gate not in AWARD_FILTERS:
        raise ValueError(f"gate must be one of {AWARD_FILTERS}, got {gate!r}")
    awards = nonzero(scored)
    if gate == "nonzero":
        return awards
    return (
        with_filter_flags(materialize(awards), estimated_rows, cap)
        .filter(gate)
        .select(*scored.columns)
    )


def observe_counts(scored: DataFrame, observation: Observation | None) -> DataFrame:
    """Return the rows unchanged, collecting row and point metrics into ``observation`` if one is given."""
    if observation is None:
        return scored
    return scored.observe(
        observation,
        expr("count(*) AS rows"),
        expr("nvl(sum(points), 0) AS points"),
        expr("count_if(points < 0) AS negative"),
    )
