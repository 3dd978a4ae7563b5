"""Labels and values derived from an award."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def award_reason(steps_from: str) -> Column:
    """Format the award reason from the matched tier's lower bound, e.g. ``+10000 steps``."""
    return expr(f"concat('+', {steps_from}, ' steps')")


def award_key(policy_id: str, entity_id: str, date: str) -> Column:
    """Build the key of a daily award, e.g. ``P1-M2-20240119``.

    Ids may contain hyphens, so keys can collide: group by the three source columns instead.
    """
    return expr(
        f"concat_ws('-', nvl({policy_id}, 'null'), nvl({entity_id}, 'null'),"
        f" replace(string({date}), '-', ''))"
    )


def payable_points(points: str = "points") -> Column:
    """Clamp points at zero. Negative scores only flag a day and are not paid out."""
    return expr(f"greatest({points}, 0)")
