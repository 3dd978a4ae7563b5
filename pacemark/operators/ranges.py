"""Range joins between integer points and the intervals that contain them, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pacemark.operators.skew import lookup_join

CELL_COLUMNS = ["_level", "_cell"]


def explode_interval_cells(
    intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Explode each non-empty interval into one row per grid cell that it overlaps.

    Level ``n`` of the grid has cells of width ``2**n``. An interval is assigned to the finest level
    whose cells are at least as wide as it is, so it overlaps one or two cells.
    """
    level_expr = (
        f"least(length(bin(nvl(try_subtract(bigint({end_col}), {start_col}), -1))), 63)"
    )
    cells_expr = f"sequence(shiftright(bigint({start_col}), _level), shiftright(bigint({end_col}), _level))"
    return (
        intervals.filter(f"{start_col} <= {end_col}")
        .selectExpr("*", f"{level_expr} AS _level")
        .selectExpr("*", f"explode({cells_expr}) AS _cell")
    )


def explode_point_cells(
    points: DataFrame, value_col: str, cells: DataFrame
) -> DataFrame:
    """Explode each point into one row per grid level used in ``cells``. There are at most 63 levels."""
    levels = ", ".join(
        str(row[0]) for row in cells.select("_level").distinct().collect()
    )
    return points.selectExpr(
        "*", f"explode(array({levels or 1})) AS _level"
    ).selectExpr("*", f"shiftright(bigint({value_col}), _level) AS _cell")


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    value_col: str,
    start_col: str,
    end_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Inner join on equal ``keys`` and ``start_col <= value_col <= end_col``, using an equi-join on grid cells."""
    cells = explode_interval_cells(intervals, start_col, end_col)
    salt_cols = [column for column in points.columns if column not in keys]
    joined = lookup_join(
        explode_point_cells(points, value_col, cells),
        cells,
        [*keys, *CELL_COLUMNS],
        salt_cols,
    )
    return joined.filter(f"{value_col} BETWEEN {start_col} AND {end_col}").drop(
        *CELL_COLUMNS
    )
