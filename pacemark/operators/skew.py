"""Joins and running aggregates that stay balanced under key skew.

A window function processes a whole group in one task, and adaptive query execution only splits a
skewed join when both sides come directly from a shuffle. ``SkewSplitter`` handles both cases: it
splits each hot group into blocks of consecutive rows and leaves all other groups intact. Sampling
only determines the split points, which never affect the result.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    explode,
    explode_outer,
    expr,
    from_json,
    lit,
    sort_array,
    to_json,
    when,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from pacemark.functions.times import JSON_TIMESTAMP_OPTIONS
from pacemark.operators.frames import binary_search, union

# Session config: groups with fewer rows than this are not worth splitting.
MIN_BLOCK_ROWS_CONF = "spark.pacemark.minBlockRows"

_MIN_KEY_BLOCK_ROWS = 50_000
_MIN_TABLE_BLOCK_ROWS = 5_000
_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 32_768
_SAMPLES_PER_BLOCK = 32
_TILE_ROWS = 64

BLOCK_COLUMN = "_block"
_EDGE_COLUMN = "_edge"


class RunningAggregate(NamedTuple):
    """A window function whose value can be carried over between the blocks of a group.

    ``value`` is the input SQL expression. The other fields are SQL templates: ``per_row`` is the
    window expression for each row, ``per_block`` is the partial aggregate of a block, and
    ``handed_over`` is the value carried into a block from the blocks around it.
    """

    value: str
    per_row: str
    per_block: str
    handed_over: str


_OVER_THROUGH_CURRENT_ROW = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
_OVER_PRECEDING_ROWS = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_FIRST_NON_NULL = "min_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)"
_LAST_NON_NULL = "max_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)"


def running_sum(value: str) -> RunningAggregate:
    """Return an aggregate for the sum up to and including the current row."""
    return _build_lookback_measure(
        value, "sum({value})", "sum({value})", _OVER_THROUGH_CURRENT_ROW
    )


def preceding_max(value: str) -> RunningAggregate:
    """Return an aggregate for the maximum value before the current row."""
    return _build_lookback_measure(
        value, "max({value})", "max({value})", _OVER_PRECEDING_ROWS
    )


def running_first(value: str) -> RunningAggregate:
    """Return an aggregate for the first non-null value up to and including the current row."""
    return _build_lookback_measure(
        value, "first({value}, true)", _FIRST_NON_NULL, _OVER_THROUGH_CURRENT_ROW
    )


def running_last(value: str) -> RunningAggregate:
    """Return an aggregate for the last non-null value up to and including the current row."""
    return _build_lookback_measure(
        value, "last({value}, true)", _LAST_NON_NULL, _OVER_THROUGH_CURRENT_ROW
    )


def previous_non_null(value: str) -> RunningAggregate:
    """Return an aggregate for the last non-null value before the current row."""
    return _build_lookback_measure(
        value, "last({value}, true)", _LAST_NON_NULL, _OVER_PRECEDING_ROWS
    )


def next_value(value: str) -> RunningAggregate:
    """Return an aggregate for the next row's value, which must not be null."""
    lead_template = "lead({value}) OVER ({window})"
    return RunningAggregate(value, lead_template, _FIRST_NON_NULL, lead_template)


def has_next_row() -> RunningAggregate:
    """Return an aggregate that is true if there is a next row, and null otherwise."""
    return next_value("true")._replace(per_block="max({value})")


def _build_lookback_measure(
    value: str, function: str, per_block: str, frame: str
) -> RunningAggregate:
    return RunningAggregate(
        value, f"{function} {frame}", per_block, f"{function} {_OVER_PRECEDING_ROWS}"
    )


class SkewSplitter:
    """Splits the hot groups of ``rows``, grouped by ``keys`` and ordered by ``order``, into blocks.

    A splitter can be reused for any DataFrame with those columns and a similar key distribution,
    such as ``rows`` after filtering or adding columns. Without keys, the whole table is one group.
    ``count`` optionally provides a cheaper, approximate row count. If ``rows`` is a random sample,
    ``share`` is its sampling fraction, which must be at least ``get_max_sample_fraction``.
    No data is read until the split points are needed.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        count: Callable[[], int] | None = None,
        share: float = 1.0,
    ):
        self.keys, self.order = list(keys), list(order)
        self._rows = rows
        self._count = count or rows.count
        self._share = share
        self._group = f"xxhash64({', '.join(self.keys) or 0})"
        self._place = f"struct({self._group} AS _group, {', '.join(self.order)})"

    @cached_property
    def total(self) -> int:
        """The estimated row count of the full dataset."""
        return round(self._count() / self._share)

    def find_cuts(self) -> None:
        """Compute the split points eagerly, so that this can run concurrently with other work."""
        _ = self._hot

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``BLOCK_COLUMN`` if there are hot groups. A ``scan`` and a ``join`` of marked rows share one shuffle."""
        if not self._hot or BLOCK_COLUMN in rows.columns:
            return rows
        # A block's ID is the number of split points that precede it.
        sort_key = when(self._is_hot, expr(self._place))
        return binary_search(
            rows, BLOCK_COLUMN, self._cuts, sum(map(len, self._hot.values())), sort_key
        )

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Shuffle join on the keys, replicating the hot-key rows of ``lookup_df`` to each block of their group.

        ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
        """
        if not self._hot:
            return rows.join(with_join_hint(lookup_df, False), self.keys, how)
        if self._rows.select(self.keys).dtypes != lookup_df.select(self.keys).dtypes:
            raise TypeError(
                f"{self.keys} must have the same types on both sides, or they would hash differently"
            )
        replicated_df = lookup_df.withColumn(BLOCK_COLUMN, explode_outer(self._blocks))
        joined_df = self.mark(rows).join(
            with_join_hint(replicated_df, False), [*self.keys, BLOCK_COLUMN], how
        )
        return (
            joined_df if BLOCK_COLUMN in rows.columns else joined_df.drop(BLOCK_COLUMN)
        )

    def scan(
        self,
        rows: DataFrame,
        extra_keys: Sequence[str] = (),
        valued: str | None = None,
        **measures: RunningAggregate,
    ) -> DataFrame:
        """Add a running aggregate column per measure, partitioned by the keys and ``extra_keys``.

        Rows with null ordering columns sort first, so they can carry in state from an earlier
        batch. If all measures are backward-looking and null wherever the SQL predicate ``valued``
        doesn't hold, only the matching rows are read a second time to aggregate the blocks.
        """
        input_cols = {name: expr(measure.value) for name, measure in measures.items()}
        marked_df = self.mark(rows).withColumns(input_cols)
        group_cols = [*self.keys, *extra_keys]
        if not self._hot:
            partitioned_df = (
                marked_df.repartition(*self.keys) if self.keys else marked_df
            )
            return partitioned_df.withColumns(
                _build_window_columns(measures, "per_row", group_cols, self.order)
            )
        block_input_df = (
            marked_df
            if valued is None
            else self._with_every_block(marked_df.filter(valued), group_cols)
        )
        result_df = (
            union(marked_df, self._handovers(block_input_df, group_cols, measures))
            .repartition(*self.keys, BLOCK_COLUMN)
            .withColumns(
                _build_window_columns(
                    measures,
                    "per_row",
                    [*self.keys, BLOCK_COLUMN, *extra_keys],
                    [f"nvl({_EDGE_COLUMN}, 0)", *self.order],
                )
            )
            .filter(f"{_EDGE_COLUMN} IS NULL")
            .drop(_EDGE_COLUMN)
        )
        return (
            result_df if BLOCK_COLUMN in rows.columns else result_df.drop(BLOCK_COLUMN)
        )

    def _with_every_block(
        self, marked_df: DataFrame, group_cols: list[str]
    ) -> DataFrame:
        """Add a placeholder row to each block of the hot groups, so that blocks without values also get a carry-over."""
        hot_groups_df = marked_df.filter(self._is_hot).select(*group_cols).distinct()
        return union(
            marked_df, hot_groups_df.withColumn(BLOCK_COLUMN, explode(self._blocks))
        )

    def _handovers(
        self, marked_df: DataFrame, group_cols: list[str], measures: dict
    ) -> DataFrame:
        """Build sentinel rows for both ends of each hot block, holding the values carried over from other blocks."""
        sort_key = f"struct({', '.join(self.order)})"
        block_aggs = [
            expr(measure.per_block.format(value=name, position=sort_key)).alias(name)
            for name, measure in measures.items()
        ]
        return (
            marked_df.filter(self._is_hot)
            .groupBy(*group_cols, BLOCK_COLUMN)
            .agg(*block_aggs)
            .withColumns(
                _build_window_columns(
                    measures, "handed_over", group_cols, [BLOCK_COLUMN]
                )
            )
            .selectExpr("*", f"explode(array(-1, 1)) AS {_EDGE_COLUMN}")
        )

    @cached_property
    def _hot(self) -> dict[int, list[str]]:
        """The JSON-encoded split points of each hot group, by key hash. There are at most about ``_MAX_BLOCKS``."""
        spark = self._rows.sparkSession
        total_rows = self.total
        min_block_rows = spark.conf.get(
            MIN_BLOCK_ROWS_CONF,
            str(_MIN_KEY_BLOCK_ROWS if self.keys else _MIN_TABLE_BLOCK_ROWS),
        )
        block_rows = max(
            int(min_block_rows),
            total_rows
            // min(get_shuffle_partitions(spark) * _BLOCKS_PER_PARTITION, _MAX_BLOCKS),
        )
        if total_rows <= block_rows:
            return {}
        stride = min(_SAMPLES_PER_BLOCK, block_rows)
        split_points_df = (
            self._rows.selectExpr(f"{self._place} AS place")
            .sample(min(stride / block_rows / self._share, 1.0), seed=1)
            .selectExpr(
                "place",
                "row_number() OVER (PARTITION BY place._group ORDER BY place) AS n",
            )
            .filter(f"n % {stride} = 0")
            .select("place._group", to_json("place", JSON_TIMESTAMP_OPTIONS))
        )
        points_by_hash: dict[int, list[str]] = {}
        for key_hash, point in split_points_df.collect():
            points_by_hash.setdefault(key_hash, []).append(point)
        return points_by_hash

    @cached_property
    def _is_hot(self) -> Column:
        return expr(
            f"{self._group} IN ({', '.join(f'{key_hash}L' for key_hash in self._hot)})"
        )

    @cached_property
    def _cuts(self) -> Column:
        """All split points, sorted. As a scalar subquery they appear in the plan once, not once per search step."""
        points_json = (
            f"[{','.join(point for points in self._hot.values() for point in points)}]"
        )
        schema = (
            self._rows.selectExpr(f"array({self._place})")
            .schema[0]
            .dataType.simpleString()
        )
        single_row_df = self._rows.sparkSession.range(1, numPartitions=1)
        return single_row_df.select(
            sort_array(
                from_json(lit(points_json), schema, JSON_TIMESTAMP_OPTIONS)
            ).alias("cuts")
        ).scalar()

    @cached_property
    def _blocks(self) -> Column:
        """An array of all block IDs in a row's group."""
        key_hashes = sorted(self._hot)
        block_ranges = pairwise(
            accumulate((len(self._hot[key_hash]) for key_hash in key_hashes), initial=0)
        )
        map_entries = ", ".join(
            f"{key_hash}L, sequence{bounds}"
            for key_hash, bounds in zip(key_hashes, block_ranges, strict=True)
        )
        return when(self._is_hot, expr(f"map({map_entries})[{self._group}]")).otherwise(
            expr("array(0)")
        )


def _build_window_columns(
    measures: dict, template_name: str, partition_cols: list[str], order: list[str]
) -> dict:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)} " if partition_cols else ""
    )
    window_spec = f"{partition_clause}ORDER BY {', '.join(order)}"
    return {
        name: expr(
            getattr(measure, template_name).format(value=name, window=window_spec)
        )
        for name, measure in measures.items()
    }


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    split_cols: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, by broadcast if it is small, or else by splitting hot keys on ``split_cols``.

    ``split_cols`` should vary within a key. ``like`` is an optional DataFrame with the same key
    distribution in which the hot keys are cheaper to detect.
    """
    if is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return SkewSplitter(rows if like is None else like, keys, split_cols).join(
        rows, lookup_df, how
    )


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    size_col: str,
    salt_col: str,
) -> DataFrame:
    """Salted many-to-many inner join, for when even a key with few rows can produce too many pairs for one task.

    Both sides must hold their key's row count in ``size_col``. A key's left rows are hashed
    into tiles by ``salt_col``, and its right rows are replicated to each tile.
    """
    num_partitions = get_shuffle_partitions(left_df.sparkSession)
    num_tiles_expr = f"least(ceil({size_col} / {_TILE_ROWS}), {num_partitions * _BLOCKS_PER_PARTITION})"
    salted_df = left_df.selectExpr(
        "*", f"pmod(xxhash64({salt_col}), {num_tiles_expr}) AS _tile"
    )
    replicated_df = right_df.selectExpr(
        "*", f"explode(sequence(0, {num_tiles_expr} - 1)) AS _tile"
    ).drop(size_col)
    join_keys = [*keys, "_tile"]
    return (
        salted_df.repartition(num_partitions, *join_keys)
        .join(replicated_df.hint("merge"), join_keys)
        .drop("_tile")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_sample_fraction(spark: SparkSession) -> float:
    """Return the largest fraction of a table that a keyed ``SkewSplitter`` samples, regardless of table size."""
    return min(
        _SAMPLES_PER_BLOCK
        / int(spark.conf.get(MIN_BLOCK_ROWS_CONF, str(_MIN_KEY_BLOCK_ROWS))),
        1.0,
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_estimated_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold.

    The estimate is based on compressed size and ignores rows added by ``explode``, so it is not an upper bound.
    """
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= get_broadcast_threshold(df.sparkSession)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` can be broadcast, scanning it to measure its size if ``is_estimated_broadcastable`` passes."""
    if not is_estimated_broadcastable(df):
        return False
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"nvl(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            # Each element takes an 8-byte word in memory, and at least one character when cast to string.
            size_exprs.append(f"8L * nvl(octet_length(string(`{field.name}`)), 0)")
    [(total_bytes,)] = df.selectExpr(f"nvl(sum({' + '.join(size_exprs)}), 0)").collect()
    return total_bytes <= get_broadcast_threshold(df.sparkSession)


def with_join_hint(df: DataFrame, use_broadcast: bool) -> DataFrame:
    """Hint a broadcast or sort-merge join, so that Spark never broadcasts ``df`` on a size estimate alone."""
    return df.hint("broadcast" if use_broadcast else "merge")
