"""Score step totals against the tier rules.

A rule matches if ``steps_from < steps <= steps_to``. Among the matches, in byte order of their
keys, the first with non-negative points wins; if there is none, the last match wins. A total that
matches no rule scores -1, so that gaps in the rules are visible in the output.
"""

import json
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, expr, from_json, get, lit

from pacemark.functions.labels import award_reason
from pacemark.functions.times import ticks_to_clock, clock_to_ticks
from pacemark.operators.frames import binary_search, get_latest_per_key, union
from pacemark.operators.ranges import range_join
from pacemark.operators.skew import (
    SkewSplitter,
    lookup_join,
    previous_non_null,
    running_sum,
)
from pacemark.sources.files import materialize, run_concurrently

# Session config: up to this many rules are inlined into the plan as literals; larger rule sets are joined.
MAX_INLINE_RULES = "spark.pacemark.maxInlineRules"

NO_TIER = -1
RULE_COLUMNS = ("rule_key", "steps_from", "steps_to", "points")

_DEFAULT_MAX_INLINE_RULES = 200
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def filter_valid_rules(records_df: DataFrame) -> DataFrame:
    """Return the rule records with a non-null key and values. Incomplete records never delete a rule."""
    return records_df.withColumnRenamed("record_key", "rule_key").dropna(
        subset=list(RULE_COLUMNS)
    )


def get_current_rules(
    records_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest valid version of each rule, within each rule set identified by ``group_cols``."""
    return get_latest_per_key(filter_valid_rules(records_df), [*group_cols, "rule_key"])


def build_rule_versions(
    records_df: DataFrame, time_col: str = "arrival_ts"
) -> DataFrame:
    """Return every valid rule version, effective from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""
    return filter_valid_rules(records_df).selectExpr(
        "seq",
        *RULE_COLUMNS,
        f"{time_col} AS valid_from",
        f"lead({time_col}) OVER (PARTITION BY rule_key ORDER BY {time_col}, seq) AS valid_to",
    )


def select_winning_rules(matched_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate (total, matching rule) pairs into each total's ``matches`` count and ``winner`` rule."""
    rule_struct = "struct(rule_key, steps_from, points)"
    return matched_df.groupBy(*group_cols).agg(
        expr("int(count(*)) AS matches"),
        expr(
            f"nvl(min({rule_struct}) FILTER (WHERE points >= 0), max({rule_struct})) AS winner"
        ),
    )


def match_rules(
    totals_df: DataFrame, rules: DataFrame, steps_col: str = "steps"
) -> DataFrame:
    """Range join totals to rules, returning one row per total and matching rule."""
    return range_join(totals_df, rules, steps_col, "bigint(steps_from) + 1", "steps_to")


class TierScorer:
    """Scores step totals against a rule table.

    If ``time_col`` is given, ``rules`` must come from ``build_rule_versions``, and each row is scored
    against the versions in effect as of its own value of that column.
    """

    def __init__(self, rules: DataFrame, time_col: str | None = None):
        self._clock = time_col
        validity_cols = (
            [
                clock_to_ticks(column, time_col).alias(column)
                for column in ("valid_from", "valid_to")
            ]
            if time_col
            else []
        )
        self.rules = rules.select(*RULE_COLUMNS, *validity_cols)

    def score(self, df: DataFrame, steps_col: str = "steps") -> DataFrame:
        """Add ``matches``, ``rule_key``, ``points`` and ``reason`` to every row."""
        if self._clock:
            df = df.withColumn("_now", clock_to_ticks(self._clock, self._clock))
        matched_df = (
            self._by_join(df, steps_col)
            if self._few is None
            else self._by_constant(df, steps_col)
        )
        return matched_df.withColumns(
            {
                "matches": expr("nvl(matches, 0)"),
                "rule_key": expr("winner.rule_key"),
                "points": expr(f"nvl(winner.points, {NO_TIER})"),
                "reason": award_reason(f"nvl(winner.steps_from, {NO_TIER})"),
            }
        ).drop("winner", "_now")

    def score_when_ready(self, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Score the DataFrame that ``build_df`` returns, collecting the rules concurrently with its Spark jobs."""
        return self.score(
            run_concurrently(self.rules.sparkSession, [build_df, lambda: self._few])[0]
        )

    @cached_property
    def _few(self) -> list[Row] | None:
        """The rules in order of precedence, or None if there are too many to inline."""
        max_rules = int(
            self.rules.sparkSession.conf.get(
                MAX_INLINE_RULES, str(_DEFAULT_MAX_INLINE_RULES)
            )
        )
        rules = self.rules.orderBy("rule_key").limit(max_rules + 1).collect()
        if len(rules) > max_rules:
            return None
        return [r for r in rules if r.points >= 0] + [
            r for r in reversed(rules) if r.points < 0
        ]

    def _by_constant(self, df: DataFrame, steps_col: str) -> DataFrame:
        """Match rules with an inlined lookup table, indexed by binary search over the step bounds and change times.

        A CASE expression with one branch per rule quickly grows too large for the JVM to compile.
        """
        bounds = {
            bound for rule in self._few for bound in (rule.steps_from, rule.steps_to)
        }
        step_thresholds = [bound + 1 for bound in sorted(bounds - {_HIGHEST})]
        validity_periods = [
            (rule.valid_from, rule.valid_to) if self._clock else (None, None)
            for rule in self._few
        ]
        change_times = sorted(
            {time for period in validity_periods for time in period} - {None}
        )
        lookup_table = []
        for as_of in [_LOWEST, *change_times]:
            active_rules = [
                (index, rule.steps_from, rule.steps_to)
                for index, (rule, (start, end)) in enumerate(
                    zip(self._few, validity_periods, strict=True)
                )
                if (start is None or start <= as_of) and (end is None or as_of < end)
            ]
            for total in [_LOWEST, *step_thresholds]:
                matching_indices = [
                    index for index, low, high in active_rules if low < total <= high
                ]
                lookup_table.append([len(matching_indices), *matching_indices[:1]])

        df = _count_bounds_passed(df, "_totals", step_thresholds, steps_col)
        index_expr = "_totals"
        if change_times:
            change_times_array = array(
                *(ticks_to_clock(self._clock, time) for time in change_times)
            )
            df = binary_search(
                df, "_times", change_times_array, len(change_times), col(self._clock)
            )
            index_expr = f"_times * {len(step_thresholds) + 1} + _totals"
        lookup_expr = f"from_json('{json.dumps(lookup_table)}', 'array<array<int>>')[{index_expr}]"
        rules_json = lit(json.dumps([rule.asDict() for rule in self._few]))
        winner = get(
            from_json(rules_json, f"array<{self.rules.schema.simpleString()}>"),
            expr(f"get({lookup_expr}, 1)"),
        )
        return df.withColumns(
            {"matches": expr(f"{lookup_expr}[0]"), "winner": winner}
        ).drop("_totals", "_times")

    def _by_join(self, df: DataFrame, steps_col: str) -> DataFrame:
        df = materialize(df.drop("matches", "rule_key", "points", "reason"))
        join_keys = [steps_col, "_now"] if self._clock else [steps_col]
        matched_df = match_rules(
            df.select(*join_keys).distinct(), self.rules, steps_col
        )
        if self._clock:
            matched_df = matched_df.filter(
                _is_in_effect(*map(col, ("valid_from", "valid_to", "_now")))
            )
        salted_df = df.withColumn("_spread", expr("xxhash64(*)"))
        return lookup_join(
            salted_df,
            select_winning_rules(matched_df, join_keys),
            join_keys,
            ["_spread"],
            "left",
        ).drop("_spread")


def _count_bounds_passed(
    df: DataFrame, output_col: str, sorted_bounds: Sequence[int], value_expr: str
) -> DataFrame:
    bounds_array = expr(f"array({', '.join(f'{bound}L' for bound in sorted_bounds)})")
    return binary_search(
        df, output_col, bounds_array, len(sorted_bounds), expr(value_expr)
    )


def _is_in_effect(valid_from: Column, valid_to: Column, as_of: Column) -> Column:
    """Check whether ``as_of`` falls in the validity period, treating a null endpoint as unbounded."""
    return ~((as_of < valid_from) | (as_of >= valid_to)).eqNullSafe(True)


def get_rule_bounds(rules: DataFrame) -> DataFrame:
    """Return each distinct ``bound`` at which a rule's step range begins or ends."""
    return rules.selectExpr("explode(array(steps_from, steps_to)) AS bound").distinct()


def build_step_ranges(rules: DataFrame) -> DataFrame:
    """Split the integers into ranges at every bound of ``rules``, so that all totals in a range score the same.

    A range excludes ``range_from`` and includes ``range_to``; null means unbounded. ``steps`` is a
    representative total within the range.
    """
    bounds_df = get_rule_bounds(rules).toDF("range_to")
    unbounded_df = rules.sparkSession.range(1, numPartitions=1).selectExpr(
        "int(NULL) AS range_to"
    )
    upper_bounds_df = materialize(
        union(bounds_df, unbounded_df).selectExpr(
            "range_to", f"nvl(range_to, {_HIGHEST}) AS steps"
        )
    )
    ranges_df = SkewSplitter(upper_bounds_df, [], ["steps"]).scan(
        upper_bounds_df,
        range_no=running_sum("1"),
        range_from=previous_non_null("range_to"),
    )
    return ranges_df.selectExpr(
        "int(range_no) AS range_no", "range_from", "range_to", "steps"
    )


def assign_ranges(df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Add the ``range_no`` of the range that contains each row's ``steps``."""
    range_rules_df = ranges_df.selectExpr(
        "range_no AS rule_key",
        f"nvl(range_from, {_LOWEST}) AS steps_from",
        "steps AS steps_to",
        "0 AS points",
    )
    return (
        TierScorer(range_rules_df)
        .score(df)
        .selectExpr(*df.columns, "rule_key AS range_no")
    )
