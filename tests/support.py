"""Helpers for building small test inputs and comparing results."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pacemark.sources.schemas import (
    AUDITS,
    DRAFTS,
    ENTITIES,
    FEEDS,
    MESSAGES,
    PARTNER_STEPS,
    POLICIES,
    RULES,
    STEPS,
)
from pacemark.statements import load_statement

INPUT_TABLES = (*FEEDS, MESSAGES, DRAFTS, PARTNER_STEPS, AUDITS)
MAX_INT = 2**31 - 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_tables(output_dir: Path, rows_by_table: dict) -> str:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        schema = pa.schema(
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, table.schema.split(", "))
        )
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


class Story:
    """Fluent builder for synthetic feed records. Arrival time advances one second per record."""

    def __init__(self):
        self.rows = defaultdict(list)
        self.seq = 0
        self.now = datetime(2024, 1, 1)

    @classmethod
    def family(cls, *members: str) -> "Story":
        """Create a scenario with four tier rules and one policy covering ``members``."""
        builder = cls()
        builder.rule("tier_0", 0, 7000, 0).rule("tier_1", 7000, 10000, 3)
        builder.rule("tier_2", 10000, 12500, 5).rule("tier_3", 12500, MAX_INT, 8)
        builder.policy("home", list(members))
        for key in members:
            builder.person(key)
        return builder

    def add(self, feed, key, *values) -> "Story":
        self.seq += 1
        self.rows[feed].append((self.seq, key, self.now, *values))
        self.now += timedelta(seconds=1)
        return self

    def at(self, arrival_time: str) -> "Story":
        self.now = datetime.fromisoformat(arrival_time)
        return self

    def rule(self, key, steps_from, steps_to, points) -> "Story":
        return self.add(RULES, key, steps_from, steps_to, points)

    def person(self, key, kind="person", gender="F") -> "Story":
        return self.add(ENTITIES, key, key, kind, gender, date(1985, 6, 7))

    def policy(
        self,
        key,
        members,
        principal=None,
        start=date(2023, 1, 1),
        end=date(2024, 12, 31),
    ) -> "Story":
        return self.add(POLICIES, key, key, start, end, principal, members)

    def walk(self, key, recorded_at: str, *step_counts) -> "Story":
        for step_count in step_counts:
            self.add(STEPS, key, key, datetime.fromisoformat(recorded_at), step_count)
        return self

    def heartbeats(self) -> "Story":
        for feed in FEEDS:
            self.add(feed, None, *[None] * len(feed.fields))
        return self

    def write(self, output_dir: Path) -> str:
        return write_tables(output_dir, self.rows)


def connect_duckdb(source) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 2})
    for table in INPUT_TABLES:
        connection.read_parquet(f"{source}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def assert_matches_duckdb(result_df: DataFrame, statement_name: str, source) -> int:
    """Assert that the schema and rows match the named DuckDB statement's result, and return the row count."""
    with connect_duckdb(source) as connection:
        connection.register("actual", result_df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {load_statement(statement_name)}")
        actual, expected = connection.sql("FROM actual"), connection.sql(
            "FROM expected"
        )
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        extra_rows = connection.sql(
            "FROM actual EXCEPT ALL FROM expected ORDER BY ALL"
        ).fetchall()
        missing_rows = connection.sql(
            "FROM expected EXCEPT ALL FROM actual ORDER BY ALL"
        ).fetchall()
        assert (
            not extra_rows and not missing_rows
        ), f"surplus {extra_rows[:3]}, missing {missing_rows[:3]}"
        return len(expected)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Sort by every column of ``df``, then collect ``columns`` (all by default) as tuples."""
    return [
        tuple(row)
        for row in df.orderBy(*df.columns).select(*columns or df.columns).collect()
    ]


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]
