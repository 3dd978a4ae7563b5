"""Versioned output tables with atomic multi-table commits.

Plain Parquet has no transactions: a failed overwrite loses the data, and a retried append
duplicates rows. So every write is staged in a new folder, and a small manifest, written last, commits
those folders together with the job's progress markers. Overwritten and appended tables are then
renamed into place, where any Parquet or JSON reader sees each current row exactly once::

    _versions/0000000002.json
    daily_points/part-....parquet
    awards/batch=0000000001/part-....parquet
    awards/batch=0000000002/part-....parquet

Tables updated by key or by day stay under ``_parts``, and the manifest lists their folders.
A store supports a single writer at a time and any number of readers.
"""

import copy
import json
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pacemark.functions.times import JSON_TIMESTAMP_OPTIONS
from pacemark.operators.frames import get_latest_per_key
from pacemark.sources.files import (
    HadoopFolder,
    run_concurrently,
    create_scratch_folder,
    stashed,
)

VERSIONS_DIR = "_versions"

# Partition column of append-only tables, holding the commit version.
BATCH_COLUMN = "batch"

# Column of keyed tables, holding the version that wrote the row.
VERSION_COLUMN = "_version"

# Folders superseded during this run are retained for this many commits, so that readers can finish.
KEPT_VERSIONS = 20

_PARTS_DIR = "_parts"
_DAY_COLUMN = "day"


class StoreSnapshot:
    """The tables and progress markers of one store version. Days are given as days since the Unix epoch."""

    def __init__(
        self, spark: SparkSession, folder: HadoopFolder, version: int, contents: dict
    ):
        self.spark = spark
        self.version = version
        self._folder = folder
        self._contents = contents

    @property
    def marks(self) -> dict:
        """The job's progress markers, as JSON values."""
        return self._contents["marks"]

    @property
    def names(self) -> list[str]:
        return sorted(self._contents["tables"])

    def parts(self, name: str) -> dict[int | None, list[str]]:
        """Return the table's folders grouped by day, or under None if it is not partitioned by day."""
        table = self._contents["tables"].get(name)
        paths_by_day: dict[int | None, list[str]] = {}
        for day, part in (
            []
            if table is None
            else table["parts"] if "parts" in table else self._plain_parts(name)
        ):
            paths_by_day.setdefault(day, []).append(self._folder.path(part))
        return paths_by_day

    def find(
        self, name: str, days: Iterable[int | None] | None = None
    ) -> DataFrame | None:
        """Return all stored rows, optionally limited to ``days``, or None if the table was never written."""
        table = self._contents["tables"].get(name)
        if table is None:
            return None
        parts = self.parts(name)
        folders = [
            folder
            for day in (parts if days is None else parts.keys() & days)
            for folder in parts[day]
        ]
        schema = StructType.fromJson(table["schema"])
        return self.spark.read.load(
            folders, table["format"], schema, recursiveFileLookup=True
        )

    def read(self, name: str) -> DataFrame:
        """Read the table, keeping only the latest row per key if it is keyed."""
        df = self.find(name)
        if df is None:
            raise LookupError(
                f"{self._folder.root} has no table {name!r}, only {self.names}"
            )
        key = self._contents["tables"][name].get("key")
        return (
            get_latest_per_key(df, key, VERSION_COLUMN)
            .select(*df.columns)
            .drop(VERSION_COLUMN)
            if key
            else df
        )

    def _plain_parts(self, name: str) -> list[tuple[None, str]]:
        """Return the table's folders, including a committed one that an interrupted run did not rename into place."""
        part, target = self._contents["moves"].get(name, (None, None))
        if part is None or not self._folder.exists(part):
            return [(None, name)]
        return (
            [(None, part), (None, name)]
            if target != name and self._folder.exists(name)
            else [(None, part)]
        )

    def _files(self) -> set[str]:
        parts = {
            part
            for table in self._contents["tables"].values()
            for _, part in table.get("parts", [])
        }
        return {
            _version_file_path(self.version),
            *parts,
            *(part.partition(f"/{_DAY_COLUMN}=")[0] for part in parts),
        }


class Transaction(StoreSnapshot):
    """The uncommitted next version of a store. Its writes are queued and run concurrently."""

    def __init__(self, base: StoreSnapshot, exit_stack: ExitStack):
        super().__init__(
            base.spark,
            base._folder,
            base.version + 1,
            copy.deepcopy(base._contents) | {"moves": {}},
        )
        self.base = base
        self._scratch = exit_stack
        self._writes: list[Callable[[], None]] = []

    def stash(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for reuse across writes. The copy is deleted when the transaction ends."""
        return self._scratch.enter_context(stashed(rows))

    def append(self, name: str, rows: DataFrame, file_format: str = "parquet") -> None:
        self._place(
            name, rows, file_format, f"{name}/{BATCH_COLUMN}={self.version:010d}"
        )

    def replace(self, name: str, rows: DataFrame, file_format: str = "parquet") -> None:
        self._contents["tables"].pop(name, None)
        self._place(name, rows, file_format, name)

    def update(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str] = (),
        date: str | None = None,
    ) -> None:
        """Add ``rows`` to a table whose partitions can be dropped later.

        With a ``key``, this is an upsert: the rows must be unique on it and supersede earlier rows with
        the same key. With a ``date`` column, the rows are partitioned by day.
        """
        rows = self.stamped(rows) if key else rows
        table, part = self._new_part(name, rows, "parquet")
        table["key"] = list(key)
        parts = table.setdefault("parts", [])

        def write_unpartitioned() -> None:
            rows.write.parquet(self._folder.path(part))
            parts.append((None, part))

        def write_partitioned() -> None:
            dated_df = rows.selectExpr(
                "*", f"unix_date(CAST({date} AS DATE)) AS {_DAY_COLUMN}"
            )
            dated_df.hint("rebalance", _DAY_COLUMN).write.partitionBy(
                _DAY_COLUMN
            ).parquet(self._folder.path(part))
            for child in self._folder.names_in(part):
                if child.startswith(f"{_DAY_COLUMN}="):
                    parts.append((int(child.partition("=")[2]), f"{part}/{child}"))

        self._writes.append(write_partitioned if date else write_unpartitioned)

    def stamped(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr("*", f"{self.version}L AS {VERSION_COLUMN}")

    def drop(self, name: str, days: Iterable[int | None]) -> None:
        """Drop an updated table's partitions for ``days`` from the next version. Other partitions are not rewritten."""
        dropped_days = set(days)
        parts = self._contents["tables"].get(name, {}).get("parts", [])
        parts[:] = [(day, part) for day, part in parts if day not in dropped_days]

    def find(
        self, name: str, days: Iterable[int | None] | None = None
    ) -> DataFrame | None:
        """Read the table with its uncommitted writes, for validation. The result is invalid after the commit."""
        self.flush()
        return super().find(name, days)

    def flush(self) -> None:
        """Run all pending writes."""
        writes, self._writes = self._writes, []
        run_concurrently(self.spark, writes)

    def _place(self, name: str, rows: DataFrame, file_format: str, target: str) -> None:
        if name in self._contents["moves"]:
            raise ValueError(f"{name} can be written only once per change")
        if name not in self.base.names and self._folder.exists(name):
            raise FileExistsError(
                f"{self._folder.path(name)} is not a table of this store"
            )
        _, part = self._new_part(name, rows, file_format)
        self._contents["moves"][name] = (part, target)
        self._writes.append(
            lambda: rows.write.save(
                self._folder.path(part), file_format, **JSON_TIMESTAMP_OPTIONS
            )
        )

    def _new_part(
        self, name: str, rows: DataFrame, file_format: str
    ) -> tuple[dict, str]:
        table = self._contents["tables"].setdefault(
            name, {"format": file_format, "schema": rows.schema.jsonValue()}
        )
        stored_dtypes = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(table["schema"])
        }
        if (stored_dtypes, table["format"]) != (dict(rows.dtypes), file_format):
            raise ValueError(
                f"{name} holds {stored_dtypes} as {table['format']}; the new rows differ"
            )
        return table, f"{_PARTS_DIR}/{self.version:010d}-{name}-{uuid.uuid4().hex[:8]}"


class Store(StoreSnapshot):
    """The latest committed version of the tables under ``root``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        folder = HadoopFolder(spark, root or create_scratch_folder(spark))
        manifests = [
            name for name in folder.names_in(VERSIONS_DIR) if name.endswith(".json")
        ]
        version = int(manifests[-1].removesuffix(".json")) if manifests else 0
        contents = {"marks": {}, "tables": {}, "moves": {}}
        if version:
            contents = json.loads(folder.read(_version_file_path(version)))
        super().__init__(spark, folder, version, contents)
        self.root = folder.root
        self._made: set[str] = set()
        self._replaced_here: set[str] = set()
        self._recent: deque[set[str]] = deque(maxlen=KEPT_VERSIONS)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction whose writes and progress markers are committed atomically when the block succeeds."""
        self.settle()
        with ExitStack() as exit_stack:
            txn = Transaction(self, exit_stack)
            yield txn
            txn.flush()
        self._folder.create(
            _version_file_path(txn.version), json.dumps(txn._contents).encode()
        )
        self._made |= txn._files() - self._files()
        self.version, self._contents = txn.version, txn._contents
        replaced_tables = [
            name
            for name, (_, target) in self._contents["moves"].items()
            if target == name
        ]
        self.settle()
        self._replaced_here.update(replaced_tables)
        self._remove_own_leftovers()

    def settle(self) -> None:
        """Rename committed tables into place, including those of an interrupted run. Only the writer may call this."""
        for name, (part, target) in self._contents["moves"].items():
            if not self._folder.exists(part):
                continue
            if target != name:
                self._folder.make(name)
            elif self._folder.exists(name):
                self._folder.move(name, f"{part}-before")
                if name in self._replaced_here:
                    self._made.add(f"{part}-before")
            self._folder.move(part, target)
        self._contents["moves"] = {}

    def unused(self) -> list[str]:
        """List the folders from earlier versions or failed attempts that this version does not reference."""
        referenced = self._files() | {
            part for part, _ in self._contents["moves"].values()
        }
        written = [
            f"{_PARTS_DIR}/{part}"
            for part in self._folder.names_in(_PARTS_DIR)
            if int(part[:10]) <= self.version
        ]
        children = (
            f"{part}/{child}"
            for part in referenced.intersection(written)
            for child in self._folder.names_in(part)
        )
        day_partitions = [folder for folder in children if f"/{_DAY_COLUMN}=" in folder]
        return [
            self._folder.path(part)
            for part in sorted(written + day_partitions)
            if part not in referenced
        ]

    def _remove_own_leftovers(self) -> None:
        """Delete this run's expired files to limit storage growth. Files from earlier runs are never deleted."""
        self._recent.append(self._files())
        for name in self._made.difference(*self._recent):
            self._folder.remove(name)
            self._made.remove(name)


def publish(name: str, rows: DataFrame, output: str | None) -> DataFrame:
    """Overwrite the table ``name`` in the store at ``output`` and read it back."""
    store = Store(rows.sparkSession, output)
    with store.change() as txn:
        txn.replace(name, rows)
    return store.read(name)


def _version_file_path(version: int) -> str:
    return f"{VERSIONS_DIR}/{version:010d}.json"
