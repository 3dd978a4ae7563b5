"""Helpers for Hadoop-compatible file systems and for scratch space on shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


class HadoopFolder:
    """Small-file operations under a root folder, using the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._at(name)).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._at(name))

    def names_in(self, name: str) -> list[str]:
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def read(self, name: str) -> bytes:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(self.path(target))
        if not self._fs.rename(self._at(name), self._at(target)):
            raise OSError(f"could not move {self.path(name)} to {self.path(target)}")

    def remove(self, name: str) -> None:
        self._fs.delete(self._at(name), True)

    def remove_at_exit(self, name: str) -> None:
        self._fs.deleteOnExit(self._at(name))

    def _at(self, name: str):
        return self._new_path(self.path(name))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="pacemark-")
        HadoopFolder(spark, folder).remove_at_exit("")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    shared_folder = HadoopFolder(spark, get_shared_folder(spark))
    name = f"pacemark-{uuid.uuid4().hex}"
    shared_folder.make(name)
    shared_folder.remove_at_exit(name)
    return shared_folder.path(name)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet, which unlike a checkpoint allows column pruning and predicate pushdown."""
    return _write_and_reload(
        rows, create_scratch_folder(rows.sparkSession), compression
    )


@contextmanager
def stashed(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stash``, but delete the files on exit so that long-running jobs don't keep a copy of every batch."""
    scratch_folder = HadoopFolder(
        rows.sparkSession, create_scratch_folder(rows.sparkSession)
    )
    try:
        yield _write_and_reload(rows, scratch_folder.root)
    finally:
        scratch_folder.remove("")


def _write_and_reload(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor() as pool:
        # Give each action its own copy of the caller's local properties, as it mutates them while running.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
