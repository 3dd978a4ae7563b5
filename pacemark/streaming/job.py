"""Shared streaming infrastructure: exactly-once micro-batches, restarts, and replay of stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pacemark.functions.times import is_before, clock_to_ticks
from pacemark.settings import DEFAULT_SETTINGS, Settings
from pacemark.sources.files import run_concurrently, create_scratch_folder
from pacemark.sources.inputs import compute_range_boundaries, read_table
from pacemark.sources.schemas import Feed, InputTable
from pacemark.sources.store import Transaction, Store
from pacemark.streaming.inboxes import FileStreamSource, StreamSource


class StreamJob(ABC):
    """A streaming query that commits each micro-batch as one transaction to the store at ``output``.

    The commit records the batch ID, so a batch that Spark retries after a failure is a no-op.
    ``inbox`` provides the stream for each input in ``streamed``, ordered by the ``clock`` column.
    ``metadata`` is the folder of any static tables that the job loads in full.
    """

    streamed: ClassVar[tuple[Feed | InputTable, ...]]
    clock: ClassVar[str] = "seq"
    output_mode: ClassVar[str] = "append"

    def __init__(
        self,
        spark: SparkSession,
        inbox: StreamSource,
        output: str,
        checkpoint: str,
        metadata: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.inbox = inbox
        self.metadata = metadata
        self.settings = settings
        self.checkpoint = str(checkpoint)
        self.store = Store(spark, output)

    def stream(self) -> DataFrame:
        """Build the job's streaming DataFrame."""
        return self.inbox(self.streamed[0])

    @abstractmethod
    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        """Process one micro-batch of ``stream``, writing output and state to ``txn``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has stored so far."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` if given, or else until available input is consumed."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        self.store.settle()
        return (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._commit)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()

    def finish(self) -> None:
        """Process all available input as the end of the stream, flushing anything that is waiting for more."""
        self.catch_up()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if self.store.marks.get("query", query_id) != query_id:
            raise ValueError(
                f"the output was written under another checkpoint than {self.checkpoint}"
            )
        if batch_id <= self.store.marks.get("batch", -1):
            # Spark commits its own state store only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.store.change() as txn:
            txn.marks.update(query=query_id, batch=batch_id)
            self.apply(batch_df, txn)


def replay(
    job_class: type[StreamJob],
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    deliveries: int = 2,
) -> DataFrame:
    """Stream the tables in ``source`` through a new job and return its result."""
    *_, job = replay_in_batches(job_class, spark, source, settings, deliveries)
    return job.result()


def replay_in_batches(
    job_class: type[StreamJob],
    spark: SparkSession,
    source: str,
    settings: Settings,
    deliveries: int,
) -> Iterator[StreamJob]:
    """Replay the tables in ``source`` through a new job in batches, yielding the job after each one.

    Stored rows are unordered, so they are delivered as consecutive ranges of the job's ``clock``
    column. The job is restarted from its checkpoint for each batch.
    """
    root = create_scratch_folder(spark)
    stream_source = FileStreamSource(spark, f"{root}/inbox")
    tables = {table: read_table(spark, source, table) for table in job_class.streamed}
    order_col = job_class.clock
    range_filters = _build_range_filters(
        order_col,
        compute_range_boundaries(
            tables[job_class.streamed[0]],
            clock_to_ticks(order_col, order_col),
            deliveries,
        ),
    )
    for range_filter in range_filters:
        run_concurrently(
            spark,
            [
                partial(stream_source.deliver, table, df.filter(range_filter))
                for table, df in tables.items()
            ],
        )
        job = job_class(
            spark,
            stream_source,
            f"{root}/output",
            f"{root}/checkpoint",
            source,
            settings,
        )
        if range_filter is range_filters[-1]:
            job.finish()
        else:
            job.catch_up()
        yield job


def _build_range_filters(order_col: str, boundaries: list[int]) -> list[Column]:
    starts = [-(2**63), *(boundary + 1 for boundary in boundaries), 2**63]
    return [
        ~is_before(order_col, start) & is_before(order_col, end)
        for start, end in pairwise(starts)
    ]
