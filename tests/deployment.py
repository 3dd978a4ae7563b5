"""Test helpers for running streaming jobs against file sources or a fake Kafka connector."""

from itertools import count

from pyspark.sql.functions import expr

from pacemark.functions.times import to_instant
from pacemark.operators.messages import encode
from pacemark.settings import DEFAULT_SETTINGS
from pacemark.sources import kafka
from pacemark.sources.inputs import read_table
from pacemark.sources.schemas import InputTable
from pacemark.streaming.inboxes import FileStreamSource

_CONNECTOR_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


class Deployment:
    """Manages one job's input, output and checkpoint folders. Every run restarts the job from its checkpoint."""

    def __init__(self, job_type, spark, folder, source=None, settings=DEFAULT_SETTINGS):
        self.job_type = job_type
        self.spark = spark
        self.folder = folder
        self.source = source
        self.settings = settings
        self.inbox = FileStreamSource(spark, str(folder / "inbox"))
        self._chapters = count()

    def job(self, checkpoint="checkpoint"):
        output = str(self.folder / "out")
        return self.job_type(
            self.spark,
            self.inbox,
            output,
            self.folder / checkpoint,
            self.source,
            self.settings,
        )

    def deliver(self, table, condition="true"):
        self.inbox.deliver(
            table, read_table(self.spark, self.source, table).filter(condition)
        )
        return self

    def run(self):
        job = self.job()
        job.catch_up()
        return job

    def send(self, scenario):
        """Deliver the rows added to ``scenario`` since the last call."""
        batch_dir = scenario.write(self.folder / f"chapter{next(self._chapters)}")
        self.source = self.source or batch_dir
        for table in scenario.rows.keys() & self.job_type.streamed:
            self.inbox.deliver(table, read_table(self.spark, batch_dir, table))
        scenario.rows.clear()
        return self

    def tell(self, scenario):
        return self.send(scenario).run()


class FakeKafkaConnector:
    """Replaces a broker with files that have the Kafka connector's schema and two partitions per topic."""

    def __init__(self, spark, folder, monkeypatch):
        self._spark = spark
        self._folder = folder
        self._chapters = count()
        self._topics = FileStreamSource(spark, str(folder / "topics"))
        self.sent = []
        monkeypatch.setattr(
            kafka,
            "subscribe",
            lambda _, topic, options: self._topics(
                InputTable(topic, _CONNECTOR_SCHEMA)
            ),
        )
        monkeypatch.setattr(
            kafka,
            "send",
            lambda messages, _: self.sent.extend(kafka.to_kafka(messages).collect()),
        )

    def produce(self, scenario):
        """Produce the rows added since the last call. Key ``ann`` gets its own partition, with much higher offsets."""
        batch_dir = scenario.write(self._folder / f"produced{next(self._chapters)}")
        for feed in scenario.rows:
            messages = encode(
                read_table(self._spark, batch_dir, feed), feed, "record_key"
            )
            records = messages.withColumn(
                "partition", expr("int(record_key <=> 'ann')")
            ).select(
                expr("binary(record_key) AS key"),
                expr("binary(payload) AS value"),
                "topic",
                "partition",
                expr("seq + 1000 * partition AS offset"),
                to_instant("arrival_ts").alias("timestamp"),
            )
            self._topics.deliver(InputTable(feed.topic, _CONNECTOR_SCHEMA), records)
        scenario.rows.clear()
