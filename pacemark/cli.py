"""Turn step counts into reward points."""

import argparse
import inspect
import signal
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from pacemark.catalog import BATCH_JOBS, KAFKA_JOBS, STREAM_JOBS
from pacemark.session import open_session
from pacemark.settings import Settings, load_settings
from pacemark.sources.inputs import read_table
from pacemark.sources.schemas import FEEDS, MESSAGES, TOPICS
from pacemark.sources.store import Store, publish
from pacemark.streaming.inboxes import FileStreamSource, KafkaStreamSource
from pacemark.streaming.subscription import consume_award_feed

_INPUT_TABLES = {table.name: table for table in (*FEEDS, *TOPICS.values(), MESSAGES)}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        _list_jobs()
        return
    try:
        settings = load_settings(args.config)
    except (OSError, ValueError) as problem:
        parser.error(f"can't load the configuration: {problem}")
    if args.command is _stream and not args.inbox:
        if args.job not in KAFKA_JOBS:
            parser.error(f"{args.job} reads a capture of all topics; give --inbox")
        if not settings.kafka:
            parser.error("give --inbox, or a configuration with Kafka options")
    args.command(open_session(settings), settings, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pacemark", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="List the jobs.").set_defaults(command=None)

    def add(command: Callable) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        options.set_defaults(command=command)
        options.add_argument(
            "--config", help="a bundled profile's name or a .toml file"
        )
        return options

    run = add(_run)
    run.add_argument("job", choices=BATCH_JOBS, metavar="JOB")
    run.add_argument("--source", required=True, help="folder of the input tables")
    run.add_argument(
        "--output", help="store to write to; without it, the first rows are printed"
    )
    run.add_argument(
        "--topic", choices=[feed.topic for feed in FEEDS], help="for strict_load"
    )
    run.add_argument(
        "--explain", action="store_true", help="also print the result's plan"
    )

    stream = add(_stream)
    stream.add_argument("job", choices=STREAM_JOBS, metavar="JOB")
    stream.add_argument(
        "--inbox", help="folder that input is delivered to; without it, Kafka is read"
    )
    stream.add_argument(
        "--metadata", help="folder of the tables that the job loads first"
    )
    stream.add_argument("--output", required=True, help="store for output and state")
    stream.add_argument("--checkpoint", required=True, help="folder to restart from")
    duration = stream.add_mutually_exclusive_group()
    duration.add_argument(
        "--interval",
        help="keep running, with a batch every so often, such as '1 minute'",
    )
    duration.add_argument(
        "--finish", action="store_true", help="no more input will come"
    )

    deliver = add(_deliver)
    deliver.add_argument("tables", nargs="+", choices=_INPUT_TABLES)
    deliver.add_argument("--source", required=True, help="folder of the input tables")
    deliver.add_argument("--inbox", required=True)

    follow = add(_follow)
    follow.add_argument(
        "feed", help="the activity-points folder that award_feed_subscription writes"
    )
    follow.add_argument(
        "--output", required=True, help="store for this consumer's awards and offset"
    )

    show = add(_show)
    show.add_argument("store")
    show.add_argument("table", nargs="?")
    show.add_argument(
        "--unused",
        action="store_true",
        help="list the folders that are no longer in use",
    )
    return parser


def _list_jobs() -> None:
    for command, jobs in (("run", BATCH_JOBS), ("stream", STREAM_JOBS)):
        for name, job in jobs.items():
            print(f"{command:7}{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Run a batch job, report or model."""
    job = BATCH_JOBS[args.job]
    accepted = inspect.signature(job).parameters
    offered = {"output": args.output, "settings": settings, "topic": args.topic}
    result = job(
        spark,
        args.source,
        **{
            name: value for name, value in offered.items() if value and name in accepted
        },
    )
    if args.explain:
        result.explain("formatted")
    if args.output is None:
        result.show()
        return
    if "output" not in accepted:
        publish(args.job, result, args.output)
    _print_store_summary(Store(spark, args.output))


def _stream(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Start or resume a streaming job. By default it stops when it has caught up."""
    if args.inbox:
        job_type = STREAM_JOBS[args.job]
        inbox = FileStreamSource(spark, args.inbox)
    else:
        job_type = KAFKA_JOBS[args.job]
        inbox = KafkaStreamSource(spark, settings.kafka)
    job = job_type(spark, inbox, args.output, args.checkpoint, args.metadata, settings)
    if args.finish:
        job.finish()
    else:
        _await_termination_or_signal(job.start(args.interval))
    _print_store_summary(job.store)


def _await_termination_or_signal(query: StreamingQuery) -> None:
    """Wait for the query to end, or stop it on SIGINT or SIGTERM. The next start redoes an unfinished batch."""
    signalled = threading.Event()
    handlers = {
        kind: signal.signal(kind, lambda *_: signalled.set())
        for kind in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(1):
            if signalled.is_set():
                query.stop()
                return
    finally:
        for kind, handler in handlers.items():
            signal.signal(kind, handler)


def _deliver(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Add the rows of input tables to the inbox of a streaming job."""
    for table in map(_INPUT_TABLES.get, args.tables):
        FileStreamSource(spark, args.inbox).deliver(
            table, read_table(spark, args.source, table)
        )


def _follow(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Take the new messages of a numbered award feed, as one of its consumers."""
    consume_award_feed(spark, args.feed, args.output, settings.feed_format)
    _print_store_summary(Store(spark, args.output))


def _show(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Print a store's tables and progress, or the first rows of one table."""
    store = Store(spark, args.store)
    if args.unused:
        print(*store.unused(), sep="\n")
    elif args.table:
        store.read(args.table).show()
    else:
        _print_store_summary(store)


def _print_store_summary(store: Store) -> None:
    print(f"version {store.version}, marks {store.marks}")
    for name in store.names:
        folders = [folder for of_day in store.parts(name).values() for folder in of_day]
        print(
            f"  {name}: {folders[0] if len(folders) == 1 else f'{len(folders)} folders'}"
        )
