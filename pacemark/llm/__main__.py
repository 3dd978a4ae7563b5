"""Run a corpus operator on a directory of tables: ``python -m pacemark.llm JOB --source FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pacemark.llm import jobs
from pacemark.session import open_session
from pacemark.settings import load_settings
from pacemark.sources.store import publish

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="pacemark.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--source", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the job's report, as a table of the job's name",
    )
    parser.add_argument(
        "--files",
        help="new folder for the archive or the token files, if the job writes any",
    )
    parser.add_argument("--config", help="a bundled profile's name or a .toml file")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    file_args = [args.files] if args.files else []
    if ("output" in inspect.signature(job).parameters) != bool(file_args):
        parser.error(f"{args.job} {'takes no' if file_args else 'needs'} --files")
    publish(
        args.job,
        job(open_session(load_settings(args.config)), args.source, *file_args),
        args.output,
    ).show(5)


if __name__ == "__main__":
    main()
