"""The command line: profile one file, watch a folder or notifications, or run a ready-made query over a warehouse."""

from __future__ import annotations

import argparse
import inspect
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyport.jobs.reports import profile_csv_file
from tallyport.plans import (
    arrivals,
    cleaning,
    feeds,
    models,
    numbers,
    reports,
    streams,
    tables,
    uploads,
)
from tallyport.session import build_session
from tallyport.sources.landing import stream_csv_files
from tallyport.sources.tables import stream_parquet
from tallyport.streaming.landing import FolderWatcher, sweep_folder
from tallyport.streaming.notifications import ObjectProfiler

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        arrivals,
        reports,
        uploads,
        feeds,
        tables,
        numbers,
        cleaning,
        streams,
        models,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    options.run(options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyport", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    profile = add_command("profile", _profile)
    profile.add_argument("path")
    profile.add_argument("--run-id", help="names the report; by default a new UUID")
    profile.add_argument(
        "--root", help="where metrics/ goes; by default the file's bucket or folder"
    )
    profile.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="for Spark's CSV reader",
    )

    watch = add_command("watch", _watch)
    watch.add_argument("landing")
    watch.add_argument("output")
    watch.add_argument(
        "--every", help='keep watching at an interval such as "1 minute"'
    )

    sweep = add_command("sweep", _sweep)
    sweep.add_argument("landing")
    sweep.add_argument("output")

    listen = add_command("listen", _listen)
    listen.add_argument(
        "notifications", help="a folder that receives them as Parquet files"
    )
    listen.add_argument("store", help="the folder that holds <bucket>/<key>")
    listen.add_argument("output")
    listen.add_argument(
        "--every", help='keep listening at an interval such as "1 minute"'
    )

    query = add_command("query", _query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("warehouse")
    query.add_argument(
        "--output",
        help="a job's own folder, or a new table for any other query's result",
    )

    add_command("list", _list)
    return parser


def _profile(options: argparse.Namespace) -> None:
    """Profile one CSV file and print the path of its JSON report."""
    run_id = options.run_id or str(uuid.uuid4())
    print(
        profile_csv_file(
            _get_or_create_session(),
            options.path,
            run_id,
            options.root,
            **dict(options.option),
        )
    )


def _watch(options: argparse.Namespace) -> None:
    """Save a report for each CSV file that appears under a folder."""
    spark = _get_or_create_session()
    watcher = FolderWatcher(spark, options.landing, options.output)
    watcher.start(
        stream_csv_files(spark, options.landing), options.every
    ).awaitTermination()


def _sweep(options: argparse.Namespace) -> None:
    """Save a report for each CSV file under a folder whose present version has none."""
    sweep_folder(_get_or_create_session(), options.landing, options.output)


def _listen(options: argparse.Namespace) -> None:
    """Save a report for each stored CSV file that a notification announces."""
    spark = _get_or_create_session()
    profiler = ObjectProfiler(spark, options.store, options.output)
    profiler.start(
        stream_parquet(spark, options.notifications), options.every
    ).awaitTermination()


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables and show its first rows."""
    query = QUERIES[options.name]
    if "output" in inspect.signature(query).parameters:
        query(_get_or_create_session(), options.warehouse, options.output).show()
    elif options.output:
        query(_get_or_create_session(), options.warehouse).write.parquet(options.output)
    else:
        query(_get_or_create_session(), options.warehouse).show()


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    print(
        "\n".join(
            f"{name:27}{inspect.getdoc(query).splitlines()[0]}"
            for name, query in QUERIES.items()
        )
    )


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()
