"""CLI commands for running a job, report or plan by name."""

import inspect
import logging
import signal
import threading
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

import rillworks
from rillworks.catalog import JOBS, PLANS, REPORTS
from rillworks.cli.options import call_with_options, duration, get_options
from rillworks.functions.times import SECOND
from rillworks.locations import new_work_folder
from rillworks.session import build_session
from rillworks.sources.inputs import ADDRESS_HELP, InputKind, is_replayable, open_input
from rillworks.streaming import sinks
from rillworks.streaming.job import Job, Malformed
from rillworks.streaming.listeners import LifecycleLogger
from rillworks.streaming.tables import Console

_DEFAULT_SHOW_ROWS = 200


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a single command, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    if spark is not None:
        _run(spark, args)
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(rillworks.__name__).setLevel(logging.INFO)
    with build_session(args.command, args.master) as session:
        _run(session, args)


def _run(spark: SparkSession, given: Namespace) -> None:
    result_df = given.runner(spark, given)
    if result_df is None:
        return
    if given.export:
        result_df.write.parquet(given.export)
        result_df = spark.read.schema(result_df.schema).parquet(given.export)
    # A job has already persisted its result; a report would otherwise produce no output.
    if given.show or not (given.export or given.runner is _run_job):
        result_df.show(given.show or _DEFAULT_SHOW_ROWS, truncate=False)


def _run_batch(spark: SparkSession, given: Namespace) -> DataFrame:
    def open_table(name: str, address: str, kind: InputKind) -> DataFrame:
        return open_input(spark, address, kind)

    return call_with_options(given.function, given, open_table, spark=spark)


def _check_job(spark: SparkSession, given: Namespace) -> None:
    """Dry-run the job on empty inputs in a temporary directory, raising if the job is invalid."""
    work_dir = new_work_folder(spark, "check")
    job = Job(
        spark, given.command, (work_dir / "output").path, malformed=given.malformed
    )

    def open_empty_input(name: str, address: str, kind: InputKind) -> DataFrame:
        empty_dir = work_dir / f"no_{name}"
        empty_dir.make_folder()
        return open_input(spark, empty_dir.path, kind)

    try:
        call_with_options(given.function, given, open_empty_input, job=job)
        job.run()
    finally:
        work_dir.discard()
    print(f"{given.command} is sound")


def _run_job(spark: SparkSession, given: Namespace) -> DataFrame | None:
    if given.check:
        return _check_job(spark, given)
    job = Job(
        spark,
        given.command,
        given.output,
        checkpoint=given.checkpoint,
        every=None if given.drain else given.every,
        malformed=given.malformed,
        console=Console(truncate=given.console == "cut") if given.console else None,
    )
    if given.lifecycle_log:
        job.add_watcher(LifecycleLogger(job.output / "lifecycle"))

    def open_stream(name: str, address: str, kind: InputKind) -> DataFrame:
        input_df = open_input(spark, address, kind, given.files_per_batch)
        return input_df if is_replayable(address) else sinks.spool(job, name, input_df)

    result = call_with_options(given.function, given, open_stream, job=job)
    if given.drain:
        job.run()
    elif not given.no_run:
        with _stop_event_on_signal() as stop_event:
            job.run(until=stop_event)
    return None if result is None else result.read()


@contextmanager
def _stop_event_on_signal() -> Iterator[threading.Event]:
    """Yield an event set on SIGINT or SIGTERM, as raising would break an in-flight Spark call."""
    stop_event = threading.Event()
    with ExitStack() as stack:
        if threading.current_thread() is threading.main_thread():
            for signum in (signal.SIGINT, signal.SIGTERM):
                previous_handler = signal.signal(signum, lambda *_: stop_event.set())
                stack.callback(signal.signal, signum, previous_handler)
        yield stop_event


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rillworks", description=rillworks.__doc__)
    groups = parser.add_subparsers(required=True, metavar="KIND")

    def add_group(
        kind: str, summary: str, functions: Mapping, runner: Callable, *parents
    ) -> None:
        group = groups.add_parser(kind, help=summary, description=summary)
        commands = group.add_subparsers(required=True, dest="command", metavar="NAME")
        for name, function in functions.items():
            description = inspect.getdoc(function)
            options = get_options(function)
            command = commands.add_parser(
                name.replace("_", "-"),
                help=description.splitlines()[0],
                description=description,
                epilog=(
                    ADDRESS_HELP
                    if any(option.input_kind for option in options)
                    else None
                ),
                formatter_class=RawDescriptionHelpFormatter,
                parents=[*parents, _result_options()],
            )
            command.set_defaults(function=function, runner=runner)
            for option in options:
                option.add_to(command)

    add_group(
        "job", "Follow streams of lines or records.", JOBS, _run_job, _job_options()
    )
    add_group("report", "Analyse stored feeds and tables.", REPORTS, _run_batch)
    add_group(
        "plan", "Run a job or report over a folder of stored tables.", PLANS, _run_batch
    )
    return parser


def _result_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument_group("session and result").add_argument
    add("--master", help="the Spark master, unless spark-submit sets it")
    add(
        "--export",
        metavar="PATH",
        help="write the result as plain Parquet to a new folder",
    )
    add(
        "--show",
        type=int,
        nargs="?",
        const=_DEFAULT_SHOW_ROWS,
        metavar="ROWS",
        help=f"print up to that many rows of the result, uncut (default: {_DEFAULT_SHOW_ROWS})",
    )
    return parser


def _job_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    group = parser.add_argument_group("running the job")
    add = group.add_argument
    add(
        "--output",
        required=True,
        metavar="PATH",
        help="the job's folder; reuse it to resume",
    )
    add(
        "--checkpoint",
        metavar="PATH",
        help="where progress is saved (default: in the output)",
    )
    add(
        "--malformed",
        choices=[policy.value for policy in Malformed],
        default=Malformed.QUARANTINE.value,
        help="what to do with a malformed line (default: %(default)s)",
    )
    add(
        "--files-per-batch",
        type=int,
        metavar="INT",
        help="take at most that many new files",
    )
    add("--console", choices=["cut", "uncut"], help="also print each batch")
    add(
        "--lifecycle-log",
        action="store_true",
        help="log each start, batch and end to a table",
    )

    add = group.add_mutually_exclusive_group().add_argument
    add(
        "--every",
        type=duration,
        default=SECOND,
        metavar="DURATION",
        help="look for new input at this interval until stopped (default: 1s)",
    )
    add(
        "--drain", action="store_true", help="handle the input that is there, then stop"
    )
    add(
        "--check",
        action="store_true",
        help="only tell whether the job is sound; read nothing",
    )
    add("--no-run", action="store_true", help="only read what earlier runs have stored")
    return parser
