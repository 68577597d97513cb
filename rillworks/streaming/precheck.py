"""Dry-run validation of streaming queries before deployment."""

from collections.abc import Iterable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta
from itertools import chain

from pyspark.sql import DataFrame

from rillworks.streaming import sinks
from rillworks.streaming.job import Job, UnsoundJobError
from rillworks.streaming.listeners import RowCountListener

VERDICTS_SCHEMA = (
    "job string, output_mode string, accepted boolean, reason string, "
    "input_rows bigint, output_rows bigint"
)


@dataclass(frozen=True)
class Candidate:
    """A streaming DataFrame and the output mode to validate it with."""

    name: str
    rows: DataFrame
    mode: str


def precheck(
    template: Job, candidates: Iterable[Candidate], input_steps: Iterable = ()
) -> DataFrame:
    """Dry-run each candidate with the template's settings and directory, and return the results.

    Invalid candidates are rejected, with a reason, before reading any input. Valid ones run against
    a noop sink to measure their input and output row counts. They process the available input
    first, then any new input after each iteration of `input_steps`.
    """
    results, running = [], []
    with ExitStack() as stack:
        for index, candidate in enumerate(candidates):
            job = Job(
                template.spark,
                f"{template.name}-{index}",
                (template.output / f"trial-{index}").path,
                every=timedelta(0),
                settings=template.settings,
            )
            job.add_watcher(listener := RowCountListener())
            sinks.discard(job, candidate.name, candidate.rows, candidate.mode)
            try:
                running.append((candidate, stack.enter_context(job), listener))
            except UnsoundJobError as exc:
                results.append(
                    (candidate.name, candidate.mode, False, exc.reason, None, None)
                )
        for _ in chain([None], input_steps):
            for _, job, _ in running:
                job.catch_up()
    for candidate, job, listener in running:
        query_name = job.queries[0].name
        row_counts = listener.read[query_name], listener.written[query_name]
        results.append((candidate.name, candidate.mode, True, None, *row_counts))
    return template.spark.createDataFrame(results, VERDICTS_SCHEMA)
