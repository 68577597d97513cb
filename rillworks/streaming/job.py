"""A group of streaming queries that share an output directory and start, fail and stop together."""

import json
import uuid
from collections.abc import Callable, Mapping
from datetime import timedelta
from enum import StrEnum
from threading import Event

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rillworks.functions.times import duration_text
from rillworks.locations import Location
from rillworks.operators.windows import (
    EVENT_TIME_SHIFT,
    with_watermark,
    shift_event_time,
)
from rillworks.session import scoped_settings
from rillworks.streaming.listeners import StreamEventListener
from rillworks.streaming.settings import get_stream_settings
from rillworks.streaming.tables import Console, LogTable

_JOB_ID_FILE = "_job_id"


class Malformed(StrEnum):
    """Policy for handling malformed input lines."""

    QUARANTINE = "quarantine"
    FAIL = "fail"
    SKIP = "skip"


class UnsoundJobError(ValueError):
    """Raised before any input is read if a job cannot produce correct output."""

    def __init__(self, name: str, reason: str):
        super().__init__(f"{name}: {reason}")
        self.reason = reason


class Job:
    """Collects and runs the streaming queries registered by a job function.

    Without `every`, a run processes the available input and terminates. With it, the job triggers
    at that interval until stopped. In both cases, a later run with the same directories resumes
    from the checkpoint. Checkpoints are stored under `output` unless `checkpoint` is given; an
    output must always be used with the same checkpoint. With `console`, each batch is also printed.
    `after_batch` is called with the batch ID once a foreachBatch sink has written the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output: str,
        *,
        checkpoint: str | None = None,
        every: timedelta | None = None,
        malformed: Malformed = Malformed.QUARANTINE,
        console: Console | None = None,
        settings: Mapping[str, str] | None = None,
        after_batch: Callable[[int], None] = lambda batch_id: None,
    ):
        self.spark = spark
        self.name = name
        self.output = Location(spark, output)
        self.checkpoint = (
            Location(spark, checkpoint) if checkpoint else self.output / "progress"
        )
        self.every = every
        self.malformed = Malformed(malformed)
        self.console = console
        self.settings = get_stream_settings(spark, self.checkpoint) | dict(
            settings or {}
        )
        self.after_batch = after_batch
        self.queries: list[StreamingQuery] = []
        self._writers: dict[str, DataStreamWriter] = {}
        self._watchers: list[StreamEventListener] = []
        self._lookups: list[DataFrame] = []
        self._side_outputs: list[tuple[LogTable, DataFrame]] = []
        self._head_start = timedelta(0)
        self._chained = False
        self._running = False

    def table[T: LogTable](self, table_cls: type[T], name: str, *args, **kwargs) -> T:
        """Define a table in the job's output directory."""
        return table_cls(self.output / name, *args, console=self.console, **kwargs)

    def add_stream(
        self, name: str, writer: DataStreamWriter, query_name: str | None = None
    ) -> None:
        """Register a query. `name` identifies its checkpoint; Spark displays `query_name`."""
        if name in self._writers:
            raise ValueError(f"job {self.name} already has a stream named {name}")
        writer = writer.option("checkpointLocation", (self.checkpoint / name).path)
        self._writers[name] = writer.queryName(query_name or f"{self.name}.{name}")

    def chain_streams(self) -> None:
        """Mark each query as reading the previous one's output, so they are drained in order."""
        self._chained = True

    def set_aside(self, name: str, df: DataFrame) -> None:
        """Add a side output for the next registered sink to write, avoiding a separate reader."""
        self._side_outputs.append((LogTable(self.output / name, df.schema), df))

    def take_side_outputs(self) -> list[tuple[LogTable, DataFrame]]:
        side_outputs, self._side_outputs = self._side_outputs, []
        return side_outputs

    def closing_windows(
        self, df: DataFrame, time_col: str, delay: timedelta
    ) -> DataFrame:
        """Shift and watermark `time_col` for `aggregate_windows`, so no first-batch row is late."""
        self._head_start = EVENT_TIME_SHIFT
        return with_watermark(shift_event_time(df, time_col), time_col, delay)

    def announce_watermark(self, batch_id: int, watermark_micros: int | None) -> None:
        """Notify the listeners of a watermark that is tracked outside Spark's state."""
        for listener in self._watchers:
            listener.watermarks[batch_id] = watermark_micros

    def add_watcher(self, listener: StreamEventListener) -> None:
        """Register a listener to attach to the session while the job runs."""
        self._watchers.append(listener)

    def cache(self, lookup_df: DataFrame) -> DataFrame:
        """Register a static lookup table for caching, so it is computed only once per run."""
        self._lookups.append(lookup_df)
        return lookup_df

    def pinned[T](self, name: str, value_factory: Callable[[], T]) -> T:
        """Return a value the job's state depends on, checkpointing it on the first run."""
        file = self.checkpoint / f"{name}.json"
        if not file.exists():
            self.checkpoint.add_file(file.name, json.dumps(value_factory()))
        return json.loads(file.read_text())

    def state(self, stream_name: str, **options) -> DataFrame | None:
        """Read a query's state store as `key` and `value`, or None if no batch has committed."""
        checkpoint_dir = self.checkpoint / stream_name
        if not any(name.isdigit() for name in (checkpoint_dir / "commits").names()):
            return None
        return (
            self.spark.read.format("statestore")
            .options(**options)
            .load(checkpoint_dir.path)
        )

    def start(self) -> "Job":
        """Start the queries in reverse order, so nothing runs if the last one added is rejected."""
        if self._running:
            raise RuntimeError(f"job {self.name} is running already")
        if self._side_outputs:
            raise UnsoundJobError(
                self.name, "no sink stores the rows that are set aside"
            )
        self._tie_output_to_progress()
        self._running, self.queries = True, []
        for lookup_df in self._lookups:
            lookup_df.persist()
        for listener in self._watchers:
            listener.head_start = self._head_start
            self.spark.streams.addListener(listener)
        try:
            with scoped_settings(self.spark, self.settings):
                for name in reversed(self._writers):
                    self.queries.append(self._start_stream(name))
        except BaseException:
            self.stop()
            raise
        return self

    def _tie_output_to_progress(self) -> None:
        # Another checkpoint would reuse batch IDs, so new batches would be skipped as duplicates.
        job_id = self.pinned("identity", lambda: uuid.uuid4().hex)
        id_file = self.output / _JOB_ID_FILE
        has_run = any((self.checkpoint / name).exists() for name in self._writers)
        if not (has_run or id_file.exists()):
            self.output.add_file(_JOB_ID_FILE, job_id)
        elif not id_file.exists() or id_file.read_text() != job_id:
            reason = f"{self.output.path} doesn't belong to the progress in {self.checkpoint.path}"
            raise UnsoundJobError(self.name, reason)

    def _start_stream(self, name: str) -> StreamingQuery:
        writer = self._writers[name]
        is_downstream = self._chained and name != next(iter(self._writers))
        if self.every is None and not is_downstream:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=duration_text(self.every or timedelta(0))
            )
        try:
            return writer.start()
        except AnalysisException as exc:
            reason = str(exc).splitlines()[0].rstrip(";")
            raise UnsoundJobError(f"{self.name}.{name}", reason) from exc

    def wait(self, until: Event | None = None) -> None:
        """Block until all queries terminate or `until` is set; raise as soon as a query fails."""
        drain_in_order = self._chained and self.every is None
        pending = self.queries[-1:] if drain_in_order else list(self.queries)
        while pending and not (until and until.is_set()):
            pending = [query for query in pending if not query.awaitTermination(1)]
        if drain_in_order and not pending:
            self.catch_up()

    def catch_up(self) -> None:
        """Block until the running queries have processed all available input."""
        # Drain in registration order, since a query may read an earlier query's output.
        for query in reversed(self.queries):
            query.processAllAvailable()

    def stop(self) -> None:
        if not self._running:
            return
        self._running = False
        for query in self.queries:
            query.stop()
        for lookup_df in self._lookups:
            lookup_df.unpersist()
        for listener in self._watchers:
            listener.wait_for_end(query.runId for query in self.queries)
            self.spark.streams.removeListener(listener)

    def run(self, until: Event | None = None) -> None:
        """Start the job and block until it completes, fails or `until` is set."""
        with self:
            self.wait(until)

    def __enter__(self) -> "Job":
        return self.start()

    def __exit__(self, *failure) -> None:
        self.stop()
