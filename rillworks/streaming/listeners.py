"""Listeners that report the start, progress and termination of a session's streaming queries."""

import json
import logging
import threading
import time
import uuid
from abc import abstractmethod
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQueryListener

from rillworks.functions.times import LOCAL_ZONE, MICROSECOND, micros
from rillworks.locations import Location
from rillworks.streaming.tables import Result

logger = logging.getLogger(__name__)

_END_TIMEOUT_SECONDS = 60
_SECONDS_PER_LOG_FILE = 60


class StreamEventListener(StreamingQueryListener):
    """Flattens streaming query events into log entries and passes them to `record`."""

    def __init__(self, zone: str = LOCAL_ZONE):
        self.zone = ZoneInfo(zone)
        self.head_start = timedelta(0)
        self.watermarks: dict[int, int | None] = {}
        self._names: dict[str, str | None] = {}
        self._ended: set[str] = set()
        self._changed = threading.Condition()

    @abstractmethod
    def record(self, entry: dict) -> None:
        """Store or forward a log entry."""

    def onQueryStarted(self, event) -> None:
        self._names[str(event.runId)] = event.name
        self.record(self._entry("started", event, event.timestamp))

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        self._names[str(progress.runId)] = progress.name
        state_operators = progress.stateOperators
        observed = progress.observedMetrics.values()
        scanned_rows = progress.numInputRows
        # Spark double-counts rows that are rescanned for a side output.
        input_rows = scanned_rows - sum(
            row.asDict().get("rescanned", 0) for row in observed
        )
        rate_correction = input_rows / max(scanned_rows, 1)
        metrics = {
            "batch_id": progress.batchId,
            "batch_millis": progress.batchDuration,
            "input_rows": input_rows,
            "output_rows": progress.sink.numOutputRows,
            "input_rows_per_second": rate_correction * progress.inputRowsPerSecond,
            "processed_rows_per_second": rate_correction
            * progress.processedRowsPerSecond,
            "state_rows": sum(operator.numRowsTotal for operator in state_operators),
            "state_bytes": sum(
                operator.memoryUsedBytes for operator in state_operators
            ),
            "watermark_local": self._local(self._watermark_micros(progress)),
        }
        self.record(self._entry("progress", progress, progress.timestamp) | metrics)

    def onQueryTerminated(self, event) -> None:
        event_type = "failed" if event.exception else "ended"
        try:
            entry = self._entry(event_type, event, datetime.now(UTC).isoformat())
            self.record(entry | {"failure": event.exception})
        finally:
            with self._changed:
                self._ended.add(str(event.runId))
                self._changed.notify_all()

    def wait_for_end(self, run_ids: Iterable[str]) -> None:
        """Wait until these runs' termination events, which arrive asynchronously, are recorded."""
        awaited = set(map(str, run_ids))
        with self._changed:
            if not self._changed.wait_for(
                lambda: awaited <= self._ended, _END_TIMEOUT_SECONDS
            ):
                logger.warning(
                    "no end was reported for the runs %s", awaited - self._ended
                )

    def _entry(self, event_type: str, event, timestamp: str) -> dict:
        return {
            "event": event_type,
            "happened_at": timestamp,
            "query_id": str(event.id),
            "run_id": str(event.runId),
            "query_name": self._names.get(str(event.runId)),
        }

    def _watermark_micros(self, progress) -> int | None:
        if "watermark" not in progress.eventTime:
            return self.watermarks.pop(progress.batchId, None)
        reported = int(
            np.datetime64(progress.eventTime["watermark"].strip("+Z"), "us").astype(int)
        )
        # Spark reports the Unix epoch until the query has a watermark.
        return reported - micros(self.head_start) if reported else None

    def _local(self, watermark_micros: int | None) -> str | None:
        if watermark_micros is None:
            return None
        instant = datetime.fromtimestamp(0, UTC) + watermark_micros * MICROSECOND
        return instant.astimezone(self.zone).strftime("%Y-%m-%d %H:%M:%S")


class RowCountListener(StreamEventListener):
    """Accumulates input and output row counts in `read` and `written`, keyed by query name."""

    def __init__(self):
        super().__init__()
        self.read, self.written = Counter(), Counter()

    def record(self, entry: dict) -> None:
        self.read[entry["query_name"]] += entry.get("input_rows", 0)
        self.written[entry["query_name"]] += entry.get("output_rows", 0)


class WatermarkLogger(StreamEventListener):
    """Logs query starts and terminations, and each batch's watermark in local time."""

    def record(self, entry: dict) -> None:
        prefix = f"stream {entry['query_name']} ({entry['query_id']})"
        if entry["event"] != "progress":
            logger.info("%s %s", prefix, entry["event"])
        elif entry["watermark_local"]:
            logger.info(
                "%s batch %s: watermark %s %s",
                prefix,
                entry["batch_id"],
                entry["watermark_local"],
                self.zone,
            )


class LifecycleLogger(StreamEventListener, Result):
    """Writes every log entry to a table of JSON files without launching a Spark job.

    Start and termination events are flushed immediately. Progress events are buffered, so they
    add at most one file per minute.
    """

    SCHEMA = (
        "query_id string, run_id string, query_name string, event string, "
        "happened_at timestamp_ltz, batch_id bigint, batch_millis bigint, input_rows bigint, "
        "input_rows_per_second double, processed_rows_per_second double, state_rows bigint, "
        "state_bytes bigint, watermark_local string, failure string"
    )

    def __init__(self, log_dir: Location, zone: str = LOCAL_ZONE):
        super().__init__(zone)
        self._folder = log_dir
        self._unsaved: list[str] = []
        self._next_save = 0.0
        self._saving = threading.Lock()
        log_dir.make_folder()

    def record(self, entry: dict) -> None:
        with self._saving:
            self._unsaved.append(json.dumps(entry) + "\n")
            if entry["event"] != "progress" or time.monotonic() >= self._next_save:
                self._folder.add_file(
                    f"{uuid.uuid4().hex}.json", "".join(self._unsaved)
                )
                self._unsaved, self._next_save = (
                    [],
                    time.monotonic() + _SECONDS_PER_LOG_FILE,
                )

    def read(self) -> DataFrame:
        return self._folder.spark.read.schema(self.SCHEMA).json(self._folder.path)
