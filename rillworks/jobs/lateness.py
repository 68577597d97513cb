"""Jobs that capture, report and backfill late events dropped by the closed-window count."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.feeds import WORD_EVENTS
from rillworks.functions.times import (
    LOCAL_ZONE,
    MINUTE,
    batch_hour,
    floor_time,
    format_local_time,
)
from rillworks.jobs.page_views import pv_per_window
from rillworks.operators.frames import union_all
from rillworks.operators.parsing import validate_lines
from rillworks.operators.windows import row_count
from rillworks.sources.inputs import LineStream
from rillworks.streaming.batches import TimedBatch, foreach_timed_batch
from rillworks.streaming.intake import ingest_feed
from rillworks.streaming.job import Job
from rillworks.streaming.tables import LogTable, MergeTable, Result
from rillworks.streaming.watermarks import Watermark

_WINDOWS_SCHEMA = "window_start timestamp_ltz, pv bigint"
_LATE_EVENTS_SCHEMA = (
    "line_id bigint, event_time timestamp_ltz, word string, "
    "window_start timestamp_ltz, batch_hour timestamp_ltz"
)
_CORRECTED_SCHEMA = "window_start timestamp_ltz, streamed_pv bigint, late_pv bigint"
_PROGRESS_SCHEMA = (
    "batch_hour timestamp_ltz, input_lines bigint, malformed_lines bigint, late_lines bigint, "
    "watermark_local string"
)


def _event_times() -> dict[str, Column]:
    return {WORD_EVENTS.feed: F.col("event_time")}


def _is_late(watermark: Watermark, window: timedelta) -> Column:
    """Check whether an event's window has closed; being older than the watermark is not enough."""
    return watermark.has_reached(floor_time("event_time", window) + window)


def _get_late_events(
    events: DataFrame, watermark: Watermark, window: timedelta
) -> DataFrame:
    window_start = floor_time("event_time", window).alias("window_start")
    return events.where(_is_late(watermark, window)).select(
        "*", window_start, batch_hour()
    )


def keep_late_events(
    job: Job,
    lines: LineStream,
    *,
    window: timedelta = MINUTE,
    delay: timedelta = MINUTE,
) -> Result:
    """Append the late events dropped by the closed-window count, for inspection or replay."""
    late_table = job.table(LogTable, "late_events", _LATE_EVENTS_SCHEMA)

    def write_late_events(batch: TimedBatch, events: DataFrame) -> None:
        late_table.write(_get_late_events(events, batch.watermark, window), batch.id)

    stream = ingest_feed(job, lines, WORD_EVENTS)
    foreach_timed_batch(
        job, "late_events", write_late_events, stream, times=_event_times(), delay=delay
    )
    return late_table


def backfill_closed_windows(
    job: Job,
    lines: LineStream,
    *,
    window: timedelta = MINUTE,
    delay: timedelta = MINUTE,
) -> Result:
    """Store closed windows and late events separately, and merge them into corrected counts.

    A single query writes both tables, so each event is either counted in its window or recorded
    as late.
    """
    windows_table = job.table(LogTable, "windows", _WINDOWS_SCHEMA)
    late_table = job.table(LogTable, "late_events", _LATE_EVENTS_SCHEMA)
    corrected_table = job.table(
        MergeTable, "corrected", _CORRECTED_SCHEMA, _sum_per_window
    )

    def write_batch(
        batch: TimedBatch, events: DataFrame, closed_windows: DataFrame
    ) -> None:
        windows_table.write(closed_windows, batch.id)
        late_table.write(_get_late_events(events, batch.watermark, window), batch.id)
        streamed_counts = windows_table.read_batch(batch.id).withColumnRenamed(
            "pv", "streamed_pv"
        )
        late_counts = late_table.read_batch(batch.id).select(
            "window_start", F.lit(1).alias("late_pv")
        )
        corrected_table.write(
            _sum_per_window(union_all([streamed_counts, late_counts])), batch.id
        )

    stream = ingest_feed(job, lines, WORD_EVENTS)
    counts = pv_per_window(job.closing_windows(stream, "event_time", delay), window)
    foreach_timed_batch(
        job, "corrected", write_batch, stream, counts, times=_event_times(), delay=delay
    )
    return corrected_table.view(_with_outcome)


def _sum_per_window(counts: DataFrame) -> DataFrame:
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("streamed_pv", "late_pv")
    ]
    return counts.groupBy("window_start").agg(*sums)


def _with_outcome(counts: DataFrame) -> DataFrame:
    streamed = F.col("streamed_pv")
    late = F.col("late_pv")
    outcome = (
        F.when(streamed == 0, "inserted")
        .when(late == 0, "unchanged")
        .otherwise("updated")
    )
    return counts.withColumns({"pv": streamed + late, "outcome": outcome})


def report_watermark_progress(
    job: Job,
    lines: LineStream,
    *,
    window: timedelta = MINUTE,
    delay: timedelta = MINUTE,
    zone: str = LOCAL_ZONE,
) -> Result:
    """Record each batch's watermark and its input, malformed and late line counts."""
    progress_table = job.table(LogTable, "batches", _PROGRESS_SCHEMA)

    def record_metrics(batch: TimedBatch, validated: DataFrame) -> None:
        metrics = validated.agg(
            batch_hour(F.max("arrived_at")),
            row_count("input_lines"),
            F.count("reason").alias("malformed_lines"),
            F.count_if(_is_late(batch.watermark, window)).alias("late_lines"),
            format_local_time(batch.watermark.time, zone).alias("watermark_local"),
        )
        progress_table.write(metrics, batch.id)

    valid_time = F.when(F.col("reason").isNull(), F.col("event_time")).alias(
        "event_time"
    )
    stream = validate_lines(lines, WORD_EVENTS).select(
        "arrived_at", "reason", valid_time
    )
    foreach_timed_batch(
        job, "batches", record_metrics, stream, times=_event_times(), delay=delay
    )
    return progress_table
