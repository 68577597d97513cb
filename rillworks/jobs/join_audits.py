"""Audits for the watermarked join of sex and age events: late data, pending events and progress."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.feeds import AGE_EVENTS, SEX_EVENTS
from rillworks.functions.times import LOCAL_ZONE, MINUTE, batch_hour, format_local_time
from rillworks.jobs.joins import JOIN_STREAM, JoinWriter
from rillworks.operators.frames import union_all
from rillworks.operators.matches import prefilter_by_time, with_matches
from rillworks.operators.parsing import LineFormat
from rillworks.operators.windows import row_count
from rillworks.persons import MATCH_INTERVAL, find_hot_names
from rillworks.sources.inputs import LineStream
from rillworks.streaming.batches import TimedBatch, foreach_timed_batch
from rillworks.streaming.intake import ingest_feed
from rillworks.streaming.job import Job
from rillworks.streaming.tables import LogTable, MergeTable, Result, SnapshotTable
from rillworks.streaming.watermarks import Watermark

_OCCURRENCE_SCHEMA = "feed string, name string, ts timestamp_ltz"
_EVENT_SCHEMA = "feed string, line_id bigint, name string, ts timestamp_ltz"
_PROGRESS_SCHEMA = (
    "query_id string, query_name string, batch_hour timestamp_ltz, input_lines bigint, "
    "late_lines bigint, watermark_local string, slowest_feed string"
)


def _is_sex_event() -> Column:
    return F.col("feed") == SEX_EVENTS.feed


def _union_feeds(job: Job, sex_lines: DataFrame, age_lines: DataFrame) -> DataFrame:
    def parse_and_tag(lines: DataFrame, line_format: LineFormat) -> DataFrame:
        return ingest_feed(job, lines, line_format).select(
            F.lit(line_format.feed).alias("feed"),
            "line_id",
            "name",
            F.col(line_format.time).alias("ts"),
            batch_hour(),
        )

    return union_all(
        [parse_and_tag(sex_lines, SEX_EVENTS), parse_and_tag(age_lines, AGE_EVENTS)]
    )


def _event_times_by_feed() -> dict[str, Column]:
    feeds = (SEX_EVENTS.feed, AGE_EVENTS.feed)
    return {feed: F.when(F.col("feed") == feed, F.col("ts")) for feed in feeds}


def _count_matches(
    probe_events: DataFrame, events: DataFrame, within: timedelta
) -> DataFrame:
    """Add a `partners` column with each probe event's number of matches in the other feed.

    Sex events match forward in time and age events match backward.
    """
    left = probe_events.withColumns(
        {
            "wants_sex_event": ~_is_sex_event(),
            "since": F.when(_is_sex_event(), F.col("ts")).otherwise(
                F.col("ts") - within
            ),
        }
    )
    candidates = prefilter_by_time(events, "ts", probe_events, "ts", ["name"], within)
    right = candidates.withColumn("wants_sex_event", _is_sex_event())
    join_keys = ["name", "wants_sex_event"]
    match_counts = with_matches(
        left, "since", right, "ts", join_keys, within, hot=find_hot_names(events)
    )
    return match_counts.select(*probe_events.columns, "partners")


def keep_late_join_events(
    job: Job,
    sex_lines: LineStream,
    age_lines: LineStream,
    *,
    within: timedelta = MATCH_INTERVAL,
    delay: timedelta = MINUTE,
) -> Result:
    """Append the events that the join drops as late, each with its number of lost matches.

    Matching events may arrive after the late event, so matches are counted at read time.
    """
    late_table = job.table(
        LogTable, "late_events", f"{_EVENT_SCHEMA}, batch_hour timestamp_ltz"
    )
    all_events_table = MergeTable(job.output / "all_events", _OCCURRENCE_SCHEMA)

    def write_events(batch: TimedBatch, events: DataFrame) -> None:
        all_events_table.write(events, batch.id)
        late_table.write(
            events.where(batch.watermark.has_reached(F.col("ts"))), batch.id
        )

    def with_lost_matches(late_events: DataFrame) -> DataFrame:
        match_counts = _count_matches(late_events, all_events_table.read(), within)
        return match_counts.withColumnRenamed("partners", "lost_matches")

    stream = _union_feeds(job, sex_lines, age_lines)
    foreach_timed_batch(
        job,
        "late_events",
        write_events,
        stream,
        times=_event_times_by_feed(),
        delay=delay,
    )
    return late_table.view(with_lost_matches)


def track_pending_join_events(
    job: Job,
    sex_lines: LineStream,
    age_lines: LineStream,
    *,
    within: timedelta = MATCH_INTERVAL,
    delay: timedelta = MINUTE,
) -> Result:
    """Track the events that can still be matched, each with its current match count.

    Pending events and their matches are at most `within` behind the watermark, so older events
    are evicted.
    """
    state_table = job.table(
        SnapshotTable, "recent_events", f"{_EVENT_SCHEMA}, pending boolean"
    )

    def update_state(batch: TimedBatch, events: DataFrame) -> None:
        ts = F.col("ts")
        is_expired = batch.next_watermark.has_passed
        on_time = events.where(~batch.watermark.has_reached(ts))
        retained = union_all([state_table.read(before=batch.id), on_time]).where(
            ~is_expired(ts + within)
        )
        state_table.write(
            retained.withColumn("pending", _is_sex_event() | ~is_expired(ts)), batch.id
        )

    def count_pending_matches(events: DataFrame) -> DataFrame:
        return _count_matches(events.where("pending").drop("pending"), events, within)

    stream = _union_feeds(job, sex_lines, age_lines)
    foreach_timed_batch(
        job,
        "recent_events",
        update_state,
        stream,
        times=_event_times_by_feed(),
        delay=delay,
    )
    return state_table.view(count_pending_matches)


def report_join_progress(
    job: Job,
    sex_lines: LineStream,
    age_lines: LineStream,
    *,
    within: timedelta = MATCH_INTERVAL,
    delay: timedelta = MINUTE,
    zone: str = LOCAL_ZONE,
) -> Result:
    """Run the join and record each batch's input and late counts, watermark and slowest feed."""
    progress_table = job.table(LogTable, "batches", _PROGRESS_SCHEMA)

    def record_metrics(batch: TimedBatch, lines: DataFrame) -> None:
        query = next(
            query for query in job.spark.streams.active if query.name == JOIN_STREAM
        )
        query_metadata = {"query_id": F.lit(query.id), "query_name": F.lit(query.name)}
        metrics = _compute_batch_metrics(lines, batch.watermark, zone)
        progress_table.write(metrics.withColumns(query_metadata), batch.id)

    JoinWriter(job, "inner", within, delay).follow(sex_lines, age_lines, record_metrics)
    return progress_table


def _compute_batch_metrics(
    lines: DataFrame, watermark: Watermark, zone: str
) -> DataFrame:
    slowest = watermark.slowest_feeds
    return lines.agg(
        batch_hour(F.max("arrived_at")),
        row_count("input_lines"),
        F.count_if(watermark.has_reached(F.coalesce("ts1", "ts2"))).alias("late_lines"),
        format_local_time(watermark.time, zone).alias("watermark_local"),
        F.lit("both" if len(slowest) > 1 else next(iter(slowest), None)).alias(
            "slowest_feed"
        ),
    )
