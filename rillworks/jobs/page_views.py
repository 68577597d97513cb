"""Page views (`pv`) and distinct words or visitors (`uv`) per event-time window."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.feeds import LOOSE_WORD_EVENTS, PHRASES, VISITS, WORD_EVENTS
from rillworks.functions.times import (
    HOUR,
    LOCAL_ZONE,
    MINUTE,
    batch_hour,
    floor_time,
    moved,
    to_local_time,
)
from rillworks.operators.frames import cached, union_all
from rillworks.operators.lookups import broadcast_if_small
from rillworks.operators.ranking import earliest_per_key, top_n_per_key
from rillworks.operators.running_totals import with_running_sum
from rillworks.operators.windows import (
    EVENT_TIME_SHIFT,
    TimeWindow,
    aggregate_windows,
    pv_and_estimated_uv,
    rollup_pv_and_exact_uv,
    row_count,
    window_bounds,
)
from rillworks.sources.inputs import EventStream, LineStream
from rillworks.streaming import sinks
from rillworks.streaming.batches import TimedBatch, foreach_batch
from rillworks.streaming.intake import (
    ingest_feed,
    foreach_validated_batch,
    foreach_parsed_batch,
)
from rillworks.streaming.job import Job
from rillworks.streaming.tables import LogTable, MergeTable, Result, SnapshotTable

_EMITTED_COUNTS_SCHEMA = "word string, window_start timestamp_ltz, cnt bigint"
_WINDOW_VIEWS_SCHEMA = "window_start timestamp_ltz, window_end timestamp_ltz, pv bigint"
_HOURLY_SCHEMA = (
    "hour_start timestamp_ltz, pv bigint, active_minutes bigint, "
    "peak_pv bigint, peak_minute timestamp_ltz"
)


def _pv_uv_per_window(events: DataFrame, window: timedelta) -> DataFrame:
    event_window = TimeWindow("event_time", window)
    return aggregate_windows(events, event_window, *pv_and_estimated_uv("word"))


def pv_per_window(events: DataFrame, window: timedelta, *by: str) -> DataFrame:
    """Count word events as `pv`, grouped by event-time window and the `by` columns."""
    return aggregate_windows(
        events, TimeWindow("event_time", window), row_count("pv"), by=by
    )


def upsert_window_views(
    job: Job, lines: LineStream, *, window: timedelta = 2 * MINUTE
) -> Result:
    """Upsert `pv` and approximate `uv` for each changed window, accepting arbitrarily late data.

    Timestamps are parsed leniently, and lines whose timestamp still fails to parse are skipped.
    """
    events = ingest_feed(job, lines, LOOSE_WORD_EVENTS)
    return sinks.upsert(
        job, "windows", _pv_uv_per_window(events, window), ["window_start"]
    )


def report_exact_window_views(
    job: Job, lines: LineStream, *, window: timedelta = 2 * MINUTE
) -> Result:
    """Maintain a complete, sorted and row-numbered report of `pv` and exact `uv` per window.

    Each batch recomputes only the windows it affects; the rest come from the previous snapshot.
    """
    window_cols = ["window_start", "window_end"]

    def sum_by_word(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*window_cols, "word").agg(F.sum("pv").alias("pv"))

    schema = f"{_WINDOW_VIEWS_SCHEMA}, word string"
    sort_cols = ["window_start"]
    pv_table = MergeTable(
        job.checkpoint / "views_per_word", schema, sum_by_word, sort_by=sort_cols
    )
    report_table = job.table(
        SnapshotTable, "report", f"row_no bigint, {_WINDOW_VIEWS_SCHEMA}, uv bigint"
    )

    def update_report(batch_id: int, events: DataFrame) -> None:
        pv_table.write(pv_per_window(events, window, "word"), batch_id)
        changed_keys = broadcast_if_small(
            pv_table.read_batch(batch_id).select("window_start").distinct()
        )
        unchanged = report_table.read(before=batch_id).join(
            changed_keys, "window_start", "left_anti"
        )
        recomputed = rollup_pv_and_exact_uv(
            pv_table.read_matching(changed_keys), window_cols, "word"
        )
        with cached(recomputed.unionByName(unchanged.drop("row_no"))) as windows:
            numbered = with_running_sum(windows, "window_start", F.lit(1), "row_no")
            report_table.write(numbered.orderBy("row_no"), batch_id)

    foreach_parsed_batch(job, "report", update_report, lines, LOOSE_WORD_EVENTS)
    return report_table


def append_closed_window_views(
    job: Job,
    lines: LineStream,
    *,
    window: timedelta = MINUTE,
    delay: timedelta = MINUTE,
) -> Result:
    """Append `pv` and approximate `uv` once per window, when the watermark closes it.

    A line is dropped if its window was closed before its batch began.
    """
    events = ingest_feed(job, lines, WORD_EVENTS, delay)
    return sinks.log(job, "windows", _pv_uv_per_window(events, window))


def read_open_windows(job: Job) -> DataFrame:
    """Read the current `pv` of open windows from the `append_closed_window_views` state store."""
    state = job.state("windows")
    if state is None:
        return job.spark.createDataFrame([], _WINDOW_VIEWS_SCHEMA)
    bounds = window_bounds(F.col("key.window"), EVENT_TIME_SHIFT)
    return state.select(*bounds, F.col("value.count").alias("pv"))


def log_window_updates(
    job: Job,
    lines: LineStream,
    *,
    window: timedelta = MINUTE,
    delay: timedelta = MINUTE,
) -> Result:
    """Log the running `pv` and approximate `uv` of each open window that a batch updates."""
    totals = aggregate_windows(
        ingest_feed(job, lines, WORD_EVENTS, delay),
        TimeWindow("event_time", window),
        batch_hour(F.max("arrived_at")),
        *pv_and_estimated_uv("word"),
    )
    updates = totals.select("batch_hour", "window_start", "pv", "uv")
    return sinks.log(job, "updates", updates, "update")


def append_windows_of_run(
    job: Job,
    lines: LineStream,
    *,
    run_hour: datetime,
    window: timedelta = MINUTE,
    delay: timedelta = MINUTE,
) -> Result:
    """Append the windows closed by this scheduled run, tagged with `run_hour`.

    Open windows and the watermark persist between runs in the job's checkpoint.
    """
    counts = pv_per_window(ingest_feed(job, lines, WORD_EVENTS, delay), window)
    tagged = counts.select("window_start", "pv", F.lit(run_hour).alias("run_hour"))
    return sinks.log(job, "windows", tagged)


def roll_up_closed_hours(
    job: Job, lines: LineStream, *, delay: timedelta = MINUTE
) -> Result:
    """Roll up closed one-minute windows by hour, appending each closed hour and its peak minute."""
    hourly_table = job.table(LogTable, "hours", _HOURLY_SCHEMA)
    state_table = SnapshotTable(
        job.checkpoint / "minutes", "minute timestamp_ltz, minute_pv bigint"
    )
    minute = floor_time("event_time", MINUTE)
    hour = floor_time("minute", HOUR)
    aggregations = (
        F.sum("minute_pv").alias("pv"),
        row_count("active_minutes"),
        F.max("minute_pv").alias("peak_pv"),
        F.min_by("minute", F.struct(-F.col("minute_pv"), "minute")).alias(
            "peak_minute"
        ),
    )

    def write_rollup(batch: TimedBatch, validated: DataFrame) -> None:
        is_on_time = minute.isNotNull() & ~batch.watermark.has_reached(
            moved(minute, MINUTE)
        )
        views = state_table.read(before=batch.id).union(
            validated.where(is_on_time).select(minute, F.lit(1))
        )
        is_closed = batch.next_watermark.has_reached(moved(hour, HOUR))
        with cached(
            views.groupBy("minute").agg(F.sum("minute_pv").alias("minute_pv"))
        ) as minute_counts:
            closed_hours = minute_counts.where(is_closed).groupBy(
                hour.alias("hour_start")
            )
            hourly_table.write(closed_hours.agg(*aggregations), batch.id)
            state_table.write(minute_counts.where(~is_closed), batch.id)

    foreach_validated_batch(job, "hours", write_rollup, {WORD_EVENTS: lines}, delay)
    return hourly_table


def count_merged_feeds(
    job: Job,
    word_lines: LineStream,
    visit_lines: LineStream,
    phrase_lines: LineStream,
    *,
    window: timedelta = MINUTE,
    delay: timedelta = MINUTE,
) -> Result:
    """Append per-feed line counts for each window once the slowest feed's watermark passes it."""
    feeds = {
        "word_events": (word_lines, WORD_EVENTS),
        "visits": (visit_lines, VISITS),
        "phrases": (phrase_lines, PHRASES),
    }
    streams = [
        ingest_feed(job, lines, line_format).select(
            F.lit(feed).alias("feed"), F.col(line_format.time).alias("ts")
        )
        for feed, (lines, line_format) in feeds.items()
    ]
    merged = union_all(job.closing_windows(stream, "ts", delay) for stream in streams)
    feed_counts = [F.count_if(F.col("feed") == feed).alias(feed) for feed in feeds]
    counts = aggregate_windows(merged, TimeWindow("ts", window), *feed_counts)
    return sinks.log(job, "windows", counts.drop("window_end"))


def announce_new_words(
    job: Job,
    lines: LineStream,
    *,
    window: timedelta = MINUTE,
    delay: timedelta = MINUTE,
) -> Result:
    """Append each word once, with the first closed window in which it was counted.

    A batch may close several windows, and `dropDuplicates` would keep an arbitrary one. The sink
    instead selects the earliest and deduplicates against the words already emitted.
    """
    emitted_table = job.table(MergeTable, "words", _EMITTED_COUNTS_SCHEMA)

    def write_new_words(batch_id: int, df: DataFrame) -> None:
        earliest = earliest_per_key(df, ["word"], ["window_start"])
        emitted_table.write(
            earliest.join(emitted_table.read(before=batch_id), "word", "left_anti"),
            batch_id,
        )

    counts = pv_per_window(ingest_feed(job, lines, WORD_EVENTS, delay), window, "word")
    closed_windows = counts.select("word", "window_start", F.col("pv").alias("cnt"))
    foreach_batch(job, "words", write_new_words, closed_windows)
    return emitted_table


def rank_words_per_window(
    job: Job, lines: LineStream, *, window: timedelta = 2 * MINUTE, places: int = 10
) -> Result:
    """Maintain the top `places` words by `pv` for each window, accepting arbitrarily late data.

    Counts only increase, so ranking the previous top N with the top N updated counts is enough.
    """

    def get_top_words(counts: DataFrame) -> DataFrame:
        ranked = top_n_per_key(counts, ["window_start"], [F.desc("pv"), "word"], places)
        return ranked.select("window_start", "place", "word", "pv")

    def merge_rankings(rankings: DataFrame) -> DataFrame:
        return get_top_words(
            rankings.groupBy("window_start", "word").agg(F.max("pv").alias("pv"))
        )

    counts = pv_per_window(ingest_feed(job, lines, WORD_EVENTS), window, "word")
    return sinks.write_batch_aggregates(
        job, "leaders", counts, get_top_words, merge_rankings, mode="update"
    )


def total_word_views(job: Job, lines: LineStream) -> Result:
    """Upsert each word's total page views and the hour of the last batch that contained it."""
    totals = (
        ingest_feed(job, lines, WORD_EVENTS)
        .groupBy("word")
        .agg(row_count("pv"), batch_hour(F.max("arrived_at")).alias("last_batch_hour"))
    )
    return sinks.upsert(job, "totals", totals, ["word"])


def count_daily_visitors(
    job: Job, events: EventStream, *, zone: str = LOCAL_ZONE
) -> Result:
    """Maintain `pv` and exact `uv` of typed events per local calendar day and event type."""
    group_keys = ["local_date", "event_type"]

    def sum_by_visitor(views: DataFrame) -> DataFrame:
        return views.groupBy(*group_keys, "user_id").agg(F.sum("pv").alias("pv"))

    views = events.where(F.col("ts").isNotNull()).select(
        to_local_time("ts", zone).cast("date").alias("local_date"),
        "event_type",
        "user_id",
        F.lit(1).alias("pv"),
    )
    visitors = sinks.write_batch_aggregates(
        job, "visitors", views, sum_by_visitor, sum_by_visitor
    )
    return visitors.view(lambda df: rollup_pv_and_exact_uv(df, group_keys, "user_id"))
