"""Plans for page views per event-time window, watermark progress and late data."""

from pyspark.sql import DataFrame, SparkSession

from rillworks.jobs import lateness, page_views
from rillworks.locations import materialize
from rillworks.operators.frames import with_utc_timestamp_ntz
from rillworks.plans.workspace import (
    Workspace,
    run_replay,
    run_single_batch,
    run_hourly,
    run_report,
)
from rillworks.reports.feed_health import sweep_watermark_delays
from rillworks.streaming.job import Malformed

_EVENTS_TABLE = "word_event_lines"


def event_window_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and approximate distinct words per two minutes, including late data."""
    return run_single_batch(
        spark,
        data_dir,
        page_views.upsert_window_views,
        _EVENTS_TABLE,
        malformed=Malformed.QUARANTINE,
    )


def event_window_exact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and exact distinct words per two-minute window, numbered in time order."""
    return run_single_batch(
        spark, data_dir, page_views.report_exact_window_views, _EVENTS_TABLE
    )


def closed_window_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and approximate distinct words per closed minute, in hourly batches."""
    job_fn = page_views.append_closed_window_views
    return run_hourly(
        spark, data_dir, job_fn, _EVENTS_TABLE, malformed=Malformed.QUARANTINE
    )


def open_window_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute windows still in the hourly job's state store when the input ends."""
    with Workspace(spark, data_dir, [_EVENTS_TABLE], "open_windows") as workspace:
        replay = workspace.replay()
        job = workspace.following_job()
        page_views.append_closed_window_views(job, *replay.streams)
        run_replay(replay, job)
        return with_utc_timestamp_ntz(
            materialize(page_views.read_open_windows(job), "open_windows")
        )


def watermarked_window_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running aggregates of the one-minute windows updated by each hourly batch."""
    return run_hourly(spark, data_dir, page_views.log_window_updates, _EVENTS_TABLE)


def closed_hour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page views, active minutes and the peak minute for each closed hourly window."""
    return run_hourly(spark, data_dir, page_views.roll_up_closed_hours, _EVENTS_TABLE)


def merged_feeds_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word events, visits and phrases per one-minute window closed in all three feeds."""
    feeds = (_EVENTS_TABLE, "visit_lines", "phrase_lines")
    return run_hourly(spark, data_dir, page_views.count_merged_feeds, *feeds)


def first_window_per_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first closed one-minute window in which each word was counted."""
    return run_hourly(spark, data_dir, page_views.announce_new_words, _EVENTS_TABLE)


def top_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed words per two-minute window."""
    return run_single_batch(
        spark, data_dir, page_views.rank_words_per_window, _EVENTS_TABLE
    )


def daily_pv_uv_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and exact unique visitors in `events` per local date and event type."""
    return run_single_batch(spark, data_dir, page_views.count_daily_visitors, "events")


def late_word_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late events whose one-minute window closed before their hourly batch started."""
    return run_hourly(spark, data_dir, lateness.keep_late_events, _EVENTS_TABLE)


def late_data_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the counts of closed one-minute windows with late events."""
    return run_hourly(spark, data_dir, lateness.backfill_closed_windows, _EVENTS_TABLE)


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input rows, dropped rows and the watermark in local time for each hourly batch."""
    return run_hourly(
        spark, data_dir, lateness.report_watermark_progress, _EVENTS_TABLE
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, pending and emitted events for each of seven watermark delays."""
    return run_report(spark, data_dir, sweep_watermark_delays, _EVENTS_TABLE)
