"""Plans for ingesting the line feeds and checking their data quality."""

from pyspark.sql import DataFrame, SparkSession

from rillworks.feeds import FORMATS
from rillworks.functions.times import MINUTE
from rillworks.jobs import ingest
from rillworks.operators.frames import with_utc_timestamp_ntz
from rillworks.plans.workspace import (
    Workspace,
    run_replay,
    run_single_batch,
    run_feed_report,
)
from rillworks.reports.feed_health import gate_batches
from rillworks.reports.quarantine import replay_quarantine
from rillworks.streaming.job import Malformed


def stamp_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ingestion timestamp to each text line."""
    return run_single_batch(spark, data_dir, ingest.stamp_lines, "text_lines")


def ingest_word_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid word events into a typed table."""
    return run_single_batch(
        spark,
        data_dir,
        ingest.load_word_events,
        "word_event_lines",
        malformed=Malformed.QUARANTINE,
    )


def ingest_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid visits into a typed table."""
    return run_single_batch(
        spark,
        data_dir,
        ingest.load_visits,
        "visit_lines",
        malformed=Malformed.QUARANTINE,
    )


def ingest_person_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines from the three person feeds into one typed table."""
    feeds = ("age_lines", "sex_event_lines", "age_event_lines")
    job_fn = ingest.load_person_feeds
    return run_single_batch(
        spark, data_dir, job_fn, *feeds, paced=True, malformed=Malformed.QUARANTINE
    )


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed lines from all comma-separated feeds, with the rejection reason."""
    with Workspace(spark, data_dir, list(FORMATS), "quarantine_feeds") as workspace:
        job = workspace.job()
        quarantine = ingest.quarantine_feeds(
            job, dict(zip(FORMATS, workspace.streams()))
        )
        job.run()
    return quarantine.read()


def strict_feed_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per feed and hour whether a strict load would pass, or which line would fail it."""
    return run_feed_report(spark, data_dir, gate_batches, list(FORMATS))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined lines from the event-time feeds and report which are recovered."""
    feeds = [feed for feed, line_format in FORMATS.items() if line_format.time]
    with Workspace(spark, data_dir, feeds, "quarantine_replay") as workspace:
        job = workspace.job(Malformed.QUARANTINE)
        ingest.load_feeds(job, dict(zip(feeds, workspace.streams())))
        job.run()
    return with_utc_timestamp_ntz(
        replay_quarantine(spark, output=job.output.path, feeds=feeds)
    )


def compact_stream_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write text lines in ten-minute batches, compact them by hour and return the manifest."""
    with Workspace(spark, data_dir, ["text_lines"], "land_by_hour") as workspace:
        replay = workspace.replay(period=10 * MINUTE)
        job = workspace.following_job()
        manifest = ingest.land_lines_by_hour(job, *replay.streams)
        run_replay(replay, job)
    return with_utc_timestamp_ntz(manifest.read())
