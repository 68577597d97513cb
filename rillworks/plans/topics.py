"""Kafka plans that simulate the broker with `topic_records` and output topics with directories."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.functions.text import decode_utf8
from rillworks.functions.times import HOUR, moved
from rillworks.jobs import consumers, devices, topics
from rillworks.operators.lookups import lookup_join
from rillworks.operators.offsets import PARTITION_KEYS
from rillworks.plans.workspace import (
    Workspace,
    run_replay,
    run_single_batch,
    run_hourly,
    run_report,
)
from rillworks.reports.message_log import audit_offsets, measure_group_lag
from rillworks.sources.kafka import subscribe
from rillworks.sources.parquet import DataFolder
from rillworks.sources.replay import TopicReplay
from rillworks.streaming.tables import Result

_RECORDS_TABLE = "topic_records"


def _run_topic_hourly(
    spark: SparkSession,
    data_dir: str,
    job_fn: Callable[..., Result],
    topic: str,
    **job_kwargs,
) -> DataFrame:
    """Stream one topic into a job, with one batch per clock hour of the record timestamp."""
    topic_filter = partial(subscribe, topics=topic)
    return run_hourly(
        spark,
        data_dir,
        job_fn,
        _RECORDS_TABLE,
        arrival="record_ts",
        narrow=topic_filter,
        **job_kwargs,
    )


def _decode_message_columns() -> list[Column]:
    return [
        decode_utf8(F.col(column)).alias(f"record_{column}")
        for column in ("key", "value")
    ]


def topic_record_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every chat topic record as text, including redeliveries."""
    return run_single_batch(
        spark, data_dir, topics.view_records, _RECORDS_TABLE, topics="chat-text"
    )


def topic_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word in the chat topic, including redeliveries."""
    return run_single_batch(
        spark, data_dir, topics.count_topic_words, _RECORDS_TABLE, topics="chat-text"
    )


def multi_topic_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the chat and search topics after deduplicating records."""
    job_fn = topics.count_words_per_topic
    return run_single_batch(
        spark,
        data_dir,
        job_fn,
        _RECORDS_TABLE,
        paced=True,
        topics="chat-text,search-text",
    )


def publish_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish `text_lines` to the chat topic and return the published messages."""
    published_df = run_single_batch(
        spark, data_dir, topics.publish_to_topic, "text_lines", to_topic="chat-text"
    )
    return published_df.select(
        "topic",
        *_decode_message_columns(),
        F.octet_length("value").alias("value_bytes"),
    )


def topic_word_counts_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the search topic's word totals to `word-totals` hourly and return the messages."""
    job_fn = topics.republish_word_totals
    published_df = _run_topic_hourly(
        spark, data_dir, job_fn, "search-text", to_topic="word-totals"
    )
    return published_df.select("topic", "batch_hour", *_decode_message_columns())


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all records and return the manifest by topic and hour."""
    return run_single_batch(
        spark, data_dir, topics.archive_records, _RECORDS_TABLE, paced=True
    )


def topic_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message for each key, excluding deleted keys."""
    return run_single_batch(spark, data_dir, topics.keep_latest_by_key, _RECORDS_TABLE)


def topic_closed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and exact distinct words in `word-events` per closed one-minute window."""
    return _run_topic_hourly(
        spark, data_dir, topics.count_closed_topic_windows, "word-events"
    )


def consumer_group_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat messages that the `archiver` consumer group has not yet consumed."""
    commits_df = DataFolder(spark, data_dir).table("offset_commits")
    options = {
        "commits": commits_df,
        "group": "archiver",
        "topics": "chat-text",
        "paced": True,
    }
    return run_single_batch(
        spark, data_dir, consumers.resume_group, _RECORDS_TABLE, **options
    ).drop("topic")


def topic_tail_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail the topics as a consumer group that starts after each partition's midpoint offset."""
    offsets_df = (
        DataFolder(spark, data_dir)
        .table(_RECORDS_TABLE)
        .select(*PARTITION_KEYS, "offset_no")
    )
    min_offset = F.min("offset_no")
    max_offset = F.max("offset_no")
    midpoints_df = offsets_df.groupBy(*PARTITION_KEYS).agg(
        (min_offset + F.shiftright(max_offset - min_offset, 1)).alias("middle")
    )
    backlog_df = lookup_join(offsets_df, midpoints_df, PARTITION_KEYS).where(
        "offset_no <= middle"
    )
    options = {"backlog": backlog_df, "group": "tail"}
    return run_single_batch(
        spark, data_dir, consumers.tail_topics, _RECORDS_TABLE, paced=True, **options
    )


def live_group_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume backlog and live chat messages, resuming `archiver` an hour after its last commit."""
    group, topic = "archiver", "chat-text"
    commits_df = subscribe(DataFolder(spark, data_dir).table("offset_commits"), topic)
    group_commits_df = commits_df.where(F.col("group_name") == group)
    last_commit_micros = group_commits_df.agg(
        F.max(F.unix_micros("committed_at"))
    ).first()[0]
    restart_time = moved(
        F.timestamp_micros(F.lit(last_commit_micros).cast("bigint")), HOUR
    )

    with Workspace(spark, data_dir, [_RECORDS_TABLE], "catch_up") as workspace:
        job = workspace.following_job()
        source = TopicReplay(workspace.replay, topic, restart_time)
        consumed = consumers.follow_from_commits(
            job, source.read_from, group_commits_df, group, topic, restart_time
        )
        run_replay(source.replay, job)
    columns = "partition_no", "offset_no", "phase", "record_key", "record_value"
    return consumed.read().select(*columns)


def device_mode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals that each device in the `device-state` topic spent in each mode."""
    job_fn = devices.track_device_modes
    return run_single_batch(
        spark, data_dir, job_fn, _RECORDS_TABLE, paced=True, topic="device-state"
    )


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag per group and partition."""
    return run_report(
        spark, data_dir, measure_group_lag, "offset_commits", _RECORDS_TABLE
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries and offset gaps per partition."""
    return run_report(spark, data_dir, audit_offsets, _RECORDS_TABLE)
