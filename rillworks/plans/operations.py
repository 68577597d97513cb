"""Operational plans: scheduled runs, failure recovery, prechecks and lifecycle logging."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.feeds import AGE_EVENTS, SEX_EVENTS, WORD_EVENTS
from rillworks.functions.times import MINUTE
from rillworks.jobs import joins, page_views
from rillworks.operators.frames import with_utc_timestamp_ntz
from rillworks.operators.interval_joins import IntervalJoin
from rillworks.operators.parsing import parse_valid_lines
from rillworks.operators.skew import find_hot_keys_per_table
from rillworks.operators.windows import with_watermark
from rillworks.persons import (
    MATCH_INTERVAL,
    build_age_join_side,
    extract_names,
    build_sex_join_side,
)
from rillworks.plans.joins import PERSON_EVENT_TABLES
from rillworks.plans.workspace import Workspace, run_replay
from rillworks.sources.parquet import DataFolder
from rillworks.streaming.job import Malformed
from rillworks.streaming.listeners import LifecycleLogger
from rillworks.streaming.precheck import Candidate, precheck


def resume_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed one-minute windows from hourly runs that each resume from the checkpoint."""
    with Workspace(spark, data_dir, [WORD_EVENTS.feed], "scheduled_runs") as workspace:
        replay = workspace.replay()
        for hour in replay.deliveries() if len(replay) else [datetime.now(UTC)]:
            job = workspace.job()
            windows = page_views.append_windows_of_run(
                job, *replay.streams, run_hour=hour
            )
            job.run()
    return with_utc_timestamp_ntz(windows.read())


class _FailureInjector:
    """Fails a job once, after a batch is written but before Spark commits it to the checkpoint."""

    def __init__(self, batch_id: int):
        self._batch_id = batch_id
        self._has_failed = False

    def __call__(self, batch_id: int) -> None:
        if batch_id == self._batch_id and not self._has_failed:
            self._has_failed = True
            raise RuntimeError(self.message)

    @property
    def message(self) -> str:
        return f"recovery drill: planned failure in batch {self._batch_id}"


def replay_safe_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per word, recovering from a failure injected in the second hourly batch."""
    with Workspace(spark, data_dir, [WORD_EVENTS.feed], "recovery_drill") as workspace:
        replay = workspace.replay()
        injector = _FailureInjector(batch_id=min(1, len(replay) - 1))
        job = workspace.following_job(after_batch=injector)
        totals = page_views.total_word_views(job, *replay.streams)
        with job:
            for _ in replay.deliveries():
                try:
                    job.catch_up()
                except StreamingQueryException as exc:
                    if injector.message not in str(exc):
                        raise
                    job.stop()
                    job.start().catch_up()
    return with_utc_timestamp_ntz(totals.read())


def _build_window_candidates(events_df: DataFrame) -> list[Candidate]:
    """Build valid and commonly misconfigured variants of the windowed aggregation."""

    def count_per_minute(watermark_column: str | None = None) -> DataFrame:
        input_df = (
            with_watermark(events_df, watermark_column, MINUTE)
            if watermark_column
            else events_df
        )
        return page_views.pv_per_window(input_df, MINUTE)

    sorted_df = count_per_minute().orderBy("window_start")
    watermark_after_agg_df = with_watermark(count_per_minute(), "window_end", MINUTE)
    return [
        Candidate("closed_windows", count_per_minute("event_time"), "append"),
        Candidate("windows_without_watermark", count_per_minute(), "append"),
        Candidate(
            "watermark_on_other_column", count_per_minute("arrived_at"), "append"
        ),
        Candidate("watermark_after_counting", watermark_after_agg_df, "append"),
        Candidate("ordered_report", sorted_df, "complete"),
        Candidate("ordered_updates", sorted_df, "update"),
        Candidate(
            "exact_distinct_count", events_df.agg(F.count_distinct("word")), "complete"
        ),
    ]


def _build_join_candidates(
    sex_lines: DataFrame, age_lines: DataFrame, data_folder: DataFolder
) -> list[Candidate]:
    """Build a valid stream-stream join and commonly misconfigured variants of it."""
    sex_side = build_sex_join_side(
        with_watermark(parse_valid_lines(sex_lines, SEX_EVENTS), "ts1", MINUTE)
    )
    age_side = build_age_join_side(
        with_watermark(parse_valid_lines(age_lines, AGE_EVENTS), "ts2", MINUTE)
    )
    # The trial run replays stored data, so hot join keys can be computed up front.
    hot_keys = find_hot_keys_per_table(
        [extract_names(data_folder.table(feed)) for feed in PERSON_EVENT_TABLES], "name"
    )
    sides = replace(sex_side, hot=hot_keys[0]), replace(age_side, hot=hot_keys[1])
    joined_df = IntervalJoin(*sides, "name", MATCH_INTERVAL).pairs()
    unbounded_join_df = sex_side.rows.join(age_side.rows, "name", "left")
    return [
        Candidate("interval_join", joined_df, "append"),
        Candidate("join_as_updates", joined_df, "update"),
        Candidate("join_as_complete_result", joined_df, "complete"),
        Candidate("left_join_without_time_bound", unbounded_join_df, "append"),
    ]


def stream_job_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each candidate query's rejection reason, or its row count in an hourly trial run."""
    with Workspace(
        spark, data_dir, [WORD_EVENTS.feed, *PERSON_EVENT_TABLES], "precheck"
    ) as workspace:
        replay = workspace.replay()
        word_lines, *person_lines = replay.streams
        events_df = parse_valid_lines(word_lines, WORD_EVENTS)
        data_folder = DataFolder(spark, data_dir)
        candidates = [
            *_build_window_candidates(events_df),
            *_build_join_candidates(*person_lines, data_folder),
        ]
        return precheck(workspace.following_job(), candidates, replay.deliveries())


def stream_lifecycle_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, hourly progress and termination events of the streaming join."""
    with Workspace(spark, data_dir, PERSON_EVENT_TABLES, "lifecycle") as workspace:
        replay = workspace.replay()
        job = workspace.following_job(Malformed.QUARANTINE)
        lifecycle_logger = LifecycleLogger(job.output / "lifecycle")
        job.add_watcher(lifecycle_logger)
        joins.pair_person_events(job, *replay.streams)
        run_replay(replay, job)
    return with_utc_timestamp_ntz(lifecycle_logger.read())
