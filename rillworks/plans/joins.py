"""Joins of `sex_event_lines` with `age_event_lines`, and of clicks with purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.jobs import join_audits, joins, unbounded_joins
from rillworks.plans.workspace import run_single_batch, run_hourly, run_report
from rillworks.reports.audience import measure_match_rates
from rillworks.sources.parquet import DataFolder
from rillworks.streaming.job import Malformed

PERSON_EVENT_TABLES = ("sex_event_lines", "age_event_lines")


def _run_hourly_join(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return run_hourly(
        spark, data_dir, joins.pair_person_events, *PERSON_EVENT_TABLES, **options
    )


def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join on-time sex and age events, ordering the columns by join side."""
    sex_columns = ["sex_line_id", F.col("name").alias("name1"), "sex", "ts1"]
    age_columns = ["age_line_id", F.col("name").alias("name2"), "age", "ts2"]
    joined_df = _run_hourly_join(spark, data_dir, malformed=Malformed.QUARANTINE)
    return joined_df.select(*sex_columns, *age_columns)


def interval_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join on-time events, emitting unmatched sex events once they expire."""
    return _run_hourly_join(spark, data_dir, how="left")


def interval_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join on-time events, emitting unmatched age events once they expire."""
    return _run_hourly_join(spark, data_dir, how="right")


def interval_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join on-time events, emitting each side's unmatched events once they expire."""
    return _run_hourly_join(spark, data_dir, how="full")


def interval_join_unbounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sex and age events without dropping late data."""
    job_fn = unbounded_joins.pair_person_events_however_late
    return run_single_batch(spark, data_dir, job_fn, *PERSON_EVENT_TABLES, paced=True)


def joined_sex_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joined rows whose reported sex conflicts with the `people` table."""
    job_fn = unbounded_joins.flag_sex_conflicts
    people_df = DataFolder(spark, data_dir).table("people")
    return run_single_batch(
        spark, data_dir, job_fn, *PERSON_EVENT_TABLES, paced=True, people=people_df
    )


def first_match_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest match and the match count for each matched sex event."""
    job_fn = unbounded_joins.keep_first_answers
    return run_single_batch(spark, data_dir, job_fn, *PERSON_EVENT_TABLES, paced=True)


def match_rate_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match rate and mean time to match of sex events per ten-minute window."""
    return run_report(spark, data_dir, measure_match_rates, *PERSON_EVENT_TABLES)


def join_watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join's watermark per hourly batch and the feed that holds it back."""
    return run_hourly(
        spark, data_dir, join_audits.report_join_progress, *PERSON_EVENT_TABLES
    )


def join_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late events dropped by the hourly join and the matches lost for each."""
    return run_hourly(
        spark, data_dir, join_audits.keep_late_join_events, *PERSON_EVENT_TABLES
    )


def join_pending_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that the hourly join must retain in state for its next run."""
    return run_hourly(
        spark, data_dir, join_audits.track_pending_join_events, *PERSON_EVENT_TABLES
    )


def click_purchase_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each click in `events` to the same user's purchases within the next six hours."""
    job_fn = unbounded_joins.pair_clicks_with_purchases
    return run_single_batch(spark, data_dir, job_fn, "events", paced=True)
