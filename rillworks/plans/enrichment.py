"""Enrichment of the person feeds with the `people` lookup table."""

from pyspark.sql import DataFrame, SparkSession

from rillworks.jobs import enrichment
from rillworks.plans.workspace import run_single_batch, run_hourly
from rillworks.sources.parquet import DataFolder
from rillworks.streaming.job import Malformed


def _read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).table("people")


def enrich_ages_with_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each name and age with every matching sex in the lookup table."""
    return run_single_batch(
        spark,
        data_dir,
        enrichment.enrich_ages,
        "age_lines",
        malformed=Malformed.QUARANTINE,
        people=_read_people(spark, data_dir),
    )


def unknown_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names in `age_lines` that are missing from the lookup table."""
    job = enrichment.find_unknown_names
    return run_single_batch(
        spark, data_dir, job, "age_lines", people=_read_people(spark, data_dir)
    )


def age_stats_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, distinct name count and mean age per sex and age decade."""
    job = enrichment.total_ages_by_sex
    return run_single_batch(
        spark, data_dir, job, "age_lines", people=_read_people(spark, data_dir)
    )


def window_pv_uv_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count age events and distinct names per closed two-minute window and sex."""
    job = enrichment.count_closed_windows_by_sex
    return run_hourly(
        spark, data_dir, job, "age_event_lines", people=_read_people(spark, data_dir)
    )


def people_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all sex events into the lookup table and return one row per name."""
    job = enrichment.upsert_people
    return run_single_batch(
        spark, data_dir, job, "sex_event_lines", people=_read_people(spark, data_dir)
    )


def enrich_with_refreshed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each name and age with the sex known as of the start of its hourly batch."""
    job = enrichment.enrich_ages_from_live_lookup
    feeds = ("age_lines", "sex_event_lines")
    return run_hourly(
        spark, data_dir, job, *feeds, people=_read_people(spark, data_dir)
    )
