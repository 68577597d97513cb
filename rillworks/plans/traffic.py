"""Traffic reports for the line feeds: arrival delays, stalls, duplicates and top senders."""

from pyspark.sql import DataFrame, SparkSession

from rillworks.feeds import FORMATS
from rillworks.plans.workspace import run_feed_report
from rillworks.reports import feed_health, traffic

_TIMED_FEEDS = [feed for feed, line_format in FORMATS.items() if line_format.time]


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the p50, p95, p99 and maximum arrival delay per event-time feed and hour."""
    return run_feed_report(
        spark, data_dir, feed_health.estimate_delay_quantiles, _TIMED_FEEDS
    )


def feed_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than five minutes in which a feed delivered no data."""
    return run_feed_report(
        spark, data_dir, traffic.find_stalls, ["text_lines", *FORMATS]
    )


def resend_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate lines per event-time feed and how many each deduplication window catches."""
    return run_feed_report(spark, data_dir, traffic.sweep_resend_horizons, _TIMED_FEEDS)


def busiest_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's top ten users or names by line count, with their share of the total."""
    feeds = [feed for feed, line_format in FORMATS.items() if line_format.sender]
    return run_feed_report(spark, data_dir, traffic.rank_busiest_senders, feeds)
