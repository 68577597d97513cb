"""Data quality and latency reports for stored feeds."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillworks.feeds import WORD_EVENTS, format_of
from rillworks.functions.times import MINUTE, SECOND, batch_hour, floor_time, micros
from rillworks.locations import materialize
from rillworks.operators.frames import union_all
from rillworks.operators.lookups import lookup_join
from rillworks.operators.parsing import malformed, parse_valid_lines
from rillworks.operators.windows import row_count
from rillworks.sources.inputs import Lines

_FEED_HOUR_KEYS = ["feed", "batch_hour"]
_QUANTILES = {"p50_delay": 0.5, "p95_delay": 0.95, "p99_delay": 0.99}
_RANK_ACCURACY = 10_000


def count_copies(lines: Lines) -> DataFrame:
    """Count occurrences of each distinct line, to reconcile a load with its source."""
    return lines.groupBy("line").agg(row_count("copies"))


def gate_batches(feeds: Mapping[str, Lines]) -> DataFrame:
    """Report per feed and hour whether a strict load would pass, or which line would fail it."""
    arrival_order = F.struct("arrived_at", "line_id")
    errors_df = (
        union_all(malformed(lines, format_of(feed)) for feed, lines in feeds.items())
        .groupBy("feed", batch_hour())
        .agg(row_count("faults"), F.min(arrival_order).alias("first_fault"))
    )
    arrivals_df = union_all(
        lines.select(F.lit(feed).alias("feed"), batch_hour(), "arrived_at", "line_id")
        for feed, lines in feeds.items()
    )
    is_before_first_error = F.coalesce(
        arrival_order < F.col("first_fault"), F.lit(True)
    )
    return (
        lookup_join(arrivals_df, materialize(errors_df, "faults"), _FEED_HOUR_KEYS)
        .groupBy(*_FEED_HOUR_KEYS)
        .agg(
            row_count("input_lines"),
            F.coalesce(F.max("faults"), F.lit(0)).alias("malformed_lines"),
            F.max("first_fault.line_id").alias("first_bad_line_id"),
            F.count_if(is_before_first_error).alias("lines_before"),
        )
        .withColumn("passed", F.col("malformed_lines") == 0)
    )


def estimate_delay_quantiles(feeds: Mapping[str, Lines]) -> DataFrame:
    """Estimate arrival delay quantiles in seconds per feed and hour, to help tune watermarks."""

    def compute_delays(feed: str, lines: DataFrame) -> DataFrame:
        line_format = format_of(feed)
        if line_format.time is None:
            raise ValueError(f"the lines of {feed} carry no time")
        delay_micros = F.unix_micros("arrived_at") - F.unix_micros(line_format.time)
        return parse_valid_lines(lines, line_format).select(
            F.lit(feed).alias("feed"),
            batch_hour(),
            (delay_micros / micros(SECOND)).alias("delay"),
        )

    summary_df = (
        union_all(compute_delays(feed, lines) for feed, lines in feeds.items())
        .groupBy(*_FEED_HOUR_KEYS)
        .agg(
            row_count("line_count"),
            F.percentile_approx(
                "delay", list(_QUANTILES.values()), _RANK_ACCURACY
            ).alias("found"),
            F.max("delay").alias("max_delay"),
        )
    )
    quantiles = [
        F.col("found")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return summary_df.select(*_FEED_HOUR_KEYS, "line_count", *quantiles, "max_delay")


def sweep_watermark_delays(
    lines: Lines,
    *,
    delay_seconds: Sequence[int] = (0, 10, 60, 300, 600, 1800, 3600),
    window: timedelta = MINUTE,
) -> DataFrame:
    """Count the word events an hourly job would drop, keep in state or emit per watermark delay.

    The feed is scanned once and pre-aggregated by hour and window, for any number of delays.
    """
    window_counts_df = materialize(
        parse_valid_lines(lines, WORD_EVENTS)
        .groupBy(
            batch_hour(),
            (floor_time("event_time", window) + window).alias("window_end"),
        )
        .agg(row_count("lines"), F.max("event_time").alias("latest")),
        "window-counts",
    )
    # There is only one row per arrival hour, so an unpartitioned window is cheap at any volume.
    hour_order = Window.orderBy("batch_hour")
    earlier_hours = hour_order.rowsBetween(Window.unboundedPreceding, -1)
    all_hours = hour_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_event_times_df = (
        window_counts_df.groupBy("batch_hour")
        .agg(F.max("latest").alias("latest"))
        .select(
            "batch_hour",
            F.max("latest").over(earlier_hours).alias("latest_before"),
            F.max("latest").over(all_hours).alias("latest_of_all"),
        )
    )

    def count_outcomes(seconds: int):
        closes_at = F.col("window_end") + seconds * SECOND
        is_dropped = F.coalesce(closes_at <= F.col("latest_before"), F.lit(False))
        is_pending = closes_at > F.col("latest_of_all")
        conditions = {
            "dropped_lines": is_dropped,
            "pending_lines": is_pending,
            "emitted_lines": ~is_dropped & ~is_pending,
        }
        counts = [
            F.coalesce(F.sum(F.when(condition, F.col("lines"))), F.lit(0)).alias(name)
            for name, condition in conditions.items()
        ]
        return F.struct(F.lit(seconds).alias("delay_seconds"), *counts)

    outcomes = F.array(*map(count_outcomes, delay_seconds)).alias("outcomes")
    return (
        lookup_join(window_counts_df, max_event_times_df, ["batch_hour"])
        .agg(outcomes)
        .select(F.inline("outcomes"))
    )
