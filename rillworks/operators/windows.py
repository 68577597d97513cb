"""Tumbling and sliding time windows for streaming and batch DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.functions.times import DAY, duration_text, moved

# Spark's watermark starts at the Unix epoch, so pre-1970 rows would be late even in the first
# batch. This shift moves every date from year 1 onward past the epoch.
EVENT_TIME_SHIFT = 720_000 * DAY

# Spark sets this metadata key on watermarked columns.
_WATERMARK_METADATA_KEY = "spark.watermarkDelayMs"
_TIME_SHIFT_METADATA_KEY = "rillworks.headStart"


def with_watermark(df: DataFrame, time_col: str, delay: timedelta) -> DataFrame:
    """Set a watermark: rows more than `delay` behind the maximum event time seen may be dropped."""
    return df.withWatermark(time_col, duration_text(delay))


def shift_event_time(df: DataFrame, time_col: str) -> DataFrame:
    """Shift event time forward before watermarking. `aggregate_windows` reverses the shift."""
    shifted = df.withColumn(time_col, moved(time_col, EVENT_TIME_SHIFT))
    return shifted.withMetadata(time_col, {_TIME_SHIFT_METADATA_KEY: True})


def has_watermark(df: DataFrame, time_col: str) -> bool:
    return _WATERMARK_METADATA_KEY in df.schema[time_col].metadata


@dataclass(frozen=True)
class TimeWindow:
    """A clock-aligned window over a time column: sliding if `slide` is set, otherwise tumbling."""

    time: str
    length: timedelta
    slide: timedelta | None = None


def aggregate_windows(
    df: DataFrame, window: TimeWindow, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per window and `by`, with the bounds as `window_start` and `window_end`.

    The start is inclusive and the end is exclusive. Rows with a null timestamp are dropped.
    """
    shift = (
        EVENT_TIME_SHIFT
        if _TIME_SHIFT_METADATA_KEY in df.schema[window.time].metadata
        else timedelta(0)
    )
    slide = window.slide or window.length
    window_col = F.window(
        window.time, *map(duration_text, (window.length, slide, shift % slide))
    )
    aggregated = df.groupBy(window_col, *by).agg(*aggregates)
    return aggregated.select(
        *window_bounds(F.col("window"), shift), *aggregated.columns[1:]
    )


def window_bounds(window: Column, shift: timedelta) -> list[Column]:
    return [
        moved(window[bound], -shift).alias(f"window_{bound}")
        for bound in ("start", "end")
    ]


def row_count(output_col: str) -> Column:
    return F.count(F.lit(1)).alias(output_col)


def pv_and_estimated_uv(visitor_col: str) -> tuple[Column, Column]:
    """Count rows as `pv` and estimate distinct `visitor_col` values as `uv`, in constant memory."""
    return row_count("pv"), F.approx_count_distinct(visitor_col).alias("uv")


def rollup_pv_and_exact_uv(
    views: DataFrame, keys: Sequence[str], visitor_col: str
) -> DataFrame:
    """Roll up one `pv` row per key and visitor into total `pv` and exact `uv` per key.

    Streaming does not support exact distinct counts, and a set per window would grow in a single
    task. Streams instead count per window and visitor, which avoids skew, and their sinks apply
    this final aggregation.
    """
    return views.groupBy(*keys).agg(
        F.sum("pv").alias("pv"), F.count(visitor_col).alias("uv")
    )
