"""Feed traffic reports: top senders, stalls and duplicate lines."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillworks.feeds import format_of
from rillworks.functions.times import MINUTE, SECOND, micros, time_bucket_index
from rillworks.operators.frames import union_all
from rillworks.operators.parsing import parse_valid_lines
from rillworks.operators.ranking import top_n_per_key
from rillworks.operators.windows import row_count
from rillworks.sources.inputs import Lines


def _union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        lines.withColumn("feed", F.lit(feed)) for feed, lines in feeds.items()
    )


def rank_busiest_senders(feeds: Mapping[str, Lines], *, places: int = 10) -> DataFrame:
    """Rank each feed's top senders by valid line count, with their share of the total.

    A large share indicates a bot, a shared gateway or a default value that was never replaced.
    """

    def extract_senders(feed: str, lines: DataFrame) -> DataFrame:
        line_format = format_of(feed)
        if line_format.sender is None:
            raise ValueError(f"the lines of {feed} don't say who sent them")
        sender = F.col(line_format.sender).alias("sender")
        return parse_valid_lines(lines, line_format).select(
            F.lit(feed).alias("feed"), sender
        )

    # The rollup adds each feed's total as a row with a null sender, which ranks first.
    counts = (
        union_all(extract_senders(feed, lines) for feed, lines in feeds.items())
        .groupingSets([["feed", "sender"], ["feed"]], "feed", "sender")
        .agg(row_count("line_count"))
    )
    top_senders = top_n_per_key(
        counts, ["feed"], [F.desc("line_count"), "sender"], places + 1
    )
    total = F.max("line_count").over(Window.partitionBy("feed"))
    return top_senders.select(
        "feed",
        (F.col("place") - 1).alias("place"),
        "sender",
        "line_count",
        (F.col("line_count") / total).alias("share"),
    ).where(F.col("place") > 0)


def find_stalls(
    feeds: Mapping[str, Lines], *, longer_than: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find the intervals in which a feed was idle and therefore held back the watermark.

    This includes feeds that start late, stop permanently or are empty. A stall cannot fit inside a
    time bucket of width `longer_than`, so lines are aggregated into buckets first. Only the
    buckets are sorted, and their count per feed is bounded by the time range.
    """
    lines = _union_feeds(feeds)
    first_arrival = F.min("arrived_at")
    last_arrival = F.max("arrived_at")
    by_bucket = lines.groupBy(
        "feed", time_bucket_index("arrived_at", longer_than).alias("slot")
    )
    bounds = lines.agg(F.array(first_arrival, last_arrival).alias("ends")).select(
        F.explode("ends").alias("first")
    )
    sentinel_rows = bounds.select(
        F.explode(F.lit(list(feeds))), "first", F.col("first").alias("last")
    )
    buckets = (
        by_bucket.agg(first_arrival.alias("first"), last_arrival.alias("last"))
        .drop("slot")
        .union(sentinel_rows)
    )
    feed_window = Window.partitionBy("feed").orderBy("first", "last")
    gaps = buckets.select(
        "feed",
        F.lag("last").over(feed_window).alias("silent_from"),
        F.col("first").alias("silent_until"),
    )
    gap_micros = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    stalls = gaps.where(gap_micros > micros(longer_than))
    return stalls.withColumn("silent_seconds", gap_micros / micros(SECOND))


def sweep_resend_horizons(
    feeds: Mapping[str, Lines], *, horizon_seconds: Sequence[int] = (10, 60, 600, 3600)
) -> DataFrame:
    """Count the distinct duplicated lines that each deduplication horizon would cover.

    A line is covered if its last occurrence arrives within the horizon of its first.
    """
    arrival_span = F.max(F.unix_micros("arrived_at")) - F.min(
        F.unix_micros("arrived_at")
    )
    duplicates = (
        _union_feeds(feeds)
        .dropna(subset=["line"])
        .groupBy("feed", "line")
        .agg(row_count("copies"), arrival_span.alias("span"))
        .where(F.col("copies") > 1)
    )
    is_covered = F.col("span") <= F.col("horizon_seconds").cast("bigint") * micros(
        SECOND
    )
    return (
        duplicates.withColumn(
            "horizon_seconds", F.explode(F.lit(list(horizon_seconds)))
        )
        .groupBy("feed", "horizon_seconds")
        .agg(row_count("repeated_texts"), F.count_if(is_covered).alias("covered_texts"))
    )
