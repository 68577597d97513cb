"""Batch reports on visitors, trending words and match rates. Late data is always included."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.feeds import AGE_EVENTS, PHRASES, SEX_EVENTS, VISITS
from rillworks.functions.text import split_dropping_empty
from rillworks.functions.times import MINUTE, SECOND, floor_time, micros
from rillworks.operators.matches import with_matches
from rillworks.operators.parsing import parse_valid_lines
from rillworks.operators.ranking import top_n_per_key
from rillworks.operators.running_totals import with_running_sum
from rillworks.operators.words import explode_words
from rillworks.persons import MATCH_INTERVAL, find_hot_names, extract_names
from rillworks.sources.inputs import Lines


def split_new_from_returning(
    lines: Lines, *, window: timedelta = 2 * MINUTE
) -> DataFrame:
    """Count new, returning and cumulative unique visitors per window."""
    user_windows_df = (
        parse_valid_lines(lines, VISITS)
        .select("uid", floor_time("ts", window).alias("window_start"))
        .distinct()
    )
    first_seen_df = user_windows_df.groupBy("uid").agg(
        F.min("window_start").alias("window_start")
    )
    window_counts_df = (
        user_windows_df.withColumn("debut", F.lit(False))
        .unionByName(first_seen_df.withColumn("debut", F.lit(True)))
        .groupBy("window_start")
        .agg(
            F.count_if(~F.col("debut")).alias("uv"), F.count_if("debut").alias("new_uv")
        )
        .withColumn("returning_uv", F.col("uv") - F.col("new_uv"))
    )
    return with_running_sum(
        window_counts_df, "window_start", F.col("new_uv"), "total_uv"
    )


def find_trending_words(
    lines: Lines,
    *,
    window: timedelta = 10 * MINUTE,
    slide: timedelta = 5 * MINUTE,
    places: int = 5,
) -> DataFrame:
    """Rank words per sliding window by count increase over the preceding period of equal length.

    Words are pre-aggregated into panes of length `slide`. Each pane's count is added to every
    window whose current or preceding period contains it, which avoids a self-join.
    """
    panes_per_window, remainder = divmod(window, slide)
    if remainder:
        raise ValueError("the window must be a whole number of slides long")
    phrases_df = parse_valid_lines(lines, PHRASES).select(
        floor_time("ts", slide).alias("pane"), "words"
    )
    pane_counts_df = (
        explode_words(phrases_df, "words", split_dropping_empty)
        .groupBy("pane", "word")
        .count()
    )

    window_offset = F.explode(
        F.sequence(F.lit(1 - panes_per_window), F.lit(panes_per_window))
    )
    is_in_window = F.col("step") <= 0
    gains_df = (
        pane_counts_df.withColumn("step", window_offset)
        .groupBy((F.col("pane") + F.col("step") * slide).alias("window_start"), "word")
        .agg(
            F.sum(F.when(is_in_window, F.col("count")).otherwise(0)).alias("cnt"),
            F.sum(F.when(is_in_window, 0).otherwise(F.col("count"))).alias(
                "previous_cnt"
            ),
        )
        .withColumn("gain", F.col("cnt") - F.col("previous_cnt"))
        .where(F.col("gain") > 0)
    )
    ranked_df = top_n_per_key(
        gains_df, ["window_start"], [F.desc("gain"), "word"], places
    )
    return ranked_df.select(
        "window_start", "place", "word", "cnt", "previous_cnt", "gain"
    )


def measure_match_rates(
    sex_lines: Lines,
    age_lines: Lines,
    *,
    window: timedelta = 10 * MINUTE,
    within: timedelta = MATCH_INTERVAL,
) -> DataFrame:
    """Compute the sex-to-age event match rate and mean time to first match per window."""
    sex_df = parse_valid_lines(sex_lines, SEX_EVENTS)
    age_df = parse_valid_lines(age_lines, AGE_EVENTS)
    hot_keys = find_hot_names(extract_names(sex_lines), extract_names(age_lines))
    matches_df = with_matches(
        sex_df, "ts1", age_df, "ts2", ["name"], within, hot=hot_keys
    )

    event_count = F.count("ts1")
    matched_count = F.count("first_partner")
    # Sum whole microseconds to avoid floating-point rounding that depends on row order.
    wait_micros = (F.unix_micros("first_partner") - F.unix_micros("ts1")).cast(
        "decimal(28)"
    )
    total_wait_seconds = F.sum(wait_micros).cast("double") / micros(SECOND)
    return matches_df.groupBy(floor_time("ts1", window).alias("window_start")).agg(
        event_count.alias("sex_events"),
        matched_count.alias("matched_events"),
        (matched_count / event_count).alias("match_rate"),
        F.try_divide(total_wait_seconds, matched_count).alias("mean_wait_seconds"),
    )
