"""Sessionization of visits by inactivity gap.

Visits in the same gap-sized time bucket always share a session. Visits are therefore pre-aggregated
by bucket, and only a user's buckets are sorted. Their number is bounded by the time range.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillworks.functions.times import time_bucket_index
from rillworks.operators.skew import salted_join


def _session_aggregates() -> list[Column]:
    return [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("visits").alias("visits"),
    ]


def build_partial_sessions(visits: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate visits (`uid`, `word`, `ts`) into one partial session per user, bucket and word."""
    single_visit_sessions = visits.select(
        "uid",
        time_bucket_index("ts", gap).alias("slot"),
        "word",
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.lit(1).alias("visits"),
    )
    return merge_partial_sessions(single_visit_sessions)


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions built from disjoint sets of visits, regardless of arrival order."""
    return partial_sessions.groupBy("uid", "slot", "word").agg(*_session_aggregates())


def sessionize(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Return one row per session. Inactivity of exactly `gap` does not end a session."""
    window = Window.partitionBy("uid").orderBy("slot")
    is_new_session = F.col("first_ts") > F.lag("last_ts").over(window) + gap
    bucket_sessions = (
        partial_sessions.groupBy("uid", "slot")
        .agg(*_session_aggregates())
        .withColumn("after_pause", is_new_session)
        .select(
            "uid", "slot", F.count_if("after_pause").over(window).alias("session_no")
        )
    )
    with_session_no = salted_join(
        partial_sessions, bucket_sessions, ["uid", "slot"], "inner"
    )
    session_words = with_session_no.groupBy("uid", "session_no", "word").agg(
        *_session_aggregates()
    )
    return (
        session_words.groupBy("uid", "session_no")
        .agg(*_session_aggregates(), F.count("word").alias("distinct_words"))
        .drop("session_no")
    )
