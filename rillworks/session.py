"""Spark session creation and per-stream configuration."""

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"

_SETTINGS_LOCK = threading.RLock()


def build_session(
    name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session that defaults to UTC. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    defaults = {
        # Capturing the Python call site of every column would slow down each batch.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a large shuffle, at least one per core."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes. A negative value disables broadcasting."""
    setting = spark.conf.get(BROADCAST_THRESHOLD).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply settings inside the block and restore the previous values on exit.

    A stream copies the session's settings when it starts, so a stream started inside the block
    keeps them for its lifetime while the caller's session is left unchanged.
    """
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
