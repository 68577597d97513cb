"""Runs of consecutive same-mode messages per device, without sorting a whole device in one task.

Messages are sorted only within offset segments. A run that touches neither boundary of its segment
is complete, so at most two partial runs per segment need to be merged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEVICE_KEYS = ("partition_no", "record_key")
SEGMENT_KEYS = (*DEVICE_KEYS, "stretch")

_SEGMENT_BITS = 18


def get_segment_id(offset_col: str) -> Column:
    return F.shiftright(offset_col, _SEGMENT_BITS).alias("stretch")


def build_partial_runs(messages: DataFrame) -> DataFrame:
    """Aggregate messages into runs within each segment. Tombstones form runs with a null mode."""
    single_message_runs = messages.select(
        *SEGMENT_KEYS,
        "mode",
        F.col("offset_no").alias("first_offset"),
        F.col("record_ts").alias("valid_from"),
        F.lit(None).cast("timestamp_ltz").alias("valid_to"),
        F.lit(1).alias("readings"),
        F.col("charge").alias("last_charge"),
    )
    partial_runs = _merge_adjacent_runs(single_message_runs, SEGMENT_KEYS)
    return partial_runs.withColumn("opens_stretch", F.col("run_no") == 1).drop("run_no")


def merge_partial_runs(partial_runs: DataFrame) -> DataFrame:
    """Merge partial runs across segments into complete runs, dropping those with a null mode."""
    at_boundary = F.col("opens_stretch") | F.col("valid_to").isNull()
    merged = _merge_adjacent_runs(partial_runs.where(at_boundary), DEVICE_KEYS).drop(
        "run_no"
    )
    return merged.union(
        partial_runs.where(~at_boundary).select(*merged.columns)
    ).dropna(subset=["mode"])


def _merge_adjacent_runs(partial_runs: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Merge each open run with the next if the modes match, else close it where the next starts."""
    window = Window.partitionBy(*keys).orderBy("first_offset")
    previous_is_open = F.lag(F.col("valid_to").isNull(), default=False).over(window)
    continues_run = previous_is_open & F.lag("mode").over(window).eqNullSafe(
        F.col("mode")
    )
    valid_to = F.coalesce("valid_to", F.lead("valid_from").over(window))
    flagged = partial_runs.withColumns(
        {"opens_run": ~continues_run, "valid_to": valid_to}
    )
    with_run_no = flagged.withColumn("run_no", F.count_if("opens_run").over(window))
    return with_run_no.groupBy(*keys, "run_no", "mode").agg(
        F.min("first_offset").alias("first_offset"),
        F.min_by("valid_from", "first_offset").alias("valid_from"),
        F.max_by("valid_to", "first_offset").alias("valid_to"),
        F.sum("readings").alias("readings"),
        F.max_by("last_charge", "first_offset").alias("last_charge"),
    )
