"""Offset audit and consumer group lag reports for a stored message log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.operators import offsets
from rillworks.operators.frames import union_all
from rillworks.operators.offsets import BLOCK_KEYS, PARTITION_KEYS
from rillworks.operators.running_totals import compute_running_aggregates
from rillworks.sources.inputs import Commits, Records

# Each partition's blocks are sorted in segments of 2**16.
_SEGMENT_BITS = 16


def audit_offsets(records: Records) -> DataFrame:
    """Check each partition for redelivered records and for gaps in its offsets."""
    offset_span = F.col("last_offset") - F.col("first_offset") + 1
    return offsets.summarize_offset_ranges(
        offsets.build_offset_bitmaps(records)
    ).select(
        *PARTITION_KEYS,
        "first_offset",
        "last_offset",
        "records",
        (F.col("deliveries") - F.col("records")).alias("redelivered_rows"),
        "gaps",
        (offset_span - F.col("records")).alias("missing_offsets"),
        "largest_gap",
    )


def measure_group_lag(commits: Commits, records: Records) -> DataFrame:
    """Compute each consumer group's lag per partition, in offsets and in unread records.

    A running record count is computed once, backwards from the end of each partition, and joined
    to each group's committed offset. Additional groups therefore add no extra scans of the log.
    """
    committed_block = offsets.get_block_id("next_offset")
    committed = offsets.get_committed_offsets(commits).withColumn(
        "block", committed_block
    )
    empty_blocks = committed.select(*BLOCK_KEYS, F.lit(0).cast("bigint").alias("mask"))
    blocks = offsets.merge_offset_blocks(
        union_all([offsets.build_offset_bitmaps(records), empty_blocks])
    )
    running_counts = compute_running_aggregates(
        blocks.select(*BLOCK_KEYS, "mask", F.bit_count("mask").alias("records")),
        PARTITION_KEYS,
        block=-F.shiftright("block", _SEGMENT_BITS),
        order=[F.desc("block")],
        sums=["records"],
    )
    end_offsets = offsets.get_end_offsets(records).withColumnRenamed(
        "next_offset", "end_offset"
    )

    bit_position = offsets.get_position_in_block("next_offset")
    unread_in_block = F.bit_count(
        F.call_function("shiftrightunsigned", F.col("mask"), bit_position)
    )
    offset_lag = F.col("end_offset") - F.col("next_offset")
    return (
        committed.join(running_counts, list(BLOCK_KEYS))
        .join(end_offsets, list(PARTITION_KEYS), "left")
        .select(
            "group_name",
            *PARTITION_KEYS,
            "next_offset",
            "end_offset",
            F.when(offset_lag < 0, 0).otherwise(offset_lag).alias("offset_lag"),
            (F.col("records") - F.bit_count("mask") + unread_in_block).alias(
                "unread_records"
            ),
        )
    )
