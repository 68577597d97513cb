"""Sets of message offsets, stored as bitmaps.

Offsets are dense, so 64 consecutive offsets fit in one bigint. This shrinks a log 64-fold before
any shuffle, deduplicates redeliveries, and distributes even one huge partition across all tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillworks.operators.ranking import latest_per_key

PARTITION_KEYS = ("topic", "partition_no")
BLOCK_KEYS = (*PARTITION_KEYS, "block")
BLOCKS_SCHEMA = (
    "topic string, partition_no bigint, block bigint, mask bigint, deliveries bigint"
)

_BLOCK_BITS = 6
_SEGMENT_BITS = 24


def get_block_id(offset_col: str) -> Column:
    return F.shiftright(offset_col, _BLOCK_BITS)


def get_position_in_block(offset_col: str) -> Column:
    return F.pmod(offset_col, F.lit(2**_BLOCK_BITS)).cast("int")


def get_offset_bitmask(offset_col: str) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), get_position_in_block(offset_col)
    )


def build_offset_bitmaps(records: DataFrame) -> DataFrame:
    """Return the offset bitmap (`mask`) and `deliveries` count per partition and `block`."""
    record_masks = records.select(
        *PARTITION_KEYS,
        get_block_id("offset_no").alias("block"),
        get_offset_bitmask("offset_no").alias("mask"),
        F.lit(1).alias("deliveries"),
    )
    return merge_offset_blocks(record_masks)


def merge_offset_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy(*BLOCK_KEYS).agg(
        F.bit_or("mask").alias("mask"), F.sum("deliveries").alias("deliveries")
    )


def filter_unseen_records(records: DataFrame, seen_blocks: DataFrame) -> DataFrame:
    """Drop records whose offset is already in `seen_blocks`."""
    with_block = records.withColumn("block", get_block_id("offset_no"))
    seen_bit = F.coalesce(
        F.getbit("mask", get_position_in_block("offset_no")), F.lit(0)
    )
    return (
        with_block.join(seen_blocks, list(BLOCK_KEYS), "left")
        .where(seen_bit == 0)
        .select(*records.columns)
    )


def get_end_offsets(records: DataFrame) -> DataFrame:
    """Return each partition's maximum offset plus one as `next_offset`."""
    return records.groupBy(*PARTITION_KEYS).agg(
        (F.max("offset_no") + 1).alias("next_offset")
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed `next_offset` per consumer group and partition, even if rewound."""
    latest_commits = latest_per_key(
        commits, ["group_name", *PARTITION_KEYS], ["committed_at", "commit_id"]
    )
    return latest_commits.select("group_name", *PARTITION_KEYS, "next_offset")


def summarize_offset_ranges(blocks: DataFrame) -> DataFrame:
    """Return each partition's offset range, record and delivery counts, and gap statistics."""
    segments = _merge_ranges(
        _get_block_ranges(blocks).withColumn(
            "stretch", F.shiftright("first_offset", _SEGMENT_BITS)
        ),
        [*PARTITION_KEYS, "stretch"],
    )
    return _merge_ranges(segments, list(PARTITION_KEYS))


def _get_block_ranges(blocks: DataFrame) -> DataFrame:
    # A mask's binary string starts with its highest offset; interior runs of zeros are the gaps.
    with_binary = blocks.withColumn("digits", F.bin("mask")).withColumn(
        "between_ends", F.rtrim("digits", F.lit("0"))
    )
    last_offset = F.shiftleft("block", _BLOCK_BITS) + (F.length("digits") - 1)
    gaps = F.array_remove(F.split("between_ends", "1+"), "")
    return with_binary.select(
        *PARTITION_KEYS,
        (last_offset - (F.length("between_ends") - 1)).alias("first_offset"),
        last_offset.alias("last_offset"),
        F.bit_count("mask").alias("records"),
        "deliveries",
        F.size(gaps).alias("gaps"),
        F.coalesce(F.length(F.array_max(gaps)), F.lit(0)).alias("largest_gap"),
    )


def _merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    previous_end = F.lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    gap_before = F.coalesce(F.col("first_offset") - previous_end - 1, F.lit(0))
    return (
        ranges.withColumn("gap_before", gap_before)
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("records").alias("records"),
            F.sum("deliveries").alias("deliveries"),
            (F.sum("gaps") + F.count_if(F.col("gap_before") > 0)).alias("gaps"),
            F.max(F.greatest("largest_gap", "gap_before")).alias("largest_gap"),
        )
    )
