"""Offset-based deduplication of records that a broker may deliver more than once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rillworks.operators import offsets
from rillworks.operators.frames import cached, unchanged
from rillworks.operators.lookups import broadcast_if_small
from rillworks.streaming.batches import foreach_uncached_batch
from rillworks.streaming.job import Job
from rillworks.streaming.tables import MergeTable, Transform


def each_new_record(
    job: Job,
    name: str,
    records: DataFrame,
    handler: Callable[[int, DataFrame], None],
    transform: Transform = unchanged,
) -> None:
    """Call `handler(batch_id, records)` with deduplicated records, regardless of delivery order.

    The state is one bit per offset, whereas `dropDuplicates` would keep a row per record.
    `transform` is applied to unseen records before they are deduplicated within the batch.
    """
    seen_offsets = MergeTable(
        job.checkpoint / "seen_offsets",
        offsets.BLOCKS_SCHEMA,
        offsets.merge_offset_blocks,
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        seen_offsets.write(offsets.build_offset_bitmaps(batch_df), batch_id)
        # Few of a batch's blocks were seen before, so a broadcast usually avoids a shuffle.
        block_keys = seen_offsets.read_batch(batch_id).select(*offsets.BLOCK_KEYS)
        with cached(
            seen_offsets.read_matching(block_keys, before=batch_id)
        ) as seen_blocks:
            unseen_df = offsets.filter_unseen_records(
                batch_df, broadcast_if_small(seen_blocks)
            )
            handler(batch_id, transform(unseen_df).distinct())

    foreach_uncached_batch(job, name, process_batch, records)
