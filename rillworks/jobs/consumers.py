"""Consumer group jobs that deliver unread records and then save the new offsets.

A record is unread if it is at or after the starting offset of the job's first run and has not
been delivered since. Records may therefore arrive out of order or more than once.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.jobs.topics import decode_records
from rillworks.operators.frames import empty_dataframe
from rillworks.operators.lookups import Lookup
from rillworks.operators.offsets import (
    PARTITION_KEYS,
    get_end_offsets,
    get_committed_offsets,
)
from rillworks.sources.inputs import Commits, Records, RecordStream, StoredRecordStream
from rillworks.sources.kafka import LATEST_OFFSET, Subscription, stream_kafka, subscribe
from rillworks.streaming.deliveries import each_new_record
from rillworks.streaming.job import Job
from rillworks.streaming.tables import SEED_BATCH, LogTable, MergeTable, Result

_POSITIONS_SCHEMA = (
    "group_name string, topic string, partition_no bigint, next_offset bigint"
)
_DELIVERED_COLUMNS = (*PARTITION_KEYS, "offset_no", "record_key", "record_value")


def resume_group(
    job: Job,
    records: StoredRecordStream,
    commits: Commits,
    *,
    group: str,
    topics: str | None = None,
) -> Result:
    """Consume stored records from a group's last committed offsets, delivering each once.

    Partitions without a committed offset are treated as unassigned and skipped. To resume from a
    broker, use `catch_up_group`.
    """
    start_offsets = _get_committed_offsets(commits, group, topics)
    return _consume(
        job, subscribe(records, topics), group, start_offsets, take_new_partitions=False
    )


def catch_up_group(
    job: Job,
    commits: Commits,
    *,
    brokers: str,
    topic: str,
    group: str,
    partitions: int,
    per_batch: int | None = None,
) -> Result:
    """Resume a Kafka consumer group from its commits, reading the backlog and then live records.

    Records before a committed offset are never fetched. Any of the topic's `partitions` without a
    commit start at the latest offset. A record's timestamp sets its `phase` to `backlog` or `live`.
    """

    def read_from_offsets(positions: DataFrame) -> DataFrame:
        assigned_df = positions.where(F.col("partition_no").between(0, partitions - 1))
        committed = dict(assigned_df.select("partition_no", "next_offset").collect())
        start_offsets = {
            topic: dict.fromkeys(range(partitions), LATEST_OFFSET) | committed
        }
        records = stream_kafka(
            job.spark, Subscription(brokers, topic, group, start_offsets, per_batch)
        )
        return records.withColumn("appended_at", F.col("record_ts"))

    restart_time = datetime.fromisoformat(
        job.pinned("restart", lambda: datetime.now(UTC).isoformat())
    )
    return follow_from_commits(
        job, read_from_offsets, commits, group, topic, F.lit(restart_time)
    )


def follow_from_commits(
    job: Job,
    read_from_offsets: Callable[[DataFrame], DataFrame],
    commits: DataFrame,
    group: str,
    topic: str,
    restart_time: Column,
) -> LogTable:
    """Consume the stream from `read_from_offsets(positions)`, which must include `appended_at`."""
    start_offsets = _get_committed_offsets(commits, group, topic)
    phase = (
        F.when(F.col("appended_at") <= restart_time, "backlog")
        .otherwise("live")
        .alias("phase")
    )
    return _consume(
        job,
        read_from_offsets(start_offsets),
        group,
        start_offsets,
        phase,
        take_new_partitions=True,
    )


def tail_topics(
    job: Job,
    records: RecordStream,
    *,
    group: str,
    topics: str | None = None,
    backlog: Records | None = None,
) -> Result:
    """Start a new consumer group at the latest offsets and deliver each subsequent record once.

    A broker subscription starts there by default. For a stored log, the latest offsets come from
    `backlog`, the records already in the log when the group joins.
    """
    backlog_df = (
        empty_dataframe(job.spark, records.schema) if backlog is None else backlog
    )
    start_offsets = get_end_offsets(subscribe(backlog_df, topics))
    return _consume(
        job, subscribe(records, topics), group, start_offsets, take_new_partitions=True
    )


def _get_committed_offsets(
    commits: DataFrame, group: str, topics: str | None
) -> DataFrame:
    return get_committed_offsets(
        subscribe(commits, topics).where(F.col("group_name") == group)
    )


def _get_max_offsets(positions: DataFrame) -> DataFrame:
    return positions.groupBy("group_name", *PARTITION_KEYS).agg(
        F.max("next_offset").alias("next_offset")
    )


def _consume(
    job: Job,
    records: DataFrame,
    group: str,
    start_offsets: DataFrame,
    *extra_columns: Column,
    take_new_partitions: bool,
) -> LogTable:
    """Consume from the first run's `start_offsets`, tracking progress in the `positions` table."""
    stream_df = records.select(*_DELIVERED_COLUMNS, *extra_columns)
    records_table = job.table(LogTable, "records", decode_records(stream_df).schema)
    positions_table = job.table(
        MergeTable, "positions", _POSITIONS_SCHEMA, _get_max_offsets
    )
    start_offsets_table = LogTable(job.checkpoint / "start", _POSITIONS_SCHEMA)
    start_offsets_table.write(
        start_offsets.withColumn("group_name", F.lit(group)), SEED_BATCH
    )
    positions_table.write(start_offsets_table.read(), SEED_BATCH)
    offset_lookup = Lookup(start_offsets_table.read().drop("group_name"))

    def filter_by_start_offset(batch_df: DataFrame) -> DataFrame:
        should_consume = F.coalesce(
            F.col("offset_no") >= F.col("next_offset"), F.lit(take_new_partitions)
        )
        return (
            offset_lookup.join(batch_df, PARTITION_KEYS)
            .where(should_consume)
            .select(*batch_df.columns)
        )

    def write_batch(batch_id: int, new_records: DataFrame) -> None:
        records_table.write(decode_records(new_records), batch_id)
        end_offsets = get_end_offsets(records_table.read_batch(batch_id))
        positions_table.write(
            end_offsets.withColumn("group_name", F.lit(group)), batch_id
        )

    each_new_record(job, "records", stream_df, write_batch, filter_by_start_offset)
    return records_table
