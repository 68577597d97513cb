"""Streaming sinks for a job. File-based sinks write each batch exactly once."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillworks.operators.frames import empty_dataframe, unchanged
from rillworks.operators.ranking import latest_per_key
from rillworks.sources.parquet import stream_parquet_tree
from rillworks.streaming.batches import foreach_batch, foreach_uncached_batch
from rillworks.streaming.job import Job
from rillworks.streaming.tables import (
    LogTable,
    MergeTable,
    Result,
    SnapshotTable,
    SpoolTable,
    Transform,
)


def log(
    job: Job,
    name: str,
    df: DataFrame,
    mode: str = "append",
    finish: Transform = unchanged,
    query_name: str | None = None,
) -> LogTable:
    """Append each batch to a log table after applying the single-pass transform `finish`."""
    table = job.table(LogTable, name, _infer_output_schema(finish, df))
    _write_batches(
        job, table, df, lambda batch_df, batch_id: finish(batch_df), mode, query_name
    )
    return table


def upsert(job: Job, name: str, totals: DataFrame, keys: Sequence[str]) -> Result:
    """Upsert the aggregate rows changed by each batch. Reads return the latest row per key."""

    def add_batch_id(batch_df: DataFrame, batch_id: int = 0) -> DataFrame:
        return batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))

    def deduplicate(versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, keys, ["batch_id"])

    table = job.table(
        MergeTable, name, _infer_output_schema(add_batch_id, totals), deduplicate
    )
    _write_batches(job, table, totals, add_batch_id, "update")
    return table.view(lambda df: df.drop("batch_id"))


def write_batch_aggregates(
    job: Job,
    name: str,
    df: DataFrame,
    aggregate: Transform,
    merge: Transform,
    mode: str = "append",
) -> MergeTable:
    """Write each batch's partial aggregates to a table that merges them.

    This needs no state store, so it suits high-cardinality aggregates too costly to store twice.
    """
    table = job.table(MergeTable, name, _infer_output_schema(aggregate, df), merge)
    write_to_table(job, table, df, aggregate, mode)
    return table


def replace(
    job: Job, name: str, totals: DataFrame, finish: Transform = unchanged
) -> Result:
    """Overwrite the stored aggregate with the complete result after every batch.

    `finish` is applied first and may be any transform, including a sort, which takes two passes.
    """
    table = job.table(SnapshotTable, name, _infer_output_schema(finish, totals))

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        table.write(finish(batch_df), batch_id)

    if finish is unchanged:
        write_to_table(job, table, totals, mode="complete")
    else:
        foreach_batch(job, name, write_batch, totals, mode="complete")
    return table


def write_to_table(
    job: Job,
    table: LogTable,
    df: DataFrame,
    finish: Transform = unchanged,
    mode: str = "append",
) -> None:
    """Write each batch to the given table after applying the single-pass transform `finish`."""
    _write_batches(job, table, df, lambda batch_df, batch_id: finish(batch_df), mode)


def spool(job: Job, name: str, df: DataFrame) -> DataFrame:
    """Spool a non-replayable source, such as a socket, to Parquet and stream it from there.

    Any number of queries can then read the rows and resume after a restart.
    """
    spool_dir = job.output / f"spool_{name}"
    # The source has no offsets to resume from, so batch IDs restart with each run.
    write_to_table(
        job, SpoolTable(spool_dir / f"run-{uuid.uuid4().hex}", df.schema), df
    )
    return stream_parquet_tree(spool_dir, df.schema)


def publish(
    job: Job, name: str, messages: DataFrame, brokers: str | None, mode: str = "append"
) -> Result | None:
    """Write `topic`, `key` and `value` to Kafka with at-least-once delivery.

    If `brokers` is None, write the messages to a log table instead and return that table.
    """
    if brokers is None:
        return log(job, name, messages, mode)
    writer = messages.select("topic", "key", "value").writeStream.outputMode(mode)
    job.add_stream(
        name, writer.format("kafka").option("kafka.bootstrap.servers", brokers)
    )
    return None


def discard(job: Job, name: str, df: DataFrame, mode: str = "append") -> None:
    """Write a stream to the noop sink for a dry run."""
    job.add_stream(name, df.writeStream.outputMode(mode).format("noop"))


def _infer_output_schema(finish: Transform, df: DataFrame) -> StructType:
    return finish(empty_dataframe(df.sparkSession, df.schema)).schema


def _write_batches(
    job: Job,
    table: LogTable,
    df: DataFrame,
    transform: Callable[[DataFrame, int], DataFrame],
    mode: str,
    query_name: str | None = None,
) -> None:
    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        if not table.write(transform(batch_df, batch_id), batch_id):
            # A replayed batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()

    foreach_uncached_batch(job, table.location.name, write_batch, df, mode, query_name)
