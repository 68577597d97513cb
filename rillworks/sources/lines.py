"""Raw text line sources, normalized to the schema `line_id, arrived_at, line`.

IDs increase monotonically within a file, connection or topic partition, so they break ties in
`arrived_at` by send order. The IDs of each file or partition start from a hash of its name.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.functions.text import decode_utf8
from rillworks.sources.parquet import create_file_stream_reader


def _hash_start_id(*columns: str) -> Column:
    return F.shiftright(F.xxhash64(*columns), 1)


def _generate_sequential_ids(start_id: Column) -> Column:
    """Number consecutive rows that share a `start_id`. Streams can't use Spark's built-in IDs."""

    @F.arrow_udf("long")
    def assign_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_start_id, next_rank = None, 0
        for start_ids in (batch.to_numpy() for batch in batches):
            indices = np.arange(len(start_ids))
            run_starts = np.maximum.accumulate(
                indices * (start_ids != np.roll(start_ids, 1))
            )
            ranks = (
                indices
                - run_starts
                + (run_starts == 0) * (start_ids == last_start_id) * next_rank
            )
            last_start_id = start_ids[-1]
            next_rank = ranks[-1] + 1
            yield pa.array(start_ids + ranks)

    # Mark the UDF nondeterministic so that filters are not pushed down below the ID assignment.
    return assign_ids.asNondeterministic()(start_id)


def _file_rows_to_lines(df: DataFrame) -> DataFrame:
    # A file split of n bytes has at most n + 1 lines, so its IDs never overlap the next split's.
    start_id = _hash_start_id("_metadata.file_path") + 2 * F.col(
        "_metadata.file_block_start"
    )
    return df.select(
        _generate_sequential_ids(start_id).alias("line_id"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files. This is the batch equivalent of `stream_text_folder`."""
    return _file_rows_to_lines(
        spark.read.option("recursiveFileLookup", True).text(path)
    )


def stream_text_folder(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a directory of UTF-8 text files, including subdirectories.

    A line's arrival time is its file's modification time, so it is stable across reads.
    """
    reader = create_file_stream_reader(spark).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _file_rows_to_lines(reader.text(path))


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket, each with the time it was received.

    Every query opens its own connection, so pass these lines to a job through `sinks.spool`.
    All lines go through a single process, so this source is suitable for testing only.
    """
    options = {"host": host, "port": port, "includeTimestamp": True, "numPartitions": 1}
    raw_df = spark.readStream.format("socket").options(**options).load()
    return raw_df.select(
        _generate_sequential_ids(1000 * F.unix_micros(F.current_timestamp())).alias(
            "line_id"
        ),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("line"),
    )


def records_to_lines(records: DataFrame) -> DataFrame:
    """Convert each Kafka record to a line, so that any line-based job can read from Kafka."""
    return records.select(
        (_hash_start_id("topic", "partition_no") + F.col("offset_no")).alias("line_id"),
        F.col("record_ts").alias("arrived_at"),
        decode_utf8(F.col("record_value")).alias("line"),
    )
