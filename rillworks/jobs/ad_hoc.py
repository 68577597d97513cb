"""Run ad hoc SQL over the feeds as a regular streaming job."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from datetime import timedelta
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.feeds import FORMATS, format_of, reject_pre_epoch_times
from rillworks.functions.times import DAY, MINUTE, micros
from rillworks.operators.frames import union_all
from rillworks.operators.parsing import LineFormat, parse_valid_lines
from rillworks.operators.windows import with_watermark
from rillworks.sources.inputs import LineStream, People
from rillworks.sources.parquet import stream_parquet_tree
from rillworks.streaming import sinks
from rillworks.streaming.batches import TimedBatch
from rillworks.streaming.intake import ingest_feed, foreach_validated_batch, on_time
from rillworks.streaming.job import Job, UnsoundJobError
from rillworks.streaming.tables import LogTable, Result, SpoolTable


def run_sql(
    job: Job,
    feeds: Mapping[str, LineStream],
    *,
    statement: str,
    mode: Literal["append", "update", "complete"] = "append",
    keys: Sequence[str] = (),
    delay: timedelta | None = None,
    people: People | None = None,
) -> Result:
    """Run a SQL statement over line streams, each exposed as a view named after its feed.

    Views of known feeds have typed columns; other views have `line_id`, `arrived_at` and `line`.
    `delay` sets a watermark on each feed's event time, falling back to `arrived_at`. Spark's
    watermark starts at the Unix epoch, so with `delay` set, pre-epoch lines are treated as
    malformed instead of being silently dropped. Updates are upserted by `keys`, or appended to a
    log if no keys are given.
    """
    views = {name: _read_feed(job, name, lines, delay) for name, lines in feeds.items()}
    if people is not None:
        views["people"] = people
    result_df = _query_with_temp_views(job.spark, views, statement)
    if mode == "complete":
        return sinks.replace(job, "rows", result_df)
    if mode == "update" and keys:
        return sinks.upsert(job, "rows", result_df, keys)
    return sinks.log(job, "rows", result_df, mode)


def join_in_sql(
    job: Job,
    feeds: Mapping[str, LineStream],
    *,
    statement: str,
    views: Sequence[str] = (),
    mode: str = "append",
    delay: timedelta = MINUTE,
) -> Result:
    """Run a SQL stream-stream join over event-time feeds, appending each result row once.

    Each feed is exposed as a typed, watermarked view, named after the feed unless `views` is given.
    Lines at or before the global watermark are dropped first, with microsecond precision, and the
    join evicts the rest from state as its time bounds allow. The query runs as written, so all
    rows with the same equi-join key are processed by a single task.
    """
    if mode != "append":
        raise UnsoundJobError(
            job.name, f"a join of streams can only append, not {mode}"
        )
    formats = dict(zip(views or feeds, map(format_of, feeds), strict=True))
    if len(formats) < len(feeds) or not all(fmt.time for fmt in formats.values()):
        raise ValueError("each feed needs an event time and a view name of its own")
    inputs = {fmt: feeds[fmt.feed] for fmt in formats.values()}

    def union_feeds(get_feed_df: Callable[[LineFormat], DataFrame]) -> DataFrame:
        return union_all(
            get_feed_df(fmt).withColumn("feed", F.lit(fmt.feed)) for fmt in inputs
        )

    def apply_query(lines: DataFrame) -> DataFrame:
        typed_views = {
            name: _parse_feed_view(lines, fmt, delay) for name, fmt in formats.items()
        }
        return _query_with_temp_views(job.spark, typed_views, statement)

    # Spark's watermark starts at the Unix epoch, so the stream drops events at or before it. Store
    # lines from around that time (caused by unset clocks) to backfill the missing results on read.
    event_micros = F.unix_micros(F.coalesce(*(fmt.time for fmt in inputs)))
    schema = union_feeds(lambda fmt: parse_valid_lines(inputs[fmt], fmt)).schema
    on_time_table = SpoolTable(job.checkpoint / "on_time_lines", schema)
    backfill_table = LogTable(job.output / "oldest_lines", schema)

    def stage_on_time_lines(batch: TimedBatch, lines: DataFrame) -> None:
        on_time_table.write(union_feeds(partial(on_time, batch, lines)), batch.id)
        backfill_table.write(
            on_time_table.read_batch(batch.id).where(event_micros < micros(365 * DAY)),
            batch.id,
        )

    def backfill_results(streamed_df: DataFrame) -> DataFrame:
        lines = backfill_table.read()
        return streamed_df.union(
            apply_query(lines).exceptAll(apply_query(lines.where(event_micros > 0)))
        )

    joined_df = apply_query(stream_parquet_tree(on_time_table.location, schema))
    foreach_validated_batch(job, "admission", stage_on_time_lines, inputs, delay)
    job.chain_streams()
    return sinks.log(job, "rows", joined_df).view(backfill_results)


def _parse_feed_view(
    lines: DataFrame, line_format: LineFormat, delay: timedelta
) -> DataFrame:
    fields = (field.name for field in line_format.fields)
    feed_df = lines.where(F.col("feed") == line_format.feed).select(
        "line_id", "arrived_at", *fields
    )
    return with_watermark(feed_df, line_format.time, delay)


def _read_feed(
    job: Job, name: str, lines: DataFrame, delay: timedelta | None
) -> DataFrame:
    feed_df, time_col = lines, "arrived_at"
    if line_format := FORMATS.get(name):
        feed_df = ingest_feed(
            job,
            lines,
            line_format if delay is None else reject_pre_epoch_times(line_format),
        )
        time_col = line_format.time or time_col
    return feed_df if delay is None else with_watermark(feed_df, time_col, delay)


def _query_with_temp_views(
    spark: SparkSession, views: Mapping[str, DataFrame], statement: str
) -> DataFrame:
    """Resolve a statement against temp views scoped to this call, never replacing existing ones."""
    with ExitStack() as stack:
        for name, df in views.items():
            df.createTempView(name)
            stack.callback(spark.catalog.dropTempView, name)
        return spark.sql(statement)
