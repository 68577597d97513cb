"""Feed ingestion: parse valid lines and handle malformed ones according to the job's policy.

Malformed lines fail the job, are skipped, or are written to `quarantine_<feed>` in its output. The
job's own query writes them batch by batch, so a source never needs a second reader.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.locations import Location
from rillworks.operators.frames import empty_dataframe, unchanged, union_all
from rillworks.operators.parsing import (
    LineFormat,
    validate_lines,
    malformed,
    parse_valid_lines,
)
from rillworks.operators.windows import row_count
from rillworks.sources import schemas
from rillworks.streaming.batches import (
    TimedBatch,
    foreach_timed_batch,
    foreach_uncached_batch,
    write_concurrently,
)
from rillworks.streaming.job import Job, Malformed
from rillworks.streaming.tables import LogTable, Transform

_QUARANTINE_SCHEMA = f"feed string, {schemas.LINES}, reason string"


def get_quarantine_table(output: Location, line_format: LineFormat) -> LogTable:
    return LogTable(output / f"quarantine_{line_format.feed}", _QUARANTINE_SCHEMA)


def ingest_feed(
    job: Job, lines: DataFrame, line_format: LineFormat, delay: timedelta | None = None
) -> DataFrame:
    """Return a feed's parsed rows as a stream, watermarked for windowing if `delay` is set."""
    if job.malformed is Malformed.QUARANTINE:
        rescanned_lines = lines.observe(
            f"second scan of {line_format.feed}", row_count("rescanned")
        )
        job.set_aside(
            f"quarantine_{line_format.feed}", malformed(rescanned_lines, line_format)
        )
    parsed_df = parse_valid_lines(
        lines, line_format, strict=job.malformed is Malformed.FAIL
    )
    return (
        parsed_df
        if delay is None
        else job.closing_windows(parsed_df, line_format.time, delay)
    )


def foreach_parsed_batch(
    job: Job,
    name: str,
    handler: Callable[[int, DataFrame], None],
    lines: DataFrame,
    line_format: LineFormat,
) -> None:
    """Call `handler(batch_id, parsed_df)` for every batch, without state or caching."""
    strict = job.malformed is Malformed.FAIL
    quarantine_tables = _get_quarantine_tables(job, [line_format])

    def process_batch(batch_id: int, batch: DataFrame) -> None:
        quarantine_writes = (
            partial(table.write, malformed(batch, line_format), batch_id)
            for table in quarantine_tables.values()
        )
        parsed_df = parse_valid_lines(batch, line_format, strict)
        write_concurrently(
            job.spark, partial(handler, batch_id, parsed_df), *quarantine_writes
        )

    foreach_uncached_batch(job, name, process_batch, lines)


def load(
    job: Job,
    name: str,
    lines: DataFrame,
    line_format: LineFormat,
    transform: Transform = unchanged,
) -> LogTable:
    """Apply `transform` to a feed's parsed rows and append the result to a table."""
    schema = transform(
        parse_valid_lines(empty_dataframe(job.spark, lines.schema), line_format)
    ).schema
    table = job.table(LogTable, name, schema)

    def write_batch(batch_id: int, parsed_df: DataFrame) -> None:
        table.write(transform(parsed_df), batch_id)

    foreach_parsed_batch(job, name, write_batch, lines, line_format)
    return table


def foreach_validated_batch(
    job: Job,
    name: str,
    handler: Callable[[TimedBatch, DataFrame], None],
    feeds: Mapping[LineFormat, DataFrame],
    delay: timedelta,
    label: str | None = None,
    figures: Sequence[Column] = (),
) -> None:
    """Call `handler(batch, lines)` with the feeds' lines, parsed once, under a shared watermark.

    Use `on_time` to select one feed's rows. A malformed line has a `reason` and a null event time.
    """
    strict = job.malformed is Malformed.FAIL
    quarantine_tables = _get_quarantine_tables(job, feeds)
    is_valid = F.col("reason").isNull()

    def validate_feed(line_format: LineFormat) -> DataFrame:
        time_col = line_format.time
        masked_columns = {
            "line": F.when(~is_valid, F.col("line")),
            time_col: F.when(is_valid, F.col(time_col)),
        }
        return validate_lines(feeds[line_format], line_format, strict).withColumns(
            masked_columns
        )

    def process_batch(batch: TimedBatch, lines: DataFrame) -> None:
        malformed_df = lines.where(~is_valid)
        quarantine_writes = (
            partial(
                table.write, malformed_df.where(F.col("feed") == fmt.feed), batch.id
            )
            for fmt, table in quarantine_tables.items()
        )
        write_concurrently(
            job.spark, partial(handler, batch, lines), *quarantine_writes
        )

    stream = union_all(
        validate_feed(fmt).withColumn("feed", F.lit(fmt.feed)) for fmt in feeds
    )
    event_times = {
        fmt.feed: F.when(F.col("feed") == fmt.feed, F.col(fmt.time)) for fmt in feeds
    }
    foreach_timed_batch(
        job,
        name,
        process_batch,
        stream,
        times=event_times,
        delay=delay,
        label=label,
        figures=figures,
    )


def on_time(batch: TimedBatch, lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return a feed's valid rows whose event time is after the batch's watermark."""
    feed_df = lines.where(F.col("feed") == line_format.feed)
    event_time = F.col(line_format.time)
    on_time_df = feed_df.where(
        event_time.isNotNull() & ~batch.watermark.has_reached(event_time)
    )
    return on_time_df.select(
        "line_id", "arrived_at", *(field.name for field in line_format.fields)
    )


def _get_quarantine_tables(
    job: Job, feeds: Iterable[LineFormat]
) -> dict[LineFormat, LogTable]:
    quarantine_enabled = job.malformed is Malformed.QUARANTINE
    return {
        fmt: get_quarantine_table(job.output, fmt)
        for fmt in feeds
        if quarantine_enabled
    }
