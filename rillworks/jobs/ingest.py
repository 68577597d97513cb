"""Jobs that land raw lines and parse feeds into typed tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.feeds import AGE_EVENTS, AGES, SEX_EVENTS, VISITS, WORD_EVENTS, format_of
from rillworks.functions.times import HOUR, floor_time, to_local_time
from rillworks.operators.frames import union_all
from rillworks.operators.parsing import validate_lines, format_parse_error, malformed
from rillworks.operators.windows import row_count
from rillworks.sources import schemas
from rillworks.sources.inputs import LineStream
from rillworks.streaming import sinks
from rillworks.streaming.batches import foreach_batch, foreach_uncached_batch
from rillworks.streaming.hourly_table import HourlyTable
from rillworks.streaming.intake import ingest_feed, load
from rillworks.streaming.job import Job
from rillworks.streaming.tables import LogTable, Result, View


class MalformedLineError(ValueError):
    """Raised when a strict load encounters a line that does not match its feed's format."""


def land_lines(job: Job, lines: LineStream) -> Result:
    """Append every line to a table, unchanged and exactly once."""
    return sinks.log(job, "lines", lines)


def land_lines_by_hour(job: Job, lines: LineStream) -> Result:
    """Append lines partitioned by arrival hour, and compact each completed partition.

    Returns a manifest with the batch, line, byte and file counts for each hour.
    """
    table = HourlyTable(job.output / "lines", schemas.LINES, "arrived_at")
    foreach_uncached_batch(
        job, "lines", lambda batch_id, df: table.write(df, batch_id), lines
    )

    def build_manifest() -> DataFrame:
        hour = floor_time("arrived_at", HOUR).alias("hour_start")
        by_file = table.read_with_origins().groupBy(
            hour, "batch_id", "first_file", "file"
        )
        file_stats = by_file.agg(
            row_count("lines"), F.sum(F.octet_length("line")).alias("bytes")
        )
        return file_stats.groupBy("hour_start").agg(
            F.count_distinct("batch_id").alias("batches"),
            F.sum("lines").alias("line_count"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("line_bytes"),
            F.bool_and(F.col("file") != F.col("first_file")).alias("compacted"),
            F.count_distinct("first_file").alias("files_written"),
            F.count_distinct("file").alias("files_now"),
        )

    return View(build_manifest)


def stamp_lines(job: Job, lines: LineStream) -> Result:
    """Append every line with its batch start timestamp. Restarts preserve existing timestamps."""
    timestamped = lines.select(
        "line_id", "line", F.current_timestamp().alias("stamped_at")
    )
    return sinks.log(job, "lines", timestamped)


def load_word_events(job: Job, lines: LineStream) -> Result:
    """Parse `event_time,word` lines into a typed table."""
    event_date = to_local_time("event_time").cast("date").alias("event_date")
    columns = "line_id", "event_time", event_date, "word"
    return load(
        job, "word_events", lines, WORD_EVENTS, lambda events: events.select(*columns)
    )


def load_visits(job: Job, lines: LineStream) -> Result:
    """Parse `uid,word,ts` lines into a typed table."""
    return load(job, "visits", lines, VISITS, lambda visits: visits.drop("arrived_at"))


def load_feeds(job: Job, feeds: Mapping[str, LineStream]) -> Result:
    """Parse each feed into a typed table of the same name, and return row counts per feed.

    `replay_quarantine` can later move repaired lines into these tables.
    """
    tables = {
        feed: load(job, feed, lines, format_of(feed)) for feed, lines in feeds.items()
    }

    def count_rows() -> DataFrame:
        dfs = (
            table.read().select(F.lit(feed).alias("feed"))
            for feed, table in tables.items()
        )
        return union_all(dfs).groupBy("feed").count()

    return View(count_rows)


def load_person_feeds(
    job: Job,
    age_lines: LineStream,
    sex_event_lines: LineStream,
    age_event_lines: LineStream,
) -> Result:
    """Parse and union the three person feeds into one table, filling missing columns with null."""
    feeds = [
        (age_lines, AGES),
        (sex_event_lines, SEX_EVENTS),
        (age_event_lines, AGE_EVENTS),
    ]
    parsed = union_all(
        ingest_feed(job, lines, line_format)
        .withColumn("feed", F.lit(line_format.feed))
        .withColumnsRenamed({"ts1": "ts", "ts2": "ts"})
        for lines, line_format in feeds
    )
    return sinks.log(
        job, "persons", parsed.select("feed", "line_id", "name", "sex", "age", "ts")
    )


def quarantine_feeds(job: Job, feeds: Mapping[str, LineStream]) -> Result:
    """Quarantine the feeds' malformed lines in one table, each with its first validation error."""
    invalid_lines = union_all(
        malformed(lines, format_of(feed)) for feed, lines in feeds.items()
    )
    return sinks.log(
        job, "quarantine", invalid_lines.select("feed", "line_id", "line", "reason")
    )


def load_strictly(job: Job, lines: LineStream, *, feed: str) -> Result:
    """Load a feed, failing fast on the first batch that contains a malformed line.

    The error reports the earliest malformed line by arrival. No rows from that batch are written.
    """
    validated = validate_lines(lines, format_of(feed))
    table = job.table(LogTable, "rows", validated.drop("line", "reason").schema)

    def write_or_raise(batch_id: int, df: DataFrame) -> None:
        invalid_lines = df.where(F.col("reason").isNotNull()).orderBy(
            "arrived_at", "line_id"
        )
        if first_error := invalid_lines.select(format_parse_error(feed)).first():
            raise MalformedLineError(first_error[0])
        table.write(df, batch_id)

    foreach_batch(job, "rows", write_or_raise, validated)
    return table
