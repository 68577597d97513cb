"""Word counts over free text and timestamped phrases."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.feeds import PHRASES
from rillworks.functions.text import split_dropping_empty, split_dropping_trailing
from rillworks.functions.times import MINUTE, batch_hour
from rillworks.operators import frequent
from rillworks.operators.frames import cached
from rillworks.operators.windows import TimeWindow, aggregate_windows, row_count
from rillworks.operators.words import explode_words
from rillworks.sources.inputs import LineStream
from rillworks.streaming import sinks
from rillworks.streaming.batches import foreach_uncached_batch
from rillworks.streaming.intake import ingest_feed, load
from rillworks.streaming.job import Job
from rillworks.streaming.tables import Result, SnapshotTable

_WORD_LISTS_SCHEMA = (
    "window_start timestamp_ltz, window_end timestamp_ltz, "
    "words_list array<string>, word_count bigint"
)

_COUNT_WORDS_SQL = """
    SELECT word, count(*) AS cnt
    FROM (SELECT explode(split(line, ' ')) AS word FROM IDENTIFIER(:view))
    GROUP BY word
"""


def count_words(job: Job, lines: LineStream, *, view: str = "lines") -> Result:
    """Maintain the complete count of every space-separated token, including empty tokens.

    The stream remains available to other SQL as the temp view `view`, which a later job may replace.
    """
    lines.createOrReplaceTempView(view)
    return sinks.replace(
        job, "counts", job.spark.sql(_COUNT_WORDS_SQL, args={"view": view})
    )


def log_word_count_changes(job: Job, lines: LineStream) -> Result:
    """Log, for each batch, the new running total of every word that occurs in it."""
    words = explode_words(lines, "line", split_dropping_trailing)
    totals = words.groupBy("word").agg(
        batch_hour(F.max("arrived_at")), row_count("cnt")
    )
    return sinks.log(
        job, "changes", totals.select("batch_hour", "word", "cnt"), "update"
    )


def _word_counts_by_arrival(lines: DataFrame, window: timedelta) -> DataFrame:
    words = explode_words(lines, "line", split_dropping_trailing)
    arrival_window = TimeWindow("arrived_at", window)
    return aggregate_windows(words, arrival_window, row_count("cnt"), by=["word"])


def _sort_by_window(counts: DataFrame) -> DataFrame:
    # Including the word in the sort key lets Spark split a skewed window across many tasks.
    return counts.orderBy("window_start", "word")


def count_words_by_arrival(
    job: Job, lines: LineStream, *, window: timedelta = MINUTE
) -> Result:
    """Maintain the complete count of each word per arrival-time window, sorted by window."""
    return sinks.replace(
        job, "counts", _word_counts_by_arrival(lines, window), _sort_by_window
    )


def list_words_by_arrival(
    job: Job, lines: LineStream, *, window: timedelta = MINUTE
) -> Result:
    """Maintain the sorted list and count of distinct words per arrival-time window.

    Each batch merges its distinct words into the lists of the affected windows, so the result table
    is the only state. If a window has too many words for one row, use `count_words_by_arrival`,
    which returns a row per word.
    """
    word_lists = job.table(SnapshotTable, "words", _WORD_LISTS_SCHEMA)
    window_columns = ["window_start", "window_end"]

    def update_word_lists(batch_id: int, batch: DataFrame) -> None:
        by_window = _word_counts_by_arrival(batch, window).groupBy(*window_columns)
        batch_words = by_window.agg(F.collect_list("word").alias("added"))
        merged_words = F.sort_array(
            F.coalesce(F.array_union("words_list", "added"), "added")
        )
        joined = word_lists.read(before=batch_id).join(
            batch_words, window_columns, "full"
        )
        updated = joined.withColumn(
            "words_list", F.coalesce(merged_words, "words_list")
        )
        word_lists.write(
            updated.withColumn("word_count", F.size("words_list")), batch_id
        )

    foreach_uncached_batch(
        job, "words", update_word_lists, lines.select("arrived_at", "line")
    )
    return word_lists


def track_frequent_words(
    job: Job, lines: LineStream, *, share: float = 0.001
) -> Result:
    """Track frequent words (heavy hitters), using memory independent of the vocabulary size.

    Every word with a relative frequency of at least `share` is reported, and none below three
    quarters of `share`. Counts are underestimated by at most `share / 4` of the total word count.
    """
    capacity = math.ceil(4 / share)
    summary = job.table(SnapshotTable, "summary", frequent.SUMMARY_SCHEMA)

    def update_summary(batch_id: int, batch: DataFrame) -> None:
        words = explode_words(batch, "line", split_dropping_empty)
        with cached(words.groupBy("word").agg(row_count("cnt"))) as counts:
            merged = frequent.add_to_summary(
                summary.read(before=batch_id), counts, capacity
            )
            summary.write(merged, batch_id)

    foreach_uncached_batch(job, "summary", update_summary, lines.select("line"))
    return summary.view(lambda df: frequent.get_frequent_words(df, share, capacity))


def explode_phrases(job: Job, lines: LineStream) -> Result:
    """Append one row per word of each phrase, with its position and timestamp."""

    def explode_with_position(phrases: DataFrame) -> DataFrame:
        words = explode_words(phrases, "words", split_dropping_trailing, numbered=True)
        return words.select("line_id", "word_no", "word", "ts")

    return load(job, "words", lines, PHRASES, explode_with_position)


def _sliding_word_counts(
    phrases: DataFrame, window: timedelta, slide: timedelta
) -> DataFrame:
    words = explode_words(phrases, "words", split_dropping_trailing)
    return aggregate_windows(
        words, TimeWindow("ts", window, slide), row_count("cnt"), by=["word"]
    )


def count_sliding_words(
    job: Job,
    lines: LineStream,
    *,
    window: timedelta = 10 * MINUTE,
    slide: timedelta = 5 * MINUTE,
) -> Result:
    """Maintain complete word counts of timestamped phrases per sliding window, sorted by window."""
    counts = _sliding_word_counts(ingest_feed(job, lines, PHRASES), window, slide)
    return sinks.replace(job, "counts", counts, _sort_by_window)


def count_closed_sliding_words(
    job: Job,
    lines: LineStream,
    *,
    window: timedelta = 10 * MINUTE,
    slide: timedelta = 5 * MINUTE,
    delay: timedelta = MINUTE,
) -> Result:
    """Append the word counts of each sliding window once, when the watermark closes it."""
    counts = _sliding_word_counts(
        ingest_feed(job, lines, PHRASES, delay), window, slide
    )
    return sinks.log(job, "counts", counts)
