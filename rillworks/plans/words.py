"""Word counts over `text_lines` and `phrase_lines`."""

from pyspark.sql import DataFrame, SparkSession

from rillworks.jobs import words
from rillworks.plans.workspace import run_single_batch, run_hourly, run_report
from rillworks.reports.audience import find_trending_words
from rillworks.streaming.job import Malformed


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each space-delimited token in the text lines."""
    return run_single_batch(spark, data_dir, words.count_words, "text_lines")


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's running total after every hourly batch that contains it."""
    return run_hourly(spark, data_dir, words.log_word_count_changes, "text_lines")


def arrival_window_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word per one-minute arrival-time window."""
    return run_single_batch(spark, data_dir, words.count_words_by_arrival, "text_lines")


def arrival_window_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count the distinct words per one-minute arrival-time window."""
    return run_single_batch(spark, data_dir, words.list_words_by_arrival, "text_lines")


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words at a 0.1% frequency threshold, using a bounded-size sketch."""
    return run_single_batch(
        spark, data_dir, words.track_frequent_words, "text_lines", paced=True
    )


def explode_phrase_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each phrase into one timestamped row per word."""
    return run_single_batch(spark, data_dir, words.explode_phrases, "phrase_lines")


def sliding_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word in ten-minute windows that slide every five minutes."""
    return run_single_batch(
        spark,
        data_dir,
        words.count_sliding_words,
        "phrase_lines",
        malformed=Malformed.QUARANTINE,
    )


def closed_sliding_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word per closed sliding window, in hourly batches."""
    return run_hourly(spark, data_dir, words.count_closed_sliding_words, "phrase_lines")


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five words with the largest count increase in each sliding window."""
    return run_report(spark, data_dir, find_trending_words, "phrase_lines")
