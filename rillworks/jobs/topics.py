"""Jobs that read from or write to message topics.

Topic, partition and offset identify a record, which a broker may deliver more than once. `topics`
is a comma-separated subscription; if it is omitted, a job processes all input records.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.feeds import WORD_EVENTS
from rillworks.functions.text import decode_utf8, split_at_non_word
from rillworks.functions.times import (
    HOUR,
    MINUTE,
    batch_hour,
    floor_time,
    format_local_time,
)
from rillworks.operators import offsets
from rillworks.operators.parsing import validate_lines
from rillworks.operators.ranking import latest_per_key
from rillworks.operators.windows import (
    TimeWindow,
    aggregate_windows,
    rollup_pv_and_exact_uv,
    row_count,
)
from rillworks.operators.words import explode_words
from rillworks.sources import schemas
from rillworks.sources.inputs import LineStream, RecordStream
from rillworks.sources.kafka import message_columns, subscribe
from rillworks.streaming import sinks
from rillworks.streaming.deliveries import each_new_record
from rillworks.streaming.job import Job
from rillworks.streaming.tables import LogTable, MergeTable, Result

_RECORD_ID = ("topic", "partition_no", "offset_no")
_OFFSET_BITS_PER_FILE = 20


def decode_records(records: DataFrame) -> DataFrame:
    """Decode record keys and values as UTF-8, preserving nulls."""
    decoded_columns = {
        name: decode_utf8(F.col(name)) for name in ("record_key", "record_value")
    }
    return records.withColumns(decoded_columns)


def _words(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    values = records.select(*passthrough_columns, "record_value")
    return explode_words(values, "record_value", split_at_non_word)


def view_records(
    job: Job, records: RecordStream, *, topics: str | None = None
) -> Result:
    """Append the decoded key and value, the offset and the partition of every delivered record."""
    decoded = decode_records(subscribe(records, topics))
    output = decoded.select("record_key", "record_value", "offset_no", "partition_no")
    return sinks.log(job, "records", output)


def publish_to_topic(
    job: Job, lines: LineStream, *, to_topic: str, to_brokers: str | None = None
) -> Result | None:
    """Publish each non-null line as a message without a key."""
    non_null_lines = lines.where(F.col("line").isNotNull())
    messages = non_null_lines.select(*message_columns(to_topic, F.col("line")))
    return sinks.publish(job, "messages", messages, to_brokers)


def count_topic_words(
    job: Job, records: RecordStream, *, topics: str | None = None
) -> Result:
    """Count each ASCII word, including redeliveries, and upsert only the changed counts."""
    counts = _words(subscribe(records, topics)).groupBy("word").agg(row_count("cnt"))
    return sinks.upsert(job, "counts", counts, ["word"])


def count_words_per_topic(
    job: Job, records: RecordStream, *, topics: str | None = None
) -> Result:
    """Maintain the count of each ASCII word per topic, deduplicating redelivered records."""

    def sum_counts(words: DataFrame) -> DataFrame:
        return words.groupBy("topic", "word").agg(F.sum("cnt").alias("cnt"))

    counts = job.table(
        MergeTable, "counts", "topic string, word string, cnt bigint", sum_counts
    )

    def write_counts(batch_id: int, new_records: DataFrame) -> None:
        counts.write(
            sum_counts(_words(new_records, "topic").withColumn("cnt", F.lit(1))),
            batch_id,
        )

    values = subscribe(records, topics).select(*_RECORD_ID, "record_value")
    each_new_record(job, "counts", values, write_counts)
    return counts


def republish_word_totals(
    job: Job,
    records: RecordStream,
    *,
    topics: str | None = None,
    to_topic: str,
    to_brokers: str | None = None,
) -> Result | None:
    """After each batch, publish the running total of every word in it, keyed by the word."""
    words = _words(subscribe(records, topics), "record_ts")
    totals = words.groupBy("word").agg(row_count("cnt"), batch_hour(F.max("record_ts")))
    messages = totals.select(
        *message_columns(to_topic, F.col("cnt"), F.col("word")), "batch_hour"
    )
    return sinks.publish(job, "messages", messages, to_brokers, mode="update")


def archive_records(
    job: Job, records: RecordStream, *, topics: str | None = None
) -> Result:
    """Archive deduplicated records, partitioned by topic and hour, and return their manifest."""
    partition_columns = ["topic", "hour"]
    archive = job.table(
        LogTable,
        "records",
        f"{schemas.RECORDS}, hour string",
        partition_by=partition_columns,
    )
    hour = F.translate(
        F.substring_index(format_local_time("record_ts", "UTC"), ":", 1), " ", "T"
    )

    def repartition_by_file(deliveries: DataFrame) -> DataFrame:
        # Duplicates match on these columns, so one shuffle serves file layout and deduplication.
        offset_bucket = F.shiftright("offset_no", _OFFSET_BITS_PER_FILE)
        bucketed = deliveries.withColumns({"hour": hour, "stretch": offset_bucket})
        return bucketed.repartition(*partition_columns, "partition_no", "stretch")

    def write_batch(batch_id: int, new_records: DataFrame) -> None:
        archive.write(new_records, batch_id)

    each_new_record(
        job, "records", subscribe(records, topics), write_batch, repartition_by_file
    )
    return archive.view(_build_manifest)


def _build_manifest(archived: DataFrame) -> DataFrame:
    # An empty topic name is read back from its partition directory as null.
    topic = F.coalesce("topic", F.lit("")).alias("topic")
    return archived.groupBy(
        topic, floor_time("record_ts", HOUR).alias("record_hour")
    ).agg(
        row_count("records"),
        F.count_if(F.col("record_key").isNull()).alias("null_keys"),
        F.count_if(F.col("record_value").isNull()).alias("null_values"),
        F.coalesce(F.sum(F.octet_length("record_value")), F.lit(0)).alias(
            "value_bytes"
        ),
    )


def keep_latest_by_key(
    job: Job, records: RecordStream, *, topics: str | None = None
) -> Result:
    """Keep the record with the highest offset for each key in each partition.

    A null value is a tombstone that deletes its key. Tombstones are retained so that an older
    record cannot restore the key.
    """

    def get_latest_records(df: DataFrame) -> DataFrame:
        return latest_per_key(
            df, [*offsets.PARTITION_KEYS, "record_key"], ["offset_no"]
        )

    keyed = subscribe(records, topics).dropna(subset=["record_key"])
    changes = keyed.select(*_RECORD_ID, "record_key", "record_value", "record_ts")
    current = sinks.write_batch_aggregates(
        job, "records", changes, get_latest_records, get_latest_records
    )
    return current.view(lambda df: decode_records(df.dropna(subset=["record_value"])))


def count_closed_topic_windows(
    job: Job,
    records: RecordStream,
    *,
    topics: str | None = None,
    window: timedelta = MINUTE,
    delay: timedelta = MINUTE,
    clock_lead: timedelta = MINUTE,
) -> Result:
    """Append `pv` and exact `uv` per closed window of the word events in a topic.

    A single future-dated event could advance the watermark past all valid events, so events more
    than `clock_lead` ahead of their record timestamp are quarantined along with malformed ones.
    """
    lines = subscribe(records, topics).select(
        *_RECORD_ID,
        "record_ts",
        "record_value",
        decode_utf8(F.col("record_value")).alias("line"),
    )
    future_dated = F.when(
        F.col("event_time") > F.col("record_ts") + clock_lead, "future_dated"
    )
    validated = validate_lines(lines, WORD_EVENTS).withColumn(
        "reason", F.ifnull("reason", future_dated)
    )
    rejected = validated.where(F.col("reason").isNotNull()).drop(
        "line", "event_time", "word"
    )
    job.set_aside("quarantine", rejected)

    def roll_up(closed_windows: DataFrame) -> DataFrame:
        distinct_record_count = F.sum(F.bit_count("mask")).alias("pv")
        per_word = closed_windows.groupBy("window_start", "word").agg(
            distinct_record_count
        )
        return rollup_pv_and_exact_uv(per_word, ["window_start"], "word")

    accepted = job.closing_windows(
        validated.where(F.col("reason").isNull()), "event_time", delay
    )
    offsets_per_word = aggregate_windows(
        accepted.withColumn("block", offsets.get_block_id("offset_no")),
        TimeWindow("event_time", window),
        F.bit_or(offsets.get_offset_bitmask("offset_no")).alias("mask"),
        by=[*offsets.BLOCK_KEYS, "word"],
    )
    return sinks.log(job, "windows", offsets_per_word, finish=roll_up)
