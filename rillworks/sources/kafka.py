"""Helpers for Kafka topics and for stored records used in their place.

Connecting to a broker requires the `spark-sql-kafka-0-10` package, which PySpark does not bundle.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sentinel value that tells Spark's Kafka connector to start a partition at its latest offset.
LATEST_OFFSET = -1


def parse_topic_names(topics: str) -> list[str]:
    """Parse a comma-separated list of topic names."""
    names = [name.strip() for name in topics.split(",") if name.strip()]
    if not names:
        raise ValueError("a subscription needs at least one topic")
    return names


@dataclass(frozen=True)
class Subscription:
    """Kafka source configuration.

    `start` is `earliest`, `latest`, or a mapping of starting offsets by topic and partition.
    It applies only until the job has saved its offsets. `per_batch` limits each batch to
    approximately that many records.
    """

    brokers: str
    topics: str
    group: str | None = None
    start: str | Mapping[str, Mapping[int, int]] = "latest"
    per_batch: int | None = None

    def __post_init__(self):
        if not (self.brokers and parse_topic_names(self.topics)):
            raise ValueError("a subscription needs at least one broker")
        if isinstance(self.start, str) and self.start not in ("earliest", "latest"):
            raise ValueError(
                f"start must be 'earliest' or 'latest', not {self.start!r}"
            )

    def options(self) -> dict[str, str]:
        starting_offsets = (
            self.start if isinstance(self.start, str) else json.dumps(self.start)
        )
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": ",".join(parse_topic_names(self.topics)),
            "startingOffsets": starting_offsets,
        }
        if self.group:
            options["kafka.group.id"] = self.group
        if self.per_batch:
            options["maxOffsetsPerTrigger"] = str(self.per_batch)
        return options


def stream_kafka(spark: SparkSession, subscription: Subscription) -> DataFrame:
    """Stream Kafka topics as records with the `schemas.RECORDS` schema."""
    raw_df = spark.readStream.format("kafka").options(**subscription.options()).load()
    return raw_df.select(
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
        "topic",
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("record_ts"),
        F.col("timestampType").alias("timestamp_type"),
    )


def subscribe(records: DataFrame, topics: str | None) -> DataFrame:
    """Filter records to a comma-separated list of topics, or keep all if `topics` is None."""
    return (
        records
        if topics is None
        else records.where(F.col("topic").isin(parse_topic_names(topics)))
    )


def message_columns(
    topic: str, value: Column, key: Column | None = None
) -> list[Column]:
    """Return the `topic`, `key` and `value` columns for the Kafka sink, encoding text as UTF-8."""
    key = F.lit(None) if key is None else key
    return [
        F.lit(topic).alias("topic"),
        key.cast("string").cast("binary").alias("key"),
        value.cast("string").cast("binary").alias("value"),
    ]
