"""Replay of stored feeds as streams, one clock hour of arrival time per batch.

Which rows a watermark drops depends on batch boundaries. A backfill that reads months of history
in one batch drops nothing and keeps every window in state. Replaying hour by hour produces the
same results as an hourly job, with only an hour's worth of state.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.functions.times import HOUR, moved, time_bucket_index
from rillworks.locations import Location
from rillworks.operators.frames import union_all
from rillworks.operators.lookups import lookup_join
from rillworks.operators.offsets import PARTITION_KEYS
from rillworks.sources.kafka import subscribe
from rillworks.sources.parquet import stream_parquet_tree

_MIN_ROWS_PER_FILE = 10_000
_FILES_PER_CORE = 8


class Replay:
    """Partitions feeds that share a schema by hour and streams the partitions in order.

    Partitioning takes one pass and no shuffle. The number of files per hour scales with its size.
    Each hour is published to the stream with a single rename, so the feeds always advance
    together. Set `period` to use an interval other than an hour.
    """

    def __init__(
        self,
        feeds: Sequence[DataFrame],
        arrival: str,
        folder: Location,
        period: timedelta = HOUR,
    ):
        self._period = period
        self._waiting = folder / "waiting"
        self._delivered = folder / "delivered"
        combined_df = union_all(
            feed.withColumn("feed_no", F.lit(index)) for index, feed in enumerate(feeds)
        )
        self._sort_into_periods(combined_df, arrival)
        self._numbers = self._waiting.numbers("period")

        stream = stream_parquet_tree(self._delivered, combined_df.schema)
        self.streams = [
            stream.where(F.col("feed_no") == index).drop("feed_no")
            for index in range(len(feeds))
        ]

    def __len__(self) -> int:
        return len(self._numbers)

    def _sort_into_periods(self, df: DataFrame, arrival: str) -> None:
        target_file_count = (
            _FILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
        )
        options = {
            "maxRecordsPerFile": max(
                _MIN_ROWS_PER_FILE, df.count() // target_file_count
            ),
            # Lines rarely repeat, so dictionary encoding would be wasted work.
            "parquet.enable.dictionary": False,
        }
        with_period = df.withColumn("period", time_bucket_index(arrival, self._period))
        with_period.write.partitionBy("period").options(**options).parquet(
            self._waiting.path
        )

    def deliveries(self) -> Iterator[datetime]:
        """Publish one non-empty period per iteration and yield its start time."""
        for period_index in self._numbers:
            (self._waiting / f"period={period_index}").move_to(
                self._delivered / f"period={period_index}"
            )
            yield datetime.fromtimestamp(0, UTC) + period_index * self._period

    def deliver_nothing(self) -> None:
        """Trigger an empty batch so that the final watermark takes effect."""
        self._delivered.add_file("end-of-input.parquet", "")


class TopicReplay:
    """Replays a stored topic for a consumer starting at `restart`: backlog, then live records.

    Records are appended to a partition in offset order, so the backlog ends at the first offset
    with a timestamp after `restart`. If `restart` is null, nothing is delivered.
    """

    def __init__(self, make_replay: Callable[..., Replay], topic: str, restart: Column):
        self._make_replay = make_replay
        self._topic = topic
        self._restart = restart
        self.replay: Replay | None = None

    def read_from(self, start_offsets: DataFrame) -> DataFrame:
        """Stream each partition from its `next_offset`, falling back to its latest offset."""

        def select_records(log: DataFrame) -> DataFrame:
            records = subscribe(log, self._topic)
            offset = F.col("offset_no")
            after_restart = records.where(F.col("record_ts") > self._restart)
            end_offsets = after_restart.groupBy(*PARTITION_KEYS).agg(
                F.min(offset).alias("latest")
            )
            joined_df = lookup_join(
                records,
                end_offsets.join(start_offsets, list(PARTITION_KEYS), "full"),
                PARTITION_KEYS,
            )
            is_live = offset >= F.col("latest")
            appended_at = F.when(is_live, moved(self._restart, HOUR)).otherwise(
                self._restart
            )
            unread_df = joined_df.where(offset >= F.coalesce("next_offset", "latest"))
            return unread_df.select(*log.columns, appended_at.alias("appended_at"))

        self.replay = self._make_replay("appended_at", select_records)
        return self.replay.streams[0]
