"""Event history for jobs that must retain every event indefinitely.

A state store would hold all events row by row on the executors' disks and reload them whenever an
executor is lost. Instead, they are stored compressed in the job's directory and read on demand.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.functions.times import HOUR, moved, time_bucket_index
from rillworks.locations import Location
from rillworks.operators.lookups import broadcast_if_small
from rillworks.streaming.tables import MergeTable


class EventHistory:
    """Stores each batch's events, sorted by hour to enable data skipping."""

    def __init__(self, location: Location, stream_df: DataFrame, time: Column | str):
        self._time = time
        self._table = MergeTable(
            location, self._with_hour(stream_df).schema, sort_by=["_hour"]
        )

    def add(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's events and read them back, which avoids having to cache them."""
        self._table.write(self._with_hour(events), batch_id)
        return self._table.read_batch(batch_id).drop("_hour")

    def around(
        self, probe_df: DataFrame, time: str, tolerance: timedelta, before: int
    ) -> DataFrame:
        """Return earlier batches' events in the hourly buckets within `tolerance` of `probe_df`."""
        events = self._table.read(before)
        hour = F.col("_hour")
        if self._table.has_batches(before):
            bounds = [
                time_bucket_index(moved(time, shift), HOUR)
                for shift in (-tolerance, tolerance)
            ]
            buckets = probe_df.select(
                F.explode(F.sequence(*bounds)).alias("_hour")
            ).distinct()
            in_range = events.where(
                hour.between(*buckets.agg(F.min(hour), F.max(hour)).first())
            )
            events = in_range.join(broadcast_if_small(buckets), "_hour", "left_semi")
        return events.drop("_hour")

    def _with_hour(self, events: DataFrame) -> DataFrame:
        return events.withColumn("_hour", time_bucket_index(self._time, HOUR))
