"""Watermarked stream-stream interval join of sex events and age events.

Events that can still be matched are buffered in a state table that each batch rewrites. Unlike
Spark's state store, the table has no fixed partitioning, so each batch can spread its own hot keys
across multiple tasks. Hot key detection does not block the join: it runs during parsing for new
events, and concurrently with the previous batch's output write for buffered events.
"""

from collections.abc import Callable
from datetime import timedelta
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.feeds import AGE_EVENTS, SEX_EVENTS
from rillworks.functions.times import LOCAL_ZONE, MINUTE, moved
from rillworks.operators.frames import union_all
from rillworks.operators.interval_joins import (
    IncrementalJoin,
    IntervalJoin,
    require_bound,
)
from rillworks.operators.skew import HotKeys, HotKeySketch, hot_in_either
from rillworks.persons import (
    MATCH_INTERVAL,
    PAIRS_SCHEMA,
    build_age_join_side,
    build_sex_join_side,
)
from rillworks.session import get_shuffle_task_count
from rillworks.sources.inputs import LineStream
from rillworks.streaming.batches import TimedBatch, write_concurrently
from rillworks.streaming.intake import foreach_validated_batch, on_time
from rillworks.streaming.job import Job
from rillworks.streaming.listeners import WatermarkLogger
from rillworks.streaming.tables import LogTable, Result, SnapshotTable

JOIN_STREAM = "join_stream"

JoinType = Literal["inner", "left", "right", "full"]


class JoinWriter:
    """Appends the join output of each micro-batch to `table`."""

    def __init__(self, job: Job, how: JoinType, within: timedelta, delay: timedelta):
        require_bound(within)
        if delay is None:
            raise ValueError("a join that forgets needs a watermark")
        if how not in get_args(JoinType):
            raise ValueError(f"unknown kind of join: {how!r}")
        self._job = job
        self._how = how
        self._within = within
        self._delay = delay
        self._held = SnapshotTable(job.checkpoint / "held_events", PAIRS_SCHEMA)
        self._hot_held: list[HotKeys] | None = None
        self._sketch = HotKeySketch(get_shuffle_task_count(job.spark))
        join_keys = (
            F.when(F.col(ts_col).isNotNull(), F.col("name"))
            for ts_col in ("ts1", "ts2")
        )
        self._name_sketches = [self._sketch.of(key) for key in join_keys]
        self.table = job.table(
            LogTable, "pairs" if how == "inner" else f"{how}_pairs", PAIRS_SCHEMA
        )

    def follow(
        self,
        sex_lines: DataFrame,
        age_lines: DataFrame,
        audit: Callable[[TimedBatch, DataFrame], None] = lambda batch, lines: None,
    ) -> None:
        """Declare the query. `audit` is called with each batch's validated lines after the join."""

        def process_batch(batch: TimedBatch, lines: DataFrame) -> None:
            self._join(batch, lines)
            audit(batch, lines)

        feeds = {SEX_EVENTS: sex_lines, AGE_EVENTS: age_lines}
        name = self.table.location.name
        query_name = JOIN_STREAM if self._how == "inner" else None
        foreach_validated_batch(
            self._job,
            name,
            process_batch,
            feeds,
            self._delay,
            query_name,
            self._name_sketches,
        )

    def _hot_names(self, events: DataFrame) -> list[HotKeys]:
        return [
            self._sketch.hot_keys(sketch)
            for sketch in events.agg(*self._name_sketches).first()
        ]

    def _hold(self, events: DataFrame, batch_id: int) -> None:
        self._held.write(events, batch_id)
        self._hot_held = self._hot_names(self._held.read_batch(batch_id))

    def _join(self, batch: TimedBatch, lines: DataFrame) -> None:
        sex_side = build_sex_join_side(on_time(batch, lines, SEX_EVENTS))
        age_side = build_age_join_side(on_time(batch, lines, AGE_EVENTS))
        state = self._held.read(before=batch.id)
        batch_join = IntervalJoin(sex_side, age_side, "name", self._within)
        batch_hot_keys = map(self._sketch.hot_keys, batch.figures)
        hot_keys = list(
            map(hot_in_either, batch_hot_keys, self._hot_held or self._hot_names(state))
        )
        join = IncrementalJoin(
            batch_join, sex_side.share_of(state), age_side.share_of(state), hot_keys
        )

        def expires_in_batch(ts: Column) -> Column:
            return batch.next_watermark.has_passed(ts) & ~batch.watermark.has_passed(ts)

        outputs = [join.new_pairs()]
        if self._how in ("left", "full"):
            outputs.append(
                join.unmatched_left(expires_in_batch(moved("ts1", self._within)))
            )
        if self._how in ("right", "full"):
            outputs.append(join.unmatched_right(expires_in_batch(F.col("ts2"))))

        # Retain age events as long as sex events, so a matched sex event never appears unmatched.
        is_expired = batch.next_watermark.has_passed(
            moved(F.coalesce("ts1", "ts2"), self._within)
        )
        next_state = union_all([state, sex_side.rows, age_side.rows]).where(~is_expired)
        write_concurrently(
            self._job.spark,
            lambda: self.table.write(union_all(outputs), batch.id),
            lambda: self._hold(next_state, batch.id),
        )


def pair_person_events(
    job: Job,
    sex_lines: LineStream,
    age_lines: LineStream,
    *,
    how: JoinType = "inner",
    within: timedelta = MATCH_INTERVAL,
    delay: timedelta = MINUTE,
    zone: str = LOCAL_ZONE,
) -> Result:
    """Interval join sex and age events on name and append the matches, dropping late events.

    With `how` set to `left`, `right` or `full`, unmatched events are also appended once the
    watermark rules out a match. The query's start, termination and watermarks are logged.
    """
    writer = JoinWriter(job, how, within, delay)
    writer.follow(sex_lines, age_lines)
    job.add_watcher(WatermarkLogger(zone))
    return writer.table
