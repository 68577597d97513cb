"""Visit deduplication jobs. All of them drop visits at or before the watermark.

Streaming `dropDuplicates` would shuffle all duplicates of a key to one task and detect late data
with only millisecond precision. Instead, each batch pre-aggregates its on-time visits before the
shuffle and looks them up in a state table with one row per key.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.feeds import VISITS
from rillworks.functions.times import MINUTE, batch_hour, floor_time, moved
from rillworks.operators.dedup import get_first_arrivals
from rillworks.operators.frames import cached, union_all
from rillworks.operators.running_totals import with_running_sum
from rillworks.operators.windows import rollup_pv_and_exact_uv, row_count
from rillworks.sources.inputs import LineStream
from rillworks.streaming.batches import TimedBatch
from rillworks.streaming.intake import foreach_validated_batch, on_time
from rillworks.streaming.job import Job
from rillworks.streaming.tables import LogTable, MergeTable, Result, SnapshotTable

_VISIT_SCHEMA = "uid string, word string, ts timestamp_ltz"
_FIRST_VISIT_SCHEMA = f"{_VISIT_SCHEMA}, batch_hour timestamp_ltz"
_OUTCOMES_SCHEMA = "batch_hour timestamp_ltz, late_lines bigint, new_uids bigint, duplicate_lines bigint"
_WINDOWS_SCHEMA = (
    "window_start timestamp_ltz, window_end timestamp_ltz, pv bigint, uv bigint"
)


def _add_new_users(kept: MergeTable, batch: TimedBatch, lines: DataFrame) -> None:
    first_visits_df = get_first_arrivals(
        on_time(batch, lines, VISITS), ["uid"], kept.read(before=batch.id)
    )
    kept.write(first_visits_df.select("*", batch_hour()), batch.id)


def keep_one_visit_per_user(
    job: Job, lines: LineStream, *, delay: timedelta = MINUTE
) -> Result:
    """Deduplicate visits by user with no expiry, appending only the first to arrive.

    The output table also serves as the state. Use `keep_first_visit_for_a_while` to expire users.
    """
    visits_table = job.table(MergeTable, "visits", _FIRST_VISIT_SCHEMA)
    foreach_validated_batch(
        job, "visits", partial(_add_new_users, visits_table), {VISITS: lines}, delay
    )
    return visits_table


def _deduplicate_with_expiry(
    job: Job,
    lines: DataFrame,
    schema: str,
    keys: Sequence[str],
    expiry: Column,
    delay: timedelta,
) -> Result:
    """Append the first visit per key, evicting its state when the watermark reaches `expiry`."""
    visits_table = job.table(LogTable, "visits", schema)
    state_table = SnapshotTable(job.checkpoint / "remembered", _VISIT_SCHEMA)

    def deduplicate(batch: TimedBatch, validated_df: DataFrame) -> None:
        state_df = state_table.read(before=batch.id)
        first_visits_df = get_first_arrivals(
            on_time(batch, validated_df, VISITS), keys, state_df
        )
        visits_table.write(first_visits_df.select("*", batch_hour()), batch.id)
        seen_df = union_all([state_df, visits_table.read_batch(batch.id)])
        state_table.write(
            seen_df.where(~batch.next_watermark.has_reached(expiry)), batch.id
        )

    foreach_validated_batch(job, "visits", deduplicate, {VISITS: lines}, delay)
    return visits_table


def drop_resent_visits(
    job: Job, lines: LineStream, *, delay: timedelta = MINUTE
) -> Result:
    """Append each distinct visit once, keeping state only for visits newer than the watermark."""
    return _deduplicate_with_expiry(
        job, lines, _FIRST_VISIT_SCHEMA, ["uid", "word", "ts"], F.col("ts"), delay
    )


def keep_first_visit_for_a_while(
    job: Job, lines: LineStream, *, delay: timedelta = MINUTE
) -> Result:
    """Keep each user's first-arriving visit; drop others until the watermark is `delay` past it."""
    schema = f"line_id bigint, {_FIRST_VISIT_SCHEMA}"
    return _deduplicate_with_expiry(
        job, lines, schema, ["uid"], moved("ts", delay), delay
    )


def account_for_user_dedup(
    job: Job, lines: LineStream, *, delay: timedelta = MINUTE
) -> Result:
    """Count late, new and duplicate visits per arrival hour under `keep_one_visit_per_user`."""
    metrics_table = job.table(LogTable, "batches", _OUTCOMES_SCHEMA)
    users_table = MergeTable(
        job.checkpoint / "known_users", "uid string, batch_hour timestamp_ltz"
    )

    def write_batch_metrics(batch: TimedBatch, validated_df: DataFrame) -> None:
        _add_new_users(users_table, batch, validated_df)
        is_late = batch.watermark.has_reached(F.col("ts"))
        arrivals_df = validated_df.dropna(subset=["ts"]).select(
            batch_hour(), is_late.alias("late")
        )
        new_users_df = users_table.read_batch(batch.id).select(
            "batch_hour", F.lit(True).alias("new")
        )
        metrics_df = (
            union_all([arrivals_df, new_users_df])
            .groupBy("batch_hour")
            .agg(
                F.count_if("late").alias("late_lines"),
                F.count_if("new").alias("new_uids"),
                (F.count_if(~F.col("late")) - F.count_if("new")).alias(
                    "duplicate_lines"
                ),
            )
        )
        metrics_table.write(metrics_df, batch.id)

    def aggregate_by_hour(metrics_df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in metrics_df.columns
            if name != "batch_hour"
        ]
        hourly_df = metrics_df.groupBy("batch_hour").agg(*sums)
        return with_running_sum(
            hourly_df, "batch_hour", F.col("new_uids"), "known_uids"
        )

    foreach_validated_batch(job, "batches", write_batch_metrics, {VISITS: lines}, delay)
    return metrics_table.view(aggregate_by_hour)


def count_deduplicated_visits(
    job: Job,
    lines: LineStream,
    *,
    window: timedelta = MINUTE,
    delay: timedelta = MINUTE,
) -> Result:
    """Append exact counts of distinct visits (`pv`) and visitors (`uv`) for each closed window."""
    windows_table = job.table(LogTable, "windows", _WINDOWS_SCHEMA)
    state_table = SnapshotTable(job.checkpoint / "remembered", _VISIT_SCHEMA)
    window_start = floor_time("ts", window)
    bounds = {"window_start": window_start, "window_end": moved(window_start, window)}

    def aggregate_closed_windows(batch: TimedBatch, validated_df: DataFrame) -> None:
        on_time_df = on_time(batch, validated_df, VISITS).select(
            *state_table.schema.names
        )
        is_closed = batch.next_watermark.has_reached(bounds["window_end"])
        with cached(
            state_table.read(before=batch.id).union(on_time_df).distinct()
        ) as visits_df:
            closed_df = visits_df.where(is_closed).withColumns(bounds)
            user_counts_df = closed_df.groupBy(*bounds, "uid").agg(row_count("pv"))
            windows_table.write(
                rollup_pv_and_exact_uv(user_counts_df, list(bounds), "uid"), batch.id
            )
            state_table.write(visits_df.where(~is_closed), batch.id)

    foreach_validated_batch(
        job, "windows", aggregate_closed_windows, {VISITS: lines}, delay
    )
    return windows_table
