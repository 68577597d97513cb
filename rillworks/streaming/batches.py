"""`foreachBatch` sinks that run a job's handler on each batch to write or read multiple tables.

After a failure the last batch is reprocessed, so a handler must read tables as they were
`before` its batch, and write to them under its batch ID.
"""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.operators.frames import cached, union_all
from rillworks.operators.windows import row_count
from rillworks.streaming.job import Job
from rillworks.streaming.watermarks import Watermark, WatermarkTracker


@dataclass(frozen=True)
class TimedBatch:
    """A batch's ID, the watermark applied to its rows, and the watermark for the next batch.

    `figures` holds the values of any additional aggregates that the job requested.
    """

    id: int
    watermark: Watermark
    next_watermark: Watermark
    figures: Sequence = ()


def foreach_batch(
    job: Job,
    name: str,
    handler: Callable[..., None],
    *streams: DataFrame,
    mode: str = "append",
) -> None:
    """Call `handler(batch_id, *dfs)` for every non-empty batch, with one DataFrame per stream.

    The streams run as one query, so they share batch boundaries. Each batch is cached, so it is
    computed only once.
    """

    def handle_without_metrics(
        batch_id: int, figures: Sequence, dfs: Sequence[DataFrame]
    ) -> None:
        handler(batch_id, *dfs)

    _foreach_batch_with_metrics(
        job, name, handle_without_metrics, streams, [], mode, None
    )


def foreach_uncached_batch(
    job: Job,
    name: str,
    handler: Callable[[int, DataFrame], None],
    df: DataFrame,
    mode: str = "append",
    label: str | None = None,
) -> None:
    """Call `handler(batch_id, batch_df)` for every batch, and write the job's side outputs.

    Each action recomputes the batch, which is cheaper than caching for a plain scan.
    Side outputs are multiplexed into the same query, so each source has only one reader.
    """
    side_outputs = job.take_side_outputs()
    multiplexed = (
        _MultiplexedStream([df, *(side_df for _, side_df in side_outputs)])
        if side_outputs
        else None
    )

    def dispatch(batch_df: DataFrame, batch_id: int) -> None:
        if multiplexed is None:
            handler(batch_id, batch_df)
        else:
            with cached(batch_df):
                main_df, *side_dfs = multiplexed.split(batch_df)
                handler(batch_id, main_df)
                for (table, _), side_df in zip(side_outputs, side_dfs):
                    table.write(side_df, batch_id)
        job.after_batch(batch_id)

    stream = df if multiplexed is None else multiplexed.rows
    job.add_stream(
        name, stream.writeStream.outputMode(mode).foreachBatch(dispatch), label
    )


def foreach_timed_batch(
    job: Job,
    name: str,
    handler: Callable[..., None],
    *streams: DataFrame,
    times: Mapping[str, Column],
    delay: timedelta,
    label: str | None = None,
    figures: Sequence[Column] = (),
) -> None:
    """Like `foreach_batch`, but the handler receives a `TimedBatch` instead of the batch ID.

    `times` maps each feed to its event time in the first stream, null for rows of other feeds.
    `figures` are aggregates over that stream, computed in the same pass as its max event times.
    """
    tracker = WatermarkTracker(
        job.checkpoint / f"{name}_watermarks", list(times), delay
    )

    def handle_with_watermark(
        batch_id: int, metrics: Sequence, dfs: Sequence[DataFrame]
    ) -> None:
        watermark = tracker.before(batch_id)
        next_watermark = watermark.after(dict(zip(times, metrics)))
        tracker.note(batch_id, next_watermark)
        job.announce_watermark(batch_id, watermark.micros)
        handler(
            TimedBatch(batch_id, watermark, next_watermark, metrics[len(times) :]), *dfs
        )

    max_event_times = [
        F.max(F.unix_micros(event_time)) for event_time in times.values()
    ]
    _foreach_batch_with_metrics(
        job,
        name,
        handle_with_watermark,
        streams,
        [*max_event_times, *figures],
        "append",
        label,
    )


def _foreach_batch_with_metrics(
    job: Job,
    name: str,
    handler: Callable[[int, Sequence, Sequence[DataFrame]], None],
    streams: Sequence[DataFrame],
    figures: Sequence[Column],
    mode: str,
    label: str | None,
) -> None:
    multiplexed = _MultiplexedStream(streams)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        with cached(batch_df):
            # This pass also updates the streams' state, even if the handler has nothing to write.
            num_rows, *metrics = batch_df.agg(row_count("rows"), *figures).first()
            if num_rows:
                handler(batch_id, metrics, multiplexed.split(batch_df))

    foreach_uncached_batch(job, name, process_batch, multiplexed.rows, mode, label)


def write_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run a batch's independent writes concurrently, as query planning dominates small writes."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes[1:]
        ]
        writes[0]()
        for future in futures:
            future.result()


class _MultiplexedStream:
    """A tagged union of streams, each with its own columns. The first keeps its column names."""

    def __init__(self, streams: Sequence[DataFrame]):
        self._columns = [df.columns for df in streams]
        self._tag = "_stream"
        while self._tag in self._columns[0]:
            self._tag += "_"
        self.rows = union_all(
            df.toDF(*self._aliases(index)).withColumn(self._tag, F.lit(index))
            for index, df in enumerate(streams)
        )

    def split(self, batch_df: DataFrame) -> list[DataFrame]:
        if len(self._columns) == 1:
            return [batch_df.drop(self._tag)]
        return [
            batch_df.where(F.col(self._tag) == index)
            .select(*self._aliases(index))
            .toDF(*columns)
            for index, columns in enumerate(self._columns)
        ]

    def _aliases(self, index: int) -> list[str]:
        return [
            f"{self._tag}{index}_{name}" if index else name
            for name in self._columns[index]
        ]
