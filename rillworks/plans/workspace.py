"""Helpers for running streaming jobs and batch reports over stored tables."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rillworks.functions.times import HOUR
from rillworks.locations import new_work_folder
from rillworks.operators.frames import unchanged, with_utc_timestamp_ntz
from rillworks.session import SHUFFLE_PARTITIONS
from rillworks.sources.parquet import DataFolder
from rillworks.sources.replay import Replay
from rillworks.streaming.job import Job, Malformed
from rillworks.streaming.settings import (
    NO_DATA_BATCHES,
    STATE_ROW_COUNTS,
    estimate_state_partitions,
)
from rillworks.streaming.tables import Result, Transform

# Maximum stored input size per partition for a rate-limited (`paced`) batch.
_BATCH_BYTES_PER_PARTITION = 128 * 2**20


class Workspace:
    """Creates a shared working directory and the jobs for a single run over stored tables.

    Staged replay input and checkpoints are deleted on exit. The output is kept because
    the returned DataFrame reads from it.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, tables: Sequence[str], label: str
    ):
        self.spark = spark
        self._data = DataFolder(spark, data_dir)
        self._tables = tables
        self._folder = new_work_folder(spark, label)
        self._scratch = self._folder / "scratch"
        cores = spark.sparkContext.defaultParallelism
        self._partitions = estimate_state_partitions(self._data.size(*tables), cores)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *failure) -> None:
        self._scratch.discard()

    def streams(self, paced: bool = False) -> list[DataFrame]:
        """Return the tables as single-batch streams, or with size-limited batches if `paced`."""
        max_batch_bytes = (
            self._partitions * _BATCH_BYTES_PER_PARTITION if paced else None
        )
        return [self._data.stream(name, max_batch_bytes) for name in self._tables]

    def replay(
        self,
        arrival: str = "arrived_at",
        narrow: Transform = unchanged,
        period: timedelta = HOUR,
    ) -> Replay:
        """Create a replay of the tables, filtered by `narrow`, with one batch per `period`."""
        feeds = [narrow(self._data.table(name)) for name in self._tables]
        return Replay(feeds, arrival, self._scratch / "replay", period)

    def job(self, malformed: Malformed = Malformed.SKIP, **options) -> Job:
        """Create a job whose state partition count is based on the input size."""
        settings = {
            SHUFFLE_PARTITIONS: str(self._partitions),
            # Tracking state row counts costs a read per write and is only useful for monitoring.
            STATE_ROW_COUNTS: "false",
        }
        return Job(
            self.spark,
            self._folder.name,
            (self._folder / "output").path,
            checkpoint=(self._scratch / "progress").path,
            malformed=malformed,
            settings=settings,
            **options,
        )

    def following_job(self, malformed: Malformed = Malformed.SKIP, **options) -> Job:
        """Create a long-running job that runs exactly one micro-batch per replay delivery."""
        job = self.job(malformed, every=timedelta(0), **options)
        job.settings[NO_DATA_BATCHES] = "false"
        return job


def run_single_batch(
    spark: SparkSession,
    data_dir: str,
    job_fn: Callable[..., Result],
    *tables: str,
    paced: bool = False,
    malformed: Malformed = Malformed.SKIP,
    **job_kwargs,
) -> DataFrame:
    """Stream tables into a job whose result doesn't depend on when their rows arrived.

    A single batch is cheapest, as each extra batch would rewrite the complete result or reread a
    lookup table. Set `paced` to limit batch size and disk usage for jobs that shuffle whole rows.
    """
    with Workspace(spark, data_dir, tables, job_fn.__name__) as workspace:
        job = workspace.job(malformed)
        result = job_fn(job, *workspace.streams(paced), **job_kwargs)
        job.run()
    return with_utc_timestamp_ntz(result.read())


def run_hourly(
    spark: SparkSession,
    data_dir: str,
    job_fn: Callable[..., Result],
    *tables: str,
    arrival: str = "arrived_at",
    narrow: Transform = unchanged,
    malformed: Malformed = Malformed.SKIP,
    **job_kwargs,
) -> DataFrame:
    """Stream tables into a job, one batch per clock hour of their `arrival` column."""
    with Workspace(spark, data_dir, tables, job_fn.__name__) as workspace:
        replay = workspace.replay(arrival, narrow)
        job = workspace.following_job(malformed)
        result = job_fn(job, *replay.streams, **job_kwargs)
        run_replay(replay, job)
    return with_utc_timestamp_ntz(result.read())


def run_replay(replay: Replay, job: Job) -> None:
    """Replay all batches into a long-running job, then apply its final watermark, if any."""
    with job:
        for _ in replay.deliveries():
            job.catch_up()
        last_progress = (query.lastProgress for query in job.queries)
        if any(
            progress and "watermark" in progress.eventTime for progress in last_progress
        ):
            replay.deliver_nothing()
            job.catch_up()


def run_report(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[..., DataFrame],
    *tables: str,
) -> DataFrame:
    """Run a batch report over full tables, passed as positional arguments."""
    data_folder = DataFolder(spark, data_dir)
    return with_utc_timestamp_ntz(report_fn(*map(data_folder.table, tables)))


def run_feed_report(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[..., DataFrame],
    feeds: Sequence[str],
) -> DataFrame:
    """Run a batch report over full feeds, passed as a mapping of feed name to DataFrame."""
    data_folder = DataFolder(spark, data_dir)
    return with_utc_timestamp_ntz(
        report_fn({feed: data_folder.table(feed) for feed in feeds})
    )
