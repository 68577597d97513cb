"""Result tables stored as plain Parquet, with one subdirectory per batch.

Each batch is written to a hidden staging directory, then renamed to `batch=<number>`. Readers
never see a partial batch, and a batch replayed after a failure is not written twice. A table
deletes obsolete directories only if it created them during the current run.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillworks.locations import Location
from rillworks.operators.frames import empty_dataframe, unchanged

Transform = Callable[[DataFrame], DataFrame]

# Batch ID of a table's initial data, which precedes the stream's first batch.
SEED_BATCH = -1

_SMALL_FOLDER_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Console:
    """Console output options: rows to show per batch and whether to truncate long values."""

    rows: int = 20
    truncate: bool = False

    def show(self, name: str, batch_id: int, batch_df: DataFrame) -> None:
        print(f"{name}, batch {batch_id}")
        batch_df.show(self.rows, self.truncate)


class Result(ABC):
    """A job's output so far, readable both during and after a run."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the rows as of the last complete batch."""

    def view(self, transform: Transform) -> "Result":
        """Return a view that applies `transform` to this result on every read."""
        return View(lambda: transform(self.read()))


class View(Result):
    """A result that is computed on read."""

    def __init__(self, compute: Callable[[], DataFrame]):
        self._compute = compute

    def read(self) -> DataFrame:
        return self._compute()


@dataclass(frozen=True)
class _BatchRange:
    """A directory and the inclusive range of batch IDs it covers."""

    folder: str
    first: int
    last: int

    @property
    def merged(self) -> bool:
        return ".." in self.folder


class LogTable(Result):
    """Stores the rows of every batch, partitioned by `partition_by` and sorted by `sort_by`.

    Every `batches_per_merge` batches, the current run's small directories are compacted into one
    `batch=<first>..<last>`. The directory count thus grows with table size, not with batch count.
    """

    batches_per_merge = 64

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        console: Console | None = None,
    ):
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._console = console
        self._made_in_this_run: set[str] = set()
        self._batches_written = 0

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current table, or its contents prior to batch `before`."""
        return self._load([r.folder for r in self._spans(before)])

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the most recently written batch by ID. Older batches may have been compacted."""
        return self._load([_batch_folder(batch_id)])

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the last batch ID of each directory."""
        return [r.last for r in self._spans(before)]

    def paths(self) -> list[str]:
        """Return the directory paths that together contain each row exactly once."""
        return [(self.location / r.folder).path for r in self._spans()]

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write a batch idempotently. If it exists, return False without evaluating `df`."""
        return self._add(batch_id, lambda: self._draft(df))

    def adopt(self, staging_dir: Location, batch_id: int) -> bool:
        """Like `write`, but commit files that the caller has already written to `staging_dir`."""
        self.location.make_folder()
        return self._add(batch_id, lambda: staging_dir)

    def rewrite(self, transform: Transform) -> None:
        """Rewrite the table with `transform` into one directory, if it has uncompacted batches."""
        ranges = self._spans()
        if not all(r.merged for r in ranges):
            self._replace(ranges, transform)

    def _add(self, batch_id: int, stage: Callable[[], Location]) -> bool:
        existing = self._spans()
        if any(r.first <= batch_id <= r.last for r in existing):
            return False
        added = self._publish(
            stage(), _BatchRange(_batch_folder(batch_id), batch_id, batch_id)
        )
        if self._console:
            self._console.show(self.location.name, batch_id, self.read_batch(batch_id))
        self._batches_written += 1
        self._compact([*existing, added])
        return True

    def _compact(self, ranges: list[_BatchRange]) -> None:
        def is_compactable(batch_range: _BatchRange) -> bool:
            is_current_run = batch_range.folder in self._made_in_this_run
            return (
                is_current_run
                and (self.location / batch_range.folder).size() < _SMALL_FOLDER_BYTES
            )

        if self._batches_written % self.batches_per_merge == 0:
            # Exclude the latest batch, since it may still be read individually.
            candidates = list(takewhile(is_compactable, reversed(ranges[:-1])))[::-1]
            if len(candidates) > 1:
                self._replace(
                    candidates, lambda df: df.hint("rebalance", *self._partition_by)
                )

    def _replace(self, ranges: Sequence[_BatchRange], transform: Transform) -> None:
        folders = [r.folder for r in ranges]
        self._publish(
            self._draft(transform(self._load(folders))), self._covering(ranges)
        )
        self._discard_own_except(self._made_in_this_run.difference(folders))

    def _covering(
        self, ranges: Sequence[_BatchRange], prefix: str = "batch"
    ) -> _BatchRange:
        first, last = ranges[0].first, ranges[-1].last
        return _BatchRange(f"{prefix}={first}..{last}", first, last)

    def _spans(self, before: int | None = None) -> list[_BatchRange]:
        """Return the fewest ranges that cover each batch exactly once, oldest first."""
        stored = []
        for name in self.location.names():
            prefix, _, id_range = name.partition("=")
            if prefix in ("batch", "batches"):
                bounds = id_range.split("..")
                stored.append(_BatchRange(name, int(bounds[0]), int(bounds[-1])))
        selected = []
        for batch_range in sorted(
            stored, key=lambda r: (r.first, -r.last, not r.merged)
        ):
            is_uncovered = not selected or batch_range.first > selected[-1].last
            if is_uncovered and (before is None or batch_range.last < before):
                selected.append(batch_range)
        return selected

    @cached_property
    def _declared(self) -> list[Column]:
        return [
            F.col(field.name).cast(field.dataType.simpleString())
            for field in self.schema
        ]

    def _draft(self, df: DataFrame) -> Location:
        staging_dir = self.location.draft()
        df = df.select(*self._declared)
        if self._sort_by:
            df = df.sortWithinPartitions(*self._sort_by)
        df.write.partitionBy(*self._partition_by).parquet(staging_dir.path)
        return staging_dir

    def _publish(self, staging_dir: Location, batch_range: _BatchRange) -> _BatchRange:
        staging_dir.move_to(self.location / batch_range.folder)
        self._made_in_this_run.add(batch_range.folder)
        return batch_range

    def _load(self, folders: Sequence[str]) -> DataFrame:
        spark = self.location.spark
        if not folders:
            return empty_dataframe(spark, self.schema)
        reader = spark.read.schema(self.schema)
        if self._partition_by:
            reader = reader.option("basePath", self.location.path)
        paths = [(self.location / folder).path for folder in folders]
        return reader.parquet(*paths).select(*self.schema.names)

    def _discard_own_except(self, retained: Collection[str]) -> None:
        for folder in self._made_in_this_run.difference(retained):
            (self.location / folder).discard()
            self._made_in_this_run.remove(folder)


class SpoolTable(LogTable):
    """Disables auto-compaction so a file stream, which tracks files by name, can read the table."""

    def _compact(self, ranges: list[_BatchRange]) -> None:
        pass


class SnapshotTable(LogTable):
    """Stores each batch as a full snapshot that supersedes all earlier ones.

    A few older versions are retained for in-flight readers and batch replays.
    """

    versions_kept = 4

    def read(self, before: int | None = None) -> DataFrame:
        return self._load(
            [_batch_folder(batch_id) for batch_id in self.batch_ids(before)[-1:]]
        )

    def _compact(self, ranges: list[_BatchRange]) -> None:
        self._discard_own_except([r.folder for r in ranges[-self.versions_kept :]])


class MergeTable(LogTable):
    """A merge-on-read table: batches write only changed rows, and `merge` combines them.

    Each batch must already be merged internally. The newest directories are periodically compacted
    into one `batches=<first>..<last>`. An older directory is included only once the newer ones
    reach half its size. This leaves few directories to merge on read and rarely rewrites a large
    table.
    """

    batches_per_merge = 16

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        merge: Transform = unchanged,
        *,
        sort_by: Sequence[str] = (),
        console: Console | None = None,
    ):
        super().__init__(location, schema, sort_by=sort_by, console=console)
        self._merge = merge

    def read(self, before: int | None = None) -> DataFrame:
        return self._merged(self._spans(before))

    def has_batches(self, before: int | None = None) -> bool:
        return bool(self._spans(before))

    def read_matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but merge and return only rows matching the distinct keys in `keys_df`."""
        versions_df = self._load([r.folder for r in self._spans(before)])
        return self._merge(versions_df.join(keys_df, keys_df.columns, "left_semi"))

    def _merged(self, ranges: Sequence[_BatchRange]) -> DataFrame:
        df = self._load([r.folder for r in ranges])
        return self._merge(df) if len(ranges) > 1 else df

    def _compact(self, ranges: list[_BatchRange]) -> None:
        merge_count = sum(not r.merged for r in ranges)
        if merge_count < self.batches_per_merge:
            return
        sizes = [(self.location / r.folder).size() for r in ranges]
        while merge_count < len(ranges) and sizes[-merge_count - 1] <= 2 * sum(
            sizes[-merge_count:]
        ):
            merge_count += 1
        merged = self._covering(ranges[-merge_count:], "batches")
        self._publish(self._draft(self._merged(ranges[-merge_count:])), merged)
        # Retain the inputs until the next compaction, for in-flight readers and batch replays.
        self._discard_own_except([r.folder for r in (*ranges, merged)])


def _batch_folder(batch_id: int) -> str:
    return f"batch={batch_id}"
