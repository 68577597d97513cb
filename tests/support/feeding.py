"""Helpers for sending input lines to a job under test and inspecting its output."""

import os
import time
from datetime import datetime
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rillworks import Job
from rillworks.operators.frames import with_utc_timestamp_ntz
from rillworks.sources.lines import stream_text_folder

DAY = "2024-03-09"


class Inbox:
    """An input folder where each `send` call atomically adds one text file."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder
        # Spark processes files in modification time order, so each needs a unique mtime.
        self._seconds = count(int(time.time()))
        folder.mkdir()

    def send(self, *lines: str) -> "Inbox":
        temp_file = self.folder / "_draft"
        temp_file.write_text("".join(f"{line}\n" for line in lines), "utf-8")
        mtime = next(self._seconds)
        os.utime(temp_file, (mtime, mtime))
        temp_file.rename(self.folder / f"{mtime}.txt")
        return self

    def stream(self) -> DataFrame:
        return stream_text_folder(self.spark, str(self.folder))


def _plain(value):
    if isinstance(value, datetime):
        return value.isoformat(" ").removeprefix(f"{DAY} ")
    return value


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Return sorted tuples, nulls last, with timestamps as UTC strings without the `DAY` prefix."""
    collected = with_utc_timestamp_ntz(df.select(*(columns or df.columns))).collect()
    rows = [tuple(map(_plain, row)) for row in collected]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def delete_last_batch_commit(job: Job) -> None:
    """Delete the last batch's checkpoint commit file to simulate a crash just before the commit."""
    for commits_dir in Path(job.checkpoint.path).glob("*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()
