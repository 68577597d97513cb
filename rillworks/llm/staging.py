"""Staging tables for an operator's intermediate results, in a directory shared by all executors."""

from contextlib import ExitStack
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from rillworks.locations import Location, new_work_folder

_WRITE_CONF = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit memory use: each Python operator in a task holds several copies of its batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def _write(df: DataFrame, location: Location) -> DataFrame:
    spark = df.sparkSession
    with ExitStack() as stack:
        for key, value in _WRITE_CONF.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        df.write.parquet(location.path, compression="zstd")
    return spark.read.schema(df.schema).parquet(location.path)


def materialize_result(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet. The files are kept because the returned DataFrame reads them."""
    return _write(df, new_work_folder(df.sparkSession, label) / "rows")


class Staging:
    """Context manager for a temporary directory of staging tables, deleted on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = new_work_folder(spark, label)
        self._numbers = count()

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *failure) -> None:
        self._folder.discard()

    def table(self, df: DataFrame) -> DataFrame:
        return _write(df, self._folder / f"step-{next(self._numbers)}")
