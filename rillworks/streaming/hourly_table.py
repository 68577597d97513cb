"""A table partitioned by clock hour, with small-file compaction of completed hours."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillworks.functions.times import HOUR, time_bucket_index
from rillworks.locations import Location
from rillworks.operators.frames import empty_dataframe
from rillworks.streaming.tables import SpoolTable

_TARGET_FILE_BYTES = 128 * 2**20


class HourlyTable:
    """Stores batches partitioned by the hour of `time`, under `hour=<hours since epoch>`.

    An hour is complete once a later one has rows. Its compacted directory is committed with one
    rename, after which readers skip the directories it replaces, even if they still exist.
    """

    def __init__(self, location: Location, schema: str, time: str):
        self._location, self._time = location, time
        self._columns = StructType.fromDDL(schema).names
        self._schema = StructType.fromDDL(
            f"{schema}, batch_id bigint, first_file bigint"
        )
        # A crash may have left any hour uncompacted, so treat all as open until the first batch.
        self._open = {hour: self._hour(hour) for hour in location.numbers("hour")}

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Idempotently write a batch to its hourly partitions, then compact completed hours."""
        staging_dir = self._location.draft()
        extra_columns = {
            "batch_id": F.lit(batch_id).cast("bigint"),
            "hour": time_bucket_index(self._time, HOUR),
        }
        df.select(*self._columns).withColumns(extra_columns).write.partitionBy(
            "hour"
        ).parquet(staging_dir.path)
        for hour in staging_dir.numbers("hour"):
            self._open.setdefault(hour, self._hour(hour)).adopt(
                staging_dir / f"hour={hour}", batch_id
            )
        staging_dir.discard()
        for hour in sorted(self._open)[:-1]:
            self._merge(self._open.pop(hour))

    def read(self) -> DataFrame:
        return self.read_with_origins().select(*self._columns)

    def read_with_origins(self) -> DataFrame:
        """Read rows with lineage: `batch_id`, and hashes of the `first_file` and current `file`."""
        spark = self._location.spark
        hours = self._location.numbers("hour")
        paths = [path for hour in hours for path in self._hour(hour).paths()]
        if not paths:
            return empty_dataframe(spark, self._schema).withColumn(
                "file", F.col("first_file")
            )
        return (
            spark.read.schema(self._schema)
            .parquet(*paths)
            .withColumns(_lineage_columns())
        )

    def _hour(self, hour: int) -> SpoolTable:
        return SpoolTable(self._location / f"hour={hour}", self._schema)

    def _merge(self, table: SpoolTable) -> None:
        def compact(df: DataFrame) -> DataFrame:
            target_file_count = math.ceil(table.location.size() / _TARGET_FILE_BYTES)
            return df.withColumns(_lineage_columns()).coalesce(
                min(target_file_count, len(df.inputFiles()))
            )

        table.rewrite(compact)


def _lineage_columns() -> dict[str, Column]:
    path_hash = F.xxhash64("_metadata.file_path")
    return {"file": path_hash, "first_file": F.coalesce("first_file", path_hash)}
