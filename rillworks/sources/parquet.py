"""Batch and streaming readers for Parquet files and directories."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rillworks.locations import Location
from rillworks.sources import schemas


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that accepts files of any age. Spark's default skips week-old files."""
    return spark.readStream.option("maxFileAge", "36500d")


def _declared(df: DataFrame, schema: str) -> DataFrame:
    # Partition discovery adds a column per `name=value` directory level, even if undeclared.
    return df.select(*StructType.fromDDL(schema).names)


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return _declared(spark.read.schema(schema).parquet(path), schema)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory as they appear, or read a single file as a stream."""
    reader = create_file_stream_reader(spark).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if Location(spark, path).is_file():
        # The file source accepts only directories and globs, so wrap the file name in a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return _declared(reader.parquet(path), schema)


def stream_parquet_tree(folder: Location, schema: StructType) -> DataFrame:
    """Stream a directory recursively without partition discovery, creating it if missing."""
    folder.make_folder()
    reader = (
        create_file_stream_reader(folder.spark)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    return reader.parquet(folder.path)


@dataclass(frozen=True)
class DataFolder:
    """A directory that holds the known tables as `<name>.parquet` files or directories."""

    spark: SparkSession
    path: str

    def _location(self, name: str) -> Location:
        return Location(self.spark, self.path) / f"{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_parquet(
            self.spark, self._location(name).path, schemas.BY_TABLE[name]
        )

    def stream(self, name: str, bytes_per_batch: int | None = None) -> DataFrame:
        path = self._location(name).path
        schema = schemas.BY_TABLE[name]
        return stream_parquet(self.spark, path, schema, bytes_per_batch=bytes_per_batch)

    def size(self, *names: str) -> int:
        """Return the total storage size of the named tables, in bytes."""
        return sum(self._location(name).size() for name in names)
