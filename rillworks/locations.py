"""File and directory utilities for any Hadoop-compatible file system."""

import tempfile
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path on a Hadoop file system, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def is_local(self) -> bool:
        return self._file_system.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the names of this directory's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return [entry.getPath().getName() for entry in entries]

    def numbers(self, key: str) -> list[int]:
        """Return the integer values of all entries named `<key>=<value>`, in ascending order."""
        parsed_names = (name.partition("=") for name in self.names())
        return sorted(int(value) for prefix, _, value in parsed_names if prefix == key)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: "Location") -> None:
        """Atomically rename this path to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def draft(self) -> "Location":
        """Return a unique temporary path in this directory that Spark's readers ignore."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def add_file(self, name: str, text: str) -> "Location":
        """Atomically create a small text file in this directory."""
        temp_file, target = self.draft(), self / name
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(target)
        return target

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def discard(self) -> None:
        """Recursively delete this path. Use only on paths the caller created in the current run."""
        self._file_system.delete(self._hadoop_path, True)


def new_work_folder(spark: SparkSession, label: str) -> Location:
    """Make a fresh folder that every executor can reach, below `spark.checkpoint.dir`.

    A temporary folder stands in only if that is unset and Spark runs on this one machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        work_dir = Location(spark, checkpoint_dir) / f"{label}-{uuid.uuid4().hex[:12]}"
        work_dir.make_folder()
        return work_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Location(spark, "file://" + tempfile.mkdtemp(prefix=f"{label}-"))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a shared working directory and read it back, so it survives executor loss."""
    spark = df.sparkSession
    location = new_work_folder(spark, label) / "rows"
    df.write.parquet(location.path)
    return spark.read.schema(df.schema).parquet(location.path)
