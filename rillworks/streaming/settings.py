"""Spark configuration applied when starting streaming queries."""

import math

from pyspark.sql import SparkSession

from rillworks.locations import Location

_STREAMING = "org.apache.spark.sql.execution.streaming"

CHAINED_WINDOWS = "spark.sql.streaming.statefulOperator.allowMultiple"
NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
STATE_ROW_COUNTS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

# These settings affect query results.
_REQUIRED_SETTINGS = {
    # Otherwise Spark filters late rows using the previous batch's watermark, making the result
    # depend on whether the stream happened to be idle between two batches.
    CHAINED_WINDOWS: "false",
    NO_DATA_BATCHES: "true",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
}

# Defaults that the session can override: off-heap state with changelog checkpointing.
_DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# On a local disk, Hadoop already writes checksums, and its default rename spawns a subprocess.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Compressed input bytes per state partition.
_MIN_PARTITION_BYTES = 512 * 2**10
_TARGET_PARTITION_BYTES = 64 * 2**20
_MAX_PARTITION_BYTES = 4 * 2**30

_PARTITIONS_PER_CORE = 8


def get_stream_settings(spark: SparkSession, checkpoint: Location) -> dict[str, str]:
    defaults = _DEFAULT_SETTINGS | (
        _LOCAL_DISK_DEFAULTS if checkpoint.is_local() else {}
    )
    return {
        key: spark.conf.get(key, None) or value for key, value in defaults.items()
    } | _REQUIRED_SETTINGS


def estimate_state_partitions(input_bytes: int, cores: int) -> int:
    """Estimate the number of state partitions for an input of known size.

    Every batch must open and commit each partition's state store, even if it is empty. Small
    inputs therefore get only a few partitions, and large inputs a few per core. More are added if
    they would be oversized, since an autoscaling cluster has very few cores when a job starts.
    """
    for_parallelism = min(math.ceil(input_bytes / _MIN_PARTITION_BYTES), cores)
    for_target_size = min(
        input_bytes // _TARGET_PARTITION_BYTES, _PARTITIONS_PER_CORE * cores
    )
    return max(1, for_parallelism, for_target_size, input_bytes // _MAX_PARTITION_BYTES)
