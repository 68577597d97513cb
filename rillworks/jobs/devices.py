"""Build device mode history from a topic of JSON status messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillworks.functions.text import decode_utf8
from rillworks.operators.frames import cached
from rillworks.operators.lookups import broadcast_if_small
from rillworks.operators.runs import (
    SEGMENT_KEYS,
    build_partial_runs,
    merge_partial_runs,
    get_segment_id,
)
from rillworks.sources import schemas
from rillworks.sources.inputs import RecordStream
from rillworks.streaming.deliveries import each_new_record
from rillworks.streaming.job import Job
from rillworks.streaming.tables import LogTable, MergeTable, Result

# Maps each field of a reading to its required JSON type and target column type.
_READING_FIELDS = {"mode": ("STRING", "string"), "charge": ("BIGINT", "int")}

_SEGMENT_SCHEMA = "partition_no bigint, record_key binary, stretch bigint"
_MESSAGES_SCHEMA = f"{_SEGMENT_SCHEMA}, offset_no bigint, record_ts timestamp_ltz, mode string, charge int"
_INTERVALS_SCHEMA = (
    f"{_SEGMENT_SCHEMA}, mode string, first_offset bigint, valid_from timestamp_ltz, "
    "valid_to timestamp_ltz, readings bigint, last_charge int, opens_stretch boolean, "
    "batch_id bigint"
)


def track_device_modes(job: Job, records: RecordStream, *, topic: str) -> Result:
    """Maintain an SCD Type 2 history with one row per run of a device's readings in the same mode.

    A device is identified by its partition and record key. A tombstone (null value) deletes the
    device and ends its run. Records with a null key or an undecodable value go to `quarantine`.
    Each batch recomputes only the affected offset segments, so an out-of-order record may split an
    existing run.
    """
    quarantine_table = LogTable(
        job.output / "quarantine", f"{schemas.RECORDS}, reason string"
    )
    messages_table = MergeTable(
        job.checkpoint / "messages", _MESSAGES_SCHEMA, sort_by=["stretch"]
    )
    partial_runs_table = job.table(
        MergeTable, "history", _INTERVALS_SCHEMA, _get_latest_per_segment
    )

    def process_batch(batch_id: int, new_records: DataFrame) -> None:
        with cached(_decode_readings(new_records)) as decoded_df:
            quarantine_table.write(decoded_df.where("reason IS NOT NULL"), batch_id)
            messages_table.write(decoded_df.where("reason IS NULL"), batch_id)
        affected_segments_df = (
            messages_table.read_batch(batch_id).select(*SEGMENT_KEYS).distinct()
        )
        recomputed_df = build_partial_runs(
            messages_table.read_matching(broadcast_if_small(affected_segments_df))
        )
        partial_runs_table.write(
            recomputed_df.withColumn("batch_id", F.lit(batch_id)), batch_id
        )

    def build_history(partial_runs_df: DataFrame) -> DataFrame:
        runs_df = merge_partial_runs(partial_runs_df).withColumn(
            "record_key", decode_utf8(F.col("record_key"))
        )
        return runs_df.withColumnRenamed("record_key", "device_key")

    each_new_record(
        job, "history", records.where(F.col("topic") == topic), process_batch
    )
    return partial_runs_table.view(build_history)


def _decode_readings(records: DataFrame) -> DataFrame:
    """Parse the reading fields and set `reason` on invalid records. Keyed tombstones are valid."""
    payload = F.try_validate_utf8(F.col("record_value").cast("string"))
    # The parser stops after the first value, so wrap the payload in an array to detect extra data.
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), payload, F.lit(",0]"))) == 2
    )

    def extract_field(name: str, json_type: str, target_type: str) -> Column:
        value = F.try_variant_get("json", f"$.{name}", "variant")
        return F.when(
            F.schema_of_variant(value) == json_type, value.try_cast(target_type)
        )

    fields = {
        name: extract_field(name, *types) for name, types in _READING_FIELDS.items()
    }
    has_required_fields = F.col("mode").isNotNull() & F.col("charge").isNotNull()
    decode_error = F.when(
        F.col("record_value").isNotNull() & ~has_required_fields, "undecodable"
    )
    reason = (
        F.when(F.col("record_key").isNull(), "no_key")
        .otherwise(decode_error)
        .alias("reason")
    )
    parsed_df = records.withColumn(
        "json", F.when(is_single_value, F.try_parse_json(payload))
    )
    return (
        parsed_df.withColumns(fields)
        .drop("json")
        .select("*", reason, get_segment_id("offset_no"))
    )


def _get_latest_per_segment(versions: DataFrame) -> DataFrame:
    latest_batch_id = F.max("batch_id").over(Window.partitionBy(*SEGMENT_KEYS))
    return (
        versions.withColumn("newest", latest_batch_id)
        .where("batch_id = newest")
        .drop("newest")
    )
