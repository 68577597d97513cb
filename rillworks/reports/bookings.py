"""Booking totals per region and account. Null keys are grouped like any other value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.locations import Location
from rillworks.operators.frames import union_all
from rillworks.sources.inputs import Bookings
from rillworks.streaming.tables import SnapshotTable

_KEYS = ("region_code", "account_id")
_TOTALS_SCHEMA = "region_code int, account_id bigint, previous_sum bigint, sum_val bigint, outcome string"


def total_bookings(extracts: Sequence[Bookings]) -> DataFrame:
    """Union the extracts, keeping duplicates, and sum `val` per region and account."""
    return union_all(extracts).groupBy(*_KEYS).agg(F.sum("val").alias("sum_val"))


def merge_extract(extract: Bookings, *, totals: str, extract_no: int) -> DataFrame:
    """Add an extract to the snapshot at the `totals` path and return the updated totals.

    Extract numbers must increase. Reapplying an extract is idempotent.
    """
    totals_table = SnapshotTable(Location(extract.sparkSession, totals), _TOTALS_SCHEMA)
    applied_ids = totals_table.batch_ids()
    if applied_ids and extract_no < applied_ids[-1] and extract_no not in applied_ids:
        raise ValueError(
            f"extract {extract_no} comes too late: the totals are at {applied_ids[-1]}"
        )

    previous_df = totals_table.read(before=extract_no).select(
        *_KEYS, F.col("sum_val").alias("val"), F.lit(False).alias("new")
    )
    is_new = F.col("new")
    outcome = (
        F.when(F.bool_and(is_new), "inserted")
        .when(F.bool_or(is_new), "updated")
        .otherwise("unchanged")
    )
    merged_df = (
        union_all([previous_df, extract.withColumn("new", F.lit(True))])
        .groupBy(*_KEYS)
        .agg(
            F.sum(F.when(~is_new, F.col("val"))).alias("previous_sum"),
            F.sum("val").alias("sum_val"),
            outcome.alias("outcome"),
        )
    )
    totals_table.write(merged_df, extract_no)
    return totals_table.read()


def increment_table(df: Bookings) -> DataFrame:
    """Return `val` and `val + 1`, computed as bigint to avoid 32-bit overflow."""
    return df.select("val", (F.col("val").cast("bigint") + 1).alias("next_val"))


def increment_list(spark: SparkSession, values: Sequence[int]) -> DataFrame:
    """Create a DataFrame of `val` and `val + 1` from a local list of integers."""
    return increment_table(
        spark.createDataFrame([(value,) for value in values], "val int")
    )
