"""Aggregations over the `region_values` and `region_values_archive` extracts."""

from pyspark.sql import DataFrame, SparkSession

from rillworks.locations import new_work_folder
from rillworks.reports import bookings
from rillworks.sources.parquet import DataFolder


def union_region_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per region and account across both extracts."""
    data = DataFolder(spark, data_dir)
    extracts = [data.table("region_values"), data.table("region_values_archive")]
    return bookings.total_bookings(extracts)


def region_sum_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest extract into the archive's stored totals and return the result."""
    data = DataFolder(spark, data_dir)
    totals_path = (new_work_folder(spark, "merge_extract") / "totals").path
    bookings.merge_extract(
        data.table("region_values_archive"), totals=totals_path, extract_no=0
    )
    return bookings.merge_extract(
        data.table("region_values"), totals=totals_path, extract_no=1
    )


def increment_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking value in the latest extract alongside that value plus one."""
    return bookings.increment_table(DataFolder(spark, data_dir).table("region_values"))
