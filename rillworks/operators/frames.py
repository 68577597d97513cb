"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from rillworks.functions.times import to_local_time


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the `with` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_utc_timestamp_ntz(rows: DataFrame) -> DataFrame:
    """Convert TIMESTAMP columns to UTC TIMESTAMP_NTZ, unaffected by session or client time zone."""
    timestamp_cols = [
        field.name for field in rows.schema if field.dataType == TimestampType()
    ]
    return rows.withColumns({name: to_local_time(name) for name in timestamp_cols})
