"""Top-N and deduplication by key, without sorting entire groups in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, with their 1-based rank as `place`.

    Spark applies the limit before and after the shuffle, so a task sends at most `n` rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= n)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_fn
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), F.struct(*order_by)).alias("_picked")
    )
    return deduplicated.select(*keys, "_picked.*").select(*df.columns)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by `order_by`, using map-side partial aggregation."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`, using map-side partial aggregation."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)
