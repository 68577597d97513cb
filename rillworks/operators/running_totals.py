"""Running aggregates that are parallelized across tasks even within a single key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillworks.functions.times import DAY, time_bucket_index


def compute_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
) -> DataFrame:
    """Replace the `sums` and `minima` columns with their inclusive running sum or minimum.

    `block` splits each key's rows into blocks and must be non-decreasing along `order`. A task
    sorts only one block at a time, and earlier blocks contribute through per-block aggregates.
    Keys must not be null.
    """
    with_block = df.withColumn("_block", block)
    agg_fns = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(minima, F.min)}
    start = Window.unboundedPreceding
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(start, -1)
    )
    within_block = (
        Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(start, 0)
    )

    block_aggs = with_block.groupBy(*keys, "_block").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
    )
    prefix_aggs = block_aggs.select(
        *keys,
        "_block",
        *(
            agg_fn(name).over(preceding_blocks).alias(f"_{name}")
            for name, agg_fn in agg_fns.items()
        ),
    )
    running_aggs = {
        name: F.sum(name).over(within_block) + F.coalesce(f"_{name}", F.lit(0))
        for name in sums
    } | {name: F.least(F.min(name).over(within_block), f"_{name}") for name in minima}
    joined = with_block.join(prefix_aggs, [*keys, "_block"])
    return joined.withColumns(running_aggs).select(*df.columns)


def with_running_sum(
    df: DataFrame, time_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, the running sum of `value` ordered by `time_col`, which must be unique."""
    with_value = df.withColumn(output_col, value.cast("bigint"))
    return compute_running_aggregates(
        with_value, [], time_bucket_index(time_col, DAY), [time_col], sums=[output_col]
    )
