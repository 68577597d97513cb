"""Hot key detection and salting for skewed joins.

A hot key's rows are distributed across salt buckets, and the other side's rows are replicated to
each bucket. Joining on key and salt still produces every pair exactly once.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rillworks.operators.frames import union_all
from rillworks.session import get_shuffle_task_count

# Maps each hot key value, cast to string, to its number of salt buckets.
HotKeys = Mapping[str, int]

# Join output is quadratic in a key's row count, so even a small share of the rows is worth salting.
_HOT_KEY_FRACTION = 0.01
_MIN_SALT_BUCKETS = 4
_MIN_HOT_KEY_ROWS = 5_000

# Number of keys the sketch tracks per potential hot key.
_TRACKED_PER_HOT_KEY = 20


@dataclass(frozen=True)
class HotKeySketch:
    """A top-k sketch of keys that would overload a task. Can share a scan with other aggregates."""

    tasks: int

    @property
    def _most_hot(self) -> int:
        return max(round(1 / _HOT_KEY_FRACTION), self.tasks)

    def of(self, key: Column) -> Column:
        key_str = key.cast("string")
        top_k = self._most_hot
        sketch_args = F.lit(top_k), F.lit(min(_TRACKED_PER_HOT_KEY * top_k, 1_000_000))
        return F.struct(
            F.count(key_str), F.call_function("approx_top_k", key_str, *sketch_args)
        )

    def hot_keys(self, sketch_row: Row) -> HotKeys:
        total, top_keys = sketch_row
        return {
            value: max(
                _MIN_SALT_BUCKETS,
                math.ceil(_MIN_SALT_BUCKETS * self.tasks * count / total),
            )
            for value, count in top_keys
            if value is not None
            and count >= max(total / self._most_hot, _MIN_HOT_KEY_ROWS)
        }


def find_hot_keys(df: DataFrame, key: str, tasks: int | None = None) -> HotKeys:
    """Return the hot keys, each with enough salt buckets to balance it across `tasks`.

    There are at most about `max(tasks, 100)` hot keys. An approximate sketch is sufficient to
    detect them, because salting affects only a join's data distribution, never its result.
    """
    return find_hot_keys_per_table([df], key, tasks)[0]


def find_hot_keys_per_table(
    tables: Sequence[DataFrame], key: str, tasks: int | None = None
) -> list[HotKeys]:
    """Find the hot keys of several tables in a single pass."""
    sketch = HotKeySketch(tasks or get_shuffle_task_count(tables[0].sparkSession))
    keys_df = union_all(
        df.select(F.col(key).alias(f"key{i}")) for i, df in enumerate(tables)
    )
    sketches = keys_df.agg(*(sketch.of(F.col(name)) for name in keys_df.columns))
    return [sketch.hot_keys(sketch_row) for sketch_row in sketches.first()]


def hot_in_either(one: HotKeys, other: HotKeys) -> HotKeys:
    """Merge two tables' hot keys, taking the larger salt bucket count for each key.

    This is sufficient because a key's share of the union never exceeds its larger per-table share.
    """
    return {
        value: max(one.get(value, 1), other.get(value, 1)) for value in {**one, **other}
    }


def is_hot_key(key: str, hot_keys: HotKeys) -> Column:
    if not hot_keys:
        return F.lit(False)
    return F.coalesce(F.col(key).cast("string").isin(list(hot_keys)), F.lit(False))


def get_salt_bucket_count(key: str, hot_keys: HotKeys) -> Column:
    """Return the number of salt buckets for a row's key, which is 1 unless the key is hot."""
    if not hot_keys:
        return F.lit(1)
    bucket_counts = F.map_from_arrays(
        F.lit(list(hot_keys)), F.lit(list(hot_keys.values()))
    )
    return F.when(
        is_hot_key(key, hot_keys), bucket_counts[F.col(key).cast("string")]
    ).otherwise(1)


def assign_salt(df: DataFrame, key: str, hot_keys: HotKeys) -> Column:
    """Return a salt for each row. Even duplicates are spread out if they span many partitions.

    The salt is deterministic across task retries, so losing an executor cannot drop a match.
    """
    if not hot_keys:
        return F.lit(0)
    return F.pmod(
        F.hash(F.spark_partition_id(), *df.columns),
        get_salt_bucket_count(key, hot_keys),
    )


def explode_replica_ids(num_replicas: Column) -> Column:
    """Replicate each row `num_replicas` times, with replica IDs starting at 0."""
    return F.explode(F.sequence(F.lit(0), num_replicas - 1))


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Sort-merge join on `keys`, salting the values of the first key that are hot in `df`."""
    key = keys[0]
    hot_keys = find_hot_keys(df, key)
    salted = df.withColumn("_lane", assign_salt(df, key, hot_keys))
    replicated = lookup.withColumn(
        "_lane", explode_replica_ids(get_salt_bucket_count(key, hot_keys))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_lane"], how).drop("_lane")
