"""Bucket sets that share a key so they can be compared without materialising candidate pairs.

Near-duplicates share many keys, so shuffling a set once per key would replicate it many times.
Instead, each key maps to a bucket (the `place` column) identified by the smallest `set_id` with
that key, and each set is shuffled once to each of its few buckets. Sets are identified by `digest`,
and `set_id` is the smallest ID among the documents with that set.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.llm.staging import Staging
from rillworks.session import get_shuffle_task_count

BLOCK_SHINGLES = 2**19

# Fixed overhead added to each set's shingle count, so that blocks of tiny sets are also bounded.
_SHINGLES_PER_SET = 2**10


def assign_buckets(staging: Staging, postings: DataFrame) -> DataFrame:
    """Group `digest, set_id, key` postings into one row per set and bucket, with its `keys`.

    Keys that occur in only one set are dropped.
    """
    key_stats = postings.groupBy("key").agg(
        F.min("set_id").alias("place"), F.count("*").alias("n")
    )
    key_buckets = staging.table(key_stats.where("n > 1").drop("n"))
    by_set_and_bucket = postings.join(key_buckets, "key").groupBy("digest", "place")
    return staging.table(by_set_and_bucket.agg(F.collect_list("key").alias("keys")))


def compare_within_buckets(
    staging: Staging,
    assignments: DataFrame,
    sets: DataFrame,
    compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the output of `compare(sets, left, right)` for every bucket, with bounded task size.

    Oversized buckets are split into blocks of about `block_shingles` shingles, and `compare` is
    called once per block pair. `left` and `right` hold the row indices of the two blocks, and are
    the same object when a block is compared with itself. `sets` must have `digest` and
    `n_shingles` columns.
    """
    members = assignments.join(sets, "digest")
    n_blocks = F.ceil(F.sum(F.col("n_shingles") + _SHINGLES_PER_SET) / block_shingles)
    block_counts = members.groupBy("place").agg(
        F.least(n_blocks, F.count("*")).alias("n_blocks")
    )
    oversized_buckets = staging.table(block_counts.where("n_blocks > 1"))

    n_blocks = F.coalesce("n_blocks", F.lit(1))
    replicated = members.join(oversized_buckets, "place", "left").select(
        *members.columns,
        F.pmod(F.xxhash64("digest"), n_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other"),
    )
    paired = replicated.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )

    def compare_blocks(key: tuple, rows: pa.Table) -> pa.Table:
        _, low, high = (part.as_py() for part in key)
        blocks = rows["block"].to_numpy()
        left = np.flatnonzero(blocks == low)
        return compare(
            rows, left, left if low == high else np.flatnonzero(blocks == high)
        )

    group_cols = "place", "low", "high"
    repartitioned = paired.repartition(
        get_shuffle_task_count(sets.sparkSession), *group_cols
    )
    return repartitioned.groupBy(*group_cols).applyInArrow(compare_blocks, schema)


def merge_labels(labels: np.ndarray, row: int, neighbours: np.ndarray) -> None:
    """Merge the connected components of `row` and `neighbours` in place, under the lowest label."""
    component_labels = np.append(labels[neighbours], labels[row])
    if (min_label := component_labels.min()) != component_labels.max():
        labels[np.isin(labels, component_labels)] = min_label
