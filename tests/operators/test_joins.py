"""Tests comparing the join operators with nested-loop joins when one key has half the rows."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rillworks.functions.times import SECOND, micros
from rillworks.operators.frames import union_all
from rillworks.operators.interval_joins import IncrementalJoin, IntervalJoin, JoinSide
from rillworks.operators.lookups import Lookup, estimate_memory_bytes, lookup_join
from rillworks.operators.matches import prefilter_by_time, with_matches
from rillworks.operators.skew import assign_salt, find_hot_keys
from rillworks.session import (
    BROADCAST_THRESHOLD,
    get_broadcast_threshold,
    scoped_settings,
)
from tests.support.feeding import get_executed_plan

JOIN_INTERVAL = 30 * SECOND


def generate_events(seed: int, count: int) -> list[tuple]:
    """Return `(key, id, microseconds)` rows spanning the Unix epoch, with ties and duplicates."""
    rng = random.Random(seed)
    keys = ["hot"] * 5 + ["", "a", "b", f"only-{seed}", None]
    events = [
        (
            rng.choice(keys),
            event_id,
            rng.randrange(-40, 40) * 10**7 + rng.choice([-1, 0, 0, 1]),
        )
        for event_id in range(count)
    ]
    return events + events[: count // 4]


LEFT = generate_events(1, 90)
RIGHT = generate_events(2, 70)


def make_events_df(spark, events, side):
    df = spark.createDataFrame(events, f"key string, {side}_id int, micros bigint")
    return df.withColumn(f"{side}_ts", F.timestamp_micros("micros")).drop("micros")


def is_match(left, right, within=JOIN_INTERVAL) -> bool:
    return (
        left[0] is not None
        and left[0] == right[0]
        and 0 <= right[2] - left[2] <= micros(within)
    )


def nested_loop_join(how: str, within: timedelta) -> Counter:
    rows = [(a[0], a[1], b[1]) for a in LEFT for b in RIGHT if is_match(a, b, within)]
    if how in ("left", "full"):
        rows += [
            (*a[:2], None)
            for a in LEFT
            if not any(is_match(a, b, within) for b in RIGHT)
        ]
    if how in ("right", "full"):
        unmatched_right = [
            b for b in RIGHT if not any(is_match(a, b, within) for a in LEFT)
        ]
        rows += [(key, None, right_id) for key, right_id, _ in unmatched_right]
    return Counter(rows)


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
@pytest.mark.parametrize(
    "left_hot, right_hot, within",
    [
        ({}, {}, JOIN_INTERVAL),
        ({"hot": 3, "a": 2}, {"hot": 5, "": 4}, JOIN_INTERVAL),
        ({}, {"hot": 2}, timedelta(0)),
    ],
)
def test_interval_join(spark, how, left_hot, right_hot, within):
    left = JoinSide(make_events_df(spark, LEFT, "left"), "left_ts", left_hot)
    right = JoinSide(make_events_df(spark, RIGHT, "right"), "right_ts", right_hot)
    join = IntervalJoin(left, right, "key", within)
    incremental = IncrementalJoin(join, left.rows.limit(0), right.rows.limit(0))
    unmatched_fns = {
        "left": incremental.unmatched_left,
        "right": incremental.unmatched_right,
    }
    unmatched_dfs = [
        fn(F.lit(True)) for side, fn in unmatched_fns.items() if how in (side, "full")
    ]
    joined_df = union_all([join.pairs(), *unmatched_dfs])

    assert joined_df.columns == ["key", "left_id", "left_ts", "right_id", "right_ts"]
    actual = Counter(
        map(tuple, joined_df.select("key", "left_id", "right_id").collect())
    )
    assert actual == nested_loop_join(how, within)


def test_incremental_join_emits_exactly_the_pairs_with_a_new_row(spark):
    new_left_df = make_events_df(spark, LEFT[:40], "left")
    old_left_df = make_events_df(spark, LEFT[40:], "left")
    new_right_df = make_events_df(spark, RIGHT[:30], "right")
    old_right_df = make_events_df(spark, RIGHT[30:], "right")
    join = IntervalJoin(
        JoinSide(new_left_df, "left_ts"),
        JoinSide(new_right_df, "right_ts"),
        "key",
        JOIN_INTERVAL,
    )
    pairs_df = (
        IncrementalJoin(join, old_left_df, old_right_df)
        .new_pairs()
        .select("key", "left_id", "right_id")
    )
    old_pairs = Counter(
        (a[0], a[1], b[1]) for a in LEFT[40:] for b in RIGHT[30:] if is_match(a, b)
    )
    assert Counter(map(tuple, pairs_df.collect())) + old_pairs == nested_loop_join(
        "inner", JOIN_INTERVAL
    )


def test_pairs_with_same_key_and_timestamp_are_spread_across_partitions(spark):
    hot_events = [("hot", event_id, 0) for event_id in range(60)]
    left, right = (
        JoinSide(make_events_df(spark, hot_events, side), f"{side}_ts", {"hot": 4})
        for side in "ab"
    )
    pairs_df = IntervalJoin(left, right, "key", JOIN_INTERVAL).pairs()
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60 * 60 and max(partition_sizes) < 0.75 * 60 * 60
    assert (
        "Broadcast" not in get_executed_plan(pairs_df)
        and get_executed_plan(pairs_df).count("Exchange") == 2
    )


@pytest.mark.parametrize("hot", [{}, {"hot": 4, "": 4, "only-1": 4}])
def test_with_matches_returns_match_count_and_first_match(spark, hot):
    left_df = make_events_df(spark, LEFT, "left")
    right_df = make_events_df(spark, RIGHT, "right")
    options = {"hot": hot, "first": F.struct("right_ts", "right_id")}
    result_df = with_matches(
        left_df, "left_ts", right_df, "right_ts", ["key"], JOIN_INTERVAL, **options
    )

    expected = Counter()
    for left in LEFT:
        matches = sorted(
            (right[2], right[1]) for right in RIGHT if is_match(left, right)
        )
        expected[left[1], len(matches), matches[0][1] if matches else None] += 1
    actual = result_df.select("left_id", "partners", "first_partner.right_id").collect()
    assert Counter(map(tuple, actual)) == expected


def test_time_prefilter_keeps_all_matching_rows(spark):
    left_df = make_events_df(spark, LEFT, "left")
    right_df = make_events_df(spark, RIGHT, "right")
    filtered_df = prefilter_by_time(
        left_df, "left_ts", right_df, "right_ts", ["key"], JOIN_INTERVAL
    )
    retained_ids = {row.left_id for row in filtered_df.collect()}
    assert (
        {a[1] for a in LEFT if any(is_match(a, b) for b in RIGHT)}
        <= retained_ids
        < {a[1] for a in LEFT}
    )


def skewed_rows(spark):
    """Return a DataFrame with 1/3 of its rows on one key, 5% on another and 10% with a null key."""
    row_id = F.col("id")
    key = (
        F.when(row_id % 3 == 0, "hot")
        .when(row_id % 60 < 5, "warm")
        .when(row_id % 60 < 51, row_id.cast("string"))
    )
    return spark.range(120_000, numPartitions=4).select(key.alias("key"), "id")


def test_salt_bucket_count_is_proportional_to_key_frequency(spark):
    hot_keys = find_hot_keys(skewed_rows(spark), "key", tasks=100)
    assert hot_keys == {
        "hot": pytest.approx(133, rel=0.2),
        "warm": pytest.approx(20, rel=0.3),
    }


def test_salt_buckets_stay_below_average_task_size(spark):
    df = skewed_rows(spark).dropna()
    hot_keys = find_hot_keys(df, "key", tasks=100)
    bucket_sizes_df = (
        df.withColumn("lane", assign_salt(df, "key", hot_keys))
        .groupBy("key", "lane")
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 120_000 / 100


def test_small_input_has_no_hot_keys(spark):
    assert find_hot_keys(spark.range(100).withColumn("key", F.lit("same")), "key") == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_shuffle_lookup_joins_return_same_rows(spark, how):
    df = skewed_rows(spark)
    lookup_rows = [("hot", 1), ("hot", 1), ("7", None), ("absent", 3), (None, 4)]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, found int")

    def compute_checksum(joined_df):
        return joined_df.agg(F.count("id"), F.sum(F.hash(*joined_df.columns))).first()

    broadcast_df = lookup_join(df, lookup_df, ["key"], how)
    with scoped_settings(spark, {BROADCAST_THRESHOLD: "100b"}):
        shuffled_df = lookup_join(df, lookup_df, ["key"], how)
    assert "BroadcastHashJoin" in get_executed_plan(
        broadcast_df
    ) and "Broadcast" not in get_executed_plan(shuffled_df)
    assert (
        compute_checksum(broadcast_df)
        == compute_checksum(shuffled_df)
        == compute_checksum(df.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize(
    "setting, limit", [("-1", -1), ("9", 9), ("64MB", 2**26), ("1g", 2**30)]
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, limit):
    with scoped_settings(spark, {BROADCAST_THRESHOLD: setting}):
        assert get_broadcast_threshold(spark) == limit


def test_lookup_join_rejects_right_outer_join(spark):
    with pytest.raises(ValueError, match="unmatched"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "right")


def test_memory_estimate_uses_uncompressed_size(spark):
    assert (
        estimate_memory_bytes(spark.range(1_000).select(F.lit("x" * 500).alias("text")))
        > 500_000
    )


def test_oversized_stored_lookup_is_not_scanned(spark):
    Lookup(
        spark.range(10**9).select(F.raise_error("read").cast("long").alias("id")),
        stored=True,
    )
