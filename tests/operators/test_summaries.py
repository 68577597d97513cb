"""Tests comparing the incremental aggregation operators with batch results computed in Python."""

import random
from collections import Counter
from itertools import accumulate as running
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from rillworks.functions.times import SECOND
from rillworks.operators import frequent, offsets, sessions
from rillworks.operators.ranking import earliest_per_key, latest_per_key, top_n_per_key
from rillworks.operators.running_totals import compute_running_aggregates
from rillworks.operators.windows import TimeWindow, aggregate_windows, row_count
from tests.support.feeding import get_executed_plan, collect_sorted_rows


def make_offset_records(spark, offset_numbers):
    rows = [("topic", 0, offset) for offset in offset_numbers]
    return spark.createDataFrame(
        rows, "topic string, partition_no bigint, offset_no bigint"
    )


@pytest.mark.parametrize(
    "delivered",
    [
        [63],
        [0, 63, 63, 64, 127, 192],
        list(range(2**24 - 70, 2**24 + 70)),
        [5, 2**24 + 5, 2**62],
        random.Random(3).choices(range(2**33, 2**33 + 900), k=600),
    ],
    ids=["single", "block edges", "unbroken", "far apart", "scattered"],
)
def test_summarize_offset_ranges(spark, delivered):
    distinct_offsets = sorted(set(delivered))
    gaps = [
        curr - prev - 1 for prev, curr in pairwise(distinct_offsets) if curr > prev + 1
    ]
    expected_stats = (
        len(distinct_offsets),
        len(delivered),
        len(gaps),
        max(gaps, default=0),
    )
    ranges_df = offsets.summarize_offset_ranges(
        offsets.build_offset_bitmaps(make_offset_records(spark, delivered))
    )
    assert collect_sorted_rows(ranges_df) == [
        ("topic", 0, distinct_offsets[0], distinct_offsets[-1], *expected_stats)
    ]


def test_filters_out_previously_seen_offsets(spark):
    seen_df = offsets.build_offset_bitmaps(make_offset_records(spark, [0, 63, 65]))
    unseen_df = offsets.filter_unseen_records(
        make_offset_records(spark, [0, 1, 1, 63, 64, 65, 900]), seen_df
    )
    assert collect_sorted_rows(unseen_df.distinct(), "offset_no") == [
        (1,),
        (64,),
        (900,),
    ]


def test_sessionization_merges_visits_split_across_batches(spark):
    rng = random.Random(4)
    visits = [
        (rng.choice("uuv"), rng.choice("abc"), 5 * rng.randrange(150))
        for _ in range(150)
    ]
    expected = []
    for uid, word, ts in sorted(visits, key=lambda visit: (visit[0], visit[2])):
        if not expected or expected[-1][0] != uid or ts - expected[-1][1][-1] > 15:
            expected.append((uid, [], set()))
        expected[-1][1].append(ts)
        expected[-1][2].add(word)

    def build_partials(batch):
        df = spark.createDataFrame(batch, "uid string, word string, ts bigint")
        return sessions.build_partial_sessions(
            df.withColumn("ts", F.timestamp_seconds("ts")), gap
        )

    gap = 15 * SECOND
    merged_df = sessions.merge_partial_sessions(
        build_partials(visits[:60]).union(build_partials(visits[60:]))
    )
    result_df = sessions.sessionize(merged_df, gap).withColumns(
        {name: F.unix_seconds(name) for name in ("first_ts", "last_ts")}
    )
    assert collect_sorted_rows(result_df) == [
        (uid, times[0], times[-1], len(times), len(words))
        for uid, times, words in expected
    ]


def test_frequency_summary_stays_within_size_and_error_bounds_across_batches(spark):
    rng, capacity, exact = random.Random(5), 20, Counter()
    summary_df = spark.createDataFrame([], frequent.SUMMARY_SCHEMA)
    for batch_id in range(4):
        # "steady" is never the top word in a batch; it is a heavy hitter only across batches.
        counts = Counter(
            f"{batch_id}-{int(rng.paretovariate(0.5))}" for _ in range(900)
        )
        counts["steady"] = 100
        exact += counts
        batch_df = spark.createDataFrame(counts.items(), "word string, cnt bigint")
        summary_rows = frequent.add_to_summary(summary_df, batch_df, capacity).collect()
        summary_df = spark.createDataFrame(summary_rows, frequent.SUMMARY_SCHEMA)

        assert len(summary_rows) <= capacity + 1 and {
            row.total_words for row in summary_rows
        } == {exact.total()}
        estimated = Counter({row.word: row.cnt for row in summary_rows})
        assert all(
            0 <= exact[word] - estimated[word] <= exact.total() / capacity
            for word in exact
        )
    assert ("steady",) in collect_sorted_rows(
        frequent.get_frequent_words(summary_df, 0.1, capacity), "word"
    )


def test_running_aggregates_carry_across_blocks(spark):
    values = [5, None, 3, 9, None, None, 1, 7]
    df = spark.createDataFrame(
        [(key, i, value or 0, value) for key in "ab" for i, value in enumerate(values)],
        "key string, no int, total bigint, least bigint",
    )
    result_df = compute_running_aggregates(
        df, ["key"], F.floor(F.col("no") / 2), ["no"], ["total"], ["least"]
    )
    totals = running(value or 0 for value in values)
    expected = list(zip(range(8), totals, [5, 5, 3, 3, 3, 3, 1, 1]))
    assert collect_sorted_rows(result_df) == [
        (key, *row) for key in "ab" for row in expected
    ]


def test_ranking_keeps_null_keys_and_limits_before_shuffle(spark):
    rows = [("a", 2, "x"), ("a", 1, None), ("a", 3, "z"), (None, 5, "n")]
    df = spark.createDataFrame(rows, "key string, no int, text string")
    top_df = top_n_per_key(df, ["key"], [F.desc("no")], 2)
    assert get_executed_plan(top_df).count("WindowGroupLimit") == 2
    assert collect_sorted_rows(top_df, "key", "no", "place") == [
        ("a", 2, 2),
        ("a", 3, 1),
        (None, 5, 1),
    ]
    assert collect_sorted_rows(earliest_per_key(df, ["key"], ["no"])) == [
        ("a", 1, None),
        (None, 5, "n"),
    ]
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["no"])) == [
        ("a", 3, "z"),
        (None, 5, "n"),
    ]


@pytest.mark.parametrize("length, slide", [(60, 60), (600, 300), (90, 30)])
def test_window_start_is_inclusive_and_end_is_exclusive(spark, length, slide):
    seconds = range(-600, 600, 15)
    df = spark.createDataFrame([(None,), *zip(seconds)], "ts bigint")
    events_df = df.select(F.timestamp_seconds("ts").alias("ts"))
    window = TimeWindow("ts", length * SECOND, slide * SECOND)
    counts_df = aggregate_windows(events_df, window, row_count("pv"))

    starts = range(-1800, 600, slide)
    expected = Counter(
        start for start in starts for ts in seconds if start <= ts < start + length
    )
    assert (
        dict(counts_df.select(F.unix_seconds("window_start"), "pv").collect())
        == expected
    )
