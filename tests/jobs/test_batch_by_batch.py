"""Tests for each job's output, late-data handling and state eviction across micro-batches."""

import logging
from collections import Counter

from pyspark.sql import functions as F

from rillworks.functions.times import MINUTE
from rillworks.jobs import dedup, joins, page_views, unbounded_joins, words
from rillworks.sources.lines import stream_text_folder
from rillworks.streaming.listeners import LifecycleLogger
from rillworks.streaming.tables import LogTable, SnapshotTable
from tests.support.feeding import DAY, collect_sorted_rows


def changes(job, result, batches, *columns) -> list[list[tuple]]:
    """Send each `(inbox, line)` as a micro-batch and return the new result rows per batch."""
    previous_rows, added_per_batch = Counter(), []
    with job:
        for inbox, line in batches:
            inbox.send(line.replace("@", f"{DAY} "))
            job.catch_up()
            current_rows = Counter(collect_sorted_rows(result.read(), *columns))
            added_per_batch.append(list((current_rows - previous_rows).elements()))
            previous_rows = current_rows
    return added_per_batch


def remembered(job, state_name: str, schema: str) -> list[tuple]:
    return collect_sorted_rows(
        SnapshotTable(job.checkpoint / state_name, schema).read()
    )


def assert_batch_results(
    job, result, inbox, steps: list[tuple[str, list]], *columns
) -> None:
    actual = changes(job, result, [(inbox, line) for line, _ in steps], *columns)
    assert actual == [rows for _, rows in steps]


def test_window_is_emitted_once_when_watermark_reaches_its_end(live_job, inbox):
    windows = page_views.append_closed_window_views(live_job, inbox.stream())
    steps = [
        ("@10:00:59,tea", []),
        ("@10:01:59,tea", []),
        # Behind the watermark, but its window is still open.
        ("@10:00:10,jam", []),
        ("@10:02:00,tea", [("10:00:00", 2, 2)]),
        ("@10:00:30,late", []),
        ("@10:08:00,tea", [("10:01:00", 1, 1), ("10:02:00", 1, 1)]),
    ]
    assert_batch_results(live_job, windows, inbox, steps, "window_start", "pv", "uv")
    assert collect_sorted_rows(page_views.read_open_windows(live_job)) == [
        ("10:08:00", "10:09:00", 1)
    ]


def test_upsert_without_watermark_updates_any_window_and_writes_only_changes(
    live_job, inbox
):
    windows = page_views.upsert_window_views(live_job, inbox.stream())
    steps = [
        ("@10:01:00,tea", [("10:00:00", 1, 1)]),
        ("@18:02:30,jam", [("18:02:00", 1, 1)]),
        ("never,jam", []),
        (f"{DAY}T18:00:00+08:00,jam", [("10:00:00", 2, 2)]),
    ]
    assert_batch_results(live_job, windows, inbox, steps, "window_start", "pv", "uv")
    changelog = LogTable(live_job.output / "windows", "batch_id bigint, pv bigint")
    assert collect_sorted_rows(changelog.read()) == [(0, 1), (1, 1), (3, 2)]


def test_complete_mode_writes_full_result_sorted_by_window(spark, new_job, inbox):
    job = new_job()
    counts = words.count_sliding_words(job, inbox.stream())
    for phrase in (f"b a,{DAY} 10:20:00", f"c,{DAY} 10:04:59"):
        inbox.send(phrase)
        job.run()
    files = sorted(counts.read().inputFiles())
    stored_words = [
        row.word for file in files for row in spark.read.parquet(file).collect()
    ]
    assert stored_words == ["c", "c", "a", "b", "a", "b"]


def test_user_dedup_emits_each_user_once_and_drops_late_visits(live_job, inbox):
    visits = dedup.keep_one_visit_per_user(live_job, inbox.stream())
    steps = [
        ("1,tea,@11:00:00", [("1", "tea")]),
        ("2,on the watermark,@10:59:00", []),
        ("2,just in time,@10:59:01", [("2", "just in time")]),
        ("3,jam,@15:00:00", [("3", "jam")]),
        ("1,back again,@15:00:00", []),
    ]
    assert_batch_results(live_job, visits, inbox, steps, "uid", "word")


def test_visit_dedup_drops_duplicates_and_evicts_expired_state(live_job, inbox):
    visits = dedup.drop_resent_visits(live_job, inbox.stream())
    steps = [
        ("1,tea,@11:00:00", [("1", "11:00:00")]),
        ("1,tea, @11:00:00.000,more", []),
        ("1,tea,@11:01:00", [("1", "11:01:00")]),
        ("1,tea,@11:00:00", []),
    ]
    assert_batch_results(live_job, visits, inbox, steps, "uid", "ts")
    assert remembered(live_job, "remembered", "ts timestamp_ltz") == [("11:01:00",)]


def test_dedup_within_watermark_emits_user_again_after_state_expires(live_job, inbox):
    visits = dedup.keep_first_visit_for_a_while(live_job, inbox.stream())
    steps = [
        ("1,first,@11:00:00", [("first",)]),
        ("1,remembered,@11:01:59", []),
        ("1,still remembered,@11:02:00", []),
        ("1,forgotten,@11:02:01", [("forgotten",)]),
    ]
    assert_batch_results(live_job, visits, inbox, steps, "word")


def test_join_uses_and_logs_watermark_of_slower_feed(
    live_job, inbox, other_inbox, caplog
):
    sexes, ages = inbox, other_inbox
    pairs = joins.pair_person_events(live_job, sexes.stream(), ages.stream())
    steps = [
        (ages, "ada,30,@10:44:00", []),
        (ages, "ada,30,@10:56:00", []),
        (sexes, "ada,female,@10:34:00", [("10:34:00", "10:44:00")]),
        (sexes, "bo,male,@10:43:00", []),
        # The watermark is 10:42:00, and an event exactly at the watermark is late.
        (sexes, "ada,female,@10:42:00", []),
        (sexes, "ada,female,@10:42:01", [("10:42:01", "10:44:00")]),
        (sexes, "ada,female,@10:56:00", [("10:56:00", "10:56:00")]),
        (ages, "ada,30,@10:55:00", []),
    ]
    with caplog.at_level(logging.INFO, "rillworks"):
        actual = changes(live_job, pairs, [step[:2] for step in steps], "ts1", "ts2")
    assert actual == [step[2] for step in steps]

    log_prefix = f"stream join_stream ({live_job.queries[0].id})"
    messages = [
        record.message
        for record in caplog.records
        if record.name.startswith("rillworks")
    ]
    assert (messages[0], messages[-1]) == (
        f"{log_prefix} started",
        f"{log_prefix} ended",
    )
    assert messages[-2].endswith(f"watermark {DAY} 18:55:00 Asia/Shanghai")
    state_rows = remembered(
        live_job, "held_events", "ts1 timestamp_ltz, ts2 timestamp_ltz"
    )
    assert state_rows == [("10:56:00", None), (None, "10:56:00")]


def test_outer_join_emits_unmatched_event_only_after_it_expires(
    live_job, inbox, other_inbox
):
    sexes, ages = inbox, other_inbox
    joined = joins.pair_person_events(
        live_job, sexes.stream(), ages.stream(), how="full"
    )
    steps = [
        (sexes, "ada,female,@10:00:00\nada,female,@10:09:00", []),
        (ages, "ada,30,@09:59:00", []),
        (ages, "ada,30,@10:11:00", [("10:09:00", "10:11:00"), (None, "09:59:00")]),
        # A match at 10:10:00 would already be late, but the watermark has not passed that time.
        (sexes, "bo,male,@11:00:00", []),
        (ages, "cy,30,@11:00:00", [("10:00:00", None)]),
    ]
    actual = changes(live_job, joined, [step[:2] for step in steps], "ts1", "ts2")
    assert actual == [step[2] for step in steps]


def test_join_key_that_becomes_skewed_in_third_batch_is_split_across_tasks(
    live_job, inbox, other_inbox
):
    sexes, ages = inbox, other_inbox
    pairs = joins.pair_person_events(live_job, sexes.stream(), ages.stream())
    skewed_batch = "\n".join(["ada,female,@10:00:00"] * 6_000)
    steps = [
        (ages, "ada,30,@10:05:00"),
        (sexes, "bo,male,@10:00:00"),
        (sexes, skewed_batch),
    ]
    changes(live_job, pairs, steps, "name")
    rows_per_task = [
        count
        for _, count in pairs.read().groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == 6_000 and max(rows_per_task) < 5_500


def test_join_key_skewed_only_in_buffered_state_is_split_across_tasks(
    live_job, inbox, other_inbox
):
    sexes, ages = inbox, other_inbox
    pairs = joins.pair_person_events(live_job, sexes.stream(), ages.stream())
    small_batch = "\n".join(["ada,female,@10:00:00"] * 3_000)
    steps = [(sexes, small_batch), (sexes, small_batch), (ages, "ada,30,@10:05:00")]
    changes(live_job, pairs, steps, "name")
    rows_per_task = [
        count
        for _, count in pairs.read().groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == 6_000 and max(rows_per_task) < 5_500


def test_join_watermark_has_microsecond_precision_and_drops_nothing_in_first_batch(
    live_job, inbox, other_inbox
):
    sexes, ages = inbox, other_inbox
    pairs = joins.pair_person_events(live_job, sexes.stream(), ages.stream())
    steps = [
        (sexes, "ada,female,@10:59:00.000500\nbo,male,1969-12-31 23:55:00", []),
        (
            ages,
            "ada,30,@10:59:00.000500\nbo,30,1970-01-01 00:00:00",
            [("female",), ("male",)],
        ),
        (
            sexes,
            "ada,on it,@10:58:00.000500\nada,after it,@10:58:00.000501",
            [("after it",)],
        ),
    ]
    actual = changes(live_job, pairs, [step[:2] for step in steps], "sex")
    assert actual == [step[2] for step in steps]


def test_each_visit_is_counted_once_as_late_new_or_duplicate(live_job, inbox):
    outcomes = dedup.account_for_user_dedup(live_job, inbox.stream())
    batches = [
        "1,tea,@10:59:00.000500\n2,tea,1970-01-01 00:00:00\n3,tea,1969-12-31 16:00:00",
        "4,on it,@10:58:00.000500\n5,after it,@10:58:00.000501\n2,again,@10:59:00",
    ]
    changes(live_job, outcomes, [(inbox, batch) for batch in batches])
    totals = outcomes.read().groupBy().sum("late_lines", "new_uids", "duplicate_lines")
    assert collect_sorted_rows(totals) == [(1, 4, 1)]


def test_custom_length_windows_close_on_time_before_and_after_epoch(live_job, inbox):
    log = LifecycleLogger(live_job.output / "lifecycle", zone="UTC")
    live_job.add_watcher(log)
    windows = page_views.append_closed_window_views(
        live_job, inbox.stream(), window=7 * MINUTE
    )
    lines = "1969-12-31 23:59:59,tea\n1970-01-01 00:00:00,tea\n1970-01-01 00:08:00,tea"
    expected = [("1969-12-31 23:53:00", 1), ("1970-01-01 00:00:00", 1)]
    assert_batch_results(
        live_job, windows, inbox, [(lines, expected)], "window_start", "pv"
    )
    assert collect_sorted_rows(log.read(), "watermark_local")[0] == (
        "1970-01-01 00:07:00",
    )


def test_hourly_rollup_sums_closed_minutes_when_processing_backlog(
    spark, new_job, inbox
):
    for event_times in (
        ["10:00:10", "10:00:20", "10:30:00"],
        ["10:00:30"],
        ["11:01:00"],
    ):
        inbox.send(*(f"{DAY} {event_time},tea" for event_time in event_times))
    job = new_job()
    backlog = stream_text_folder(spark, str(inbox.folder), files_per_batch=1)
    hours = page_views.roll_up_closed_hours(job, backlog)
    job.run()
    assert collect_sorted_rows(hours.read()) == [("10:00:00", 3, 2, 2, "10:00:00")]


def test_match_with_earlier_event_time_replaces_stored_match(
    live_job, inbox, other_inbox
):
    sexes, ages = inbox, other_inbox
    matches = unbounded_joins.keep_first_answers(
        live_job, sexes.stream(), ages.stream()
    )
    steps = [
        (ages, "ada,31,@10:08:00", []),
        (sexes, "ada,female,@10:00:00", [(31, 1)]),
        (ages, "ada,30,@10:02:00", [(30, 2)]),
    ]
    actual = changes(live_job, matches, [step[:2] for step in steps], "age", "partners")
    assert actual == [step[2] for step in steps] and matches.read().count() == 1
