"""Tests for job side effects and validation failures. All malformed lines are synthetic."""

import json
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from rillworks.feeds import VISITS
from rillworks.functions.times import MINUTE
from rillworks.jobs import consumers, devices, ingest, page_views, topics
from rillworks.plans import operations
from rillworks.reports.bookings import merge_extract
from rillworks.reports.quarantine import replay_quarantine
from rillworks.reports.traffic import find_stalls
from rillworks.sources import schemas
from rillworks.sources.parquet import stream_parquet
from rillworks.streaming.intake import get_quarantine_table
from rillworks.streaming.listeners import LifecycleLogger
from rillworks.streaming.tables import LogTable
from tests.support.feeding import DAY, collect_sorted_rows

NOON = datetime.fromisoformat(f"{DAY} 12:00:00").replace(tzinfo=UTC)


class FakeTopic:
    """A Parquet directory that simulates a single partition of a broker topic."""

    def __init__(self, spark, directory):
        self._spark, self._path = spark, str(directory)
        directory.mkdir()

    def send(self, values_by_offset: dict[int, str], key: bytes | None = None) -> None:
        records = [
            (key, value.encode(), "news", 0, offset, NOON, 0)
            for offset, value in values_by_offset.items()
        ]
        self._spark.createDataFrame(records, schemas.RECORDS).write.parquet(
            self._path, "append"
        )

    def table(self):
        return self._spark.read.parquet(self._path)

    def stream(self):
        return stream_parquet(self._spark, self._path, schemas.RECORDS)


@pytest.fixture
def topic(spark, tmp_path):
    return FakeTopic(spark, tmp_path / "topic")


def test_strict_load_reports_malformed_line_and_keeps_only_earlier_batches(
    new_job, inbox
):
    job = new_job()
    log = LifecycleLogger(job.output / "lifecycle")
    job.add_watcher(log)
    ages = ingest.load_strictly(job, inbox.send("ada,30").stream(), feed="age_lines")
    job.run()
    inbox.send("bo,40", "cy,old")
    with pytest.raises(StreamingQueryException, match=r"age_lines \(bad_age\): cy,old"):
        job.run()

    assert collect_sorted_rows(ages.read(), "name", "age") == [("ada", 30)]
    failure_by_event = dict(
        collect_sorted_rows(
            log.read().where("event IN ('ended', 'failed')"), "event", "failure"
        )
    )
    assert failure_by_event["ended"] is None and "cy,old" in failure_by_event["failed"]


def test_restart_preserves_existing_ingestion_timestamps(new_job, inbox):
    job = new_job()
    timestamped = ingest.stamp_lines(job, inbox.send("first").stream())
    job.run()
    [first] = collect_sorted_rows(timestamped.read(), "line", "stamped_at")
    inbox.send("second")
    job.run()
    first_after_restart, second = collect_sorted_rows(
        timestamped.read(), "line", "stamped_at"
    )
    assert first_after_restart == first and second[1] > first[1]


def test_scheduled_run_without_new_input_writes_nothing(new_job, inbox):
    inbox.send(f"{DAY} 10:00:00,tea", f"{DAY} 10:05:00,tea")
    listings = []
    for _ in range(2):
        job = new_job()
        windows = page_views.append_windows_of_run(job, inbox.stream(), run_hour=NOON)
        job.run()
        listings.append(sorted((job.output / "windows").names()))
    assert listings[0] == listings[1] and collect_sorted_rows(windows.read()) == [
        ("10:00:00", 1, "12:00:00")
    ]


def test_consumer_group_resumes_from_its_saved_offset(spark, new_job, topic):
    commits = spark.createDataFrame(
        [(1, "readers", "news", 0, 11, NOON)], schemas.COMMITS
    )
    for batch in ({10: "read", 11: "a", 13: "b"}, {11: "a", 13: "b", 14: "c"}):
        topic.send(batch)
        job = new_job()
        consumed = consumers.resume_group(job, topic.stream(), commits, group="readers")
        job.run()
    positions = spark.read.parquet((job.output / "positions").path)
    assert collect_sorted_rows(consumed.read(), "record_value") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert collect_sorted_rows(positions, "next_offset") == [(11,), (14,), (15,)]


def test_consumer_group_handles_out_of_order_files_without_data_loss(
    spark, new_job, topic
):
    commits = spark.createDataFrame(
        [(1, "readers", "news", 0, 1, NOON)], schemas.COMMITS
    )
    for batch in ({5: "e", 6: "f"}, {0: "read", 1: "a", 2: "b", 6: "f"}):
        topic.send(batch)
        job = new_job()
        consumed = consumers.resume_group(job, topic.stream(), commits, group="readers")
        job.run()
    assert collect_sorted_rows(consumed.read(), "offset_no") == [(1,), (2,), (5,), (6,)]


def test_late_record_splits_existing_device_mode_interval(spark, new_job, topic):
    def make_reading(mode: str, charge: int) -> str:
        return json.dumps({"mode": mode, "charge": charge})

    snapshots = []
    for batch in (
        {1: make_reading("on", 9), 4: make_reading("on", 7)},
        {2: "{", 3: make_reading("off", 8)},
    ):
        topic.send(batch, key=b"lamp")
        job = new_job()
        history = devices.track_device_modes(job, topic.stream(), topic="news")
        job.run()
        snapshots.append(
            collect_sorted_rows(
                history.read(), "first_offset", "mode", "readings", "last_charge"
            )
        )
    assert snapshots == [
        [(1, "on", 2, 7)],
        [(1, "on", 1, 9), (3, "off", 1, 8), (4, "on", 1, 7)],
    ]
    quarantine = spark.read.parquet((job.output / "quarantine").path)
    assert collect_sorted_rows(quarantine, "partition_no", "offset_no", "reason") == [
        (0, 2, "undecodable")
    ]


def test_quarantine_replay_recovers_lines_exactly_once_after_crash(
    spark, new_job, inbox, monkeypatch
):
    def load(*lines: str):
        job = new_job()
        ingest.load_feeds(job, {"visit_lines": inbox.send(*lines).stream()})
        job.run()
        return job.output

    output = load(f"1,tea,{DAY} 10:00:00", f"2,tea,{DAY}T18:01:00+08:00", "3,tea,never")
    replay = partial(
        replay_quarantine, spark, output=output.path, feeds=["visit_lines"]
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(LogTable, "rewrite", None)
        replay()
    load(f"4,tea,{DAY}")
    assert collect_sorted_rows(replay(), "ts") == [
        ("00:00:00",),
        ("10:01:00",),
        (None,),
    ]
    assert collect_sorted_rows(replay(), "line", "recovered") == [
        ("3,tea,never", False)
    ]

    visits = spark.read.parquet((output / "visit_lines").path)
    assert collect_sorted_rows(visits, "uid", "word") == [
        ("1", "tea"),
        ("2", "tea"),
        ("4", "tea"),
    ]
    assert collect_sorted_rows(get_quarantine_table(output, VISITS).read(), "line") == [
        ("3,tea,never",)
    ]


@pytest.mark.parametrize(
    "stored_log, expected", [(True, [(8,)]), (False, [(7,), (8,)])]
)
def test_new_consumer_group_skips_only_initial_backlog(
    new_job, topic, stored_log, expected
):
    for batch in ({7: "a"}, {7: "a", 8: "b"}):
        topic.send(batch)
        job = new_job()
        backlog = topic.table() if stored_log else None
        consumed = consumers.tail_topics(
            job, topic.stream(), group="new", backlog=backlog
        )
        job.run()
    assert collect_sorted_rows(consumed.read(), "offset_no") == expected


def test_archive_is_partitioned_by_topic_and_hour(new_job, topic):
    topic.send({1: "a"})
    job = new_job()
    topics.archive_records(job, topic.stream())
    job.run()
    assert (
        job.output / "records" / "batch=0" / "topic=news" / f"hour={DAY}T12"
    ).exists()


def test_future_dated_record_is_quarantined_without_closing_windows(
    spark, new_job, topic
):
    topic.send({1: f"{DAY} 12:00:00,tea", 2: "2031-01-01 00:00:00,tea", 3: "tea"})
    job = new_job()
    windows = topics.count_closed_topic_windows(job, topic.stream())
    job.run()
    quarantine = spark.read.parquet((job.output / "quarantine").path)
    assert windows.read().isEmpty()
    assert collect_sorted_rows(quarantine, "partition_no", "offset_no", "reason") == [
        (0, 2, "future_dated"),
        (0, 3, "field_count"),
    ]


def test_published_messages_have_topic_null_key_and_binary_value(new_job, inbox):
    job = new_job()
    published = topics.publish_to_topic(
        job, inbox.send("é", "").stream(), to_topic="news"
    )
    job.run()
    assert collect_sorted_rows(published.read()) == [
        ("news", None, b""),
        ("news", None, "é".encode()),
    ]


def test_merge_extract_is_idempotent_and_rejects_out_of_order_extracts(spark, tmp_path):
    extract = spark.createDataFrame([(1, None, 5), (1, None, 5)], schemas.BOOKINGS)
    merge = partial(merge_extract, extract, totals=str(tmp_path / "totals"))
    assert collect_sorted_rows(merge(extract_no=1)) == [(None, 1, None, 10, "inserted")]
    assert collect_sorted_rows(merge(extract_no=3)) == [(None, 1, 10, 20, "updated")]
    assert collect_sorted_rows(merge(extract_no=3)) == collect_sorted_rows(
        merge(extract_no=1)
    )
    with pytest.raises(ValueError, match="too late"):
        merge(extract_no=2)


def test_find_stalls_detects_late_starting_stopped_and_empty_feeds(spark):
    def make_feed(*arrival_minutes: int):
        lines = [(minute, NOON + minute * MINUTE, "") for minute in arrival_minutes]
        return spark.createDataFrame(lines, schemas.LINES)

    feeds = {
        "steady": make_feed(*range(60)),
        "brief": make_feed(6, 7),
        "empty": make_feed(),
    }
    assert collect_sorted_rows(
        find_stalls(feeds), "feed", "silent_from", "silent_until"
    ) == [
        ("brief", "12:00:00", "12:06:00"),
        ("brief", "12:07:00", "12:59:00"),
        ("empty", "12:00:00", "12:59:00"),
    ]


def test_precheck_rejects_unsupported_jobs_and_accepts_valid_jobs(spark, odd_data):
    rows = operations.stream_job_precheck(spark, str(odd_data)).collect()
    results = {row.job: row for row in rows}
    expected_errors = {
        "windows_without_watermark": "without watermark",
        "watermark_on_other_column": "without watermark",
        "watermark_after_counting": "without watermark",
        "ordered_updates": "Sorting is not supported",
        "exact_distinct_count": "Distinct aggregations are not supported",
        "join_as_updates": "only in Append",
        "join_as_complete_result": "no streaming aggregations",
        "left_join_without_time_bound": "range condition",
    }
    for name, reason in expected_errors.items():
        result = results.pop(name)
        assert (
            not result.accepted
            and reason in result.reason
            and result.input_rows is None
        )
    assert set(results) == {"closed_windows", "ordered_report", "interval_join"}
    assert all(
        row.accepted and row.input_rows and row.output_rows for row in results.values()
    )


def test_lifecycle_log_records_query_start_progress_and_termination(spark, odd_data):
    entries = (
        operations.stream_lifecycle_log(spark, str(odd_data))
        .orderBy("happened_at")
        .collect()
    )
    first, *batches, last = entries
    assert (first.event, last.event, first.query_id) == (
        "started",
        "ended",
        last.query_id,
    )
    assert {entry.query_name for entry in entries} == {"join_stream"} and len(
        batches
    ) == 4
    assert all(
        batch.input_rows > 0 and batch.processed_rows_per_second > 0
        for batch in batches
    )
    assert [batch.watermark_local for batch in batches[:2]] == [
        None,
        "2024-03-01 06:59:30",
    ]
