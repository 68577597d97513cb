"""Input source tests. Stubs capture Spark's options instead of connecting to a broker or socket."""

import json
import os
import time
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from rillworks.jobs.consumers import catch_up_group
from rillworks.jobs.dedup import keep_first_visit_for_a_while
from rillworks.jobs.ingest import land_lines
from rillworks.jobs.topics import publish_to_topic
from rillworks.locations import Location, new_work_folder
from rillworks.session import scoped_settings
from rillworks.sources import schemas
from rillworks.sources.inputs import InputKind, open_input, parse_subscription
from rillworks.sources.lines import records_to_lines, read_text_folder
from tests.support.feeding import DAY, collect_sorted_rows

NOON = datetime.fromisoformat(f"{DAY} 12:00:00").replace(tzinfo=UTC)
LINE_STREAM = InputKind(schemas.LINES, streaming=True)
RECORD_STREAM = InputKind(schemas.RECORDS, streaming=True)

# A sample row and the output schema for each of Spark's built-in sources used here.
RAW_SOURCE_DATA = {
    "kafka": (
        [(None, b"hi", "news", 3, 41, NOON, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp_ltz, timestampType int",
    ),
    "socket": ([("hi", NOON)], "value string, timestamp timestamp_ltz"),
}


@pytest.fixture
def asked(spark, monkeypatch) -> dict:
    captured = {}

    def capture(builder, **options):
        captured.update(options)
        return builder

    for cls in (DataStreamReader, DataStreamWriter):
        monkeypatch.setattr(
            cls, "format", lambda builder, name: capture(builder, format=name)
        )
        monkeypatch.setattr(
            cls, "option", lambda builder, key, value: capture(builder, **{key: value})
        )
        monkeypatch.setattr(cls, "options", capture)
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda _: spark.createDataFrame(*RAW_SOURCE_DATA[captured["format"]]),
    )
    return captured


def test_kafka_uri_sets_brokers_topics_group_and_starting_offsets(spark, asked):
    uri = "kafka://one:9092,two:9093/news,sport?group=readers&start=earliest&per_batch=500"
    records_df = open_input(spark, uri, RECORD_STREAM)
    assert asked == {
        "format": "kafka",
        "kafka.bootstrap.servers": "one:9092,two:9093",
        "subscribe": "news,sport",
        "kafka.group.id": "readers",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert records_df.dtypes == spark.createDataFrame([], schemas.RECORDS).dtypes
    assert collect_sorted_rows(records_df) == [
        (None, b"hi", "news", 3, 41, "12:00:00", 0)
    ]


def test_kafka_source_reads_lines_from_latest_offset_by_default(spark, asked):
    lines_df = open_input(spark, "kafka://one:9092/news", LINE_STREAM)
    assert asked["startingOffsets"] == "latest" and "kafka.group.id" not in asked
    assert collect_sorted_rows(lines_df, "arrived_at", "line") == [("12:00:00", "hi")]


@pytest.mark.parametrize("tail", ["", "/,", "/news?start=middle", "/news?grop=readers"])
def test_rejects_invalid_kafka_uri(tail):
    with pytest.raises(ValueError):
        parse_subscription(f"kafka://one:9092{tail}")


def test_publishing_to_brokers_uses_the_kafka_sink(new_job, inbox, asked):
    assert (
        publish_to_topic(new_job(), inbox.stream(), to_topic="news", to_brokers="one:1")
        is None
    )
    assert (asked["format"], asked["kafka.bootstrap.servers"]) == ("kafka", "one:1")


def test_socket_source_reads_lines_with_arrival_time(spark, asked):
    lines_df = open_input(spark, "socket://feeder:7000", LINE_STREAM)
    connection_options = {"format": "socket", "host": "feeder", "port": 7000}
    assert asked == connection_options | {"includeTimestamp": True, "numPartitions": 1}
    assert collect_sorted_rows(lines_df, "arrived_at", "line") == [("12:00:00", "hi")]


def test_rejects_source_incompatible_with_input_kind(spark):
    with pytest.raises(ValueError, match="cannot supply"):
        open_input(spark, "text:/anywhere", RECORD_STREAM)


def test_text_files_are_ingested_unchanged_exactly_once_across_restarts(
    spark, new_job, inbox
):
    batches = [["", " padded\t", '"quoted",', "x" * 100_000], ["", "😀"], []]
    for batch in batches:
        job = new_job()
        uri = f"text:{inbox.send(*batch).folder}"
        output = land_lines(job, open_input(spark, uri, LINE_STREAM))
        job.run()
    source_df = open_input(spark, uri, InputKind(schemas.LINES))
    assert collect_sorted_rows(output.read(), "line") == sorted(
        (line,) for batch in batches for line in batch
    )
    assert collect_sorted_rows(
        output.read(), "line", "arrived_at"
    ) == collect_sorted_rows(source_df, "line", "arrived_at")
    assert output.read().select("line_id").distinct().count() == 6


@pytest.mark.parametrize("kind", ["text", "parquet"])
def test_new_file_is_ingested_once_regardless_of_age(spark, new_job, tmp_path, kind):
    folder = tmp_path / "files"
    uri = f"text:{folder}" if kind == "text" else str(folder)
    for line, age_days in (("fresh", 0), ("a month old", 30), (None, None)):
        if line:
            existing_files = set(folder.glob("part-*"))
            df = spark.createDataFrame(
                [(age_days, NOON, line)], schemas.LINES
            ).coalesce(1)
            df.select("line" if kind == "text" else "*").write.save(
                str(folder), kind, "append"
            )
            [new_file] = set(folder.glob("part-*")) - existing_files
            os.utime(new_file, (time.time() - 86_400 * age_days,) * 2)
        job = new_job()
        output = land_lines(job, open_input(spark, uri, LINE_STREAM))
        job.run()
    assert collect_sorted_rows(output.read(), "line") == [("a month old",), ("fresh",)]


def test_deduplication_keeps_first_visit_in_text_file(new_job, inbox):
    job = new_job()
    inbox.send(*(f"u1,w{index},{DAY} 10:00:00" for index in range(50)))
    output = keep_first_visit_for_a_while(job, inbox.stream())
    job.run()
    assert collect_sorted_rows(output.read(), "word") == [("w0",)]


def test_line_ids_increase_across_file_partitions_and_arrow_batches(spark, inbox):
    lines = [str(index) if index % 3 else "" for index in range(300)]
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "200",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with scoped_settings(spark, small_partition_conf):
        lines_df = read_text_folder(spark, str(inbox.send(*lines).folder))
        lines_by_id = dict(collect_sorted_rows(lines_df, "line_id", "line"))
        assert list(lines_by_id.values()) == lines
        assert dict(collect_sorted_rows(lines_df, "line_id", "line")) == lines_by_id


def test_line_ids_preserve_offset_order_within_partition(spark):
    records = [
        (None, b"%d" % offset, "news", 3, offset, NOON, 0) for offset in range(20)
    ]
    lines_df = records_to_lines(spark.createDataFrame(records, schemas.RECORDS))
    assert [
        int(line) for _, line in collect_sorted_rows(lines_df, "line_id", "line")
    ] == list(range(20))


def test_consumer_group_resumes_from_committed_offsets(
    spark, new_job, asked, monkeypatch
):
    monkeypatch.setattr("rillworks.jobs.consumers.each_new_record", lambda *_: None)
    commits = [(1, "readers", "news", 0, 90, NOON), (2, "readers", "news", 0, 41, NOON)]
    commits += [(3, "readers", "news", 2, 7, NOON), (4, "others", "news", 1, 5, NOON)]
    options = {
        "brokers": "one:9092",
        "topic": "news",
        "group": "readers",
        "partitions": 3,
    }
    catch_up_group(
        new_job(), spark.createDataFrame(commits, schemas.COMMITS), **options
    )
    assert json.loads(asked["startingOffsets"]) == {"news": {"0": 41, "1": -1, "2": 7}}
    assert asked["kafka.group.id"] == "readers"


def test_work_folders_are_created_under_checkpoint_dir(spark):
    first = new_work_folder(spark, "work")
    second = new_work_folder(spark, "work")
    assert first.path != second.path and first.exists()
    assert first.path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_work_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_folder(SimpleNamespace(sparkContext=context, conf={}), "work")


def test_add_file_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    folder.add_file("note", "first")
    with pytest.raises(FileExistsError):
        folder.add_file("note", "second")
    assert (folder / "note").read_text() == "first"
