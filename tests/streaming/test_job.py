"""Tests for job startup, failure and recovery. The malformed lines are synthetic."""

from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from rillworks import Console, Job, UnsoundJobError
from rillworks.functions.times import MINUTE
from rillworks.jobs import dedup, ingest, joins, words
from rillworks.operators.interval_joins import IntervalJoin, JoinSide
from rillworks.operators.windows import with_watermark
from rillworks.streaming import sinks
from rillworks.streaming.batches import foreach_batch
from rillworks.streaming.precheck import Candidate, precheck
from rillworks.streaming.settings import CHAINED_WINDOWS, estimate_state_partitions
from tests.support.feeding import DAY, delete_last_batch_commit, collect_sorted_rows

GOOD, BAD = f"u1,word,{DAY} 10:00:00", "u2;word"


def test_malformed_lines_are_quarantined_exactly_once(spark, new_job, inbox):
    inbox.send(GOOD, BAD)
    for _ in range(2):
        job = new_job()
        visits = ingest.load_visits(job, inbox.stream())
        job.run()
    quarantine_df = spark.read.parquet((job.output / "quarantine_visit_lines").path)
    assert collect_sorted_rows(visits.read(), "uid") == [("u1",)]
    assert collect_sorted_rows(quarantine_df, "line", "reason") == [
        (BAD, "field_count")
    ]


@pytest.mark.parametrize("define", [ingest.load_visits, dedup.keep_one_visit_per_user])
def test_result_quarantine_and_console_share_one_reader(
    spark, new_job, inbox, capsys, define
):
    inbox.send(GOOD, BAD)
    for _ in range(2):
        job = new_job(console=Console())
        result = define(job, inbox.stream())
        job.run()
        delete_last_batch_commit(job)
    [query] = job.queries
    quarantine_df = spark.read.parquet((job.output / "quarantine_visit_lines").path)
    assert (
        len(query.lastProgress.sources) == 1 and ", batch 0" in capsys.readouterr().out
    )
    assert collect_sorted_rows(result.read(), "word") == [
        ("word",)
    ] and collect_sorted_rows(quarantine_df, "line") == [(BAD,)]


def test_precheck_counts_batches_beyond_progress_retention_limit(new_job, inbox):
    template_job = new_job(
        settings={"spark.sql.streaming.numRecentProgressUpdates": "3"}
    )
    input_batches = (inbox.send("a", "b") for _ in range(8))
    report_df = precheck(
        template_job, [Candidate("lines", inbox.stream(), "append")], input_batches
    )
    assert collect_sorted_rows(report_df, "input_rows", "output_rows") == [(16, 16)]


def test_strict_job_fails_on_malformed_line_without_committing_batch(new_job, inbox):
    job = new_job(malformed="fail")
    visits = ingest.load_visits(job, inbox.send(GOOD).stream())
    job.run()
    inbox.send(GOOD).send(GOOD, BAD)
    with pytest.raises(StreamingQueryException, match=BAD):
        job.run()
    assert visits.read().count() == 1


def test_one_failing_stream_stops_the_others(spark, new_job, inbox):
    job = new_job(every=timedelta(0))
    lines_df = inbox.send("a").stream()
    sinks.discard(
        job, "failing", lines_df.select(F.raise_error("planned failure").cast("int"))
    )
    sinks.discard(job, "healthy", lines_df)
    with pytest.raises(StreamingQueryException, match="planned failure"):
        job.run()
    assert not spark.streams.active


def test_rejects_mismatched_output_and_checkpoint(spark, inbox, tmp_path):
    def run_job(output: str, checkpoint: str) -> None:
        job = Job(
            spark, "test", str(tmp_path / output), checkpoint=str(tmp_path / checkpoint)
        )
        words.count_words(job, inbox.stream())
        job.run()

    run_job("output", "progress")
    for mismatched_dirs in [("output", "new progress"), ("new output", "progress")]:
        with pytest.raises(UnsoundJobError, match="doesn't belong"):
            run_job(*mismatched_dirs)


def test_pinned_value_persists_across_runs(new_job):
    assert new_job().pinned("lanes", lambda: {"a": 4}) == {"a": 4}
    assert new_job().pinned("lanes", lambda: {"b": 8}) == {"a": 4}


def test_job_leaves_session_config_unchanged(spark, live_job, inbox):
    ingest.land_lines(live_job, inbox.stream())
    original_conf = spark.conf.getAll
    with live_job:
        assert (
            spark.conf.getAll == original_conf and CHAINED_WINDOWS not in original_conf
        )


def test_batch_recomputation_does_not_corrupt_state(new_job, inbox):
    totals = []

    def clear_cache_and_collect(batch_id, batch_df):
        batch_df.sparkSession.catalog.clearCache()
        totals.append(collect_sorted_rows(batch_df))

    job = new_job()
    counts_df = inbox.stream().groupBy("line").count()
    foreach_batch(job, "counts", clear_cache_and_collect, counts_df, mode="complete")
    for _ in range(2):
        inbox.send("a", "a", "b")
        job.run()
    assert totals == [[("a", 2), ("b", 1)], [("a", 4), ("b", 2)]]


def test_spooled_source_supports_multiple_streams_and_runs(
    spark, new_job, inbox, other_inbox
):
    for source in (inbox, other_inbox):
        job = new_job(every=timedelta(0))
        visits = ingest.load_visits(job, sinks.spool(job, "lines", source.stream()))
        with job:
            source.send(GOOD, BAD)
            job.catch_up()
    assert visits.read().count() == 2
    assert spark.read.parquet((job.output / "quarantine_visit_lines").path).count() == 2


@pytest.mark.parametrize("define", [words.count_words, ingest.land_lines])
@pytest.mark.parametrize("truncate", [True, False])
def test_console_output_respects_truncate_option(
    new_job, inbox, capsys, define, truncate
):
    job = new_job(console=Console(truncate=truncate))
    define(job, inbox.send("w" * 40).stream())
    job.run()
    stdout = capsys.readouterr().out
    assert ", batch 0" in stdout and ("w" * 40 in stdout) != truncate


def test_complete_output_mode_requires_aggregation(new_job, inbox):
    job = new_job()
    sinks.replace(job, "lines", inbox.stream())
    with pytest.raises(UnsoundJobError, match="no streaming aggregations"):
        job.start()


def test_watermark_requires_timestamp_column(inbox):
    with pytest.raises(AnalysisException, match="EVENT_TIME_IS_NOT_ON_TIMESTAMP_TYPE"):
        with_watermark(inbox.stream(), "line", MINUTE)


def test_unbounded_state_allows_inner_join_without_watermarks(
    new_job, inbox, other_inbox
):
    left = JoinSide(inbox.stream().select("line", "arrived_at"), "arrived_at")
    right = JoinSide(
        other_inbox.stream().select("line", F.col("arrived_at").alias("ts")), "ts"
    )
    job = new_job()
    join = IntervalJoin(left, right, "line", MINUTE)
    pairs = sinks.log(job, "pairs", join.pairs(unbounded_state=True))
    for source in (other_inbox, inbox):
        source.send("both", source.folder.name)
        job.run()
    assert collect_sorted_rows(pairs.read(), "line") == [("both",)]


def test_stream_stream_join_requires_watermarks_and_time_bound(new_job, inbox):
    lines_df = inbox.stream()
    left = JoinSide(
        with_watermark(lines_df.select("line", "arrived_at"), "arrived_at", MINUTE),
        "arrived_at",
    )
    right = JoinSide(lines_df.select("line", F.col("arrived_at").alias("ts")), "ts")
    with pytest.raises(ValueError, match="needs a watermark"):
        joins.pair_person_events(new_job(), lines_df, lines_df, how="left", delay=None)
    with pytest.raises(ValueError, match="never forgets"):
        IntervalJoin(left, right, "line", MINUTE).pairs()
    with pytest.raises(ValueError, match="time bound"):
        IntervalJoin(left, right, "line", None)


@pytest.mark.parametrize(
    "input_bytes, cores, partitions",
    [(0, 8, 1), (2**20, 8, 2), (2**28, 8, 8), (2**46, 4000, 32000), (2**42, 2, 1024)],
)
def test_state_partitions_scale_with_input_and_cluster_size(
    input_bytes, cores, partitions
):
    assert estimate_state_partitions(input_bytes, cores) == partitions
