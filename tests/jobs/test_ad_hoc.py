"""Tests for user-supplied SQL over the feeds in each output mode."""

import pytest
from pyspark.errors import AnalysisException

from rillworks import UnsoundJobError
from rillworks.functions.times import MINUTE
from rillworks.jobs.ad_hoc import join_in_sql, run_sql
from rillworks.jobs.joins import pair_person_events
from rillworks.jobs.words import count_words
from tests.support.feeding import DAY, collect_sorted_rows

VIEWS_PER_MINUTE_SQL = """
    SELECT window(event_time, '1 minute').start AS minute, count(*) AS pv
    FROM word_event_lines
    GROUP BY window(event_time, '1 minute')
"""

PAIRS_SQL = """
    SELECT sex, age
    FROM sex_event_lines AS sexes JOIN age_event_lines AS ages
        ON sexes.name = ages.name AND ts2 >= ts1 AND ts2 <= ts1 + INTERVAL 10 MINUTES
"""


def run_with_late_event(job, inbox, **options):
    result = run_sql(job, {"word_event_lines": inbox.stream()}, delay=MINUTE, **options)
    for event_times in (["10:00:10", "10:30:00"], ["10:00:20", "10:30:30"]):
        inbox.send(*(f"{DAY} {event_time},tea" for event_time in event_times))
        job.run()
    return collect_sorted_rows(result.read())


@pytest.mark.parametrize(
    "options, expected",
    [
        ({"mode": "append"}, [("10:00:00", 1)]),
        ({"mode": "update"}, [("10:00:00", 1), ("10:30:00", 1), ("10:30:00", 2)]),
        ({"mode": "update", "keys": ["minute"]}, [("10:00:00", 1), ("10:30:00", 2)]),
        ({"mode": "complete"}, [("10:00:00", 2), ("10:30:00", 2)]),
    ],
    ids=["appended", "logged", "upserted", "complete"],
)
def test_only_complete_mode_counts_late_events(new_job, inbox, options, expected):
    job = new_job(malformed="skip")
    assert (
        run_with_late_event(job, inbox, statement=VIEWS_PER_MINUTE_SQL, **options)
        == expected
    )


def test_stateless_query_keeps_late_events_despite_watermark(new_job, inbox):
    statement = "SELECT word FROM word_event_lines"
    assert run_with_late_event(new_job(), inbox, statement=statement) == [("tea",)] * 4


def test_update_mode_rejects_order_by(new_job, inbox):
    statement = f"{VIEWS_PER_MINUTE_SQL} ORDER BY 1"
    with pytest.raises(UnsoundJobError, match="Sorting is not supported"):
        run_with_late_event(new_job(), inbox, statement=statement, mode="update")


def test_run_sql_supports_raw_lines_lookup_table_and_literal_rows(
    spark, new_job, inbox
):
    people = spark.createDataFrame(
        [("ada", "female")], "person_name string, sex string"
    )
    statement = """
        SELECT sex, count(*) AS callers
        FROM calls
        LEFT JOIN (SELECT * FROM people UNION ALL SELECT 'bo', 'male') known ON line = person_name
        GROUP BY 1
    """
    job = new_job()
    feeds = {"calls": inbox.send("ada", "ada", "bo", "cy").stream()}
    result = run_sql(job, feeds, statement=statement, mode="complete", people=people)
    job.run()
    assert collect_sorted_rows(result.read()) == [("female", 2), ("male", 1), (None, 1)]
    assert not spark.catalog.tableExists("calls") and not spark.catalog.tableExists(
        "people"
    )


def test_count_words_replaces_existing_view_but_run_sql_raises(spark, new_job, inbox):
    for _ in range(2):
        count_words(new_job(), inbox.stream(), view="shared_lines")
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        run_sql(
            new_job(), {"shared_lines": inbox.stream()}, statement="TABLE shared_lines"
        )
    assert spark.table("shared_lines").isStreaming


def ready_made_join(job, feeds, **_):
    return pair_person_events(job, *feeds.values())


@pytest.mark.parametrize("define", [run_sql, join_in_sql, ready_made_join])
def test_sql_join_matches_built_in_join(new_job, inbox, other_inbox, define):
    batches = [
        (["ada,waits,10:00:00", "bo,alone,10:03:00"], ["bo,1,10:02:00"]),
        (
            ["bo,late,10:01:00", "bo,on time,10:01:01"],
            ["ada,2,10:10:00", "ada,3,10:10:01"],
        ),
    ]
    for batch in batches:
        for feed, lines in zip((inbox, other_inbox), batch):
            feed.send(*(line.replace(",10:", f",{DAY} 10:") for line in lines))
        feeds = {
            "sex_event_lines": inbox.stream(),
            "age_event_lines": other_inbox.stream(),
        }
        job = new_job()
        pairs = define(job, feeds, statement=PAIRS_SQL, delay=MINUTE)
        job.run()
    assert collect_sorted_rows(pairs.read(), "sex", "age") == [
        ("on time", 1),
        ("waits", 2),
    ]


def test_join_in_sql_requires_append_mode_and_unique_view_names(new_job, inbox):
    feeds = dict.fromkeys(["sex_event_lines", "age_event_lines"], inbox.stream())
    with pytest.raises(UnsoundJobError, match="only append"):
        join_in_sql(new_job(), feeds, statement=PAIRS_SQL, mode="update")
    with pytest.raises(ValueError, match="view name"):
        join_in_sql(new_job(), feeds, statement=PAIRS_SQL, views=["same", "same"])
