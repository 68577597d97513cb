"""Tests for line parsing. The malformed lines are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException

from rillworks.feeds import AGE_EVENTS, LOOSE_WORD_EVENTS, VISITS, WORD_EVENTS
from rillworks.operators.parsing import validate_lines, malformed, parse_valid_lines
from tests.support.feeding import DAY, collect_sorted_rows

NOON = f"{DAY} 12:00:00"


def make_lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")


def assert_reasons(spark, line_format, expected: dict):
    validated_df = validate_lines(make_lines_df(spark, expected), line_format)
    assert dict(validated_df.select("line", "reason").collect()) == expected


def test_exact_format_ignores_only_trailing_empty_fields(spark):
    expected = {
        f"{NOON},word": None,
        f"{NOON},word,,,": None,
        f"{NOON}, ": None,
        f"{NOON},word,,more": "field_count",
        f"{NOON},": "field_count",
        "": "field_count",
        ",word": "bad_time",
        None: "null_line",
    }
    assert_reasons(spark, WORD_EVENTS, expected)


def test_reason_reports_first_validation_error(spark):
    expected = {
        f",31,{NOON},more": None,
        "ada,old": "field_count",
        "ada,old,soon": "bad_age",
        "ada,31,soon": "bad_time",
    }
    assert_reasons(spark, AGE_EVENTS, expected)


def test_lenient_format_accepts_unparseable_timestamp(spark):
    assert_reasons(spark, LOOSE_WORD_EVENTS, {"soon,word": None, "soon": "field_count"})


def test_trims_only_timestamps_and_words_in_word_events(spark):
    visits_df = parse_valid_lines(make_lines_df(spark, [f" 007, a , {NOON} "]), VISITS)
    events_df = parse_valid_lines(
        make_lines_df(spark, [f" {NOON} ,\t a\xa0 "]), WORD_EVENTS
    )
    assert collect_sorted_rows(visits_df) == [(0, " 007", " a ", "12:00:00")]
    assert collect_sorted_rows(events_df) == [(0, "12:00:00", "a\xa0")]


def test_malformed_lines_are_quarantined_unchanged(spark):
    lines_df = make_lines_df(spark, [f"{NOON},word", " a;b ,, ,"])
    assert collect_sorted_rows(malformed(lines_df, WORD_EVENTS)) == [
        ("word_event_lines", 1, " a;b ,, ,", "field_count")
    ]


def test_strict_parsing_fails_even_if_malformed_line_is_filtered_out(spark):
    events_df = parse_valid_lines(
        make_lines_df(spark, [f"{NOON},word", "soon,other"]), WORD_EVENTS, strict=True
    )
    with pytest.raises(
        SparkRuntimeException, match=r"line 1 of word_event_lines \(bad_time\)"
    ):
        events_df.where("word = 'word'").count()
