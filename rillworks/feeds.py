"""Line format definitions for the comma-separated feeds."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillworks.functions.text import parse_int, trim_blanks
from rillworks.functions.times import parse_loose_time, parse_time
from rillworks.operators.parsing import Field, LineFormat


def _time(name: str) -> Field:
    return Field(name, parse_time, fault="bad_time")


_AGE = Field("age", parse_int, fault="bad_age")
_TRIMMED_WORD = Field("word", trim_blanks)

# Page view events for a word.
WORD_EVENTS = LineFormat(
    "word_event_lines",
    (_time("event_time"), _TRIMMED_WORD),
    time="event_time",
    exact=True,
)

# Lenient variant: accepts more timestamp formats, and an unparseable one is null, not an error.
LOOSE_WORD_EVENTS = LineFormat(
    "word_event_lines",
    (Field("event_time", parse_loose_time), _TRIMMED_WORD),
    time="event_time",
    exact=True,
)

# Space-separated words with an event timestamp.
PHRASES = LineFormat("phrase_lines", (Field("words"), _time("ts")), time="ts")

# A user's visit to a word.
VISITS = LineFormat(
    "visit_lines", (Field("uid"), Field("word"), _time("ts")), time="ts", sender="uid"
)

# Self-reported demographic attributes.
AGES = LineFormat("age_lines", (Field("name"), _AGE), sender="name")
SEX_EVENTS = LineFormat(
    "sex_event_lines",
    (Field("name"), Field("sex"), _time("ts1")),
    time="ts1",
    sender="name",
)
AGE_EVENTS = LineFormat(
    "age_event_lines", (Field("name"), _AGE, _time("ts2")), time="ts2", sender="name"
)

FORMATS = {
    line_format.feed: line_format
    for line_format in (WORD_EVENTS, PHRASES, VISITS, AGES, SEX_EVENTS, AGE_EVENTS)
}


def format_of(feed: str) -> LineFormat:
    if feed not in FORMATS:
        raise ValueError(
            f"unknown feed {feed!r}; the known ones are {', '.join(FORMATS)}"
        )
    return FORMATS[feed]


def with_loose_time(line_format: LineFormat) -> LineFormat:
    """Return a copy of the format that parses its event time leniently."""
    if line_format.time is None:
        raise ValueError(f"the lines of {line_format.feed} have no time")
    return _with_time_parser(parse_loose_time, line_format)


def reject_pre_epoch_times(line_format: LineFormat) -> LineFormat:
    """Return a copy of the format that treats event times before the Unix epoch as invalid."""

    def parse_non_negative_time(text: Column) -> Column:
        timestamp = parse_time(text)
        return F.when(F.unix_micros(timestamp) >= 0, timestamp)

    return _with_time_parser(parse_non_negative_time, line_format)


def _with_time_parser(
    parser: Callable[[Column], Column], line_format: LineFormat
) -> LineFormat:
    fields = (
        replace(field, read=parser) if field.name == line_format.time else field
        for field in line_format.fields
    )
    return replace(line_format, fields=tuple(fields))
