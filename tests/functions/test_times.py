from datetime import datetime

from pyspark.sql import functions as F

from rillworks.functions import times

STRICT_CASES = {
    "2024-11-13 10:01:00": datetime(2024, 11, 13, 10, 1),
    "2024-1-3 00:00:00": datetime(2024, 1, 3),
    "\t 2024-02-29 23:59:59.9999999 \x01": datetime(2024, 2, 29, 23, 59, 59, 999999),
    "2024-11-13 10:01:00.5": datetime(2024, 11, 13, 10, 1, 0, 500000),
    "1969-12-31 23:59:59": datetime(1969, 12, 31, 23, 59, 59),
    # This time falls in a DST gap in the session time zone.
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
}

LOOSE_ONLY_CASES = {
    "2024-11-13T10:01:00": datetime(2024, 11, 13, 10, 1),
    "2024-11-13 10:01:00Z": datetime(2024, 11, 13, 10, 1),
    "2024-11-13T10:01:00.25+08:00": datetime(2024, 11, 13, 2, 1, 0, 250000),
    "2024-11-13 23:01:00-03:30": datetime(2024, 11, 14, 2, 31),
    "2024-11-13 10:01": datetime(2024, 11, 13, 10, 1),
    "2024-11-13": datetime(2024, 11, 13),
}

UNPARSEABLE_CASES = [
    *("", "n/a", "now", "epoch", "2024", "2024-11", "10:01:00", "1731492060"),
    *("2024/11/13 10:01:00", "2024-11-13 1:01:00", "\xa02024-11-13 10:01:00"),
    *("2023-02-29 10:01:00", "2024-13-01 10:01:00", "0000-01-01 00:00:00"),
    *("2024-11-13 24:00:00", "2024-11-13 10:60:00", "2024-11-13 10:01:60"),
    *(
        "2024-11-13 10:01:00.",
        "2024-11-13 10:01:00.1234567890",
        "2024-11-13 10:01:00 UTC",
    ),
]


def evaluate_on_texts(spark, texts, column_fn) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_parse_time_accepts_only_strict_format(spark):
    expected = STRICT_CASES | dict.fromkeys([*LOOSE_ONLY_CASES, *UNPARSEABLE_CASES])
    actual = evaluate_on_texts(
        spark, expected, lambda text: times.to_local_time(times.parse_time(text))
    )
    assert actual == expected


def test_parse_loose_time_accepts_multiple_formats(spark):
    expected = STRICT_CASES | LOOSE_ONLY_CASES | dict.fromkeys(UNPARSEABLE_CASES)
    actual = evaluate_on_texts(
        spark, expected, lambda text: times.to_local_time(times.parse_loose_time(text))
    )
    assert actual == expected


def test_floor_time_uses_utc_hours_before_and_after_epoch(spark):
    expected = {
        "2024-11-13 10:00:00": datetime(2024, 11, 13, 10),
        "2024-11-13 10:59:59.999999": datetime(2024, 11, 13, 10),
        "1969-12-31 23:59:59": datetime(1969, 12, 31, 23),
    }

    def floor_to_hour(text):
        return times.to_local_time(times.floor_time(times.parse_time(text), times.HOUR))

    assert evaluate_on_texts(spark, expected, floor_to_hour) == expected


def test_format_local_time_truncates_fractional_seconds(spark):
    def parse_and_format(text):
        return times.format_local_time(times.parse_time(text), times.LOCAL_ZONE)

    expected = {"2024-12-31 16:00:00.999": "2025-01-01 00:00:00", "junk": None}
    assert evaluate_on_texts(spark, expected, parse_and_format) == expected
