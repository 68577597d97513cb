"""Timestamp parsing, bucketing and formatting. Timestamps without a time zone are read as UTC."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Default time zone for local times in reports and logs.
LOCAL_ZONE = "Asia/Shanghai"

# Regex fragments for `yyyy-[m]m-[d]d hh:mm:ss[.fffffffff]`. Year 0 is not a valid calendar year.
_DATE = r"(?!0000)\d{4}-\d\d?-\d\d?"
_MINUTES = r"\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d{1,9})?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A[\x00-\x20]*+{pattern}[\x00-\x20]*+\z")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _parse_as_utc(text: Column) -> Column:
    # Avoid `timestamp_diff`: it uses the session time zone and shifts times that fall in a DST gap.
    since_epoch = text.try_cast("timestamp_ntz") - _epoch()
    return F.timestamp_micros(F.call_function("div", since_epoch, F.lit(MICROSECOND)))


def parse_time(text: Column) -> Column:
    """Parse `yyyy-[m]m-[d]d hh:mm:ss[.f]`, truncated to microseconds, or return null if invalid."""
    return F.when(
        _matches_pattern(text, f"{_DATE} {_MINUTES}{_SECONDS}"), _parse_as_utc(text)
    )


def parse_loose_time(text: Column) -> Column:
    """Like `parse_time`, but also accept a `T` separator, UTC offset, no seconds or a bare date."""
    is_naive = _matches_pattern(text, f"{_DATE}(?:[ T]{_MINUTES}(?:{_SECONDS})?)?")
    has_offset = _matches_pattern(text, f"{_DATE}[ T]{_MINUTES}{_SECONDS}{_ZONE}")
    return F.when(is_naive, _parse_as_utc(text)).when(
        has_offset, text.try_cast("timestamp_ltz")
    )


def micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def moved(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration. Spark would add days as calendar days in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(duration))


def duration_text(duration: timedelta) -> str:
    """Format a duration as an interval string for `window`, `withWatermark` and triggers."""
    return f"{micros(duration)} microseconds"


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    dividend = dividend.cast("bigint")
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def time_bucket_index(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the time bucket containing `timestamp`, counted from the Unix epoch."""
    return floor_divide(F.unix_micros(timestamp), micros(bucket_size))


def floor_time(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Round a timestamp down to the start of its time bucket."""
    return F.timestamp_micros(
        time_bucket_index(timestamp, bucket_size) * micros(bucket_size)
    )


def batch_hour(arrival_time: Column | str = "arrived_at") -> Column:
    """Return the arrival time truncated to the hour, aliased as `batch_hour`."""
    return floor_time(arrival_time, HOUR).alias("batch_hour")


def to_local_time(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Convert a timestamp to wall-clock time in `zone`, as a `timestamp_ntz`."""
    utc_time = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), _epoch())
    return (
        utc_time
        if zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)
    )


def format_local_time(timestamp: Column | str, zone: str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in `zone`, dropping fractional seconds."""
    return F.substring_index(to_local_time(timestamp, zone).cast("string"), ".", 1)
