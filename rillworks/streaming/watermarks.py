"""Explicit watermark tracking for use in sinks.

Spark's built-in watermark is truncated to milliseconds, drops rows silently and is not exposed to
sinks. That is enough to close windows. Jobs that check each record's event time for lateness, or
that list or count late records, save the maximum event times after each batch instead.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillworks.functions.times import micros
from rillworks.locations import Location


@dataclass(frozen=True)
class Watermark:
    """The minimum of the feeds' max event times, minus a delay; unset until every feed has one."""

    greatest_micros: Mapping[str, int | None]
    delay: timedelta

    @property
    def slowest_feeds(self) -> list[str]:
        """The feeds that determine the watermark, including ties; empty if it is unset."""
        max_times = self.greatest_micros
        if None in max_times.values():
            return []
        return [
            feed
            for feed, max_time in max_times.items()
            if max_time == min(max_times.values())
        ]

    @property
    def micros(self) -> int | None:
        """The watermark in microseconds since the Unix epoch."""
        if not self.slowest_feeds:
            return None
        return min(self.greatest_micros.values()) - micros(self.delay)

    @property
    def time(self) -> Column:
        """The watermark as a literal timestamp column, null if unset."""
        return F.timestamp_micros(F.lit(self.micros).cast("bigint"))

    def has_reached(self, timestamp: Column) -> Column:
        """Return whether `timestamp` is at or before the watermark."""
        return F.coalesce(timestamp <= self.time, F.lit(False))

    def has_passed(self, timestamp: Column) -> Column:
        """Return whether `timestamp` is strictly before the watermark."""
        return F.coalesce(timestamp < self.time, F.lit(False))

    def after(self, observed_micros: Mapping[str, int | None]) -> "Watermark":
        """Return the watermark advanced by the observed event times. It never decreases."""
        max_times = {
            feed: max({max_time, observed_micros[feed]} - {None}, default=None)
            for feed, max_time in self.greatest_micros.items()
        }
        return replace(self, greatest_micros=max_times)


class WatermarkTracker:
    """Persists the watermark for a set of feeds across batches and restarts."""

    def __init__(self, location: Location, feeds: Sequence[str], delay: timedelta):
        self._folder = location
        self._initial = Watermark(dict.fromkeys(feeds), delay)
        self._made_in_this_run: list[Location] = []

    def before(self, batch_id: int) -> Watermark:
        """Return the watermark in effect for a batch, as set by earlier batches."""
        prior_ids = [
            saved_id
            for saved_id in self._folder.numbers("batch")
            if saved_id < batch_id
        ]
        if not prior_ids:
            return self._initial
        return self._initial.after(
            json.loads((self._folder / f"batch={prior_ids[-1]}").read_text())
        )

    def note(self, batch_id: int, watermark: Watermark) -> None:
        """Save the watermark at the end of a batch, unless an earlier attempt already saved it."""
        entry = self._folder / f"batch={batch_id}"
        if entry.exists():
            return
        self._folder.add_file(entry.name, json.dumps(watermark.greatest_micros))
        self._made_in_this_run.append(entry)
        # A replayed batch needs the previous entry; older entries are never read.
        if len(self._made_in_this_run) > 2:
            self._made_in_this_run.pop(0).discard()
