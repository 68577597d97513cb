"""Small tables of edge-case rows. All data is synthetic, including the corrupted text.

Timestamps are coarse-grained, so many fall exactly on a window boundary, watermark or join bound.
Each feed is skewed, with a third of its rows on one key. One hour is missing and another contains
only malformed lines. Each event-time feed also has near-epoch timestamps from unset clocks in its
first hour, and lines one microsecond either side of a watermark.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rillworks.sources.schemas import BY_TABLE

_START = datetime(2024, 2, 29, 22)
_HOURS = (0, 1, 3)
_MALFORMED_HOUR = 4
_ROWS_PER_HOUR = 90

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ltz": pa.timestamp("us"),
}

_WORDS = ["hot"] * 5 + [
    "Hot",
    "",
    " pad\t",
    "é",
    "e\u0301",
    "\uffee",
    "😀",
    "a\xa0",
    "x" * 900,
]
_NAMES = ["ada"] * 4 + ["Ada", " ada", "", "007", "7", "bo", "cy", "n" * 300]
_SEXES = ["female", "male", "Male", "other", ""]
_AGES = ["31", "+31", "031", "-1", "0", "999", "2147483647", "-2147483648", "18", "64"]
_INVALID_AGES = [" 31", "31.0", "n/a", "2147483648", "٣١"]
_TEXTS = [
    "",
    " ",
    "   ",
    "a b ",
    " a",
    "a  b",
    "a\tb",
    "?!",
    "-x",
    "x-",
    "a\nb",
    "a " * 400,
]
_TOPICS = ["chat-text", "search-text", "word-events"] * 3 + ["a/b=c %", "007", ""]
_MALFORMED_LINES = [None, "", ",", ",,,", "a;b;c", "uid,word,ts", '"a,b",c', "only"]
_EDGE_CASE_TIMESTAMPS = [
    "2001-01-01 00:00:00",
    "2024-02-29T22:30:00",
    "2024-02-29 22:30:00Z",
    "2024-03-01T06:30:00.5+08:00",
    "2024-02-29 22:30",
    "2024-02-29",
    "2023-02-29 22:30:00",
    "2024-13-01 00:00:00",
    "2024-02-29 24:00:00",
    "2024-02-29 22:30:60",
    "2024-02-29 22:10:10.1234567891",
    " 2024-2-29 22:10:10.123456789\t",
    "2024/02/29 22:30:00",
    "1709245800",
]
_BOUNDARY_LINE_TEMPLATES = {
    "word_event_lines": "{1},{0}",
    "phrase_lines": "{0},{1}",
    "visit_lines": "{0},tea,{1}",
    "sex_event_lines": "{0},other,{1}",
    "age_event_lines": "{0},30,{1}",
}


class _RandomDataGenerator(random.Random):
    def arrivals(self) -> list[datetime]:
        """Generate arrival times clustered at hour boundaries to exercise watermark handling."""
        minutes = [0, 0, 0.5, 1, 2, 5, 9, 10, 20, 40, 48, 49, 50, 54, 55, 58, 59, 59.5]
        return sorted(
            _START + timedelta(hours=hour, minutes=self.choice(minutes))
            for hour in _HOURS
            for _ in range(_ROWS_PER_HOUR)
        )

    def time_text(self, arrival: datetime) -> str:
        if self.random() < 0.1:
            return self.choice(_EDGE_CASE_TIMESTAMPS)
        delay = self.choice(
            [-30, 0, 0, 0.001, 30, 59.999, 60, 60, 90, 120, 300, 600, 660, 7200]
        )
        return (arrival - timedelta(seconds=delay)).isoformat(" ")

    def text(self) -> str:
        if self.random() < 0.3:
            return self.choice(_TEXTS)
        return " ".join(self.choices(_WORDS, k=self.randint(1, 4)))

    def age(self) -> str:
        return self.choice(_INVALID_AGES if self.random() < 0.1 else _AGES)

    def line(self, *fields: str) -> str | None:
        if self.random() < 0.05:
            return self.choice(_MALFORMED_LINES)
        return ",".join(fields) + self.choice([""] * 12 + [",", ",,", ",more"])


def _generate_feed(rng: _RandomDataGenerator, make_line) -> list[tuple]:
    lines = []
    for arrival in rng.arrivals():
        is_duplicate = lines and rng.random() < 0.15
        lines.append(
            (
                arrival,
                rng.choice(lines[-20:])[1] if is_duplicate else make_line(arrival),
            )
        )
    lines += [
        (_START + timedelta(hours=_MALFORMED_HOUR), line) for line in _MALFORMED_LINES
    ]
    ids = rng.sample(range(-50, 2**40), len(lines))
    return [(line_id, *line) for line_id, line in zip(ids, lines)]


def _generate_watermark_boundary_lines(format_line) -> list[tuple]:
    """Build watermark boundary rows, using `format_line(name, event_time)` for each line.

    The first hour sets the watermark to 22:59:30.000500.
    """
    events = [
        (0, "unset", "1970-01-01 00:00:00"),
        (0, "unset", "1970-01-01 00:00:07"),
        (0, "west", "1969-12-31 16:00:00"),
        (0, "ahead", "2024-02-29 23:00:30.000500"),
        (1, "before", "2024-02-29 22:59:30.000499"),
        (1, "on", "2024-02-29 22:59:30.000500"),
        (1, "after", "2024-02-29 22:59:30.000501"),
    ]
    return [
        (
            -100 - index,
            _START + timedelta(hours=hour, minutes=59),
            format_line(name, event_time),
        )
        for index, (hour, name, event_time) in enumerate(events)
    ]


def _generate_device_records(rng: _RandomDataGenerator) -> list[tuple]:
    """Generate shuffled device status records with consecutive offsets and occasional large gaps."""
    modes = ["on"] * 5 + ["off", "On", ""]
    edge_cases = [
        None,
        None,
        None,
        b"",
        b"null",
        b"[]",
        b'{"mode":"on"}',
        b'{"mode":1,"charge":1}',
    ]
    edge_cases += [
        b'{"mode":"on","charge":%s}' % text for text in (b'"1"', b"1.5", b"2147483648")
    ]
    edge_cases += [
        b'{"mode":"\xff","charge":1}',
        b'{"mode":"on","charge":1} x',
        b"{'mode':'on'}",
    ]
    records, offset = [], 0
    for arrival in rng.arrivals():
        offset += rng.choice([1] * 12 + [2**18])
        payload = f'{{"more":[1],"mode":"{rng.choice(modes)}","charge":{rng.randint(-9, 99)}}}'
        value = rng.choice(edge_cases) if rng.random() < 0.3 else payload.encode()
        key = rng.choice([b"gateway"] * 5 + [None, b"", b"\xff", b"\xfe"])
        records.append(
            (key, value, "device-state", rng.choice([0, 0, 0, 1]), offset, arrival, 0)
        )
    return rng.sample(records + records[:30], len(records) + 30)


def _generate_records(rng: _RandomDataGenerator) -> list[tuple]:
    keys = [b"gateway"] * 3 + [None, b"", b"k1", b"k2", b"\xff", b"\xfe"]
    edge_cases = [None, None, b"", b"a\xffb", b"\xe2\x82 c", b"\xed\xa0\x80"]
    records, offsets = [], {}
    for arrival in sorted(rng.arrivals() + rng.arrivals()):
        topic = rng.choice(_TOPICS)
        partition = topic, rng.choice([0, 0, 1, 2])
        last_offset = offsets.get(partition, rng.choice([-1, 60, 2**24 - 9, 2**33]))
        offsets[partition] = last_offset + rng.choice([1, 1, 1, 1, 2, 5, 64, 200])
        text = rng.text()
        if topic == "word-events":
            producer_time = arrival + timedelta(
                seconds=rng.choice([0] * 8 + [60, 61, 10**8])
            )
            text = rng.line(rng.time_text(producer_time), rng.choice(_WORDS)) or ""
        value = rng.choice(edge_cases) if rng.random() < 0.15 else text.encode()
        records.append(
            (rng.choice(keys), value, *partition, offsets[partition], arrival, 0)
        )
    return records + rng.choices(records, k=40) + records[:1] * 60


def _generate_commits(rng: _RandomDataGenerator, records: list[tuple]) -> list[tuple]:
    positions = [record[2:5] for record in records if record[3] != 2] + [
        ("gone", 0, 5)
    ] * 9
    return [
        (
            commit_id,
            rng.choice(["archiver", "archiver", "Archiver", "auditor"]),
            topic,
            partition_no,
            offset + rng.choice([0, 0, 1, 1, 10**6]),
            _START + timedelta(seconds=rng.randrange(3)),
        )
        for commit_id, (topic, partition_no, offset) in enumerate(
            rng.choices(positions, k=90)
        )
    ]


def _generate_bookings(rng: _RandomDataGenerator) -> list[tuple]:
    accounts = [1] * 6 + [None, *range(2, 12)]
    values = [None, 0, -5, 7, 2**31 - 1, -(2**31)]
    return [
        (rng.choice(accounts), rng.choice([10, 20, None]), rng.choice(values))
        for _ in range(50)
    ]


def _events(rng: _RandomDataGenerator) -> list[tuple]:
    times = [None, *(_START + timedelta(hours=2 * step) for step in range(24))]
    users = [1, 1, 2, 3, 4, None]
    event_types = ["click", "click", "purchase", "Click", None]
    events = [
        (
            rng.randrange(99),
            rng.choice(times),
            rng.choice(users),
            rng.choice(event_types),
            1.0,
            "{}",
        )
        for _ in range(200)
    ]
    return events + events[:20]


def _generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    pick = rng.choice
    line = rng.line
    time = rng.time_text
    line_factories = {
        "text_lines": lambda ts: line(rng.text()),
        "word_event_lines": lambda ts: line(time(ts), pick(_WORDS)),
        "phrase_lines": lambda ts: line(rng.text(), time(ts)),
        "visit_lines": lambda ts: line(
            pick([*_NAMES, f"u{ts.minute}"]), pick(_WORDS), time(ts)
        ),
        "age_lines": lambda ts: line(pick(_NAMES), rng.age()),
        "sex_event_lines": lambda ts: line(pick(_NAMES[:-2]), pick(_SEXES), time(ts)),
        "age_event_lines": lambda ts: line(pick(_NAMES), rng.age(), time(ts)),
    }
    people = [
        ("ada", "female"),
        ("ada", "female"),
        ("ada", "Male"),
        ("ada", None),
        ("bo", None),
    ]
    people += [
        ("", "other"),
        (None, "male"),
        ("7", ""),
        ("cy", "male"),
        ("nobody", "male"),
    ]
    records = _generate_records(rng)
    feeds = {
        feed: _generate_feed(rng, make_line)
        for feed, make_line in line_factories.items()
    }
    for feed, template in _BOUNDARY_LINE_TEMPLATES.items():
        feeds[feed] += _generate_watermark_boundary_lines(template.format)
    return feeds | {
        "topic_records": records + _generate_device_records(_RandomDataGenerator(seed)),
        "offset_commits": _generate_commits(rng, records),
        "people": people,
        "region_values": _generate_bookings(rng),
        "region_values_archive": _generate_bookings(rng),
        "events": _events(rng),
    }


def _write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> Path:
    for table, schema_ddl in BY_TABLE.items():
        columns = (column.split() for column in schema_ddl.split(","))
        schema = pa.schema(
            [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
        )
        rows = [dict(zip(schema.names, row)) for row in rows_by_table.get(table, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{table}.parquet")
    return folder


def write_edge_case_tables(folder: Path, seed: int = 1) -> Path:
    return _write_tables(folder, _generate_edge_case_rows(seed))


def write_empty_tables(folder: Path) -> Path:
    return _write_tables(folder, {})
