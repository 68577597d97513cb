"""Schemas for all input types. Stored timestamps are read as UTC instants."""

LINES = "line_id bigint, arrived_at timestamp_ltz, line string"

RECORDS = (
    "record_key binary, record_value binary, topic string, partition_no bigint, "
    "offset_no bigint, record_ts timestamp_ltz, timestamp_type int"
)

COMMITS = (
    "commit_id bigint, group_name string, topic string, partition_no bigint, "
    "next_offset bigint, committed_at timestamp_ltz"
)

PEOPLE = "person_name string, sex string"

BOOKINGS = "account_id bigint, region_code int, val int"

EVENTS = (
    "event_id bigint, ts timestamp_ltz, user_id bigint, event_type string, "
    "value double, props string"
)

BY_TABLE = {
    "text_lines": LINES,
    "word_event_lines": LINES,
    "phrase_lines": LINES,
    "visit_lines": LINES,
    "age_lines": LINES,
    "sex_event_lines": LINES,
    "age_event_lines": LINES,
    "topic_records": RECORDS,
    "offset_commits": COMMITS,
    "people": PEOPLE,
    "region_values": BOOKINGS,
    "region_values_archive": BOOKINGS,
    "events": EVENTS,
}
