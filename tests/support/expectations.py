"""Assertions that compare a plan's output with the result of its reference SQL query."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb

from rillworks.plans.sql import load_plan_sql
from rillworks.sources.schemas import BY_TABLE

Rows = list[dict]


def run_sql(sql: str, data_dir: Path) -> Rows:
    with duckdb.connect() as connection:
        for table in BY_TABLE:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value


def _to_multiset(rows: Rows, without: tuple[str, ...] = ()) -> Counter:
    return Counter(
        tuple(
            (name, _to_hashable(value))
            for name, value in row.items()
            if name not in without
        )
        for row in rows
    )


def assert_rows_equal(
    actual: Rows, expected: Rows, without: tuple[str, ...] = ()
) -> None:
    """Assert that rows, duplicate counts and column order match, ignoring row order."""
    actual_counts = _to_multiset(actual, without)
    expected_counts = _to_multiset(expected, without)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} surplus, such as {extra[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def _assert_uv_close(actual: Rows, expected: Rows) -> None:
    assert_rows_equal(actual, expected, without=("uv",))

    def get_key(row: dict) -> tuple:
        return tuple(value for name, value in row.items() if name != "uv")

    exact_uv = {get_key(row): row["uv"] for row in expected}
    errors = [
        (abs(row["uv"] - exact_uv[get_key(row)]), exact_uv[get_key(row)])
        for row in actual
    ]
    assert all(error <= max(5, 0.3 * uv) for error, uv in errors)
    if len(errors) >= 100:
        assert sum(error / uv for error, uv in errors) / len(errors) <= 0.08


def _assert_one_allowed_visit_per_user(actual: Rows, allowed: Rows) -> None:
    assert sorted(row["uid"] for row in actual) == sorted(
        {row["uid"] for row in allowed}
    )
    assert set(_to_multiset(actual)) <= set(_to_multiset(allowed))


def _assert_frequent_words_found(actual: Rows, all_word_counts: Rows) -> None:
    exact_counts = {row["word"]: row["cnt"] for row in all_word_counts}
    total = sum(exact_counts.values())
    reported = [row["word"] for row in actual]
    assert len(reported) == len(set(reported))
    assert {
        word for word, count in exact_counts.items() if count >= 0.001 * total
    } <= set(reported)
    for row in actual:
        assert row["total_words"] == total
        assert exact_counts[row["word"]] >= 0.00075 * total
        assert 0 <= exact_counts[row["word"]] - row["cnt"] <= 0.00025 * total


def _assert_quantile_ranks_close(actual: Rows, expected: Rows) -> None:
    delays_by_batch = {
        (row["feed"], row["batch_hour"]): row["delays"] for row in expected
    }
    assert sorted((row["feed"], row["batch_hour"]) for row in actual) == sorted(
        delays_by_batch
    )
    for row in actual:
        delays = delays_by_batch[row["feed"], row["batch_hour"]]
        count = len(delays)
        tolerance = 0.001 * len(delays) + 1
        assert row["line_count"] == count and math.isclose(row["max_delay"], delays[-1])
        for percent in (50, 95, 99):
            estimate = row[f"p{percent}_delay"]
            min_rank = bisect_left(delays, estimate) + 1
            max_rank = bisect_right(delays, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percent / 100 * count
                <= max_rank + tolerance
            )


def _assert_timestamps_recent(actual: Rows, expected: Rows) -> None:
    assert_rows_equal(actual, expected, without=("stamped_at",))
    now = datetime.now(UTC).replace(tzinfo=None)
    assert all(now - timedelta(minutes=10) < row["stamped_at"] <= now for row in actual)


def _assert_single_query_id(actual: Rows, expected: Rows) -> None:
    assert_rows_equal(actual, expected, without=("query_id",))
    assert all(
        row["query_id"] and row["query_id"] == actual[0]["query_id"] for row in actual
    )


def _assert_compacted_hours_have_one_file(actual: Rows, expected: Rows) -> None:
    assert_rows_equal(actual, expected, without=("files_written", "files_now"))
    for row in actual:
        assert row["files_written"] >= row["batches"]
        assert row["files_now"] == (1 if row["compacted"] else row["files_written"])
