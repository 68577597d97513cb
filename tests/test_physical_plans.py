"""Physical plan checks for performance problems that small inputs would not reveal."""

import pytest

from rillworks.catalog import PLANS
from rillworks.feeds import VISITS
from rillworks.operators.dedup import get_first_arrivals
from rillworks.operators.parsing import parse_valid_lines
from rillworks.sources.kafka import subscribe
from rillworks.sources.parquet import DataFolder
from tests.support.feeding import get_executed_plan


@pytest.fixture
def data(spark, odd_data):
    return DataFolder(spark, str(odd_data))


def test_topic_filter_is_pushed_down_to_scan(data):
    plan_text = get_executed_plan(subscribe(data.table("topic_records"), "news, sport"))
    assert "PushedFilters: [In(topic, [news,sport])]" in plan_text


def test_field_filter_does_not_reparse_line(data):
    visits_df = parse_valid_lines(data.table("visit_lines"), VISITS).where(
        "uid = '7' AND ts IS NOT NULL"
    )
    assert get_executed_plan(visits_df).count("split(") == 1


@pytest.mark.parametrize("plan", ["topic_offset_audit", "consumer_group_lag"])
def test_offset_reports_prune_key_and_value_columns(spark, odd_data, plan):
    plan_text = get_executed_plan(PLANS[plan](spark, str(odd_data)))
    assert "record_key" not in plan_text and "record_value" not in plan_text


@pytest.mark.parametrize(
    "plan", ["trending_words", "union_region_sum", "topic_offset_audit"]
)
def test_partial_aggregation_precedes_first_shuffle(spark, odd_data, plan):
    plan_text = get_executed_plan(PLANS[plan](spark, str(odd_data)))
    assert (
        "partial_" in plan_text[plan_text.rindex("Exchange") :]
        and "Join" not in plan_text
    )


def test_match_rate_is_computed_without_join(spark, odd_data):
    plan_text = get_executed_plan(PLANS["match_rate_by_window"](spark, str(odd_data)))
    assert (
        "Join" not in plan_text
        and "Cartesian" not in plan_text
        and plan_text.count("Exchange") == 2
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, data):
    visits_df = parse_valid_lines(data.table("visit_lines"), VISITS)
    plan_text = get_executed_plan(
        get_first_arrivals(visits_df, ["uid"], known=visits_df.limit(0))
    )
    assert (
        plan_text.count("Exchange") == 1
        and "partial_min_by" in plan_text[plan_text.index("Exchange") :]
    )
