"""Lookup table and event join definitions shared by the people jobs and reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.functions.times import MINUTE
from rillworks.operators.frames import union_all
from rillworks.operators.interval_joins import JoinSide
from rillworks.operators.skew import HotKeys, find_hot_keys

# An age event matches a sex event with the same name if it occurs at most this long after it.
MATCH_INTERVAL = 10 * MINUTE

# Unmatched events use the same schema, with nulls in the other feed's columns.
PAIRS_SCHEMA = (
    "sex_line_id bigint, age_line_id bigint, name string, "
    "sex string, ts1 timestamp_ltz, age int, ts2 timestamp_ltz"
)


def build_people_lookup(people: DataFrame) -> DataFrame:
    """Return `name` and `sex` for rows with a non-null name. Names are not deduplicated."""
    return people.select(F.col("person_name").alias("name"), "sex").dropna(
        subset=["name"]
    )


def listed_sex(people: DataFrame) -> DataFrame:
    """Return one row per name with its minimum `sex` value, or null if it has none."""
    return build_people_lookup(people).groupBy("name").agg(F.min("sex").alias("sex"))


def build_sex_join_side(sex_events: DataFrame) -> JoinSide:
    return JoinSide(
        sex_events.drop("arrived_at").withColumnRenamed("line_id", "sex_line_id"), "ts1"
    )


def build_age_join_side(age_events: DataFrame) -> JoinSide:
    return JoinSide(
        age_events.drop("arrived_at").withColumnRenamed("line_id", "age_line_id"), "ts2"
    )


def extract_names(lines: DataFrame) -> DataFrame:
    """Extract `name` from each line of a person feed, avoiding the cost of validation."""
    return lines.select(F.substring_index("line", ",", 1).alias("name"))


def find_hot_names(*tables: DataFrame) -> HotKeys:
    """Find the hot `name` keys across the union of the given tables."""
    return find_hot_keys(union_all(df.select("name") for df in tables), "name")
