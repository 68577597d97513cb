"""Deduplication that scales to heavily duplicated keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rillworks.operators.ranking import earliest_per_key


def get_first_arrivals(
    df: DataFrame, keys: Sequence[str], known: DataFrame
) -> DataFrame:
    """Return the earliest-arriving row for each key that is not already in `known`.

    Each task pre-aggregates to one row per key before the shuffle, which the anti join then reuses.
    """
    first_arrivals = earliest_per_key(df, keys, ["arrived_at", "line_id"])
    return first_arrivals.join(known.select(*keys), list(keys), "left_anti")
