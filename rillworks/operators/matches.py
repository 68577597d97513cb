"""Count each row's matches within an interval and find the first, without materializing pairs.

The number of pairs is quadratic in a hot key's row count. Instead, a running total counts the
events from each interval boundary onward, and the difference is the match count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillworks.functions.times import SECOND, floor_divide, micros, time_bucket_index
from rillworks.operators.frames import union_all
from rillworks.operators.running_totals import compute_running_aggregates
from rillworks.operators.skew import HotKeys, is_hot_key, salted_join

# A hot key's events are pre-aggregated by timestamp, then sorted within buckets of this size.
_TIME_BUCKET = SECOND


def with_matches(
    rows: DataFrame,
    start: str,
    events: DataFrame,
    time: str,
    keys: Sequence[str],
    length: timedelta,
    *,
    hot: HotKeys,
    first: Column | None = None,
) -> DataFrame:
    """Add `partners`, the count of same-key events from `start` to `start + length`, inclusive.

    `first_partner` is the minimum of `first` over these events, or null if there are none. `first`
    defaults to the event time, or can be a struct that starts with it. `hot` holds the hot values
    of the first key.
    """
    probe_df = rows.withColumn("_at", F.unix_micros(start))
    candidates = events.dropna(subset=[*keys, time]).select(
        *keys,
        F.unix_micros(time).alias("_at"),
        (F.col(time) if first is None else first).alias("_event"),
    )
    is_hot = is_hot_key(keys[0], hot)
    span_micros = micros(length) + 1
    matches = _match_by_key(
        probe_df.where(~is_hot), candidates.where(~is_hot), keys, span_micros
    )
    if hot:
        hot_matches = _match_by_time_bucket(
            probe_df.where(is_hot), candidates.where(is_hot), keys, span_micros
        )
        matches = matches.unionByName(hot_matches)
    first_match = F.when(F.col("partners") > 0, F.col("_event")).alias("first_partner")
    return matches.select(*rows.columns, "partners", first_match)


def _match_by_key(
    probe_df: DataFrame, candidates: DataFrame, keys: Sequence[str], span_micros: int
) -> DataFrame:
    """Add `partners` and the next `_event` in a single shuffle that sends each key to one task."""
    desc_window = Window.partitionBy(*keys).orderBy(F.desc("_at"))
    from_start = desc_window.rangeBetween(Window.unboundedPreceding, 0)
    after_end = desc_window.rangeBetween(Window.unboundedPreceding, -span_micros)
    match_cols = {
        "partners": F.count("_event").over(from_start)
        - F.count("_event").over(after_end),
        "_event": F.min("_event").over(from_start),
    }
    combined = union_all([probe_df.withColumn("_asks", F.lit(True)), candidates])
    return combined.withColumns(match_cols).where("_asks").drop("_asks")


def _match_by_time_bucket(
    probe_df: DataFrame, candidates: DataFrame, keys: Sequence[str], span_micros: int
) -> DataFrame:
    """Add the same columns as `_match_by_key`, using extra shuffles to split keys across tasks."""
    ts, is_start = F.col("_at"), F.col("_sign") == 1
    bounds = F.array(
        F.struct(ts, F.lit(1).alias("_sign")),
        F.struct((ts + span_micros).alias("_at"), F.lit(-1).alias("_sign")),
    )
    points = (
        union_all(
            [
                probe_df.select(*keys, F.inline(bounds)),
                candidates.withColumn("_sign", F.lit(0)),
            ]
        )
        .groupBy(*keys, "_at", "_sign")
        .agg(F.count("_event").alias("_events"), F.min("_event").alias("_event"))
    )
    reverse_totals = compute_running_aggregates(
        points,
        keys,
        block=-floor_divide(ts, micros(_TIME_BUCKET)),
        order=[ts.desc(), F.abs("_sign")],
        sums=["_events"],
        minima=["_event"],
    )
    intervals = (
        reverse_totals.where(F.col("_sign") != 0)
        .groupBy(*keys, F.when(is_start, ts).otherwise(ts - span_micros).alias("_at"))
        .agg(
            F.sum(F.col("_sign") * F.col("_events")).alias("partners"),
            F.min(F.when(is_start, F.col("_event"))).alias("_event"),
        )
    )
    return salted_join(probe_df, intervals, ["_at", *keys], "inner")


def prefilter_by_time(
    rows: DataFrame,
    time: str,
    other_df: DataFrame,
    other_time: str,
    keys: Sequence[str],
    tolerance: timedelta,
) -> DataFrame:
    """Cheaply filter to a superset of rows within `tolerance` of a same-key row in `other_df`."""
    bucket_size = max(tolerance, SECOND)
    bucket = time_bucket_index(other_time, bucket_size)
    candidate_buckets = other_df.select(
        *keys, F.explode(F.sequence(bucket - 1, bucket + 1)).alias("_slot")
    )
    bucketed = rows.withColumn("_slot", time_bucket_index(time, bucket_size))
    return bucketed.join(
        candidate_buckets.distinct(), [*keys, "_slot"], "left_semi"
    ).select(*rows.columns)
