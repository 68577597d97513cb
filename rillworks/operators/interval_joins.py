"""Stream-stream interval joins on a key and a bounded time range.

Joining on the key alone would compare all rows of a key with each other in a single task. Instead,
time is bucketed and hot keys are salted, and each row is replicated to every time bucket and salt
bucket that could contain a match.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillworks.functions.times import SECOND, floor_divide, micros, moved
from rillworks.operators.matches import with_matches
from rillworks.operators.skew import (
    HotKeys,
    assign_salt,
    find_hot_keys_per_table,
    is_hot_key,
    get_salt_bucket_count,
    explode_replica_ids,
)
from rillworks.operators.windows import has_watermark
from rillworks.session import get_shuffle_task_count

# Wider time buckets mean fewer replicas but more comparisons, a good trade except for hot keys.
_INTERVALS_PER_BUCKET = 4

# The (left, right) equi-join columns of the replicated rows.
_JOIN_KEY_PAIRS = (
    ("_left_key", "_right_key"),
    ("_left_slot", "_right_slot"),
    ("_left_lane", "_right_partner_lane"),
    ("_left_partner_lane", "_right_lane"),
)


def require_bound(within: timedelta | None) -> None:
    if within is None or within < timedelta(0):
        raise ValueError("an interval join needs a time bound that is not negative")


@dataclass(frozen=True)
class JoinSide:
    """One input of a join: its DataFrame, event-time column and hot keys.

    The hot keys determine the join's state layout, so they must not change when a stream resumes.
    """

    rows: DataFrame
    time: str
    hot: HotKeys = field(default_factory=dict)

    def share_of(self, events: DataFrame) -> DataFrame:
        """Select this side's rows and columns from a table containing both sides' events."""
        return events.dropna(subset=[self.time]).select(*self.rows.columns)

    def keeps_rows_forever(self) -> bool:
        return self.rows.isStreaming and not has_watermark(self.rows, self.time)


@dataclass(frozen=True)
class IntervalJoin:
    """Joins rows on `key` where the right time is 0 to `within` after the left time, inclusive.

    Non-key column names must differ between the sides. Rows with a null event time are dropped.
    With watermarks on both sides, a row is evicted from state once it can no longer match.
    """

    left: JoinSide
    right: JoinSide
    key: str
    within: timedelta

    def __post_init__(self):
        require_bound(self.within)

    @property
    def schema(self) -> StructType:
        """The output schema: the join key, followed by the remaining left and right columns."""
        left = self.left.rows.schema
        right = self.right.rows.schema
        non_key_fields = [
            column for column in (*left, *right) if column.name != self.key
        ]
        return StructType([left[self.key], *non_key_fields])

    def pairs(
        self, unbounded_state: bool = False, also_equal: Sequence[tuple[str, str]] = ()
    ) -> DataFrame:
        """Return the matching pairs. Without watermarks, streaming state grows without bound.

        `also_equal` lists additional (left, right) equi-join columns.
        """
        state_is_bounded = not (
            self.left.keeps_rows_forever() or self.right.keeps_rows_forever()
        )
        if not (state_is_bounded or unbounded_state):
            raise ValueError(
                "a join without watermarks never forgets; pass unbounded_state=True"
            )
        # Each pair is matched in the time bucket of its left row.
        left = self._copies(self.left, self.right, "_left", look_back=timedelta(0))
        right = self._copies(self.right, self.left, "_right", look_back=self.within)
        key_pairs = [*_JOIN_KEY_PAIRS, *also_equal]
        if (self.left.hot or self.right.hot) and not left.isStreaming:
            # Spark would size partitions by their input, ignoring the join fan-out of hot keys.
            num_tasks = get_shuffle_task_count(left.sparkSession)
            left = left.repartition(
                num_tasks, *(left_key for left_key, _ in key_pairs)
            ).hint("merge")
            right = right.repartition(
                num_tasks, *(right_key for _, right_key in key_pairs)
            )

        left_ts = F.col(self.left.time)
        right_ts = F.col(self.right.time)
        keys_match = F.expr(" AND ".join(map(" = ".join, key_pairs)))
        joined = left.join(
            right, [keys_match, right_ts >= left_ts, right_ts <= left_ts + self.within]
        )
        return joined.withColumnRenamed("_left_key", self.key).select(
            *self.schema.names
        )

    def _copies(
        self, side: JoinSide, other: JoinSide, prefix: str, look_back: timedelta
    ) -> DataFrame:
        """Replicate rows to the other side's salt buckets, per time bucket within `look_back`."""
        interval = micros(max(self.within, SECOND))
        is_hot = is_hot_key(self.key, {**side.hot, **other.hot})
        bucket_size = F.when(is_hot, interval).otherwise(
            _INTERVALS_PER_BUCKET * interval
        )
        ts_micros = F.unix_micros(side.time)
        num_salts = get_salt_bucket_count(self.key, other.hot)
        time_bucket = floor_divide(ts_micros, bucket_size)
        num_buckets = (
            time_bucket - floor_divide(ts_micros - micros(look_back), bucket_size) + 1
        )

        count_col = f"{prefix}_copies"
        replica_id_col = f"{prefix}_copy_no"
        salted = side.rows.withColumns(
            {
                f"{prefix}_lane": assign_salt(side.rows, self.key, side.hot),
                count_col: num_buckets * num_salts,
            }
        )
        bucket_cols = {
            f"{prefix}_slot": time_bucket - F.floor(F.col(replica_id_col) / num_salts),
            f"{prefix}_partner_lane": (F.col(replica_id_col) % num_salts).cast("int"),
        }
        replicated = salted.withColumn(
            replica_id_col, explode_replica_ids(F.col(count_col))
        ).withColumns(bucket_cols)
        return replicated.withColumnRenamed(self.key, f"{prefix}_key")


class IncrementalJoin:
    """One increment of a join of two growing tables: the new rows plus each side's existing rows.

    Hot keys are detected from these rows on every increment, so a key is salted as soon as it
    becomes hot. Pass precomputed left and right hot keys as `hot` to skip detection.
    """

    def __init__(
        self,
        new_join: IntervalJoin,
        old_left: DataFrame,
        old_right: DataFrame,
        hot: Sequence[HotKeys] | None = None,
    ):
        self._new = new_join
        self._old_left = old_left
        self._old_right = old_right
        self._all_left = new_join.left.rows.unionByName(old_left)
        self._all_right = new_join.right.rows.unionByName(old_right)
        self._hot = hot or find_hot_keys_per_table(
            [self._all_left, self._all_right], new_join.key
        )

    def new_pairs(self) -> DataFrame:
        """Return the matches in which at least one row is new. Two old rows are never compared."""
        new_join, (hot_left, hot_right) = self._new, self._hot
        left_df = new_join.left.rows.selectExpr("*", "false AS _old").unionByName(
            self._old_left.selectExpr("*", "true AS _old")
        )
        right_df = new_join.right.rows.selectExpr(
            "*", "explode(array(false, true)) AS _for_old"
        )
        right_df = right_df.unionByName(
            self._old_right.selectExpr("*", "false AS _for_old")
        )
        sides = JoinSide(left_df, new_join.left.time, hot_left), JoinSide(
            right_df, new_join.right.time, hot_right
        )
        pairs = IntervalJoin(*sides, new_join.key, new_join.within).pairs(
            also_equal=[("_old", "_for_old")]
        )
        return pairs.drop("_old", "_for_old")

    def unmatched_left(self, condition: Column) -> DataFrame:
        """Return the unmatched left rows that satisfy `condition`."""
        left, right = self._new.left, self._new.right
        candidates = self._all_left.where(condition)
        return self._unmatched(
            candidates, F.col(left.time), self._all_right, right.time
        )

    def unmatched_right(self, condition: Column) -> DataFrame:
        """Return the unmatched right rows that satisfy `condition`."""
        left, right = self._new.left, self._new.right
        start = moved(right.time, -self._new.within)
        return self._unmatched(
            self._all_right.where(condition), start, self._all_left, left.time
        )

    def _unmatched(
        self, df: DataFrame, start: Column, other_df: DataFrame, time_col: str
    ) -> DataFrame:
        """Find unmatched rows using running counts, to avoid materializing or shuffling pairs."""
        probe_df = df.withColumn("_since", start)
        new_join = self._new
        hot_keys = self._hot[0] | self._hot[1]
        match_counts = with_matches(
            probe_df,
            "_since",
            other_df,
            time_col,
            [new_join.key],
            new_join.within,
            hot=hot_keys,
        )
        return match_counts.where("partners = 0").select(*df.columns)
