"""Joins between a batch or table and a static lookup table of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.operators.skew import salted_join
from rillworks.session import get_broadcast_threshold

_BYTES_PER_VALUE = 16


def estimate_memory_bytes(rows: DataFrame) -> int:
    """Estimate the uncompressed size, erring high. File sizes are not a reliable proxy."""
    column_sizes = (
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0)).cast("bigint")
        for name in rows.columns
    )
    row_bytes = sum(column_sizes, F.lit(_BYTES_PER_VALUE * len(rows.columns)))
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def _fits_broadcast(rows: DataFrame) -> bool:
    threshold = get_broadcast_threshold(rows.sparkSession)
    return threshold >= 0 and estimate_memory_bytes(rows) <= threshold


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast one side of a non-skewed join if it fits the threshold, else hint sort-merge."""
    return F.broadcast(rows) if _fits_broadcast(rows) else rows.hint("merge")


class Lookup:
    """A lookup table that is sized once and then joined with any number of batches.

    If it fits the session's broadcast threshold, it is broadcast to avoid shuffling the batch.
    Otherwise a shuffle join is used, salting the batch's hot values of the first join key.
    A `stored` lookup whose files exceed the threshold skips the size estimation scan.
    """

    def __init__(self, rows: DataFrame, stored: bool = False):
        self._rows = rows
        too_large = stored and _estimate_file_bytes(rows) > get_broadcast_threshold(
            rows.sparkSession
        )
        self._is_small = not too_large and _fits_broadcast(rows)

    def join(
        self, batch: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join a batch with the lookup table on the shared `keys` columns."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a lookup join cannot keep the lookup's unmatched rows ({how!r})"
            )
        if self._is_small:
            return batch.join(F.broadcast(self._rows), list(keys), how)
        return salted_join(batch, self._rows, keys, how)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with a single-use `Lookup`."""
    return Lookup(lookup).join(rows, keys, how)


def _estimate_file_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
