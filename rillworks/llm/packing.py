"""Bulk-synchronous best-fit bin packing of document pieces into sequences.

Each iteration range-sorts the unassigned pieces together with the gaps (free space) of the open
sequences, by descending size. Assignment then reduces to bracket matching: with gaps as opening
brackets and pieces as closing ones, each piece matches the tightest gap not taken by an earlier
piece. Brackets match by nesting depth, which is a running sum, so each task scans only its own
range. The gaps are then updated for the next iteration.

Only the piece and gap counts per size are collected to the driver, regardless of corpus size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillworks.llm.columns import columns_except, deterministic_uniform
from rillworks.llm.staging import Staging, materialize_result
from rillworks.operators.frames import union_all
from rillworks.operators.running_totals import compute_running_aggregates
from rillworks.session import get_shuffle_task_count

# Predicates for the row types in the state, whose schema is `piece_no, sequence_id, size, offset`.
_IS_UNASSIGNED = "sequence_id IS NULL"
_IS_GAP = "piece_no IS NULL"
_IS_PLACED = "offset IS NOT NULL"


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows into sequences by `length` using best fit, adding `sequence_id` and `offset`.

    Pieces in a sequence are contiguous from offset 0 and total at most `capacity`. Pieces of equal
    length are interchangeable: their order affects placement but not the number of sequences.
    Each row is placed once, including duplicates. Rows whose length is null, below 1 or above
    `capacity` cannot be placed and get nulls. Existing columns with the output names are
    overwritten, and all others are shuffled only once. Empty input produces empty output.
    """
    row = F.struct(*columns_except(pieces, ["sequence_id", "offset"])).alias("row")
    size = F.col("length").cast("long").alias("size")
    row_id = F.monotonically_increasing_id()
    indexed = materialize_result(
        pieces.select(row_id.alias("piece_no"), size, row), "pieces"
    )

    with Staging(pieces.sparkSession, "packing") as staging:
        state = _build_initial_state(
            indexed.where(F.col("size").between(1, capacity)), capacity
        )
        placed, n_opened = [state.where(_IS_PLACED)], 0
        while (counts := _count_sizes(state, capacity))[0].any():
            piece_counts, gap_counts = counts
            n_new = _min_additional_sequences(piece_counts, gap_counts)
            gap_counts[capacity] += n_new
            # Use odd ids to avoid collisions with the even ids of the initial sequences.
            new_sequences = pieces.sparkSession.range(
                n_opened, n_opened + n_new
            ).select(
                (2 * F.col("id") + 1).alias("sequence_id"),
                F.lit(capacity).alias("size"),
            )
            pending = union_all(
                [state.where(f"NOT {_IS_PLACED}").drop("offset"), new_sequences]
            )
            state = staging.table(
                _place_pieces(
                    _match_pieces_to_gaps(pending, piece_counts, gap_counts), capacity
                )
            )
            placed.append(state.where(_IS_PLACED))
            n_opened += n_new
        placements = materialize_result(union_all(placed).drop("size"), "places")
    return indexed.join(placements, "piece_no", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated `ids` and the pieces' `doc_ids` and `offsets` per `sequence_id`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed.where(_IS_PLACED).groupBy("sequence_id").agg(sorted_pieces)
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _build_initial_state(pieces: DataFrame, capacity: int) -> DataFrame:
    """Open a sequence for each piece over half the capacity, since no two can share one."""
    size = F.col("size")
    large = pieces.where(2 * size > capacity).withColumn(
        "sequence_id", 2 * F.col("piece_no")
    )
    return union_all(
        [
            large.select(
                "piece_no", "sequence_id", "size", F.lit(0).cast("long").alias("offset")
            ),
            large.where(size < capacity).select(
                "sequence_id", (capacity - size).alias("size")
            ),
            pieces.where(2 * size <= capacity).select("piece_no", "size"),
        ]
    )


def _count_sizes(state: DataFrame, capacity: int) -> np.ndarray:
    """Return size histograms of the unassigned pieces and of the gaps."""
    counts = np.zeros((2, capacity + 1), np.int64)
    groups = state.where(f"NOT {_IS_PLACED}").groupBy(
        F.expr(_IS_GAP).cast("int"), "size"
    )
    for is_gap, size, count in groups.count().collect():
        counts[is_gap, size] = count
    return counts


def _min_additional_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed for the unassigned pieces.

    Pieces of at least a given size fit only in gaps of at least that size. Those gaps may fall
    short either in total tokens or in the number of such pieces they can hold.
    """
    capacity = len(gap_counts) - 1
    excess_tokens = _reverse_cumsum(
        (piece_counts - gap_counts) * np.arange(capacity + 1)
    ).max()
    n_pieces = _reverse_cumsum(piece_counts)
    n_gaps = _reverse_cumsum(gap_counts)
    count_bounds = (
        -((n_gaps[size::size].sum() - n_pieces[size]) // (capacity // size))
        for size in np.flatnonzero(piece_counts)
    )
    return int(max(0, -(-excess_tokens // capacity), *count_bounds))


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts[::-1])[::-1]


def _match_pieces_to_gaps(
    pending: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Set `sequence_id` and `gap` on each unassigned piece from its best available gap, if any.

    A gap that can hold several of the longest pieces is split into one slot per piece, so short
    pieces don't each need an iteration. Each gap is returned as its slot 0 row.
    """
    shortest, longest = np.flatnonzero(piece_counts)[[0, -1]].tolist()
    size = F.col("size")
    gap = F.col("gap")
    slot = F.col("slot")
    extra_slots = F.greatest(F.floor(gap / longest) - 1, F.lit(0))
    usable_gaps = (
        pending.where(_IS_GAP).where(size >= shortest).withColumnRenamed("size", "gap")
    )
    slots = usable_gaps.withColumn("slot", F.explode(F.sequence(F.lit(0), extra_slots)))
    slots = slots.withColumn(
        "size", F.when(slot == 0, gap - extra_slots * longest).otherwise(longest)
    )

    is_piece = F.col("piece_no").isNotNull().cast("int")
    brackets = union_all([slots, pending.where(_IS_UNASSIGNED)]).withColumns(
        {
            "rank": (2 * (len(gap_counts) - 1 - size) + is_piece).cast("int"),
            "lot": deterministic_uniform("piece_no", "sequence_id", "slot"),
            "depth": (1 - 2 * is_piece).cast("long"),
        }
    )
    # Derive rank bounds from the histograms to balance ranges and spread skewed sizes over several.
    bounds = _rank_bounds(
        piece_counts, gap_counts * (np.arange(len(gap_counts)) >= shortest), longest
    )
    spark = pending.sparkSession
    ranks = pa.table(
        {"rank": range(len(bounds) - 1), "begin": bounds[:-1], "end": bounds[1:]}
    )
    with_bounds = brackets.join(F.broadcast(spark.createDataFrame(ranks)), "rank")
    quantile = F.expr("least(begin + lot * (end - begin), end)")
    block = F.floor(quantile * get_shuffle_task_count(spark))
    with_depth = compute_running_aggregates(
        with_bounds, [], block, ["rank", "lot"], sums=["depth"]
    )

    # At each nesting depth, slots and pieces alternate and each rank appears at most once.
    depth_window = Window.partitionBy(F.col("depth") + is_piece).orderBy("rank")
    match_cols = {
        name: F.coalesce(name, F.lag(name).over(depth_window))
        for name in ("sequence_id", "gap")
    }
    return with_depth.withColumns(match_cols).where(slot.isNull() | (slot == 0))


def _rank_bounds(
    piece_counts: np.ndarray, gap_counts: np.ndarray, longest: int
) -> np.ndarray:
    """Return the cumulative fraction of slots and pieces preceding each rank."""
    sizes = np.arange(len(gap_counts))
    extra_slots = np.maximum(sizes // longest - 1, 0)
    slot_counts = np.bincount(
        sizes - extra_slots * longest, gap_counts, len(gap_counts)
    )
    slot_counts[longest] += extra_slots @ gap_counts
    rank_counts = np.stack([slot_counts, piece_counts], axis=1)[::-1].ravel()
    return np.append(0, np.cumsum(rank_counts)) / rank_counts.sum()


def _place_pieces(matched: DataFrame, capacity: int) -> DataFrame:
    """Place each sequence's new pieces contiguously at the start of its gap, and shrink the gap."""
    is_gap = F.expr(_IS_GAP)
    gap = F.col("gap")
    size = F.col("size")
    # Each unmatched piece gets its own window partition.
    sequence_window = Window.partitionBy(
        F.coalesce("sequence_id", -1 - F.col("piece_no"))
    )
    ordered_window = sequence_window.orderBy(F.col("piece_no").asc_nulls_last())
    filled = (
        F.sum(size).over(ordered_window.rowsBetween(Window.unboundedPreceding, 0))
        - size
    )
    state = matched.withColumn("filled", filled).select(
        "piece_no",
        "sequence_id",
        F.when(is_gap, gap - F.col("filled")).otherwise(size).alias("size"),
        F.when(~is_gap, capacity - gap + F.col("filled")).alias("offset"),
    )
    return state.where(size > 0)
