"""Resample sources to target sizes using entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet each source's target, those that minimise relative entropy to
sampling every document once are `exp(tilt * size)`, capped at the maximum number of copies. The
per-source tilts minimise a convex dual. Upsampling therefore repeats long documents first and
downsampling drops them first, which affects the fewest documents.

All steps are Spark expressions. Even the source list is never collected or held in a single task.
"""

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rillworks.llm.columns import columns_except, deterministic_uniform
from rillworks.llm.staging import Staging, materialize_result
from rillworks.operators.running_totals import compute_running_aggregates
from rillworks.session import get_shuffle_task_count

_MAX_NEWTON_STEPS = 50
_BLOCKS_PER_TASK = 4
_ADDED_COLUMNS = ("source_size", "target", "rate", "copies")


def allocate_by_weight(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Add `target`, allocating `scale` times the total `source_size` in proportion to `weight`.

    Each target is capped at `max_copies` times the source's size, and the excess is redistributed
    to the other sources by weight. Null and negative weights are treated as 0.
    """
    sources = materialize_result(sources, "weighted-sources")
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    limit = max_copies * F.col("source_size")

    def compute_next_level(level: float) -> float:
        """Return the remaining words per unit weight after capping sources saturated at `level`."""
        is_capped = limit <= weight * level
        remaining_words = scale * F.sum("source_size") - F.sum(
            F.when(is_capped, limit).otherwise(0)
        )
        remaining_weight = _exact_sum(F.when(~is_capped, weight), places=18)
        return (
            sources.agg(F.try_divide(remaining_words, remaining_weight)).first()[0]
            or 0.0
        )

    # Newton iterates on a concave piecewise-linear function increase and converge exactly.
    level = 0.0
    while (next_level := compute_next_level(level)) > level:
        level = next_level
    return sources.withColumn("target", F.least(limit, weight * level))


def rank_sources(sources: DataFrame) -> DataFrame:
    """Add a 1-based `rank` to distinct sources, in code-point order with nulls last."""
    order = F.col("source").asc_nulls_last()
    partitioned = sources.repartitionByRange(
        get_shuffle_task_count(sources.sparkSession), order
    )
    with_partition_id = materialize_result(
        partitioned.withColumn("range", F.spark_partition_id()), "ranged-sources"
    )
    unit_counts = with_partition_id.withColumn("rank", F.lit(1))
    return compute_running_aggregates(
        unit_counts, [], F.col("range"), [order], sums=["rank"]
    ).drop("range")


def balance_sources(
    docs: DataFrame,
    target_fn: Callable[[DataFrame], DataFrame],
    max_copies: int,
    seed: int = 0,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add `source_size, target, rate, copies` to rows of `doc_id, source, size`.

    `target_fn` receives each `source` with its `source_size` and returns at most one `target` per
    source; sources without a target get no copies. Sampling rates meet each target within
    `tolerance`, subject to `max_copies`. `copies` is the rate after randomised rounding, such that
    a source's total `copies * size` deviates from its target by at most half a document beyond that
    tolerance. Random draws are derived from `seed`, id and size, so results are reproducible.

    A null source is treated as a separate source. Null and negative sizes are treated as 0, and
    such rows get one copy if their source gets any. Rows with the same id and size, including null
    ids, share a random draw and are rounded together. All rows are preserved. Existing columns with
    the output names are overwritten. Empty input produces empty output.
    """
    if max_copies < 1:
        raise ValueError("max_copies must be at least 1")
    # Wrap the source in a struct to make the join key null-safe.
    key = F.struct("source").alias("key")
    sampling_cols = (
        key,
        _size().alias("size"),
        deterministic_uniform(F.lit(seed), "doc_id", "size").alias("lot"),
    )

    with Staging(docs.sparkSession, "mixing") as staging:
        draws = staging.table(docs.select(*sampling_cols))
        size_counts = staging.table(
            draws.groupBy("key", "size").agg(F.count("*").alias("n"))
        )
        sources = size_counts.groupBy("key.source").agg(
            F.expr("sum(n * size) AS source_size")
        )
        targets = target_fn(sources).select(key, F.col("target").cast("double"))
        tilts = _solve_tilts(staging, size_counts, targets, max_copies, tolerance)
        plan = materialize_result(
            _with_cut_offs(staging, draws, tilts, max_copies), "mix"
        )

    rows = docs.select(
        F.struct(*columns_except(docs, _ADDED_COLUMNS)).alias("row"), *sampling_cols
    )
    with_rates = rows.join(plan, "key", "left").withColumn(
        "rate", _sampling_rate(max_copies)
    )
    round_up = F.when(
        (_rounding_priority() <= F.col("cut_off"))
        | (_rounding_priority() == F.col("closer")),
        1,
    ).otherwise(0)
    copies = (F.floor("rate") + round_up).cast("int").alias("copies")
    return with_rates.select("row.*", "source_size", "target", "rate", copies)


def repeat_rows(balanced: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a 0-based `copy` index."""
    placeholders = F.array_repeat(F.lit(0), F.col("copies"))
    return balanced.withColumn(
        "copy", F.explode(F.transform(placeholders, lambda _, i: i))
    )


def _size() -> Column:
    return F.greatest(F.col("size").cast("long"), F.lit(0))


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("tilt").isNull(), 0.0).otherwise(capped_rate)


def _rounding_priority() -> Column:
    """Return the Pareto sampling priority (lowest rounds up first), or null for an integer rate."""
    prob = F.col("rate") - F.floor("rate")
    draw = F.col("lot")
    numerator = draw * (1 - prob)
    return F.when(prob > 0, numerator / (numerator + prob * (1 - draw)))


def _solve_tilts(
    staging: Staging,
    size_counts: DataFrame,
    targets: DataFrame,
    max_copies: int,
    tolerance: float,
) -> DataFrame:
    """Solve for each source's tilt with Newton's method, using the row count `n` per size.

    The gradient of the dual is the expected sampled size minus the goal, and its Hessian is
    diagonal. The tilt is null for sources with nothing to sample.
    """
    size, goal, tilt, low, high = map(F.col, ("size", "goal", "tilt", "low", "high"))
    n_words = F.col("n") * size
    sources = size_counts.groupBy("key").agg(
        F.sum(n_words).alias("source_size"),
        F.min(F.nullif(size, F.lit(0))).alias("shortest"),
        F.max(size).alias("longest"),
        F.try_divide(_exact_sum(n_words.cast("double") * size), F.sum(n_words)).alias(
            "typical"
        ),
    )
    limit = max_copies * F.col("source_size")
    sources = sources.join(targets, "key", "left").fillna({"target": 0})
    sources = sources.withColumn("goal", F.least("target", limit))

    # Bracket the root with the tilts that give the longest and shortest documents the mean rate.
    log_mean_rate = F.when(goal > 0, F.log(goal / F.col("source_size")))
    bounds = [
        F.try_divide(log_mean_rate, F.col(name)) for name in ("longest", "shortest")
    ]
    saturating_tilt = F.when(goal == limit, log(max_copies + 1) / F.col("shortest"))
    fixed_cols = "key", "source_size", "target", "goal"
    state = sources.select(
        *fixed_cols,
        F.coalesce(
            saturating_tilt, F.try_divide(log_mean_rate, F.col("typical"))
        ).alias("tilt"),
        F.least(*bounds).alias("low"),
        F.greatest(*bounds).alias("high"),
    )

    rate = _sampling_rate(max_copies)
    sampled_size = F.col("taken")
    curvature = F.when(rate < max_copies, rate * n_words * size).otherwise(0.0)
    sums = _exact_sum(rate * n_words).alias("taken"), _exact_sum(curvature).alias(
        "curvature"
    )
    converged = tilt.isNull() | (F.abs(sampled_size - goal) <= tolerance * goal)
    # A Newton step on the log of the sampled size is exact when all documents have equal length.
    step = F.try_divide(
        F.log(F.try_divide(sampled_size, goal)) * sampled_size, F.col("curvature")
    )
    midpoint = F.signum(low) * F.sqrt(low * high)
    in_bounds = (tilt - step > low) & (tilt - step < high)
    for _ in range(_MAX_NEWTON_STEPS):
        by_source = size_counts.join(state, "key").groupBy(
            *fixed_cols, "tilt", "low", "high"
        )
        narrowed = by_source.agg(*sums).withColumns(
            {
                "low": F.when(sampled_size < goal, tilt).otherwise(low),
                "high": F.when(sampled_size > goal, tilt).otherwise(high),
            }
        )
        next_tilt = (
            F.when(converged, tilt)
            .when(in_bounds, tilt - step)
            .otherwise(midpoint)
            .alias("tilt")
        )
        state = staging.table(
            narrowed.select(
                *fixed_cols, next_tilt, low, high, converged.alias("solved")
            )
        )
        if state.where("NOT solved").isEmpty():
            return state.select(*fixed_cols, "tilt")
    raise ArithmeticError(f"the rates did not come within {tolerance} of their targets")


def _exact_sum(values: Column, places: int = 9) -> Column:
    """Sum as decimals so that the result does not depend on task completion order."""
    return F.sum(values.cast(f"decimal(38, {places})")).cast("double")


def _group_by_source(df: DataFrame, *extra_cols: str) -> GroupedData:
    # A new struct stops Spark from reusing a join's partitioning, so it can split skewed partitions.
    return df.groupBy(F.struct("key.source").alias("key"), *extra_cols)


def _with_cut_offs(
    staging: Staging, draws: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Add each source's `cut_off`, the largest priority value that can round up within its goal,
    and `closer`, the value beyond that whose document best fills the remaining shortfall.
    """
    with_rates = draws.join(tilts, "key").withColumn("rate", _sampling_rate(max_copies))
    size, priority = F.col("size"), F.col("turn")
    rounded_down = F.sum(F.floor("rate") * size)
    shortfalls = _group_by_source(with_rates).agg(
        (F.first("goal") - rounded_down).alias("lacking")
    )

    candidates = with_rates.select(
        "key", "size", _rounding_priority().alias("turn")
    ).where(priority.isNotNull())
    candidates = _group_by_source(candidates, "turn").agg(F.sum(size).alias("size"))
    block = F.floor(
        priority * _BLOCKS_PER_TASK * get_shuffle_task_count(draws.sparkSession)
    )
    running_totals = compute_running_aggregates(
        candidates.withColumn("gained", size),
        ["key"],
        block,
        [priority],
        sums=["gained"],
    )
    fits = F.col("gained") <= F.col("lacking")
    residual = F.col("lacking") - F.when(fits, F.col("gained")).otherwise(0)
    cut_offs = _group_by_source(
        running_totals.join(staging.table(shortfalls), "key")
    ).agg(
        F.max(F.when(fits, priority)).alias("cut_off"), F.min(residual).alias("lacking")
    )

    error = F.abs(size - F.col("lacking"))
    reduces_error = (priority > F.coalesce("cut_off", F.lit(0))) & (
        error < F.col("lacking")
    )
    best_fit = F.min(F.when(reduces_error, F.struct(error, priority)))["turn"].alias(
        "closer"
    )
    rounding_plan = _group_by_source(
        candidates.join(staging.table(cut_offs), "key"), "cut_off"
    ).agg(best_fit)
    return tilts.join(rounding_plan, "key", "left")
