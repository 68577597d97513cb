import math
import random

import pytest

from rillworks.llm.columns import word_count
from rillworks.llm.mixing import balance_sources, repeat_rows, allocate_by_weight
from rillworks.llm.queries import source_targets
from tests.support.feeding import get_executed_plan, collect_sorted_rows


def test_redistributes_excess_from_capped_sources_by_weight(spark):
    rows = [
        ("a", 10, 3),
        ("b", 200, 1),
        ("c", 60, 2),
        ("d", 0, 1),
        ("e", 20, 0),
        (None, 110, 1),
    ]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size long, weight int"
    )
    targets = collect_sorted_rows(
        allocate_by_weight(sources_df, scale=1.0, max_copies=2), "source", "target"
    )
    assert dict(targets) == {"a": 20, "b": 130, "c": 120, "d": 0, "e": 0, None: 130}


def test_targets_match_iterative_allocation_for_thousands_of_sources(spark):
    rng = random.Random(1)
    names = [*sorted(f"{rng.choice('aZé😀ｚ')}{i}" for i in range(3_000)), None]
    sizes = {name: int(rng.lognormvariate(5, 2)) for name in names}
    uncapped_weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    remaining_words, expected = 1.5 * sum(sizes.values()), {}
    while True:
        words_per_weight = remaining_words / sum(uncapped_weights.values())
        expected |= {
            name: min(2 * sizes[name], weight * words_per_weight)
            for name, weight in uncapped_weights.items()
        }
        capped = {
            name
            for name, weight in uncapped_weights.items()
            if weight * words_per_weight > 2 * sizes[name]
        }
        if not capped:
            break
        remaining_words -= sum(expected[name] for name in capped)
        uncapped_weights = {
            name: weight
            for name, weight in uncapped_weights.items()
            if name not in capped
        }

    sources_df = spark.createDataFrame(sizes.items(), "source string, source_size long")
    assert dict(
        collect_sorted_rows(source_targets(sources_df), "source", "target")
    ) == pytest.approx(expected)


def test_caps_all_weighted_sources_when_budget_exceeds_capacity(spark):
    rows = [("a", 10, 0.25), ("b", 200, 0.5), ("c", 5, None)]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    targets = collect_sorted_rows(
        allocate_by_weight(sources_df, scale=9.0, max_copies=2), "source", "target"
    )
    assert dict(targets) == {"a": 20, "b": 400, "c": 0}


def test_exponentially_tilted_sampling_meets_targets_within_tolerance(spark):
    rng = random.Random(0)
    factors = {"a": 0.02, "b": 0.7, "c": 1, "d": 1.97, "e": 5, None: 1.4}
    sources = [*factors, "b", "b", "unwanted"] * 300
    rows = [
        (doc_id, source, int(rng.lognormvariate(4, 1)))
        for doc_id, source in enumerate(sources)
    ]
    sizes = {
        source: sum(row[2] for row in rows if row[1] == source) for source in factors
    }
    docs_df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    target_rows = [
        (source, float(factor * sizes[source])) for source, factor in factors.items()
    ]
    targets_df = spark.createDataFrame(target_rows, "source string, target double")

    mixed_df = balance_sources(docs_df, lambda _: targets_df, max_copies=2)
    actual = mixed_df.collect()
    for source, factor in factors.items():
        source_rows, target = [row for row in actual if row.source == source], min(
            factor, 2
        ) * sizes[source]
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-3
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            target, abs=10
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2 for row in actual
    )
    assert not any(row.copies for row in actual if row.source == "unwanted")
    assert repeat_rows(mixed_df).count() == sum(row.copies for row in actual)
    repartitioned_df = balance_sources(
        docs_df.repartition(5), lambda _: targets_df, max_copies=2
    )
    assert sorted(repartitioned_df.collect()) == sorted(actual)
    assert "Python" not in get_executed_plan(mixed_df)


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    def mix_sources(docs_df):
        sized_df = docs_df.withColumn("size", word_count())
        return balance_sources(sized_df, source_targets, max_copies=2)

    rows = collect_sorted_rows(mix_sources(odd_documents), "source", "size", "copies")
    assert [copies for source, _, copies in rows if source] == [1, 2, 2, 2, 2, 1, 2, 2]
    assert rows[-3:] == [(None, 0, 1), (None, 0, 1), (None, 30_000, 1)]
    assert mix_sources(no_documents).collect() == []
