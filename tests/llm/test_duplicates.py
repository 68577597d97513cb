"""Tests for Jaccard, MinHash and substring deduplication against brute-force references."""

import pytest
from pyspark.sql import functions as F

from rillworks.llm.jaccard_join import keep_representatives, link_similar_documents
from rillworks.llm.minhash import (
    find_near_duplicates,
    estimate_jaccard,
    with_fingerprints,
)
from rillworks.llm.substring_dedup import remove_repeated_passages
from tests.llm import models
from tests.llm.corpora import make_duplicate_texts, replace_random_words, prose
from tests.support.feeding import collect_sorted_rows


@pytest.mark.parametrize(
    "width, percent, block_shingles", [(3, 90, 2**19), (5, 80, 9_000)]
)
def test_jaccard_join_finds_each_similar_pair_once(
    documents, width, percent, block_shingles
):
    texts = make_duplicate_texts()
    components = link_similar_documents(
        documents(texts), width, percent, block_shingles
    )
    actual = {row[0]: row[1:] for row in collect_sorted_rows(components)}
    assert actual == models.similar_documents(texts, width, percent)


def test_jaccard_threshold_is_inclusive(documents):
    texts = {1: "a b c d", 2: "a b c d e", 3: "v w x", 4: "v w x y"}
    components = link_similar_documents(documents(texts), shingle_words=1, percent=80)
    assert collect_sorted_rows(components, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_jaccard_join_handles_edge_cases(odd_documents):
    components = link_similar_documents(odd_documents)
    linked = [(1, 1, 2), (1, 1, 2), (2, 1, 2)]
    singletons = [(doc_id, doc_id, 0) for doc_id in (3, 4, 5, 6, 7, 7, None, None)]
    assert (
        collect_sorted_rows(components, "doc_id", "component_id", "n_links")
        == linked + singletons
    )

    deduplicated = keep_representatives(odd_documents, components)
    assert deduplicated.columns == odd_documents.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated, "doc_id")] == [
        1,
        3,
        4,
        5,
        6,
        7,
        None,
        None,
    ]


@pytest.mark.parametrize("width, crowded_anchor", [(50, 2**15), (23, 20)])
def test_substring_dedup_removes_exactly_the_spans_seen_in_earlier_documents(
    documents, width, crowded_anchor
):
    cyrillic = prose(0, 30, "east")
    texts = make_duplicate_texts() | {
        600: cyrillic,
        601: "ж" + cyrillic[1:40],
        602: "x" * width,
        603: "x" * width,
    }
    texts |= {
        604: "x" * (width - 1),
        605: f"{prose(30)}{cyrillic}{prose(31)}{cyrillic}",
    }
    texts[606] = prose(32) * 2
    rows = remove_repeated_passages(documents(texts), width, crowded_anchor).collect()
    actual = {row.doc_id: ([*map(tuple, row.removed)], row.kept) for row in rows}
    assert actual == models.remove_duplicate_spans(texts, width)


def test_substring_dedup_handles_edge_cases(odd_documents):
    deduplicated = remove_repeated_passages(odd_documents)
    assert deduplicated.count() == odd_documents.count()
    assert collect_sorted_rows(
        deduplicated.where("length(kept) < n_bytes"), "doc_id", "kept"
    ) == [(2, b"")]


def test_minhash_fingerprints_estimate_jaccard_similarity(documents):
    base = prose(0, 400)
    texts = {
        n_edits: replace_random_words(base, 0, n_edits) for n_edits in (0, 5, 30, 100)
    } | {999: prose(1)}
    fingerprinted = with_fingerprints(documents(texts))
    base_fingerprint = fingerprinted.where("doc_id = 0").first().fingerprint
    estimates = fingerprinted.select(
        "doc_id", estimate_jaccard("fingerprint", F.lit(base_fingerprint))
    )
    for doc_id, estimate in estimates.collect():
        left = models.shingles(texts[doc_id], 5)
        right = models.shingles(base, 5)
        assert estimate == pytest.approx(
            len(left & right) / len(left | right), abs=0.12
        )


def test_lsh_with_verification_matches_exact_components(documents):
    texts = make_duplicate_texts()
    components = find_near_duplicates(documents(texts), block_shingles=9_000)
    expected = {
        key: row[1] for key, row in models.similar_documents(texts, 5, 80).items()
    }
    assert dict(collect_sorted_rows(components, "doc_id", "component_id")) == expected


def test_minhash_handles_edge_cases(odd_documents):
    components = find_near_duplicates(odd_documents)
    component_ids = [
        component_id
        for (component_id,) in collect_sorted_rows(components, "component_id")
    ]
    assert component_ids == [1, 1, 1, 3, 4, 5, 6, 7, 7, None, None]
    blank_docs = with_fingerprints(odd_documents).where("digest IS NULL")
    assert collect_sorted_rows(blank_docs, "fingerprint") == [(bytes(256),)] * 4


@pytest.mark.parametrize(
    "operator", [link_similar_documents, remove_repeated_passages, find_near_duplicates]
)
def test_empty_input_returns_empty_output(no_documents, operator):
    assert operator(no_documents).collect() == []
