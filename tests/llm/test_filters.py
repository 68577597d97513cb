"""Tests for quality rules, the quality classifier and language identification on synthetic text."""

import random

import pytest

from rillworks.llm.language_id import train_language_model
from rillworks.llm.quality_classifier import train_quality_model
from rillworks.llm.quality_rules import clean_lines
from tests.llm import models
from tests.llm.corpora import prose
from tests.support.feeding import get_executed_plan, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_metrics_match_reference_implementation(documents):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "\r\n",
        "#é😀|\t",
        "a\xa0",
    ]
    texts = {
        n: "".join(rng.choices(fragments[: 2 + n % 7], k=n % 60)) for n in range(300)
    }
    texts |= {300: None, 301: prose(0) + " x " + prose(0)}
    for row in clean_lines(documents(texts)).collect():
        expected = models.text_figures(texts[row.doc_id])
        assert {name: row[name] for name in expected} == expected


def test_removes_low_quality_lines_and_rejects_documents_with_excessive_loss(documents):
    bad_lines = [
        "Home | News | Sport | Contact",
        "Read more",
        "This site uses cookies.",
        "no full stop",
    ]
    texts = {
        1: "\n".join([*bad_lines, "", prose(1)]),
        2: prose(2, 20) + "\n" + "BUY!! NOW!! " * 5,
    }
    texts[2] += "\n" + prose(3, 40).replace(".", "")
    cleaned = clean_lines(documents(texts))
    first, second = sorted(cleaned.collect())
    rules = [line.rule for line in first.removed_lines]
    assert rules == ["navigation", "navigation", "boilerplate", "punctuation"]
    assert first.kept and first.clean_text == "\n" + prose(1)
    assert second.lost_share > 0.5 and not second.base_failed and not second.kept
    assert "Exchange" not in get_executed_plan(
        cleaned
    ) and "Python" not in get_executed_plan(cleaned)


def test_quality_thresholds_are_inclusive(documents):
    repeated_text = prose(1, 15)
    texts = {
        19: prose(0, 19),
        20: prose(0, 20),
        30: f"{repeated_text} {prose(2, 70)} {repeated_text}",
    }
    actual = collect_sorted_rows(
        clean_lines(documents(texts)), "doc_id", "n_repeat_words", "kept"
    )
    assert actual == [(19, 0, False), (20, 0, True), (30, 30, True)]


def test_quality_rules_handle_edge_cases_and_empty_input(odd_documents, no_documents):
    kept_flags = [
        is_kept
        for _, is_kept in collect_sorted_rows(
            clean_lines(odd_documents), "doc_id", "kept"
        )
    ]
    assert kept_flags == [True] * 3 + [False] * 3 + [True] * 3 + [False, True]
    assert clean_lines(no_documents).collect() == []


def test_quality_classifier_generalizes_to_held_out_documents(spark, documents):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " $$ "),
        lambda text: text[:60] * 9,
    ]
    texts = {n: prose(n) if n % 4 else corruptions[n % 3](prose(n)) for n in range(300)}
    labels = spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(200)], LABELS_SCHEMA
    )
    model = train_quality_model(documents(texts), labels, max_examples=150)
    scores = dict(collect_sorted_rows(model.score(documents(texts)), "doc_id", "score"))
    assert all((scores[n] > 0.5) == (n % 4 > 0) for n in range(200, 300))
    assert 0 < (model.weights != 0).sum() < 1_000


def test_quality_classifier_handles_edge_cases_and_empty_input(
    spark, odd_documents, no_documents
):
    label_rows = [(1, 1), (1, 1), (3, 0), (6, None), (7, 0), (7, 1), (None, 1), (99, 0)]
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    model = train_quality_model(odd_documents, labels)
    scores = [
        score
        for _, score in collect_sorted_rows(
            model.score(odd_documents), "doc_id", "score"
        )
    ]
    assert (
        len(scores) == 11 and scores[0] == scores[2] > 0.5 and scores[3:6] == [0.5] * 3
    )
    untrained = train_quality_model(no_documents, labels)
    assert set(collect_sorted_rows(untrained.score(odd_documents), "score")) == {(0.5,)}
    assert model.score(no_documents).collect() == []


def test_identifies_known_languages_and_rejects_unknown_languages(documents):
    languages = ["north", "south"] * 60
    examples = [
        (n, prose(n, 10 + n, language), language)
        for n, language in enumerate(languages)
    ]
    model = train_language_model(documents(examples), max_examples=40)
    unseen = [
        prose(200, 300),
        prose(201, 2),
        prose(202, 40, "south").upper(),
        "12 + 3",
        None,
    ]
    predictions = model.identify(
        documents(enumerate([*unseen, prose(203, 50, "east")]))
    )
    *rows, unknown_language_row = collect_sorted_rows(
        predictions, "doc_id", "lang_pred", "rejected"
    )
    assert [row[1:] for row in rows] == [
        ("north", False),
        ("north", False),
        ("south", False),
        ("und", True),
        ("und", True),
    ]
    assert unknown_language_row[2] and model.languages.count("north") > 1


def test_identifiers_do_not_affect_language_score_of_short_text(documents):
    # The key and email address are synthetic test data.
    short_text = prose(200, 4)
    texts = {
        1: short_text,
        2: f"{short_text} QZXJ7WFQPZMXJCWB qzx.wf@example.org",
        3: "skyr7",
    }
    model = train_language_model(documents((n, prose(n), "north") for n in range(50)))
    plain, with_identifiers, identifier_only = collect_sorted_rows(
        model.identify(documents(texts)), "doc_id", "score"
    )
    assert plain[1] == pytest.approx(with_identifiers[1]) and identifier_only[1] > 0


def test_rarity_weights_and_distance_stats_use_full_dataset_not_sample(documents):
    docs = documents((n, prose(n, 5 + n), "north") for n in range(100))
    sampled_model, full_model = (
        train_language_model(docs, max_examples=size) for size in (2, 100)
    )
    assert (sampled_model.rarity == full_model.rarity).all()
    assert sampled_model.spreads["north"][1] > full_model.spreads["north"][1] > 0
    assert sampled_model.identify(docs).where("rejected").isEmpty()


def test_language_ties_are_broken_alphabetically(documents):
    docs = documents([(1, prose(0), "b"), (2, prose(0), "a")])
    assert collect_sorted_rows(
        train_language_model(docs).identify(docs), "lang_pred"
    ) == [("a",), ("a",)]


def test_language_id_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    model = train_language_model(odd_documents)
    languages = [
        lang
        for _, lang in collect_sorted_rows(
            model.identify(odd_documents), "doc_id", "lang_pred"
        )
    ]
    assert languages == ["north"] * 3 + ["und"] * 3 + [
        "south",
        "north",
        "south",
        "north",
        "und",
    ]
    untrained_predictions = train_language_model(no_documents).identify(odd_documents)
    assert set(
        collect_sorted_rows(untrained_predictions, "lang_pred", "score", "rejected")
    ) == {("und", 0, True)}
    assert model.identify(no_documents).collect() == []
