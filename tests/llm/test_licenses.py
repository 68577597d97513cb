"""Tests for license detection on a synthetic file tree."""

import textwrap

from pyspark.sql import functions as F

from rillworks.llm.license_templates import RIGHTS_RESERVED, standard_templates
from rillworks.llm.licenses import detect_licenses, scan_licenses
from tests.llm.corpora import prose
from tests.support.feeding import collect_sorted_rows

TEMPLATES = standard_templates()


def make_license_header(notice: str) -> str:
    lines = ["Copyright 2024 Nobody. All rights reserved.", *textwrap.wrap(notice, 60)]
    return "".join(f" * {line}\n" for line in lines) + prose(0)


def test_detects_license_templates_in_body_and_header(documents):
    filler = prose(1)
    cases = [
        (name, f"{filler} {template} {filler}")
        for name in TEMPLATES
        for template in TEMPLATES[name]
    ]
    cases += [
        (name, make_license_header(templates[-1]))
        for name, templates in TEMPLATES.items()
    ]
    result_df = detect_licenses(documents(enumerate(text for _, text in cases)))
    assert collect_sorted_rows(result_df, "doc_id", "stated_license") == [
        *enumerate(name for name, _ in cases)
    ]


def test_ignores_text_that_only_mentions_licensing(documents):
    texts = [
        "Released under the Teapot License.",
        "He was licensed under the law of the land, and this is version 3 of the story.",
        "The general public has all rights to a copy of the software.",
    ]
    assert set(
        collect_sorted_rows(detect_licenses(documents(enumerate(texts))), "cosine")
    ) == {(None,)}


def test_file_inherits_from_nearest_license_file(spark):
    mit = TEMPLATES["MIT"][-1]
    apache = TEMPLATES["Apache-2.0"][-1]
    tree = {
        "app/LICENSE": (mit, "MIT", None),
        "app/LICENSE.md": (mit, "MIT", None),
        "app/a/b/deep.py": (prose(0), "MIT", "app/LICENSE"),
        "/app//empty.py": (None, "MIT", "app/LICENSE"),
        "app/own.py": ("All rights reserved.", RIGHTS_RESERVED, None),
        "app/lib/COPYING": (apache, "Apache-2.0", None),
        "app/lib/x/used.c": (prose(1), "Apache-2.0", "app/lib/COPYING"),
        "app/vendor/licence.txt": ("Ask us.", None, "app/vendor/licence.txt"),
        "app/vendor/blob.c": (prose(2), None, "app/vendor/licence.txt"),
        "application/main.py": (prose(3), None, None),
        None: (prose(4), None, None),
    }
    files_df = spark.createDataFrame(
        [(path, row[0]) for path, row in tree.items()], ["path", "text"]
    )
    actual = collect_sorted_rows(
        scan_licenses(files_df), "path", "license", "inherited_from"
    )
    assert {row[0]: row[1:] for row in actual} == {
        path: row[1:] for path, row in tree.items()
    }


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    text_with_footer = F.concat("text", F.lit("\nReleased under the MIT License."))
    files_df = odd_documents.withColumns(
        {"path": F.col("source"), "text": text_with_footer}
    )
    assert (
        collect_sorted_rows(scan_licenses(files_df), "license")
        == [("MIT",)] * 9 + [(None,)] * 2
    )
    assert (
        scan_licenses(no_documents.withColumn("path", F.col("source"))).collect() == []
    )
