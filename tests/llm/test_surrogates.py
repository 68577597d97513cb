"""Tests for PII replacement. All names, numbers, addresses and keys here are synthetic."""

import re
from ipaddress import ip_address
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillworks.llm.entities import GIVEN_NAMES
from rillworks.llm.surrogates import replace_personal_data
from tests.support.feeding import get_executed_plan, collect_sorted_rows

PII_SAMPLES = {
    "email": "Jo.Doe7@mail.example.org",
    "ipv4": "203.0.113.77",
    "ipv6": "2001:db8::8a2e:370:7334",
    "card": "4111 1111 1111 1112",
    "ssn": "000-12-3456",
    "phone": "+1 (202) 555-0143",
    "iban": "DE00 1234 5678 9012 3456 78",
    "api_key": "ghp_madeUpForTheTest0123",
    "secret": "0123456789abcdef0123",
}
NON_PII_TEXT = "Version 1.2.3.4.5 of 2024-03-09 12:30:45 costs $1,299.00; pi is 3.1415926535897932."
TEXTS = {
    **{
        doc_id: f'the token = "{value}", then.'
        for doc_id, value in enumerate(PII_SAMPLES.values())
    },
    20: "Mary Quill met Mr. Quill and Иван Петров. Quill says Mary knows Анна Петрова.",
    21: "Write to JO.DOE7@MAIL.EXAMPLE.ORG, or pay with 4111-1111-1111-1112, Mrs. Quill.",
    22: NON_PII_TEXT,
    23: "John F. Brindle, Carmen Olmedo Tarragó and Dr. van der Sloot saw the Old Mill.",
}


@pytest.fixture(scope="module")
def replaced(documents):
    result_df = replace_personal_data(documents(TEXTS), "key")
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)
    return {row.doc_id: row for row in result_df.collect()}


@pytest.fixture(scope="module")
def surrogates(replaced):
    return dict(replaced[doc_id].entities[0] for doc_id in range(len(PII_SAMPLES)))


def shape(text: str) -> str:
    return re.sub(r"\d", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


def test_surrogates_preserve_format_of_each_entity_type(replaced, surrogates):
    for doc_id, (entity_type, mention) in enumerate(PII_SAMPLES.items()):
        assert surrogates[entity_type] != mention and shape(
            surrogates[entity_type]
        ) == shape(mention)
        assert replaced[doc_id].text == TEXTS[doc_id].replace(
            mention, surrogates[entity_type]
        )


def test_surrogates_are_valid_for_their_entity_type(surrogates):
    assert ip_address(surrogates["ipv4"]) and ip_address(surrogates["ipv6"])
    assert surrogates["phone"].startswith("+1 (") and surrogates["email"].endswith(
        ".org"
    )
    digits = [int(digit) for digit in reversed(surrogates["card"].replace(" ", ""))]
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0
    iban = surrogates["iban"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    pattern = r"(\w+) (\w+) met Mr\. \2 and (\w+) ([А-я]+ов)\. \2 says \1 knows (\w+) [А-я]+ова\."
    mary, quill, ivan, petrov, anna = re.fullmatch(pattern, replaced[20].text).groups()
    assert (
        mary in GIVEN_NAMES["latin", "female"]
        and ivan in GIVEN_NAMES["cyrillic", "male"]
    )
    assert anna in GIVEN_NAMES["cyrillic", "female"] and replaced[21].text.endswith(
        f"{quill}."
    )
    assert not {mary, quill, ivan, petrov, anna} & set(re.findall(r"\w+", TEXTS[20]))


def test_detects_family_name_after_initial_particle_or_another_name(replaced):
    unchanged_words = set(re.findall(r"\w+", TEXTS[23])) & set(
        re.findall(r"\w+", replaced[23].text)
    )
    assert unchanged_words == {
        "F",
        "and",
        "Dr",
        "van",
        "der",
        "saw",
        "the",
        "Old",
        "Mill",
    }


def test_no_raw_pii_remains_in_checkpoint_dir(spark, documents):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.iterdir())
    replace_personal_data(documents({0: TEXTS[0]}), "key")
    new_dirs = set(checkpoint_dir.iterdir()) - existing_dirs
    files = [
        file for directory in new_dirs for file in directory.rglob("part-*.parquet")
    ]
    stored_text = str([pq.read_table(file).to_pylist() for file in files]).lower()
    assert "@" in stored_text and PII_SAMPLES["email"].lower() not in stored_text


def test_surrogate_is_consistent_across_case_and_separators(replaced, surrogates):
    assert surrogates["email"].upper() in replaced[21].text
    assert surrogates["card"].replace(" ", "-") in replaced[21].text


def test_non_pii_numbers_are_unchanged(replaced):
    assert (replaced[22].text, replaced[22].entities) == (NON_PII_TEXT, [])


def test_surrogates_are_deterministic_per_key(documents, replaced):
    same_key_df, other_key_df = (
        replace_personal_data(documents({0: TEXTS[0]}), key) for key in ("key", "other")
    )
    assert same_key_df.first().text == replaced[0].text != other_key_df.first().text


def test_surrogates_stay_unique_when_value_space_is_exhausted(documents):
    names = [
        consonant + vowel for consonant in "BCDFGHJKLMNPQRSTVWXYZ" for vowel in "aeio"
    ]
    docs_df = documents(enumerate(f"Ask Dr. {name} now." for name in names))
    surrogate_names = {
        row.entities[0].surrogate
        for row in replace_personal_data(docs_df, "key").collect()
    }
    assert len(surrogate_names) == len(names) and not surrogate_names & set(names)


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    pii_df = odd_documents.withColumn("text", F.concat("text", F.lit(" 203.0.113.77")))
    result_df = replace_personal_data(pii_df.union(odd_documents), "key")
    assert result_df.columns == [
        *(name for name in pii_df.columns if name != "ENTITIES"),
        "entities",
    ]
    assert collect_sorted_rows(
        result_df.groupBy(F.size("entities").alias("n")).count()
    ) == [(0, 13), (1, 9)]
    assert result_df.where(F.col("text").contains("203.0.113.77")).isEmpty()
    assert replace_personal_data(no_documents, "key").collect() == []
