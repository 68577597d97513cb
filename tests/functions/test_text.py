"""Compare the text functions with Python reference implementations. Invalid bytes are synthetic."""

import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillworks.functions import text

_TRIM_CHARS = "".join(map(chr, range(0x21)))


def apply_to_values(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def split_dropping_trailing_empty(value: str, separator: str) -> list[str]:
    tokens = re.split(separator, value, flags=re.ASCII)
    while value and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


REFERENCE_IMPLEMENTATIONS = {
    text.split_keeping_empty: lambda value: value.split(" "),
    text.split_dropping_empty: lambda value: [
        token for token in value.split(" ") if token
    ],
    text.split_dropping_trailing: lambda value: split_dropping_trailing_empty(
        value, " "
    ),
    text.split_at_non_word: lambda value: split_dropping_trailing_empty(value, r"\W+"),
    text.trim_blanks: lambda value: value.strip(_TRIM_CHARS),
}

parametrize_functions = pytest.mark.parametrize(
    "function", REFERENCE_IMPLEMENTATIONS, ids=lambda function: function.__name__
)


@parametrize_functions
def test_matches_reference_for_all_short_strings(spark, function):
    values = [
        "".join(chars)
        for size in range(5)
        for chars in product("a \n-é\xa0", repeat=size)
    ]
    assert apply_to_values(spark, function, [None, *values]) == [
        None,
        *map(REFERENCE_IMPLEMENTATIONS[function], values),
    ]


@parametrize_functions
@settings(max_examples=4, deadline=None, database=None)
@given(values=st.lists(st.text(), min_size=30))
def test_matches_reference_for_arbitrary_strings(spark, function, values):
    assert apply_to_values(spark, function, values) == list(
        map(REFERENCE_IMPLEMENTATIONS[function], values)
    )


def test_long_separator_run_is_treated_as_one_delimiter(spark):
    sep = "-" * 300_000
    words = apply_to_values(spark, text.split_at_non_word, [f"{sep}a{sep}b{sep}", sep])
    assert words == [["", "a", "b"], []]


def test_decode_utf8_replaces_invalid_bytes_like_python(spark):
    alphabet = b"a\x80\xa0\xc0\xc3\xe2\xed\xf0\xff"
    values = [
        bytes(parts) for size in range(5) for parts in product(alphabet, repeat=size)
    ]
    expected = [value.decode(errors="replace") for value in values]
    assert apply_to_values(spark, text.decode_utf8, values, "binary") == expected


def test_parse_int_accepts_only_signed_32_bit_ascii_integers(spark):
    valid = {
        "31": 31,
        "+31": 31,
        "0" * 30 + "31": 31,
        "-1": -1,
        "-2147483648": -(2**31),
    }
    invalid = [
        " 31",
        "31 ",
        "31\n",
        "31.0",
        "1e1",
        "",
        "+",
        "--1",
        "2147483648",
        "٣١",
        None,
    ]
    assert apply_to_values(spark, text.parse_int, valid) == list(valid.values())
    assert apply_to_values(spark, text.parse_int, invalid) == [None] * len(invalid)
