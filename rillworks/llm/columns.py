"""Column expressions shared by several operators."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_SPACE = r"[\x20\x09-\x0D]"


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACE), "")


def word_count(text: Column | str = "text") -> Column:
    return F.size(split_words(text_or_empty(text))).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a hash-based pseudorandom number in (0, 1) that is stable across runs and retries."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2**52


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Return an array or map as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    excluded_names = {name.lower() for name in names}
    selected_names = (name for name in df.columns if name.lower() not in excluded_names)
    return [F.col("`" + name.replace("`", "``") + "`") for name in selected_names]


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct is computed once per row, even if a later filter tests one of its fields.
    """
    field_names = df.select(struct).schema[0].dataType.names
    return df.select(*columns_except(df, field_names), F.inline(F.array(struct)))
