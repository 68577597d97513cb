"""Tokenize text into one row per word."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_words(
    df: DataFrame,
    text_col: str,
    tokenize: Callable[[Column], Column],
    numbered: bool = False,
) -> DataFrame:
    """Explode a text column into one `word` per row, preserving the other columns.

    Binary input is decoded as UTF-8. With `numbered`, `word_no` is the word's 1-based position.
    """
    words = tokenize(F.col(text_col).cast("string"))
    other_cols = [name for name in df.columns if name != text_col]
    if not numbered:
        return df.select(*other_cols, F.explode(words).alias("word"))
    exploded = df.select(*other_cols, F.posexplode(words).alias("word_no", "word"))
    return exploded.withColumn("word_no", F.col("word_no") + 1)
