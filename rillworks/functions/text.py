"""Column expressions for trimming, decoding and tokenizing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The space character and all control characters below it (U+0000 to U+0020).
_TRIM_CHARS = "".join(map(chr, range(0x21)))


def trim_blanks(text: Column) -> Column:
    """Trim characters up to U+0020 from both ends, including tabs but not non-breaking spaces."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def parse_int(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer, or return null if invalid."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def split_keeping_empty(text: Column) -> Column:
    """Split on spaces, keeping empty tokens: `'a b '` yields `a`, `b` and `''`."""
    return F.split(text, " ")


def split_dropping_trailing(text: Column) -> Column:
    """Split on spaces, dropping only trailing empty tokens.

    An empty string yields one empty token; a string of only spaces yields an empty array.
    """
    trimmed = F.rtrim(text)
    only_spaces = (trimmed == "") & (text != "")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )


def split_dropping_empty(text: Column) -> Column:
    """Split on spaces, dropping all empty tokens."""
    return F.array_remove(F.split(text, " "), "")


def split_at_non_word(text: Column) -> Column:
    """Split on runs of characters outside `[A-Za-z0-9_]`, dropping trailing empty tokens.

    The result starts with one empty token if the string is empty or separators precede its first
    word. Matching words instead of separators keeps the cost linear on long runs of punctuation.
    """
    return F.regexp_extract_all(text, F.lit(r"\w+|\A(?=\z|\W++\w)"), 0)
