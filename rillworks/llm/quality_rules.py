"""Rule-based quality filtering: remove bad lines and reject documents with too little text left.

All logic uses row-level Spark expressions, so the corpus is scanned once and never shuffled.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.llm.columns import (
    WORD,
    let,
    text_or_empty,
    total,
    with_fields,
    split_words,
)

# Common web page boilerplate phrases, in lowercase.
BOILERPLATE = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

# Matches lines that contain only a navigation link label.
_LINK_LABEL = (
    r"(?i)^\W*+(?:home|menu|next|previous|back to top|read more|click here|share this"
    r"|skip to (?:main )?content|(?:log|sign) ?(?:in|out|up))\W*+$"
)
_MENU_SEPARATORS = "[|»›>•·]"
_SYMBOLS = "[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]|[:;]\s*+$"""
_PUNCTUATION_RUNS = r"[!?#*$%&=~^_+]{2,}+"

# Longer lines are treated as body text, even if they contain a boilerplate phrase.
_BOILERPLATE_CHARS = 300
_REPEAT_WINDOW = 8


def clean_lines(
    docs: DataFrame,
    max_removed_ratio: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    boilerplate: Sequence[str] = BOILERPLATE,
) -> DataFrame:
    """Remove lines that fail a quality rule, and flag whether each document should be kept.

    A line fails `navigation` if it is a menu or link label, `boilerplate` if it is short and
    contains a boilerplate phrase, and `punctuation` if it has no sentence terminator or too many
    punctuation runs. Lines without words are left unchanged. Adds these columns:

    - `clean_text`, and `removed_lines` with each line's `line_no` (0-based), `rule` and `n_chars`.
    - `lost_share`: the fraction of characters removed, excluding newlines.
    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines with words that duplicate an
      earlier line) and `n_repeat_words` (words covered by an 8-gram that occurs more than once).
    - `base_failed`: fewer than `min_words` words, or over `max_repeat_percent` of them repeated.
    - `kept`: not `base_failed`, and `lost_share` is at most `max_removed_ratio`.

    Values exactly at a threshold pass. Null text is treated as empty: its metrics are 0 and it is
    not kept. Long texts are not truncated. All rows are preserved, including duplicates, and only
    `text` is read. Existing columns with the output names are overwritten. Empty input produces
    empty output.
    """
    text = text_or_empty()

    def build_result(words: Column, lines: Column, failed_rules: Column) -> Column:
        line_results = F.transform(
            lines,
            lambda line, i: F.struct(
                i.alias("line_no"),
                failed_rules[i].alias("rule"),
                F.length(line).alias("n_chars"),
            ),
        )
        valid_lines = F.filter(lines, lambda _, i: failed_rules[i].isNull())
        word_lines = F.filter(lines, lambda line: line.rlike(WORD))
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOLS)),
            "n_dup_lines": let(
                word_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            F.array_join(valid_lines, "\n").alias("clean_text"),
            F.filter(line_results, lambda line: line["rule"].isNotNull()).alias(
                "removed_lines"
            ),
            *(metric.cast("long").alias(name) for name, metric in metrics.items()),
        )

    def apply_rules(words: Column, lines: Column) -> Column:
        failed_rules = F.transform(
            lines, lambda line: _first_failed_rule(line, boilerplate)
        )
        return let(
            failed_rules, lambda failed_rules: build_result(words, lines, failed_rules)
        )

    lines = F.split(text, "\n")
    with_metrics = with_fields(
        docs,
        let(
            split_words(text),
            lambda words: let(lines, lambda lines: apply_rules(words, lines)),
        ),
    )

    line_chars = F.length(F.replace(text, F.lit("\n")))
    removed_ratio = total(F.col("removed_lines.n_chars")) / F.greatest(
        line_chars, F.lit(1)
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    flagged = with_metrics.withColumns(
        {"lost_share": removed_ratio, "base_failed": failed}
    )
    return flagged.withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_share") <= max_removed_ratio)
    )


def _first_failed_rule(line: Column, boilerplate: Sequence[str]) -> Column:
    """Return the name of the first rule that a line fails, or null if there is none."""

    def has_frequent_matches(pattern: str) -> Column:
        # Require at least two matches, and at least one per 25 characters (about four words).
        return F.regexp_count(line, F.lit(pattern)) >= F.greatest(
            F.lit(2), F.length(line) / 25
        )

    def has_boilerplate(lowercase_line: Column) -> Column:
        phrases = F.array(*map(F.lit, boilerplate)).cast("array<string>")
        return F.exists(phrases, lambda phrase: F.contains(lowercase_line, phrase))

    is_short = F.length(line) <= _BOILERPLATE_CHARS
    return (
        F.when(~line.rlike(WORD), F.lit(None))
        .when(
            has_frequent_matches(_MENU_SEPARATORS) | line.rlike(_LINK_LABEL),
            "navigation",
        )
        .when(is_short & let(F.lower(line), has_boilerplate), "boilerplate")
        .when(
            ~line.rlike(_SENTENCE_END) | has_frequent_matches(_PUNCTUATION_RUNS),
            "punctuation",
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Most texts take a fast path: if all hashes are distinct, there are no repeats. Otherwise the
    n-grams are sorted by hash and then by text, so that duplicates are adjacent.
    """

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW))

        return total(F.transform(starts, count_new_words))

    def count_from_sorted(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_words, next_words = (
                F.get(sorted_ngrams, i + step)["words"] for step in (-1, 1)
            )
            return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

        return let(
            F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"]),
            count_covered_words,
        )

    def build_ngram(ngram_hash: Column, start: Column) -> Column:
        ngram_text = F.concat_ws(" ", F.slice(words, start + 1, _REPEAT_WINDOW))
        return F.struct(
            ngram_hash.alias("hash"), ngram_text.alias("words"), start.alias("start")
        )

    def count_repeats(hashes: Column) -> Column:
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        sorted_ngrams = F.sort_array(F.transform(hashes, build_ngram))
        return F.when(all_distinct, 0).otherwise(let(sorted_ngrams, count_from_sorted))

    return F.when(
        F.size(words) > _REPEAT_WINDOW, let(_window_hashes(words), count_repeats)
    ).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Hash each word once, then combine the hashes pairwise into 2-, 4- and 8-gram hashes."""

    def combine_pairs(width: int, hashes: Column) -> Column:
        count = F.size(hashes) - width
        halves = F.slice(hashes, 1, count), F.slice(hashes, width + 1, count)
        return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for width in (1, 2, 4):
        hashes = let(hashes, partial(combine_pairs, width))
    return hashes
