"""Pseudonymize PII with keyed, format-preserving surrogates, using only Spark expressions.

Texts without a PII mention pass through unchanged. Mentions in the other texts are deduplicated
into entities, each entity is assigned a collision-checked surrogate, and the texts are rebuilt.
The output still reads naturally, and entities stay consistent across the corpus.
Staging tables that contain the original mentions are deleted before the result is returned.
"""

import hashlib
import hmac
from collections.abc import Sequence
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillworks.llm.columns import columns_except, collection_literal, let, total
from rillworks.llm.entities import (
    ALPHABETS,
    CAPITALISED_WORD,
    GIVEN_NAMES,
    HEXADECIMAL,
    PREFILTER_PATTERNS,
    ENTITY_KINDS,
    MENTION_PATTERN,
)
from rillworks.llm.staging import Staging, materialize_result
from rillworks.operators.frames import union_all

# After this many collisions, assume the format's values are exhausted and lengthen the surrogate.
_FORMAT_PRESERVING_ATTEMPTS = 6

_PUNCTUATION = "[ ().-]"
_PUNCTUATED_KINDS = [kind.name for kind in ENTITY_KINDS if kind.punctuated]


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in `text` and add `entities`, listing each mention's `kind` and `surrogate`.

    `entities.ENTITY_KINDS` lists the detected kinds. A surrogate preserves its mention's length,
    punctuation, case and script. Given names keep their gender, and generated addresses, card
    numbers and IBANs are valid. An entity always maps to the same surrogate, regardless of case or
    punctuation, and a detected name is also replaced where it appears on its own in the same text.
    Distinct entities get distinct surrogates that match no real entity in the corpus, except for
    given names, which are permuted. On a collision, the first entity in code-point order keeps the
    surrogate.

    Surrogates are derived from `key`, so both the key and the job's query plans must be kept
    secret. Null texts, empty texts and texts without a mention are unchanged; long texts are
    scanned in full. All rows are returned, including duplicates, and only `text` is inspected. An
    existing `entities` column is overwritten, and empty input yields empty output.
    """
    if not key:
        raise ValueError("surrogates need a key")
    text = F.col("text")
    input_cols = columns_except(docs, ["entities"])
    passes_prefilter = reduce(
        or_, (text.rlike(pattern) for pattern in PREFILTER_PATTERNS)
    )
    has_pii = F.coalesce(
        F.when(passes_prefilter, text.rlike(MENTION_PATTERN)), F.lit(False)
    )
    pii_docs = docs.where(has_pii).select(
        F.monotonically_increasing_id().alias("row_no"),
        F.struct(*input_cols).alias("row"),
        F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 0).alias("mentions"),
    )

    with Staging(docs.sparkSession, "surrogates") as staging:
        pii_docs = staging.table(pii_docs)
        exploded = pii_docs.select(
            "row_no", F.posexplode("mentions").alias("at", "mention")
        )
        mentions = _identify_entities(exploded)
        entities = staging.table(mentions.select("kind", "identity").distinct())
        assigned = mentions.join(
            _assign_surrogates(staging, entities, key), ["kind", "identity"]
        )
        change = F.struct(
            "at", "kind", "mention", _apply_mention_format().alias("surrogate")
        )
        sorted_changes = F.sort_array(F.collect_list(change)).alias("changes")
        with_changes = pii_docs.join(
            staging.table(assigned.groupBy("row_no").agg(sorted_changes)), "row_no"
        )

        row = F.col("row").withField(
            "text", _apply_surrogates(F.col("row.text"), F.col("changes"))
        )
        output_entities = F.transform(
            "changes", lambda change: change.dropFields("at", "mention")
        )
        rewritten = materialize_result(
            with_changes.select(row.alias("row"), output_entities.alias("entities")),
            "disguised",
        )

    non_pii_docs = docs.where(~has_pii).select(*input_cols, F.array().alias("entities"))
    return rewritten.select("row.*", "entities").union(non_pii_docs)


def _identify_entities(mentions: DataFrame) -> DataFrame:
    mention = F.col("mention")
    kind = F.coalesce(
        *(F.when(mention.rlike(rf"^(?:{k.shape})\z"), k.name) for k in ENTITY_KINDS)
    )
    stripped = F.when(
        F.col("kind").isin(_PUNCTUATED_KINDS),
        F.regexp_replace(mention, _PUNCTUATION, ""),
    )
    identity = F.lower(stripped.otherwise(mention))
    return mentions.withColumn("kind", kind).withColumn("identity", identity)


def _assign_surrogates(staging: Staging, entities: DataFrame, key: str) -> DataFrame:
    """Add a `candidate` surrogate, retrying on collisions with real or already assigned values."""
    is_given_name = F.col("kind") == "given_name"
    mapped_name = collection_literal(
        _build_given_name_mapping(key), "map<string, string>"
    )[F.col("identity")]
    assigned = [entities.where(is_given_name).withColumn("candidate", mapped_name)]
    real_values = entities.select(F.col("identity").alias("candidate"))

    # Real and already assigned values have a null identity, so they rank ahead of new candidates.
    candidate_window = Window.partitionBy("candidate").orderBy(
        F.col("identity").asc_nulls_first(), "kind"
    )
    pending = entities.where(~is_given_name)
    for attempt in count():
        candidates = pending.withColumn("candidate", _generate_candidate(key, attempt))
        combined = union_all(
            [candidates, real_values, *(df.select("candidate") for df in assigned)]
        )
        ranked = combined.withColumn("won", F.row_number().over(candidate_window) == 1)
        ranked = staging.table(ranked.where("identity IS NOT NULL"))
        assigned.append(ranked.where("won").drop("won"))
        pending = ranked.where("NOT won").select("kind", "identity")
        if pending.isEmpty():
            return union_all(assigned)


def _derive_key(key: str, purpose: str) -> str:
    return hmac.new(key.encode(), purpose.encode(), hashlib.sha256).hexdigest()


def _build_given_name_mapping(key: str) -> dict[str, str]:
    """Build a keyed cyclic permutation of each name list, so that no name maps to itself."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            map(str.lower, names), key=lambda name: _derive_key(key, name)
        )
        mapping.update(zip(shuffled, [*shuffled[1:], shuffled[0]]))
    return mapping


def _generate_candidate(key: str, attempt: int) -> Column:
    """Return a keyed candidate surrogate in the format of each entity's identity."""
    kind, identity = F.col("kind"), F.col("identity")
    pad_count = max(0, attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS)
    patterns_by_kind = {
        k.name: f"(?s)^({k.head}|)(.*?)({k.tail}|)$" for k in ENTITY_KINDS
    }
    pattern = collection_literal(patterns_by_kind, "map<string, string>")[kind]
    prefix, body, suffix = (
        F.regexp_extract_all(identity, pattern, group)[0] for group in (1, 2, 3)
    )
    padding = F.when(kind.isin("family_name", "email"), "na").otherwise("00")
    body = F.concat(body, F.repeat(padding, pad_count))
    is_hexadecimal = kind.isin("ipv6", "secret", "api_key") & body.rlike(
        "^[0-9a-f:-]+$"
    )

    def generate_from_seed(seed: Column) -> Column:
        hexadecimal = F.when(is_hexadecimal, _scramble(body, seed, HEXADECIMAL))
        scrambled = F.concat(
            prefix, hexadecimal.otherwise(_scramble(body, seed, ALPHABETS)), suffix
        )
        # If addresses with unconstrained octet widths still collide, pad them like any other kind.
        use_ipv4_format = (kind == "ipv4") & F.lit(
            pad_count <= _FORMAT_PRESERVING_ATTEMPTS
        )
        return (
            F.when(
                use_ipv4_format,
                _scramble_ip_address(identity, seed, same_widths=not pad_count),
            )
            .when(kind == "card", let(scrambled, _with_check_digit))
            .when(kind == "iban", let(scrambled, _with_iban_check))
            .otherwise(scrambled)
        )

    attempt_key = F.lit(_derive_key(key, f"attempt {attempt}"))
    return let(
        F.sha2(F.concat_ws(":", attempt_key, kind, identity), 256), generate_from_seed
    )


def _characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("(?s)."), 0)


def _scramble(value: Column, seed: Column, alphabets: Sequence[str]) -> Column:
    """Resample each letter and digit from its alphabet, using the last one for unlisted letters."""
    alphabet_by_char = {
        character: alphabet for alphabet in alphabets for character in alphabet
    }
    alphabet_lookup = collection_literal(alphabet_by_char, "map<string, string>")

    def resample_char(character: Column, index: Column) -> Column:
        fallback_alphabet = F.when(
            character.rlike(r"[\p{L}&&[^\p{IsCyrillic}\p{IsGreek}]]"), alphabets[-1]
        )
        return let(
            F.coalesce(alphabet_lookup[character], fallback_alphabet, character),
            lambda alphabet: alphabet.substr(
                F.pmod(F.xxhash64(seed, index), F.length(alphabet)) + 1, F.lit(1)
            ),
        )

    return F.array_join(F.transform(_characters(value), resample_char), "")


def _scramble_ip_address(address: Column, seed: Column, same_widths: bool) -> Column:
    # Minimum value and range size for octets with one, two and three digits.
    min_values, range_sizes = (
        ([1, 10, 100], [9, 90, 156]) if same_widths else ([0] * 3, [256] * 3)
    )

    def resample_octet(octet: Column, index: Column) -> Column:
        width_idx = F.length(octet) - 1
        new_octet = F.lit(min_values)[width_idx] + F.pmod(
            F.xxhash64(seed, index), F.lit(range_sizes)[width_idx]
        )
        return new_octet.cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), resample_octet), ".")


def _with_check_digit(number: Column) -> Column:
    """Replace the last digit with the Luhn check digit."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (2 - index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    payload = F.left(number, F.length(number) - 1)
    check_digit = F.pmod(
        -total(F.transform(_characters(F.reverse(payload)), compute_luhn_term)),
        F.lit(10),
    )
    return F.concat(payload, check_digit.cast("string"))


def _with_iban_check(iban: Column) -> Column:
    """Replace the two digits after the country code with the mod-97 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    remainder = F.aggregate(
        _characters(F.concat(account, country, F.lit("00"))), F.lit(0), update_remainder
    )
    return F.format_string("%s%02d%s", country, 98 - remainder, account)


def _apply_mention_format() -> Column:
    """Apply the mention's punctuation (for punctuated kinds) or letter case to its surrogate."""
    mention = F.col("mention")
    surrogate = F.col("candidate")
    one = F.lit(1)

    def stripped_length(value: Column) -> Column:
        return F.length(F.regexp_replace(value, _PUNCTUATION, ""))

    def substitute_char(character: Column, index: Column) -> Column:
        replacement = surrogate.substr(stripped_length(F.left(mention, index + 1)), one)
        return F.when(character.rlike(_PUNCTUATION), character).otherwise(replacement)

    def copy_case(character: Column, index: Column) -> Column:
        is_upper = mention.substr(index + 1, one).rlike(r"\p{Lu}")
        return F.when(is_upper, F.upper(character)).otherwise(character)

    substituted = F.array_join(F.transform(_characters(mention), substitute_char), "")
    punctuated = F.upper(
        F.concat(substituted, F.substr(surrogate, stripped_length(mention) + 1))
    )
    cased = F.array_join(F.transform(_characters(surrogate), copy_case), "")
    return F.when(F.col("kind").isin(_PUNCTUATED_KINDS), punctuated).otherwise(cased)


def _apply_surrogates(text: Column, changes: Column) -> Column:
    """Replace each mention, and any other occurrence of a detected name, with its surrogate."""

    def interleave(segments: Column, replacements: Column) -> Column:
        interleaved = F.zip_with(
            segments, replacements, lambda left, right: F.concat_ws("", left, right)
        )
        return F.array_join(interleaved, "")

    def rewrite_text(name_map: Column) -> Column:
        def replace_names(segment: Column) -> Column:
            words = F.regexp_extract_all(segment, F.lit(CAPITALISED_WORD), 0)
            mapped_words = F.transform(
                words, lambda word: F.coalesce(name_map[word], word)
            )
            rewritten = interleave(F.split(segment, CAPITALISED_WORD), mapped_words)
            return F.when(F.size(name_map) > 0, rewritten).otherwise(segment)

        return interleave(
            F.transform(F.split(text, MENTION_PATTERN), replace_names),
            changes["surrogate"],
        )

    name_changes = F.filter(changes, lambda change: change["kind"].endswith("_name"))
    name_entries = F.transform(
        name_changes, lambda change: change.dropFields("at", "kind")
    )
    return let(F.map_from_entries(F.array_distinct(name_entries)), rewrite_text)
