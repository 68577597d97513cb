"""Licence detection by TF-IDF cosine similarity to templates, with directory-based inheritance."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.llm.columns import columns_except, let, with_fields
from rillworks.llm.kernels.ragged import Ragged, changes, find_runs, iter_slices
from rillworks.llm.kernels.sparse import SparseRows, smoothed_idf
from rillworks.llm.kernels.words import find_words, fold_case, hash_spans, ngrams
from rillworks.llm.license_templates import RIGHTS_RESERVED, standard_templates
from rillworks.llm.staging import Staging, materialize_result

LICENSE_FILE = r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[.-].*)?$"

# Tokens are alphanumeric runs, so comment markers and line breaks are ignored.
_ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Maximum distance, in words, between consecutive template bigram matches in one passage.
_MAX_MATCH_DISTANCE = 5
_PREFILTER_BITS = 20


def detect_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    min_cosine: float = 0.75,
) -> DataFrame:
    """Add `stated_license`, the licence declared in each text, and `cosine`, its similarity score.

    `templates` maps each licence to its template texts. The full text is searched for passages of
    template bigrams, so a notice is found in a header, a footer or a licence file. Each passage is
    matched to the most similar template if the score is at least `min_cosine`. The passage with
    the most matching words is selected for each text, with ties broken by earliest position.

    Both columns are null when nothing matches, including for null or empty text. All rows are
    preserved, including duplicates, and only `text` is read. Existing output columns are
    overwritten, and empty input gives empty output.
    """
    matcher = _TemplateMatcher(templates or standard_templates())

    @F.arrow_udf("stated_license string, cosine double")
    def match_templates(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [matcher.match(part, min_cosine) for part in iter_slices(texts)]
        )

    return with_fields(docs, match_templates("text"))


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    min_cosine: float = 0.75,
) -> DataFrame:
    """Resolve each file's declared or inherited licence from its `path` and `text`.

    Drops `text` and adds the `detect_licenses` columns, `license` and `inherited_from`. A file that
    declares no licence inherits from the licence file (LICENSE, COPYING, etc.) in the nearest
    enclosing directory that has one. If that file is unrecognised, the inherited licence is null.
    If a directory has several licence files, the best match is used, with ties broken by path.

    Empty path segments are ignored, and a null path inherits nothing. All rows are preserved,
    including duplicates. Existing output columns are overwritten, and empty input gives empty
    output.
    """
    detected = detect_licenses(files, templates, min_cosine)
    passthrough_cols = columns_except(detected, ["text", "license", "inherited_from"])
    parts = F.array_remove(F.split("path", "/"), "")
    directory = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    scanned = detected.select(
        F.struct(*passthrough_cols).alias("row"),
        F.array_join(directory, "/").alias("directory"),
        F.try_element_at(parts, F.lit(-1)).rlike(LICENSE_FILE).alias("is_license_file"),
    )
    scanned = materialize_result(scanned, "stated-licenses")

    with Staging(files.sparkSession, "licenses") as staging:
        rank = F.coalesce(-F.col("row.cosine"), F.lit(0)).alias("rank")
        best_match = F.min(F.struct(rank, "row.path", "row.stated_license"))
        by_directory = scanned.where("is_license_file").groupBy("directory")
        directory_licenses = staging.table(
            by_directory.agg(best_match).toDF("ancestor", "grant")
        )
        # Look up ancestors once per directory rather than once per file.
        directories = scanned.select("directory").distinct()
        ancestors = directories.select(
            "directory", F.explode(_ancestor_directories()).alias("ancestor")
        )
        nearest = F.max_by("grant", F.length("ancestor")).alias("grant")
        inherited = materialize_result(
            ancestors.join(directory_licenses, "ancestor")
            .groupBy("directory")
            .agg(nearest),
            "heirs",
        )

    stated_license = F.col("row.stated_license")
    return scanned.join(inherited, "directory", "left").select(
        "row.*",
        F.coalesce(stated_license, "grant.stated_license").alias("license"),
        F.when(stated_license.isNull(), F.col("grant.path")).alias("inherited_from"),
    )


def _ancestor_directories() -> Column:
    """Return an array of `directory` and its ancestors, with the root as an empty string."""

    def build_prefixes(parts: Column) -> Column:
        depths = F.sequence(F.lit(0), F.array_size(parts))
        return F.transform(
            depths, lambda depth: F.array_join(F.slice(parts, 1, depth), "/")
        )

    return let(F.array_remove(F.split("directory", "/"), ""), build_prefixes)


class _TokenizedTexts:
    """Word hashes for a batch of texts, plus the hash of the bigram starting at each word."""

    def __init__(self, texts: pa.Array):
        data = Ragged.from_arrow(texts)
        starts, sizes = find_words(data, _ALPHANUMERIC)
        self.hashes = starts.with_values(
            hash_spans(fold_case(data.values), starts.values, sizes)
        )
        self.pairs = ngrams(self.hashes, 2).values
        self._data = data.values
        self._starts = starts.values

    def lines_and_sentences(self, word_indices: np.ndarray) -> list[np.ndarray]:
        """Return the line indices and sentence indices of the given words."""
        periods = np.flatnonzero(self._data[:-1] == ord("."))
        boundaries = (
            np.flatnonzero(self._data == ord("\n")),
            periods[self._data[periods + 1] <= ord(" ")],
        )
        return [
            np.searchsorted(ends, self._starts[word_indices]) for ends in boundaries
        ]

    def terms(self, starts: np.ndarray, sizes: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Count the unigrams and bigrams within each span of words."""
        interleaved = np.stack([self.hashes.values, self.pairs], axis=1).ravel()
        return Ragged.cut_from(
            interleaved, 2 * starts, np.maximum(2 * sizes - 1, 0)
        ).tally()


class _TemplateMatcher:
    """Matches texts to TF-IDF template vectors, treating each licence as one document for IDF."""

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        self._licenses = np.array(
            [name for name, texts in templates.items() for _ in texts], object
        )
        tokens = _TokenizedTexts(
            pa.array([text for texts in templates.values() for text in texts])
        )
        terms, counts = tokens.terms(tokens.hashes.offsets[:-1], tokens.hashes.sizes)
        self._vocabulary, columns = np.unique(terms.values, return_inverse=True)
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[self._vocabulary >> (64 - _PREFILTER_BITS)] = True

        # Reserve one extra column for out-of-vocabulary terms.
        n_features = len(self._vocabulary) + 1
        license_indices = np.unique(self._licenses, return_inverse=True)[1][terms.rows]
        doc_freqs = np.bincount(
            np.unique(license_indices * n_features + columns) % n_features,
            minlength=n_features,
        )
        self._rarity = smoothed_idf(doc_freqs, len(templates))
        vectors = SparseRows.tf_idf(terms.with_values(columns), counts, self._rarity)
        self._vectors = vectors.sum_by(
            np.arange(len(terms)), len(terms), n_features
        ).astype(np.float32)

    def match(self, texts: pa.Array, min_cosine: float) -> pa.Array:
        tokens = _TokenizedTexts(texts)
        rows, starts, sizes = self._passages(tokens)
        terms, counts = tokens.terms(starts, sizes)
        columns = terms.with_values(self._columns(terms.values))
        cosines = SparseRows.tf_idf(columns, counts, self._rarity) @ self._vectors
        names = self._licenses[cosines.argmax(axis=1)]
        cosines = cosines.max(axis=1).clip(max=1)

        rank_scores = np.where(names == RIGHTS_RESERVED, 0, cosines**4 * sizes)
        ranked = np.lexsort((starts, -rank_scores.round(4), rows))
        ranked = ranked[cosines[ranked] >= min_cosine]
        best_passages = ranked[changes(rows[ranked])]
        passage_by_row = np.full(len(texts), -1)
        passage_by_row[rows[best_passages]] = best_passages
        indices = pa.array(passage_by_row, mask=passage_by_row < 0)
        fields = [
            pa.array(names, pa.string()).take(indices),
            pa.array(cosines).take(indices),
        ]
        return pa.StructArray.from_arrays(fields, ["stated_license", "cosine"])

    def _columns(self, terms: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._vocabulary, terms)
        in_vocabulary = self._vocabulary.take(indices, mode="clip") == terms
        return np.where(in_vocabulary, indices, len(self._vocabulary))

    def _passages(self, tokens: _TokenizedTexts) -> np.ndarray:
        """Return the row, first word index and word count of each candidate passage.

        Each passage is included in full, split by line, and split by sentence.
        """
        hits = np.flatnonzero(self._sieve[tokens.pairs >> (64 - _PREFILTER_BITS)])
        hits = hits[self._columns(tokens.pairs[hits]) < len(self._vocabulary)]
        rows = np.searchsorted(tokens.hashes.offsets, hits, "right") - 1
        is_start = changes(rows) | (np.diff(hits, prepend=0) > _MAX_MATCH_DISTANCE)
        segment_ids = tokens.lines_and_sentences(np.stack([hits, hits + 1]))
        spans = []
        for mask in (
            is_start,
            *(
                is_start | changes(first) | changes(second)
                for first, second in segment_ids
            ),
        ):
            starts, n_hits = find_runs(mask)
            spans.append(
                [
                    rows[starts],
                    hits[starts],
                    hits[starts + n_hits - 1] - hits[starts] + 2,
                ]
            )
        return np.unique(np.concatenate(spans, axis=1), axis=1)
