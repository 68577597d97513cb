"""Language identification with a nearest-centroid classifier.

Each text is represented as a normalised TF-IDF vector of hashed byte n-grams. Spherical k-means
fits a few centroids per language to cover its registers and scripts. A text is rejected if it is
much further from its nearest centroid than is typical for that language and text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillworks.llm.columns import (
    collection_literal,
    let,
    deterministic_uniform,
    with_fields,
)
from rillworks.llm.kernels.ragged import Ragged, iter_slices
from rillworks.llm.kernels.sparse import SparseRows, smoothed_idf
from rillworks.llm.kernels.words import sliding_uint_view, translate
from rillworks.llm.staging import Staging

UNDETERMINED = "und"

# With the default four centroids, each language adds 1 MiB to the broadcast model.
MAX_LANGUAGES = 300

_NUM_FEATURES = 2**16
_NGRAM_ORDERS = (2, 3, 4)
_KMEANS_PASSES = 8
_TIE_TOLERANCE = 1e-6
_LETTER = r"\p{L}"

# Keys, addresses and serial numbers carry no language signal, and their high-IDF n-grams would
# dominate the vector of a short text.
_CODE = "[!-~]*[0-9@][!-~]*"

# Translation table that maps non-letter ASCII bytes to spaces.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights (`rarity`), a matrix with one centroid per column, and their language labels.

    A text's cosine similarity to its language grows with its distinct n-gram count `n` and then
    saturates, roughly as `(intercept + slope / n) ** -0.5`. `spreads` maps each language to its
    intercept and slope.
    """

    rarity: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    spreads: dict[str, tuple[float, float]]

    def identify(self, docs: DataFrame, min_score_ratio: float = 0.35) -> DataFrame:
        """Add `lang_pred`, `score` (cosine similarity to the nearest centroid) and `rejected`.

        A text is rejected if its score is below `min_score_ratio` times the expected score for its
        length and language; `lang_pred` still holds the nearest language. Ties are broken by
        language name.

        Only `text` is read, without truncation. Null texts, texts with no letters, and all texts
        under a model with no training examples are labelled `und`, scored 0 and rejected. All rows
        are preserved, including duplicates. Existing output columns are overwritten, and empty
        input gives empty output.
        """

        def flag_rejected(prediction: Column) -> Column:
            lang = prediction["lang_pred"]
            score = prediction["score"]
            n_ngrams = prediction["n_ngrams"]
            spread = collection_literal(self.spreads, "map<string, array<double>>")[
                lang
            ]
            expected_score = (spread[0] + F.try_divide(spread[1], n_ngrams)) ** -0.5
            rejected = F.coalesce(score < min_score_ratio * expected_score, score == 0)
            return prediction.dropFields("n_ngrams").withField("rejected", rejected)

        return with_fields(docs, let(self.nearest(docs.sparkSession), flag_rejected))

    def nearest(self, spark: SparkSession) -> Column:
        """Return a struct of `lang_pred`, `score` and `n_ngrams` for the `text` column."""
        broadcast_model = spark.sparkContext.broadcast(vars(self))

        @F.arrow_udf("lang_pred string, score double, n_ngrams long")
        def predict_language(texts: pa.Array) -> pa.Array:
            model = LanguageModel(**broadcast_model.value)
            return pa.concat_arrays(
                [model._compare(part) for part in iter_slices(texts)]
            )

        return predict_language(
            F.when(F.col("text").rlike(_LETTER), _valid_utf8_text())
        )

    def _compare(self, texts: pa.Array) -> pa.Array:
        columns, counts = _count_ngrams(texts)
        cosines = SparseRows.tf_idf(columns, counts, self.rarity) @ self.centroids
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            nonempty = np.flatnonzero(columns.sizes)
            best = (cosines >= cosines.max(axis=1, keepdims=True) - _TIE_TOLERANCE)[
                nonempty
            ].argmax(axis=1)
            labels[nonempty] = np.array(self.languages, object)[best]
            scores[nonempty] = cosines[nonempty, best].clip(0, 1)
        fields = [pa.array(labels, pa.string()), scores, columns.sizes]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "n_ngrams"])


def train_language_model(
    docs: DataFrame, max_examples: int = 1_500, centroids_per_language: int = 4
) -> LanguageModel:
    """Train a language identification model on the `text` and `lang` columns.

    IDF weights and expected scores are computed from all rows. Only the centroids are fitted on a
    sample: at most `max_examples` rows per language, selected by a hash of ID and text. Rows with
    a null language or no letters are skipped. Raises `ValueError` if there are more than
    `MAX_LANGUAGES` languages.
    """
    sample = _sample_per_language(docs, max_examples)
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    with Staging(docs.sparkSession, "language-model") as staging:
        idf = _compute_idf(staging, labelled)

        def fit_centroids(rows: pa.Table) -> pa.Table:
            return _fit_language(rows, idf, centroids_per_language)

        examples = staging.table(
            sample.mapInArrow(_encode_ngrams, "lang string, ngrams binary")
        )
        fitted = examples.groupBy("lang").applyInArrow(
            fit_centroids, "lang string, centroid binary"
        )
        fitted = sorted(fitted.collect())
        vectors = np.frombuffer(b"".join(row.centroid for row in fitted), np.float32)
        centroids = np.ascontiguousarray(vectors.reshape(-1, _NUM_FEATURES).T)
        model = LanguageModel(
            idf, centroids, tuple(row.lang for row in fitted), spreads={}
        )
        return replace(model, spreads=_fit_spreads(staging, labelled, model))


def _compute_idf(staging: Staging, docs: DataFrame) -> np.ndarray:
    partial_counts = docs.select(_valid_utf8_text()).mapInArrow(
        _count_document_frequencies, "column long, n long"
    )
    totals = staging.table(
        partial_counts.groupBy("column").agg(F.sum("n").alias("n"))
    ).toArrow()
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    doc_freqs[totals["column"].to_numpy()] = totals["n"].to_numpy()
    return smoothed_idf(doc_freqs[:-1], doc_freqs[-1])


def _fit_spreads(
    staging: Staging, docs: DataFrame, model: LanguageModel
) -> dict[str, tuple[float, float]]:
    """Fit each language's intercept and slope on all its distinct, correctly classified texts.

    The intercept is estimated from the longer half of the texts. Both estimates use medians to be
    robust to outliers.
    """
    predictions = with_fields(
        docs.select("lang", "text"), model.nearest(docs.sparkSession)
    )
    correct = predictions.where("lang_pred = lang AND score > 0")
    texts = correct.groupBy("lang_pred", F.xxhash64("text").alias("digest"), "n_ngrams")
    texts = staging.table(texts.agg((F.max("score") ** -2).alias("distance")))

    distance = F.col("distance")
    n_ngrams = F.col("n_ngrams")
    by_language = texts.groupBy("lang_pred")
    medians = by_language.agg(
        F.array(_approx_median((distance - 1) * n_ngrams), F.median(n_ngrams))
    )
    lang_medians = collection_literal(
        dict(medians.collect()), "map<string, array<double>>"
    )[F.col("lang_pred")]
    slope = lang_medians[0]
    is_long = n_ngrams >= lang_medians[1]
    intercept = _approx_median(
        F.when(is_long, F.greatest(distance - slope / n_ngrams, F.lit(1.0)))
    )
    return {
        row[0]: row[1:] for row in by_language.agg(intercept, F.first(slope)).collect()
    }


def _approx_median(values: Column) -> Column:
    """Take the median after rounding to 1% steps, limiting its buffer to a few thousand values."""
    return F.median(F.expm1(F.round(F.log1p(values), 2)))


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8("text").alias("text")


def _sample_per_language(docs: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` rows per language.

    Each language is downsampled to about twice that many rows before the shuffle.
    """
    labelled = docs.where("lang IS NOT NULL")
    counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    fractions = collection_literal(
        {lang: 2 * max_examples / count for lang, count in counts},
        "map<string, double>",
    )
    candidates = labelled.select(
        "lang", _valid_utf8_text(), deterministic_uniform("doc_id", "text").alias("lot")
    )
    downsampled = candidates.where(
        (F.col("lot") < fractions[F.col("lang")]) & F.col("text").rlike(_LETTER)
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return (
        downsampled.withColumn("rank", rank)
        .where(F.col("rank") <= max_examples)
        .select("lang", "text")
    )


def _count_ngrams(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Count the hashed byte n-grams that start within a word or at the space before one.

    Tokens matching `_CODE` are removed unless that would leave the text with no letters.
    """
    cleaned = pc.replace_substring_regex(texts, _CODE, " ")
    cleaned = pc.if_else(pc.match_substring_regex(cleaned, _LETTER), cleaned, texts)
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(cleaned), "   ", "")
    data = Ragged.from_arrow(padded)
    windows = sliding_uint_view(translate(data.values, _LETTERS_ONLY), 4).copy()
    # Drop windows that start with two spaces, or a space and the zero padding after the last text.
    word_windows = data.with_values(windows).where(windows & 0xDFDF != 0)
    hashed = np.empty((len(word_windows.values), len(_NGRAM_ORDERS)), np.uint32)
    for column, order in enumerate(_NGRAM_ORDERS):
        hashed[:, column] = (word_windows.values & (256**order - 1)) * np.uint32(
            0x9E3779B1
        ) >> 16
    return Ragged(hashed.ravel(), word_windows.offsets * len(_NGRAM_ORDERS)).tally()


def _encode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with its n-gram counts, packed as `count * _NUM_FEATURES + column`."""
    for batch in batches:
        ngram_counts = map(_count_ngrams, iter_slices(batch["text"]))
        parts = [
            columns.with_values(counts * _NUM_FEATURES + columns.values)
            for columns, counts in ngram_counts
        ]
        yield pa.record_batch(
            {"lang": batch["lang"], "ngrams": Ragged.stack(parts).to_arrow()}
        )


def _decode_ngrams(ngrams: pa.ChunkedArray) -> tuple[Ragged, np.ndarray]:
    encoded = Ragged.from_arrow(ngrams, np.int64)
    counts, columns = np.divmod(encoded.values, _NUM_FEATURES)
    return encoded.with_values(columns.astype(np.int32)), counts.astype(np.float32)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count n-gram document frequencies, with the total document count at one extra index."""
    doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
    for batch in batches:
        doc_freqs[-1] += len(batch)
        for columns, _ in map(_count_ngrams, iter_slices(batch["text"])):
            doc_freqs += np.bincount(columns.values, minlength=len(doc_freqs))
    yield pa.record_batch(
        {"column": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
    )


def _fit_language(rows: pa.Table, idf: np.ndarray, n_clusters: int) -> pa.Table:
    """Run spherical k-means on a language's distinct examples, sorted for determinism."""
    vectors = SparseRows.tf_idf(*_decode_ngrams(rows["ngrams"].unique().sort()), idf)
    clusters = np.arange(len(vectors)) % n_clusters
    for _ in range(_KMEANS_PASSES):
        sums = vectors.sum_by(clusters, n_clusters, _NUM_FEATURES)[
            :, np.unique(clusters)
        ]
        centroids = np.ascontiguousarray(
            sums / np.linalg.norm(sums, axis=0), np.float32
        )
        clusters = (vectors @ centroids).argmax(axis=1)
    serialised = [centroid.tobytes() for centroid in centroids.T]
    return pa.table(
        {"lang": pa.repeat(rows["lang"][0], len(serialised)), "centroid": serialised}
    )
