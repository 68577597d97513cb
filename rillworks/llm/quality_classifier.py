"""Text quality classifier using logistic regression on hashed word n-grams.

The optimiser is FTRL-Proximal (McMahan et al., 2013). Shards are trained in parallel from the same
state, and the resulting states are averaged after each epoch.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.llm.columns import with_fields
from rillworks.llm.kernels.ragged import Ragged, iter_slices
from rillworks.llm.kernels.sparse import SparseRows
from rillworks.llm.kernels.words import (
    WHITE_SPACE,
    find_words,
    hash_spans,
    mix,
    ngrams,
    translate,
)
from rillworks.llm.staging import Staging

_SHARD_EXAMPLES = 2_500
_PASSES_PER_EPOCH = 3
_ECHO_TOKENS = 4

_LETTER, _DIGIT, _MARK = 1, 2, 3


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    if byte in WHITE_SPACE:
        return 0
    if character.isdigit():
        return _DIGIT
    return _LETTER if byte > 127 or character.isalpha() else _MARK


_CLASSES = bytes(map(_classify_byte, range(256)))
_CAPITALS = bytes(bytes([byte]).isupper() for byte in range(256))


@dataclass(frozen=True)
class FtrlParams:
    """Hyperparameters: per-weight learning rate `alpha / (beta + sqrt(n))` and L1/L2 penalties."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.05

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Solve for the weights that minimise the regularised cumulative loss."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, examples: SparseRows, labels: np.ndarray
    ) -> None:
        """Update the `z` and `n` accumulators in `state` in place, one example at a time."""
        all_z, all_n = state
        for (columns, values), label in zip(examples, labels):
            z, n = all_z[columns], all_n[columns]
            weights = self.weights(z, n)
            gradient = (_logistic(weights @ values) - label) * values
            new_n = n + gradient * gradient
            all_z[columns] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
            )
            all_n[columns] = new_n


@dataclass(frozen=True)
class QualityModel:
    """A trained model with one weight per hashed feature. The feature count is a power of two."""

    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the predicted probability that each text has label 1.

        Only `text` is read, without truncation. Null and blank texts have no features and score
        0.5. All rows are preserved, and identical texts get the same score. An existing `score`
        column is overwritten. Empty input produces empty output.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        @F.arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            weights = broadcast_weights.value
            margins = [
                _extract_features(batch, len(weights)) @ weights
                for batch in iter_slices(texts)
            ]
            return pa.array(_logistic(np.concatenate(margins)))

        return with_fields(docs, F.struct(score_udf("text").alias("score")))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    feature_bits: int = 18,
    epochs: int = 3,
    params: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train a model on the documents that have a 0 or 1 in the `label_col` column of `labels`.

    At most `max_examples` labelled ids are sampled, taking those with the smallest hashes. Null
    labels and null ids are skipped. Rows are deduplicated by id, using the mean label and the text
    that sorts first. With no training examples, the model scores every text 0.5.
    """
    spark = docs.sparkSession
    n_features = 2**feature_bits
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    ).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sample = F.broadcast(
        mean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = (
        docs.select("doc_id", "text").join(sample, "doc_id").groupBy("doc_id", "label")
    )

    state = np.zeros((2, n_features))
    with Staging(spark, "quality-model") as staging:
        examples = staging.table(texts.agg(F.min("text").alias("text")))
        n_examples = examples.count()
        shard = F.pmod(
            F.hash("doc_id"), F.lit(max(1, ceil(n_examples / _SHARD_EXAMPLES)))
        )
        sort_key = F.xxhash64("text").alias("turn")
        shards = examples.select(shard.alias("shard"), sort_key, "label", "text")
        for _ in range(epochs if n_examples else 0):
            state = _train_and_sum_shards(shards, state, params) / n_examples
    return QualityModel(params.weights(*state))


def _train_and_sum_shards(
    shards: DataFrame, state: np.ndarray, params: FtrlParams
) -> np.ndarray:
    """Train each shard starting from `state`, and sum the results weighted by example count."""
    broadcast_state = shards.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("turn", "ascending"), ("label", "ascending")])
        local_state = broadcast_state.value.copy()
        batches = [
            _extract_features(batch, local_state.shape[1])
            for batch in iter_slices(shard["text"])
        ]
        labels = np.split(
            shard["label"].to_numpy(), np.cumsum([len(batch) for batch in batches])
        )
        for _ in range(_PASSES_PER_EPOCH):
            for batch, batch_labels in zip(batches, labels):
                params.learn(local_state, batch, batch_labels)
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "state": [(local_state * len(shard)).tobytes()],
            }
        )

    trained = (
        shards.groupBy("shard")
        .applyInArrow(train_shard, "shard int, state binary")
        .collect()
    )
    broadcast_state.destroy()
    return sum(np.frombuffer(row.state).reshape(state.shape) for row in sorted(trained))


def _extract_features(texts: pa.Array, n_features: int) -> SparseRows:
    """Build hashed unigram and bigram features from each text's tokens and token shapes.

    A token is a run of letters, digits or punctuation. Its shape encodes its character class,
    capitalisation, length (punctuation only) and whether it starts an n-gram repeated in the text.
    Shapes generalise to out-of-vocabulary words. Feature values are square roots of relative
    frequencies, so each vector has unit L2 norm.
    """
    data = Ragged.from_arrow(texts)
    token_starts, sizes = find_words(data, _CLASSES)
    starts = token_starts.values
    tokens = token_starts.with_values(hash_spans(data.values, starts, sizes))

    ngram_keys = ngrams(tokens, _ECHO_TOKENS).values + tokens.rows.astype(np.uint64)
    _, inverse, occurrences = np.unique(
        ngram_keys, return_inverse=True, return_counts=True
    )
    first_bytes = data.values[starts]
    last_bytes = data.values[starts + sizes - 1]
    char_classes = translate(first_bytes, _CLASSES)
    shape_attrs = (
        char_classes,
        translate(first_bytes, _CAPITALS) + 2 * translate(last_bytes, _CAPITALS),
        np.minimum(sizes, 3) * (char_classes == _MARK),
        np.minimum(occurrences[inverse], 3),
    )
    shapes = tokens.with_values(
        mix(np.ravel_multi_index(shape_attrs, (4,) * 4).astype(np.uint64))
    )

    feature_groups = [
        ngrams(seq, width).values for seq in (tokens, shapes) for width in (1, 2)
    ]
    hashed = (np.stack(feature_groups, axis=1).ravel() & (n_features - 1)).astype(
        np.int32
    )
    features = Ragged(hashed, tokens.offsets * len(feature_groups))
    columns, counts = features.tally()
    return SparseRows(
        columns, np.sqrt(counts / np.repeat(features.sizes, columns.sizes))
    )


def _logistic(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)
