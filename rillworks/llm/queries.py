"""Queries that run each operator on a directory of Parquet tables and return per-document metrics.

The directory contains `documents.parquet` and, for the quality classifier, `labels.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.llm.columns import total, word_count
from rillworks.llm.jaccard_join import link_similar_documents
from rillworks.llm.language_id import train_language_model
from rillworks.llm.mixing import balance_sources, rank_sources, allocate_by_weight
from rillworks.llm.packing import pack_best_fit
from rillworks.llm.quality_classifier import train_quality_model
from rillworks.llm.quality_rules import clean_lines
from rillworks.llm.staging import materialize_result
from rillworks.llm.substring_dedup import remove_repeated_passages
from rillworks.llm.surrogates import replace_personal_data
from rillworks.llm.tokens import tokenize_into_pieces

SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"

# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = [3, 1, 2]
MIX_SCALE = 1.5
MAX_COPIES = 2

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.rillworks.surrogates.secret"
_DEMO_KEY = "a public key, for trials only"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the 20% of documents held out from training, based on a checksum of the id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def get_surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY)


def source_targets(sources: DataFrame) -> DataFrame:
    """Allocate 150% of all words by round-robin weights 3, 1, 2, capped at 2x per source."""
    weight = F.lit(SOURCE_WEIGHTS)[(F.col("rank") - 1) % len(SOURCE_WEIGHTS)]
    weighted = rank_sources(sources).withColumn("weight", weight)
    return allocate_by_weight(weighted, MIX_SCALE, MAX_COPIES)


def plan_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's placement in 2048-token sequences, with a checksum of its token ids."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, end_id=0, by_word=True
    )
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_best_fit(with_checksums, SEQUENCE_LENGTH)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have at least 90% Jaccard similarity."""
    return link_similar_documents(
        read_table(spark, data_dir), shingle_words=3, percent=90
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document metrics after removing 50-byte substrings seen in earlier documents."""
    lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return remove_repeated_passages(read_table(spark, data_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        total(lengths).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels of the training split and score every document."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    scored = train_quality_model(docs, labels.where(~held_out())).score(docs)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(), "score", predicted)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after line filtering."""
    return clean_lines(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "lost_share",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on the training split and predict every document's language."""
    docs = read_table(spark, data_dir)
    predictions = train_language_model(docs.where(~held_out())).identify(docs)
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "rejected")


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced, plus the count and types of replaced entities."""
    return replace_personal_data(
        read_table(spark, data_dir), get_surrogate_key(spark)
    ).select(
        "doc_id",
        "text",
        F.size("entities").cast("long").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("entities.kind")), ",").alias(
            "kinds"
        ),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return plan_sequences(read_table(spark, data_dir))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix that meets `source_targets`."""
    sizes = read_table(spark, data_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    sizes = materialize_result(sizes, "sizes")
    sampled_size = (F.col("copies") * F.col("size")).alias("taken")
    return balance_sources(sizes, source_targets, MAX_COPIES).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size,
        "source",
        "rate",
        "copies",
    )
