"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes `(spark, docs, sf_dir)`, and all but the last preserve their input columns.
Rows are dropped only if an operator rejects them; see each operator for how it handles nulls,
ties and duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.llm.columns import word_count
from rillworks.llm.jaccard_join import keep_representatives, link_similar_documents
from rillworks.llm.language_id import train_language_model
from rillworks.llm.mixing import balance_sources, repeat_rows
from rillworks.llm.queries import (
    MAX_COPIES,
    held_out,
    plan_sequences,
    read_table,
    source_targets,
    get_surrogate_key,
)
from rillworks.llm.staging import Staging, materialize_result
from rillworks.llm.surrogates import replace_personal_data


def _nest_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Nest each row in a `row` struct so columns added by an operator cannot overwrite it."""
    return docs.select(F.struct("*").alias("row"), *columns)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in `lang`."""
    model = train_language_model(docs.where(~held_out()))
    return (
        model.identify(_nest_original_row(docs, "text"))
        .where("NOT rejected")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster, at 80% Jaccard similarity on five-word shingles."""
    return keep_representatives(
        docs, link_similar_documents(docs, shingle_words=5, percent=80)
    )


def disguise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars` for the modified documents."""
    pseudonymized_df = replace_personal_data(
        _nest_original_row(docs, "text"), get_surrogate_key(spark)
    )
    row = F.col("row")
    updated_row = row.withField("text", F.col("text")).withField(
        "n_chars", F.length("text")
    )
    output_row = F.when(F.size("entities") > 0, updated_row).otherwise(row)
    return pseudonymized_df.select(F.inline(F.array(output_row)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, returning zero, one or two copies of each document."""
    sized_df = docs.select(
        F.struct("*").alias("row"), "doc_id", "source", word_count().alias("size")
    )
    return repeat_rows(balance_sources(sized_df, source_targets, MAX_COPIES)).select(
        "row.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the chunks of each document copy to positions in 2048-token sequences."""
    return plan_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", disguise_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, staging intermediate results as Parquet."""
    docs = read_table(spark, sf_dir)
    *upstream_stages, (final_name, final_stage) = STAGES
    with Staging(spark, "corpus-pipeline") as staging:
        for _, stage in upstream_stages:
            docs = staging.table(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir), final_name)
