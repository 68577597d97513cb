"""Tests for the queries and the corpus pipeline on the sample tables."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rillworks.llm import queries
from rillworks.llm.sql import load_statement
from rillworks.llm.staging import materialize_result
from tests.llm.corpora import DOCUMENTS_SCHEMA, replace_random_words, prose
from tests.support.feeding import collect_sorted_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.ngram_jaccard_join, "ngram_jaccard_join"),
        (queries.quality_rules, "text_figures"),
    ],
)
def test_query_matches_reference_sql(spark, sample_data, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_statement(sql))
        assert collect_sorted_rows(
            query(spark, str(sample_data)), *expected.columns
        ) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    "query, table, is_right",
    [
        (queries.quality_classifier, "labels", "predicted = quality"),
        (queries.language_id, "documents", "lang_pred = lang AND NOT rejected"),
    ],
)
def test_models_are_accurate_on_held_out_documents(
    spark, sample_data, query, table, is_right
):
    labels_df = queries.read_table(spark, str(sample_data), table)
    held_out_df = (
        query(spark, str(sample_data)).where("held_out").join(labels_df, "doc_id")
    )
    assert held_out_df.agg(F.avg(F.expr(is_right).cast("int"))).first()[0] > 0.95


def test_each_pipeline_stage_takes_effect(spark, documents, odd_documents):
    # The email address is synthetic.
    extra_texts = {
        8: prose(9, 200),
        9: replace_random_words(prose(9, 200), 0),
        11: f"{prose(11)} jo@example.org",
    }
    extra_df = documents(
        (doc_id, text, "north", "a", 0) for doc_id, text in extra_texts.items()
    )
    docs_df, ids_by_stage = (
        odd_documents.unionByName(extra_df, allowMissingColumns=True),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_result(stage(spark, docs_df, ""), name)
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        ]
        assert docs_df.dtypes == odd_documents.dtypes

    assert ids_by_stage["language_id"] == [1, 1, 2, 6, 7, 7, 8, 9, 11, None]
    assert (
        ids_by_stage["near_duplicates"]
        == ids_by_stage["personal_data"]
        == [1, 6, 7, 8, 11, None]
    )
    assert (
        ids_by_stage["source_mixing"].count(11) == 2
        and ids_by_stage["source_mixing"].count(6) == 1
    )
    text, n_chars = docs_df.where("doc_id = 11").select("text", "n_chars").first()
    assert "@" in text and "jo@example.org" not in text and n_chars == len(text)
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, "")
    assert collect_sorted_rows(
        packed_df.where("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")


def test_pipeline_handles_empty_input(spark, tmp_path):
    pq.write_table(
        pa.Table.from_pylist([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
