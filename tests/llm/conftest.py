"""Small corpus fixtures. All texts, names, addresses and keys in this directory are synthetic."""

import pyarrow as pa
import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, make_edge_case_rows


@pytest.fixture(scope="session")
def documents(spark):
    """Return a DataFrame factory taking `(doc_id, text, ...)` rows or a `{doc_id: text}` dict."""

    def create_df(rows):
        rows = rows.items() if isinstance(rows, dict) else rows
        records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
        return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA))

    return create_df


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Return edge-case rows with extra columns named like operator output or internal columns."""
    column_names = "row key chunk digest score kept ENTITIES rate copies offset fingerprint license a.b"
    extra_columns = (f"'extra' AS `{name}`" for name in column_names.split())
    return documents(make_edge_case_rows()).selectExpr("*", *extra_columns)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents([])
