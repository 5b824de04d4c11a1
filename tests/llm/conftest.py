import pytest

from headroom.llm.jobs import load_training_vocabulary
from tests.llm.support import CONFLICTING_COLUMN_NAMES, DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def documents(spark):
    """Return a function that builds a DataFrame from ``(doc_id, text[, site])`` rows.

    Extra columns are added to expose name collisions with the operators' internal columns.
    """

    def make_documents(rows):
        full_rows = [
            (doc_id, text, None, site[0] if site else None, text and len(text) or 0)
            for doc_id, text, *site in rows
        ]
        conflicting_exprs = [f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
        return (
            spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA)
            .coalesce(2)
            .selectExpr("*", *conflicting_exprs)
        )

    return make_documents


@pytest.fixture(scope="session")
def vocabulary():
    return load_training_vocabulary()
