"""Rows for the corpus tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts (or (id, text) pairs); the texts are made up."""
    def build(*texts, **columns):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        df = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCUMENTS)
        return df.withColumns(columns)
    return build
