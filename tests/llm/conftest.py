from __future__ import annotations

import pytest

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) rows."""

    def make(rows, lang="en", source="web"):
        return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in rows], DOCUMENT)

    return make
