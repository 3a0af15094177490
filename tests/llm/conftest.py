from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, source string"


@pytest.fixture
def table(spark):
    """Builds a document table from (doc_id, text) or (doc_id, text, source) rows, with columns that clash with results."""

    def build(rows, extra=()):
        df = spark.createDataFrame([(*r, "a")[:3] for r in rows], DOCUMENTS)
        for name in extra:
            df = df.selectExpr("*", f"'own' AS {name}")
        return df

    return build
