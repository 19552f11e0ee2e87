"""Small made-up tables for the corpus operators."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, source string"


@pytest.fixture
def documents(spark):
    """Builds a table of documents from (doc_id, text) or (doc_id, text, source) rows."""

    def build(rows, **more):
        df = spark.createDataFrame([(*r, *["s"] * (3 - len(r))) for r in rows], DOCUMENT)
        for name in ("fingerprint", "component", "count", "left", "start", "size", "weight", "node"):
            df = df.selectExpr("*", f"'clash' as `{name}`")  # columns named like an operator's own
        return df

    return build
