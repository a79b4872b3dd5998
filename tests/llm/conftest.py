"""Helpers for tests of the corpus operators."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from ``(doc_id, text, source)`` rows."""
    def build(rows):
        return spark.createDataFrame([(i, t, None, s, None) for i, t, s in rows], DOCS)
    return build
