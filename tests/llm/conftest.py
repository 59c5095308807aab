"""Small frames of documents for the operators' tests."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Makes documents of ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    def make(*rows):
        return spark.createDataFrame([(r[0], r[1], "en", r[2] if len(r) > 2 else "site", 0) for r in rows], DOCUMENT)
    return make
