"""Documents built from texts."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tokens string, place string, `group` string, distance string"


@pytest.fixture(scope="session")
def frame(spark):
    """Documents from texts, numbered from 0, with extra columns whose names clash with inner ones."""

    def make(texts, lang="en", source="s"):
        rows = [(i, t, lang, source, len(t or ""), "x", "x", "x", "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make
