"""Fixtures of the text operators' tests."""

import pytest

from steelyard.llm.common import prepare

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, ids int"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from texts or (id, text, lang, source) rows, with an extra column named as a result is."""
    prepare(spark)

    def make(rows):
        rows = [(i, r, None, None) if r is None or isinstance(r, str) else r for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, None if r[1] is None else len(r[1]), 1) for r in rows], COLUMNS)

    return make
