"""Small tables that every operator should cope with."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, tokens int, quality string, id long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from (doc_id, text) or (doc_id, text, lang); further columns have names that operators use inside."""
    def build(*rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else None, None, None, 7, "mine", 5) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
