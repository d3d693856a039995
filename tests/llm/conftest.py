"""Document tables for the corpus tests: odd rows that every job must take."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

# Python workers import the package from here.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Extra columns whose names the jobs use themselves.
CLASHING = ("id", "text_hash", "kept", "score", "shard", "block", "keys", "lines_removed")


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts or (id, text, source) rows."""

    def build(*rows):
        full = [r if isinstance(r, tuple) else (i, r, "a") for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, None, s, None) for i, t, s in full], SCHEMA)

    return build


@pytest.fixture()
def odd_documents(spark, documents):
    """Null and empty texts, a repeated row, a row without id or source, and a very long text."""
    words = " ".join(f"word{i}" for i in range(60))
    docs = documents((1, None, "a"), (2, "", "a"), (3, words, "b"), (3, words, "b"), (None, words, None), (4, "x" * 200_000, "b"), (5, " \n\n ", "a"))
    return docs.selectExpr("*", *[f"'clash' AS {c}" for c in CLASHING])
