"""Cuts of texts, against plain slicing, and the way back."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vaultlens.llm.fill_in_middle import BlockCounts, fill_in_middle, restored

TEXTS = ["", None, "a", "héllo wörld", "日本語のテキスト" * 700, "x" * 9000, "has a <S> inside", "two\n lines 🙂 of text ", "ends in <", "> <P"]


def _expected(doc_id, text):
    text = text or ""
    draws = [int(sha256(f"1:{doc_id}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(text)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted(d % (n + 1) for d in draws[:2])
    if draws[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_matches_plain_slicing_and_comes_back(documents):
    texts = TEXTS * 12
    found = fill_in_middle(documents(*texts)).withColumn("back", restored(F.col("output"), F.col("form")))
    rows = {r["doc_id"]: tuple(r)[1:] for r in found.collect()}
    assert rows == {i: (*_expected(i, t), t or "") for i, t in enumerate(texts)}
    assert {r[1] for r in rows.values()} == {"plain", "psm", "spm"}


@given(st.text(alphabet="aé日🙂 \n", max_size=60), st.integers(0, 70), st.sampled_from([1, 3, 8, 64]))
def test_cuts_in_blocks_of_any_size(text, units, block):
    data = np.frombuffer(text.encode(), np.uint8)
    assert BlockCounts(data, "characters", block).cut(units) == (len(text[:units].encode()), min(units, len(text)))
    words = re.findall(r"\A\s*\S*\s*|\S+\s*", text) if text else []
    chars = sum(map(len, words[:units]))
    assert BlockCounts(data, "words", block).cut(units) == (len(text[:chars].encode()), chars)


@pytest.mark.parametrize("units", ["characters", "words"])
def test_odd_rows(odd_documents, units):
    found = fill_in_middle(odd_documents, plain_percent=0, units=units)
    back = found.withColumn("back", restored(F.col("output"), F.col("form"))).select("doc_id", "back").collect()
    assert sorted(map(str, back)) == sorted(str(r) for r in odd_documents.select("doc_id", F.coalesce("text", F.lit("")).alias("back")).collect())
    assert fill_in_middle(odd_documents.limit(0), units=units).collect() == []
