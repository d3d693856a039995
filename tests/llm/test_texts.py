"""Tokens against the tokenizers library, pseudonyms, and the whole pipeline."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from vaultlens.llm.byte_pairs import BytePairs, Vocabulary
from vaultlens.llm.jobs import vocabulary_path
from vaultlens.llm.pseudonyms import permute_number, pseudonymise


def test_tokens_match_the_library():
    ours, library = Vocabulary(vocabulary_path()), Tokenizer.from_file(vocabulary_path())
    rng = random.Random(1)
    parts = [*map(chr, range(0, 0x250)), *" 　​﻿́一١\U0001f600", " ", "  ", "\n", "'s", "<|endoftext|>", "the "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(3000)]
    texts += ["a" * 5000, "ab" * 3000 + "the" * 400, "".join(rng.choice("etaoins") for _ in range(20_000))]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == ids
        assert ours.decode(ours.encode(text)) == library.decode(ids, skip_special_tokens=False) == text


def test_columns_round_trip(spark, odd_documents):
    pairs = BytePairs(spark, vocabulary_path())
    back = odd_documents.select(F.coalesce("text", F.lit("")).alias("text"), pairs.decode(pairs.encode("text")).alias("back"))
    assert back.where("text = back").count() == 7


def test_numbers_are_permuted(spark):
    got = spark.range(49).select(permute_number(F.col("id"), 7, "k").alias("n"), permute_number(F.col("id"), 7, "other").alias("m")).toPandas()
    assert sorted(got["n"]) == list(range(49)) and (got["n"] != got["m"]).any()


def test_values_keep_their_format_and_stay_linked(documents, odd_documents):
    """All values are made up for the test; the second card number has a wrong check digit."""
    text = "Call +1 (017) 555-7713, mail jo.34@mail7.example.com. Card 4111 1111 1111 1111, 4111111111111112; ip 97.51.17.173. Born 1980-02-29, not 1980-02-31."
    got = [r["text"] for r in pseudonymise(documents(text, f"x {text}"), "key").orderBy("doc_id").collect()]
    assert got[1] == f"x {got[0]}" and len(got[0].split()) == len(text.split())
    for hidden in ("017", "7713", "jo.34", "4111 1111", "97.51.17.173", "1980-02-29"):
        assert hidden not in got[0]
    assert "4111111111111112" in got[0] and "1980-02-31" in got[0] and "@mail7.example.com" in got[0]
    same = pseudonymise(odd_documents, "key")
    assert same.exceptAll(odd_documents).count() == 0 and same.columns == odd_documents.columns


def test_card_numbers_beside_other_numbers(documents):
    """All numbers are made up for the test."""
    card, solid, amex = "4111 1111 1111 1111", "5500005555555559", "3782 822463 10005"
    texts = [f"{card} {solid}", f"{solid} {card}", f"{card} {card}", f"2 {card}", f"2024 {card} 123", f"{card} 97.51.17.173", f"{solid} 97.51.17.173"]
    texts += [f"12 {solid}", f"{amex} {card}", f"7 {amex}", f"{card} 1980-02-29", "411 1111 1111 11111"]
    got = [r["text"] for r in pseudonymise(documents(*texts), "key").orderBy("doc_id").collect()]
    for text, new in zip(texts, got, strict=True):
        assert [len(x) for x in text.split() if "." not in x] == [len(x) for x in new.split() if "." not in x]
        for hidden in (card, solid, amex, "97.51.17.173", "1980-02-29", "411 1111 1111 11111"):
            assert hidden not in new, (text, new)
    assert got[3].startswith("2 ") and got[4].startswith("2024 ") and got[4].endswith(" 123") and got[7].startswith("12 ")


def test_one_value_has_one_pseudonym_in_every_layout(documents):
    """All numbers are made up for the test; the last two are no dates."""
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111", "411 1111 1111 11111"]
    phones = ["+1 (017) 555-7713", "017-555-7713", "017.555.7713"]
    dates = ["1999-12-31", "31/12/1999", "31.12.1999", "31-12-1999"]
    docs = documents(*cards, *phones, *dates, "12/31/1999", "31/31/1999", "12/31-1999")
    got = [r["text"] for r in pseudonymise(docs, "key").orderBy("doc_id").collect()]
    digits = lambda x: "".join(filter(str.isdigit, x))
    assert len({digits(x) for x in got[:4]}) == 1 and len({digits(x)[-10:] for x in got[4:7]}) == 1
    year, month, day = got[7].split("-")
    assert got[8:12] == [f"{day}/{month}/{year}", f"{day}.{month}.{year}", f"{day}-{month}-{year}", f"{month}/{day}/{year}"]
    assert got[12:] == ["31/31/1999", "12/31-1999"]
    for old, new in zip([*cards, *phones, *dates], got, strict=False):
        assert old != new and [c.isdigit() for c in old][:3] == [c.isdigit() for c in new][:3] and len(old) == len(new)


def test_the_key_is_not_in_the_plan(documents, capsys):
    docs = pseudonymise(documents("4111111111111111"), "made-up-key")
    docs.collect()
    docs.explain("extended")
    docs.explain("formatted")
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and "made-up-key" not in plans


def test_pipeline(spark, data_root):
    root, docs = f"{data_root}/sf0.001", None
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, root)
        assert left.columns == docs.columns and left.count() > 0.6 * docs.count()
        docs = left.checkpoint()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert tokens.count() == docs.count() and tokens.where("n_tokens * 4 <> octet_length(token_ids)").count() == 0


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_stages_take_odd_rows(spark, odd_documents, data_root, stage):
    docs = odd_documents.withColumn("doc_id", F.col("doc_id") + 10**9)
    assert stage(spark, docs, f"{data_root}/sf0.001").count() >= 1
    assert stage(spark, docs.where("false"), f"{data_root}/sf0.001").count() == 0
