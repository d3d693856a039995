"""Quality ranking, quality rules, URL rules, mixing and sharding."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from vaultlens.llm import jobs
from vaultlens.llm.common import read_table
from vaultlens.llm.mixing import exponent_for_entropy, mix_sources
from vaultlens.llm.quality_ranking import rank_documents
from vaultlens.llm.quality_rules import RULES, Measures, apply_rules, rule_order
from vaultlens.llm.sharding import assign_shards, cut_points, smallest_capacity
from vaultlens.llm.url_filter import build_cascade, judge_urls


def test_ranking_agrees_with_held_out_labels(spark, data_root):
    root = f"{data_root}/sf0.01"
    scored = jobs.rank_quality(spark, root)
    known = scored.where("held_out").join(read_table(spark, root, "labels"), "doc_id")
    assert known.count() > 50 and known.where("quality = predicted").count() >= 0.97 * known.count()


def test_ranking_of_odd_rows_and_no_labels(spark, odd_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r["score"] for r in rank_documents(odd_documents, labels).collect()] == [0.5] * 7
    assert rank_documents(odd_documents.where("false"), labels).count() == 0


def test_measures_match_plain_counting():
    rng = random.Random(3)
    for _ in range(200):
        text = "".join(rng.choice(["a", "b", "é", " ", "\n", "\t", "#", "a b a b", " "]) for _ in range(rng.randrange(40)))
        m, words = Measures(text), text.encode().split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + j for i, w in enumerate(windows) for j in range(3) if windows.count(w) > 1}
        assert (m.n_words, m.n_repeat_words) == (len(words), len(inside))
        assert m.word_chars == sum(len(w.decode()) for w in words)


def test_rules_keep_the_same_documents_in_any_order(documents, odd_documents):
    good = " ".join(f"word{i}" for i in range(80))
    docs = documents(good, "short", "again and again " * 40, good.replace("word", "#"), good.upper(), None)
    for rules in (RULES, dict(reversed(RULES.items()))):
        assert [r["kept"] for r in apply_rules(docs, rules).orderBy("doc_id").collect()] == [True] + [False] * 5
    assert sorted(rule_order(docs)) == sorted(RULES)
    assert [r["n_words"] for r in apply_rules(odd_documents).orderBy("n_words").collect()] == [0, 0, 0, 1, 60, 60, 60]
    assert apply_rules(docs.where("false")).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    keys = [f"key{i}" for i in range(3000)]
    listed = keys[::7]
    frame = lambda x: spark.createDataFrame([(k,) for k in x], "key string")
    cascade = build_cascade(frame([*keys, None, "key1"]), frame([*listed, "elsewhere"]))
    assert len(cascade.levels) > 1
    assert [k for k, held in zip(keys, cascade.contains(keys), strict=True) if held] == listed


def test_longest_url_rule_wins(spark):
    cases = {
        "http://WWW.example.com/en/a?x": ("www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("example.com/en/", "block"),
        "http://m.example.com/EN/": ("com/", "allow"),
        "http://example.com": (None, "allow"),
        "//no.scheme.net/es/": (None, "allow"),
        "http://a.net/es/1#x": ("net/es/", "block"),
        "http://internet/es/": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = judge_urls(pages, jobs.URL_RULES).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in got] == list(cases.values())
    assert judge_urls(pages.where("false"), jobs.URL_RULES).count() == 0


def test_mixture_repeats_small_sources_within_the_limit(spark, documents, odd_documents):
    docs = documents(*[(i, "a b c", "large" if i < 90 else "small") for i in range(100)])
    got = mix_sources(docs, max_repetition=2.5)
    counts = {r["source"]: r["count"] for r in got.groupBy("source").count().collect()}
    assert counts == {"large": 90, "small": 25} and got.select("doc_id").distinct().count() == 100
    assert mix_sources(odd_documents).select("doc_id").distinct().count() == 6
    assert mix_sources(docs.where("false")).count() == 0
    half = spark.createDataFrame([("large", 90), ("small", 10)], "source string, tokens long")
    assert exponent_for_entropy(half, 0.6931) == pytest.approx(0.0, abs=0.02)
    assert exponent_for_entropy(half, 0.3251) == pytest.approx(1.0, abs=0.01)


def test_mixture_of_a_given_size_keeps_the_limit(documents):
    """Three sources; the smallest would be read far more often without the limit."""
    docs = documents(*[(i, "a b c", "large" if i < 70 else "middle" if i < 95 else "small") for i in range(100)])
    for budget, limit in ((400, 3.0), (600, 2.0), (200, 1.0)):
        got = mix_sources(docs, max_repetition=limit, budget=budget).groupBy("source", "doc_id").count().toPandas()
        assert abs(4 * got["count"].sum() - budget) <= 12 and got["count"].max() <= limit
    with pytest.raises(ValueError):
        mix_sources(docs, max_repetition=2.0, budget=1000)


def test_capacity_is_the_least_possible():
    rng = random.Random(9)
    for _ in range(100):
        sizes, shards = [rng.randrange(1, 30) for _ in range(rng.randrange(3, 9))], rng.randrange(1, 4)
        ways = combinations(range(len(sizes) + 1), shards - 1)
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *w), (*w, len(sizes)), strict=True)) for w in ways)
        assert smallest_capacity(sizes, shards) == best
        cuts = [0, *cut_points(sizes, shards), len(sizes)]
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)) <= best


def test_shards_are_even_gapless_and_keep_copies_together(documents, odd_documents):
    docs = documents(*[f"text {i % 700} " * 5 for i in range(900)], *["one large group"] * 600)
    placed = assign_shards(docs, shards=8).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.nlargest(7).min() > 0.8 * sizes.median()
    assert placed.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard")["slot"])
    assert assign_shards(odd_documents).count() == 7 and assign_shards(docs.where("false")).count() == 0
