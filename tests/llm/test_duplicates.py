"""Exact copies, near copies and repeated passages, against brute force on small texts."""

from __future__ import annotations

import os
import random
from itertools import combinations
from math import comb

import pytest
from pyspark.sql import functions as F

from vaultlens.llm.components import connected_components
from vaultlens.llm.exact_duplicates import exact_duplicates
from vaultlens.llm.line_windows import _with_mark, remove_repeated_windows
from vaultlens.llm.near_duplicates import BANDS, ROWS, _least_agreement, near_duplicates


def _saved(df, scratch, name="docs"):
    df.write.parquet(os.path.join(scratch, name))
    return os.path.join(scratch, name)


def test_exact_copies(spark, documents, scratch):
    path = _saved(documents("a", "b", "a", None, "", "a "), scratch)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(spark, path).collect()}
    assert got == {0: (2, 2, False), 1: (1, 1, True), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True)}


def test_texts_that_share_a_digest_stay_apart(spark, documents, scratch):
    """A digest of one letter makes different texts clash."""
    path = _saved(documents("ab", "ac", "ab", "b"), scratch)
    got = exact_duplicates(spark, path, digest=lambda t: F.left(t, F.lit(1))).collect()
    assert {r["doc_id"]: r["keep_id"] for r in got} == {0: 2, 1: 1, 2: 2, 3: 3}


def test_state_goes_on_with_new_files(spark, documents, scratch):
    path, state = _saved(documents((1, "a", "s")), scratch), os.path.join(scratch, "state")
    exact_duplicates(spark, path, state)
    documents((7, "a", "s")).write.mode("append").parquet(path)
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in exact_duplicates(spark, path, state).collect()} == {(1, 7, 2), (7, 7, 2)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(50, 60)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 50 for i in [*range(50, 60), 100]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize(("block", "set_bytes"), [(256, 1 << 20), (4, 2000)])
def test_near_copies_match_brute_force(documents, monkeypatch, block, set_bytes):
    """Copies of one text with single words changed: most are linked through the original only."""
    monkeypatch.setattr("vaultlens.llm.near_duplicates.BLOCK", block)
    monkeypatch.setattr("vaultlens.llm.near_duplicates.SET_BYTES", set_bytes)
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(80)]
    texts = [" ".join(base)]
    for changes in [1, 2, 3, 3, 4, 4, 5, 5, 6, 7] * 4:
        words = list(base)
        for _ in range(changes):
            words[rng.randrange(80)] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += ["Two words", "two WORDS", "one", "One", "", None]
    rng.shuffle(texts)

    def pairs(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set()

    sets, low = [pairs(t) for t in texts], list(range(len(texts)))
    for a, b in list(combinations(range(len(texts)), 2)) * 3:
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low[a] = low[b] = min(low[a], low[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents(*texts), words=2).collect()}
    assert got == {i: (len(sets[i]), low[i]) for i in range(len(texts))}


def test_repeated_passages_lose_their_later_copies(documents):
    docs = documents("p\n q\n\nr\nown", "x\np\nq\nr\ny", "p\nq\nz", "p\nq\nr", "l\nl\nl\nl\nl")
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in remove_repeated_windows(docs).collect()}
    assert got == {0: ("p\n q\n\nr\nown", 0), 1: ("x\ny", 3), 2: ("p\nq\nz", 0), 3: ("", 3), 4: ("l", 4)}


def test_signatures_lose_fewer_pairs_than_bands():
    """At the threshold itself, by the binomial distribution of equal minima."""
    n = BANDS * ROWS
    below = sum(comb(n, k) * 0.8**k * 0.2 ** (n - k) for k in range(n + 1) if k / n < _least_agreement(0.8))
    assert below < 0.1 * (1 - 0.8**ROWS) ** BANDS


def test_repeated_passages_are_found_inside_lines(documents):
    """A long passage loses its later copies wherever it was pasted, and one word less keeps them."""
    passage = [f"w{i}" for i in range(50)]
    long, short = " ".join(passage), " ".join(passage[:49])
    broken = "\n".join([" ".join(passage[:20]), " ".join(passage[20:])])
    docs = documents(f"One line: {long} end.", f"a\nb {long} c\nd", long, f"x {short} y", f"e\nf {broken}\n\ng", f"{long}\n h")
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in remove_repeated_windows(docs).collect()}
    assert got == {
        0: (f"One line: {long} end.", 0),
        1: ("a\nb c\nd", 1),
        2: ("", 1),
        3: (f"x {short} y", 0),
        4: ("e\nf\n\ng", 2),
        5: (" h", 1),
    }


def test_every_long_passage_is_found(documents):
    """Random texts with pasted passages against a comparison of all their windows."""
    rng = random.Random(3)
    texts = []
    for _ in range(60):
        words = [f"v{min(rng.randrange(300), rng.randrange(300))}" for _ in range(rng.randrange(20, 200))]
        if texts:
            other = rng.choice(texts)
            start, at = rng.randrange(len(other)), rng.randrange(len(words))
            words[at:at] = other[start : start + rng.randrange(45, 90)]
        texts.append(words)
    seen, left = set(), {}
    for i, words in enumerate(texts):
        covered = set()
        for at in range(len(words) - 49):
            window = tuple(words[at : at + 50])
            covered |= set(range(at, at + 50)) if window in seen else set()
            seen.add(window)
        left[i] = [w for at, w in enumerate(words) if at not in covered]
    assert sum(map(len, left.values())) < sum(map(len, texts))
    got = {r["doc_id"]: r["text"].split() for r in remove_repeated_windows(documents(*map(" ".join, texts))).collect()}
    assert got == left


def test_passages_match_across_all_white_space(documents):
    words = [f"w{i}" for i in range(50)]
    spaces = [" ", "\t", "\n", "\r", "\v", "\f", "  ", "\r\n"]
    mixed = "".join(w + spaces[i % len(spaces)] for i, w in enumerate(words))
    got = {r["doc_id"]: r["text"].split() for r in remove_repeated_windows(documents(" ".join(words), f"a {mixed}b")).collect()}
    assert got == {0: words, 1: ["a", "b"]}


def test_only_texts_with_repeated_passages_are_shuffled(spark):
    """Every marked row is found again, rows without an id stay, and few others are taken for marked."""
    rows = spark.range(20_000).selectExpr("if(id = 7, null, id) as id", "id * 3 as text_hash")
    marked = rows.where("id % 10 = 0")
    got = _with_mark(rows, "id", F.col("text_hash"), marked)
    assert got.columns == ["id", "text_hash", "_marked"] and got.count() == 20_000
    assert got.where("id % 10 = 0 and not _marked").count() == 0
    assert got.where("_marked").count() < 2_100


def test_odd_rows(spark, odd_documents, scratch):
    exact = exact_duplicates(spark, _saved(odd_documents, scratch)).collect()
    assert sorted(r["group_size"] for r in exact) == [1, 1, 2, 2, 3, 3, 3]
    near = near_duplicates(odd_documents).collect()
    assert {r["component_id"] for r in near if r["doc_id"] is not None} == {1, 2, 3, 4, 5}
    assert all(r["kept"] for r in near) and len(near) == 7
    lines = remove_repeated_windows(odd_documents)
    assert lines.where("lines_removed = 0").count() == 7 and set(lines.columns) == set(odd_documents.columns)


def test_empty_tables(spark, documents, scratch):
    none = documents().where("false")
    assert exact_duplicates(spark, _saved(none, scratch)).count() == 0
    assert near_duplicates(none).count() == 0
    assert remove_repeated_windows(none).count() == 0
