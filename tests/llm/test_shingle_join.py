"""Documents with similar shingle sets, against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from vaultlens.llm.shingle_join import COUNTERS, ORDERS, join_similar, leading, least_difference, most_common, parity_map


def _shingles(text, words):
    found = (text or "").lower().split()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def _expected(texts, words, percent):
    sets, low = [_shingles(t, words) for t in texts], list(range(len(texts)))
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while any(low[a] != low[b] for a, b in links):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return {i: (len(sets[i]), low[i]) for i in range(len(texts))}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (2, 60)])
def test_matches_a_comparison_of_all_pairs(documents, words, percent):
    """Edited copies of a few texts, chains of small edits, and a passage that many texts share."""
    rng = random.Random(words)

    def edited(base, changes):
        copy = list(base)
        for _ in range(changes):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
        return copy

    passage = [f"p{i}" for i in range(40)]
    texts = []
    for _ in range(3):
        base = [f"w{rng.randrange(300)}" for _ in range(120)]
        texts += [base, base, *[edited(base, rng.randrange(1, 8)) for _ in range(25)]]
        for _ in range(6):
            base = edited(base, 3)
            texts.append(base)
    texts += [passage + [f"own{rng.randrange(10**6)}" for _ in range(rng.randrange(2, 12))] for _ in range(30)]
    texts = [" ".join(t) for t in texts] + ["Two words", "two WORDS", "one", "", None, " \n"]
    rng.shuffle(texts)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in join_similar(documents(*texts), words, percent / 100).collect()}
    assert got == _expected(texts, words, percent)


def test_no_set_shares_more_than_its_leading_shingles_allow():
    rng, classes = np.random.default_rng(1), np.zeros(COUNTERS, np.uint8)
    for share in (0.5, 0.8, 0.85, 0.9, 1.0) * 20:
        pool = rng.integers(0, 1 << 63, 400, np.uint64)
        common = int(200 * share)
        a, b = pool[:200], np.r_[pool[:common], pool[200 : 400 - common]]
        for order in range(ORDERS):
            left, right = ((leading(x, classes, order, 85) >> np.uint64(32)).astype(np.uint32) for x in (a, b))
            bound = most_common(left, right, len(a), len(b))
            assert bound >= common or 185 * common < 85 * 400


def test_parity_maps_never_exceed_the_difference():
    rng = np.random.default_rng(2)
    for n, m in [(1, 1), (1, 900), (64, 65), (300, 310), (1000, 1000), (5000, 70)] * 10:
        pool = rng.integers(0, 1 << 63, n + m, np.uint64)
        common = int(rng.integers(0, min(n, m) + 1))
        a, b = pool[:n], np.r_[pool[:common], pool[n : n + m - common]]
        found = least_difference(parity_map(a), parity_map(b))
        assert found <= n + m - 2 * common
        assert found == least_difference(parity_map(b), parity_map(a))
    assert least_difference(parity_map(pool), parity_map(pool)) == 0


def test_odd_rows(odd_documents):
    got = sorted(map(tuple, join_similar(odd_documents).collect()), key=str)
    assert got == sorted([(1, 0, 1), (2, 0, 2), (3, 56, 3), (3, 56, 3), (None, 56, None), (4, 1, 4), (5, 0, 5)], key=str)


def test_large_ids_beside_a_null_one(documents):
    big = (1 << 62) + 1
    got = {tuple(r) for r in join_similar(documents((big, "a b", "s"), (None, "c d", "s"))).collect()}
    assert got == {(big, 1, big), (None, 1, None)}


def test_empty_table(documents):
    assert join_similar(documents()).collect() == []
