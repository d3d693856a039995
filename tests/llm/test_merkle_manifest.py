"""Proofs of rows, against a tree built by hand."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from vaultlens.llm.merkle_manifest import FANOUT, folded, level_sizes, missing_nodes, proof_digest, prove_rows, record_digest

FIELDS = ("doc_id", "source", "lang", "text")


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _root_and_siblings(leaves):
    """The root, and for each leaf its siblings from the leaves to the root."""
    nodes, under, siblings = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        parents, above = [], []
        for i in range(0, len(nodes), 8):
            run = nodes[i : i + 8]
            for j in range(len(run)):
                for leaf in under[i + j]:
                    siblings[leaf] += run[:j] + run[j + 1 :]
            parents.append(_hash(*run))
            above.append(sum(under[i : i + 8], []))
        nodes, under = parents, above
    return nodes[0], siblings


def _table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")


def _proved(docs, claimed=None, levels=4):
    proofs = prove_rows(docs, record_digest([F.col(c) for c in FIELDS]), claimed, levels=levels)
    proof = F.col("before"), F.col("after")
    return proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(*proof).alias("proof"), folded(F.col("claimed"), *proof).alias("folded"))


@pytest.mark.parametrize("levels", [4, 1])
def test_matches_a_tree_built_by_hand(spark, levels):
    """Groups of one row, of a full run, of one more, and of several levels; ids with gaps."""
    sizes = {None: 1, "de": 8, "en": 700, "es": 9, "é": 65, "Z": 2} | {f"x{i}": 1 for i in range(5)}
    rows = [(7 * i + len(g or ""), "s" if i % 3 else None, g, f"Text {i} ü") for g, n in sizes.items() for i in range(n)]
    got = {(r["doc_id"], r["leaf"]): r for r in _proved(_table(spark, rows[::-1]), levels=levels).collect()}
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_root_and_siblings([_leaf(r) for r in rows if r[2] == g]) for g in groups]
    root, above = _root_and_siblings([t[0] for t in trees])
    assert len(got) == len(rows)
    for group, (subroot, siblings), upper in zip(groups, trees, above, strict=True):
        for row, own in zip([r for r in rows if r[2] == group], siblings, strict=True):
            found = got[row[0], _leaf(row)]
            assert (found["subroot"], found["root"], found["proof"], found["folded"]) == (subroot, root, _hash(*own, *upper), root)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = _table(spark, [(i, "s", "en", f"Text {i}") for i in range(20)])
    claimed = record_digest([*[F.col(c) for c in FIELDS[:3]], F.when(F.col("doc_id") == 5, "Text 6").otherwise(F.col("text"))])
    assert [r["doc_id"] for r in _proved(docs, claimed).collect() if r["folded"] != r["root"]] == [5]


def test_missing_nodes_are_all_that_is_needed_and_no_more():
    leaves = 1000
    for first, last in [(0, 999), (0, 0), (999, 999), (5, 70), (64, 127), (511, 512)]:
        known, asked = set(range(first, last + 1)), set(missing_nodes(first, last, leaves))
        for level, size in enumerate(level_sizes(leaves)[:-1]):
            added = {i for at, i in asked if at == level}
            assert not added & known
            known |= added
            parents = {i // FANOUT for i in known}
            assert known == {i for i in range(size) if i // FANOUT in parents}
            known = parents


def test_odd_rows_and_an_empty_table(odd_documents):
    leaf = record_digest([F.col("doc_id"), F.col("text")])
    rows = prove_rows(odd_documents, leaf).withColumn("folded", folded(F.col("claimed"), F.col("before"), F.col("after"))).collect()
    assert len(rows) == 7 and all(r["folded"] == r["root"] for r in rows)
    assert prove_rows(odd_documents.limit(0), leaf).collect() == []
