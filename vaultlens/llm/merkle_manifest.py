"""A manifest of hashes over a dataset: proves for any row that it belongs to a published root.

The rows of each group are the leaves of a tree in which FANOUT neighbours give one parent; the
groups' roots are the leaves of a last tree, whose root stands for the whole dataset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

FANOUT = 8
#: Levels of a tree that one task builds at once, over a block of FANOUT ** LEVELS leaves.
LEVELS = 4


def record_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row as lowercase hex. Lengths before the values keep neighbouring fields apart."""

    def framed(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def _digest(nodes: Sequence[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def level_sizes(leaves: int) -> list[int]:
    """Nodes on each level of a tree, from the leaves to the root."""
    sizes = [leaves]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // FANOUT))
    return sizes


def missing_nodes(first: int, last: int, leaves: int) -> list[tuple[int, int]]:
    """(level, position) of the nodes needed beside the leaves ``first`` to ``last`` to reach the root.

    It is the smallest such set: what the leaves' own ancestors give is left out.
    """
    found = []
    for level, size in enumerate(level_sizes(leaves)[:-1]):
        begin, end = first // FANOUT * FANOUT, min((last // FANOUT + 1) * FANOUT, size)
        found += [(level, i) for i in (*range(begin, first), *range(last + 1, end))]
        first, last = first // FANOUT, last // FANOUT
    return found


def _numbered(rows: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Number each group's rows from 0 in the given order (nulls first), as ``position``.

    The rows are dealt into ranges of the order, so that a large group is numbered by many tasks.
    """
    keys = [F.col(c).asc_nulls_first() for c in (*groups, *order)]
    ranged = stored(rows.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(*groups, "part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*groups, "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*groups, "part").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    numbered = ranged.withColumn("_row", F.row_number().over(inside) - 1).join(offsets, [*groups, "part"])
    return numbered.select(*rows.columns, (F.col("_before") + F.col("_row")).alias("position"))


def _block(levels: int) -> Column:
    return F.expr(f"position div {FANOUT**levels}").alias("block")


def _raised(levels: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The nodes up to ``levels`` levels above a block of neighbours."""

    def build(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        tree, leaves, level, first = (int(block[c].iloc[0]) for c in ("tree", "leaves", "level", "position"))
        height, nodes, found = len(level_sizes(leaves)) - 1, list(block["digest"]), []
        for above in range(level + 1, min(level + levels, height) + 1):
            nodes = [_digest(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
            first //= FANOUT
            found += [(tree, leaves, above, first + i, digest) for i, digest in enumerate(nodes)]
        return pd.DataFrame(found, columns=["tree", "leaves", "level", "position", "digest"])

    return build


def build_nodes(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """All nodes of each tree: (tree, leaves, level, position, digest), leaves on level 0.

    ``leaves`` has the columns tree, leaves (their number in the tree), position and digest. Each
    round builds ``levels`` levels at once, so that even a trillion leaves take four rounds.
    """
    schema = "tree long, leaves long, level int, position long, digest string"
    nodes = newest = leaves.select("tree", "leaves", F.lit(0).alias("level"), "position", "digest")
    level, largest = 0, leaves.agg(F.max("leaves")).first()[0] or 0
    while FANOUT**level < largest:
        blocks = newest.where(F.col("level") == level).groupBy("tree", _block(levels))
        newest = stored(blocks.applyInPandas(_raised(levels), schema), "tree-nodes")
        nodes = nodes.unionByName(newest)
        level += levels
    return nodes


def _requests(batches):
    """What each block of leaves lacks, from its first and last leaf."""
    for batch in batches:
        rows = [(r.tree, r.block, *node) for r in batch.itertuples() for node in missing_nodes(r.first, r.last, r.leaves)]
        yield pd.DataFrame(rows, columns=["tree", "block", "level", "position"])


def _expanded(leaves: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    """The proof of each leaf of a block, from its leaves and the fetched nodes alone."""
    leaves = leaves.sort_values("position")
    first, n = int(leaves["position"].iloc[0]), len(leaves)
    known = {(level, at): digest for level, at, digest in zip(fetched["level"], fetched["position"], fetched["digest"], strict=True)}
    before, after, nodes, own = [[] for _ in range(n)], [[] for _ in range(n)], list(leaves["digest"]), range(n)
    at = [first + i for i in own]
    for level, size in enumerate(level_sizes(int(leaves["leaves"].iloc[0]))[:-1]):
        last = first + len(nodes) - 1
        begin, end = first // FANOUT * FANOUT, min((last // FANOUT + 1) * FANOUT, size)
        whole = [known[level, i] for i in range(begin, first)] + nodes + [known[level, i] for i in range(last + 1, end)]
        sides = []
        for i in range(first - begin, last - begin + 1):
            run = i // FANOUT * FANOUT
            sides.append(("".join(whole[run:i]), "".join(whole[i + 1 : run + FANOUT])))
        for i in own:
            left, right = sides[at[i] - first]
            before[i].append(left)
            after[i].append(right)
            at[i] //= FANOUT
        nodes = [_digest(whole[i : i + FANOUT]) for i in range(0, len(whole), FANOUT)]
        first //= FANOUT
    return leaves[["tree", "row", "digest"]].assign(before=before, after=after, root=nodes[0])


def prove(leaves: DataFrame, nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """(tree, row, digest, before, after, root): each leaf's proof in its tree.

    ``before`` and ``after`` hold, level by level, the joined digests on the left and right of the
    leaf's own ancestor. ``leaves`` has the columns of ``build_nodes`` and ``row``, a text that is
    handed on. Each block asks once for the few nodes that its own leaves do not give.
    """
    placed = leaves.select("*", _block(levels))
    blocks = placed.groupBy("tree", "block").agg(F.min("position").alias("first"), F.max("position").alias("last"), F.max("leaves").alias("leaves"))
    requests = blocks.mapInPandas(_requests, "tree long, block long, level int, position long")
    # A block begins and ends with whole trees of so many levels, and lacks no node below them.
    fetched = requests.join(nodes.where(F.col("level") >= levels).drop("leaves"), ["tree", "level", "position"])
    proofs = "tree long, row string, digest string, before array<string>, after array<string>, root string"
    return placed.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInPandas(lambda a, b: _expanded(a, b), proofs)


def proof_digest(before: Column, after: Column) -> Column:
    """SHA-256 of all siblings in a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.zip_with(before, after, lambda left, right: F.concat(left, right)), ""), 256)


def folded(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf and a proof lead to. It takes nothing else, as a reader of the manifest would."""
    sides = F.zip_with(before, after, lambda left, right: F.struct(left.alias("left"), right.alias("right")))
    return F.aggregate(sides, leaf, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def prove_rows(
    docs: DataFrame, leaf: Column, claimed: Column | None = None, group_col: str = "lang", id_col: str = "doc_id", levels: int = LEVELS
) -> DataFrame:
    """One row per document with its proof up to the root of the whole dataset.

    ``leaf`` is the digest of a row (see ``record_digest``) and ``claimed`` that of the copy to be
    checked, by default the same. Returns the id, ``leaf``, ``claimed``, ``subroot`` (of the row's
    group), ``root``, and the proof as ``before`` and ``after``.

    The leaves of a group stand in the order of their ids, equal ones by digest, nulls first; groups
    in the bytewise order of their names, null first. So repeated rows have leaves of their own. An
    empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType
    rows = docs.select(
        F.col(group_col).alias("group"), F.col(id_col).alias("id"), leaf.alias("digest"), (leaf if claimed is None else claimed).alias("claimed")
    )
    rows = stored(rows, "row-digests")
    groups = _numbered(rows.groupBy("group").agg(F.count(F.lit(1)).alias("leaves")), [], ["group"])
    groups = stored(groups.withColumnRenamed("position", "tree"), "groups")
    placed = rows.join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group"))).drop("group", "_group")
    placed = _numbered(placed, ["tree"], ["id", "digest"])
    # The id and the claimed digest travel as one text, since pandas turns whole numbers with nulls into floats.
    leaves = stored(placed.select("tree", "leaves", "position", "digest", F.to_json(F.struct("id", "claimed")).alias("row")), "leaves")
    nodes = build_nodes(leaves, levels)

    highest = nodes.groupBy("tree").agg(F.max_by("digest", "level").alias("digest"))
    subroots = highest.select(F.lit(0).cast("long").alias("tree"), F.lit(groups.count()).cast("long").alias("leaves"), F.col("tree").alias("position"), "digest")
    subroots = stored(subroots.withColumn("row", F.col("position").cast("string")), "subroots")
    above = prove(subroots, build_nodes(subroots, levels), levels).select(
        F.col("row").cast("long").alias("tree"), F.col("before").alias("_before"), F.col("after").alias("_after"), F.col("root").alias("_root")
    )
    proofs = prove(leaves, nodes, levels).join(stored(above, "group-proofs"), "tree")
    row = F.from_json("row", f"id {id_type.simpleString()}, claimed string")
    return proofs.withColumn("row", row).select(
        F.col("row.id").alias(id_col),
        F.col("digest").alias("leaf"),
        "row.claimed",
        F.col("root").alias("subroot"),
        F.col("_root").alias("root"),
        F.concat("before", "_before").alias("before"),
        F.concat("after", "_after").alias("after"),
    )
