"""Rearranges texts for fill-in-the-middle training: a prefix, a middle to predict, and the rest."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import text_or_empty

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of UTF-8 text in a block. Only the blocks in which a text is cut are searched byte by byte.
BLOCK = 4096

_SPACES = np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8)


def _point_starts(data: np.ndarray) -> np.ndarray:
    """Which bytes begin a code point."""
    return (data & 0xC0) != 0x80


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Which bytes begin a word. White space belongs to the word before it, at the start to the first."""
    inside = ~np.isin(data, _SPACES)
    starts = inside & ~np.r_[False, inside[:-1]]
    if len(starts):
        starts[int(starts.argmax())] = False
        starts[0] = True
    return starts


UNITS = {"characters": _point_starts, "words": _word_starts}


class BlockCounts:
    """The units and code points in each block of a text, as Fenwick trees.

    Entry i of a tree holds the sum over the i & -i blocks that end with block i, so a cut is found
    in as many steps as the number of blocks has binary digits.
    """

    def __init__(self, data: np.ndarray, units: str = "characters", block: int = BLOCK):
        self.block, self.size = block, len(data)
        self.starts, self.points = UNITS[units](data), _point_starts(data)
        begins = np.arange(0, len(data), block)
        self.unit_tree, self.point_tree = (self._tree(np.add.reduceat(x, begins, dtype=np.int64) if len(data) else begins) for x in (self.starts, self.points))
        self.units, self.chars = int(self.starts.sum()), int(self.points.sum())

    @staticmethod
    def _tree(counts: np.ndarray) -> list[int]:
        tree = [0, *counts.tolist()]
        for i in range(1, len(tree)):
            above = i + (i & -i)
            if above < len(tree):
                tree[above] += tree[i]
        return tree

    def cut(self, units: int) -> tuple[int, int]:
        """(bytes, code points) before the end of the first ``units`` units."""
        if units >= self.units:
            return self.size, self.chars
        at, chars, last = 0, 0, len(self.unit_tree) - 1
        step = 1 << last.bit_length()
        while step := step >> 1:
            if at + step <= last and self.unit_tree[at + step] <= units:
                at += step
                units -= self.unit_tree[at]
                chars += self.point_tree[at]
        begin = at * self.block
        inside = int(np.flatnonzero(self.starts[begin : begin + self.block])[units])
        return begin + inside, chars + int(self.points[begin : begin + inside].sum())


def rearrange(text: str, draws: tuple[int, int, int, int], plain_percent: int, spm_percent: int, units: str = "characters") -> tuple:
    """(units, form, code points of the prefix, of the middle, output) for one text.

    The first two draws choose the cuts, the third whether the text stays plain, the fourth whether
    the suffix comes first.
    """
    data = text.encode()
    counts = BlockCounts(np.frombuffer(data, np.uint8), units)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= 100 - plain_percent:
        return counts.units, "plain", None, None, text
    (first, first_chars), (last, last_chars) = map(counts.cut, sorted(draw % (counts.units + 1) for draw in draws[:2]))
    prefix, middle, suffix = (part.decode() for part in (data[:first], data[first:last], data[last:]))
    if draws[3] % 100 < spm_percent:
        form, output = "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    else:
        form, output = "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    return counts.units, form, first_chars, last_chars - first_chars, output


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, units: str = "characters", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document with its text cut at two random places and rearranged.

    Returns the id, ``n`` (units of the text), ``form``, ``prefix_chars`` and ``middle_chars`` (code
    points) and ``output``. In the form ``psm`` the parts come as prefix, suffix, middle; in ``spm``
    the suffix comes first. ``plain`` texts stay as they are, with null counts: ``plain_percent`` of
    all, and those that are empty or already hold a marker.

    The cuts fall between ``units`` (``characters`` or ``words``) and depend on the seed and the id
    alone, so a later run cuts alike. A null text counts as empty. Rows without an id are cut as if
    it were empty text, and repeated rows alike. An empty table gives an empty result. Other columns
    are not read.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def arranged(texts: pd.Series, digests: pd.Series) -> pd.DataFrame:
        draws = [tuple(int(d[i : i + 8], 16) for i in (0, 8, 16, 24)) for d in digests]
        rows = [rearrange(text, draw, plain_percent, spm_percent, units) for text, draw in zip(texts, draws, strict=True)]
        found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), key), 256)
    return docs.select(id_col, arranged(text_or_empty(text_col), draws).alias("arranged")).select(id_col, "arranged.*")


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)

    def joined(*order: int) -> Column:
        return F.concat(*[parts[i] for i in order])

    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)
