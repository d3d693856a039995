"""Encodes texts with a byte-level byte-pair vocabulary, and decodes them again."""

from __future__ import annotations

import heapq
import json
import sys
from array import array
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How texts are cut into words before merging: the pattern of byte-level vocabularies.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words up to this many bytes use the scanned array; its cost is the square of the length.
SHORT = 256
#: Encoded words, and as many stretches of text, that a Python worker remembers before it starts afresh.
REMEMBERED = 600_000
NEVER = 1 << 62
LITTLE = sys.byteorder == "little" and array("I").itemsize == 4


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Token bytes and merge ranks, small enough to be sent to every executor (about 50,000 each)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.tokens = [b""] * size
        for token, i in ids.items():
            self.tokens[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.first = [ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        #: By pair of neighbouring tokens (left * size + right): rank * size + merged token.
        self.size, self.pairs = size, {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.pairs.setdefault(ids[left] * size + ids[right], rank * size + ids[left + right])

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("words", "splitter", "odd_space", "byte_ranks", "known", "pieces")}

    @cached_property
    def words(self):
        return regex.compile(WORDS)

    @cached_property
    def splitter(self):
        return regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

    @cached_property
    def odd_space(self):
        """A space that belongs to the white space before it, and so begins no word."""
        return regex.compile(r"\s ")

    @cached_property
    def byte_ranks(self) -> list[list[int]]:
        """Ranks of all pairs of single bytes, where every word starts."""
        return [[self.pairs.get(a * self.size + b, NEVER) for b in self.first] for a in self.first]

    @cached_property
    def known(self) -> dict[str, bytes]:
        """Encoded words."""
        return {}

    @cached_property
    def pieces(self) -> dict[str, bytes]:
        """Encoded stretches between two spaces, with the space before them."""
        return {}

    def merge_short(self, word: bytes) -> list[int]:
        """Merge the neighbours of lowest rank until none can be merged.

        ``ranks[i]`` belongs to the boundary between parts i and i + 1. A merge deletes one
        boundary and looks up the ranks of its two neighbours anew.
        """
        get, size, first, byte_ranks = self.pairs.get, self.size, self.first, self.byte_ranks
        parts = [first[b] for b in word]
        ranks = [byte_ranks[a][b] for a, b in zip(word, word[1:], strict=False)]
        while ranks:
            best = min(ranks)
            if best == NEVER:
                break
            i = ranks.index(best)
            parts[i] = merged = best % size
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get(parts[i - 1] * size + merged, NEVER)
            if i < len(ranks):
                ranks[i] = get(merged * size + parts[i + 1], NEVER)
        return parts

    def merge_long(self, word: bytes) -> list[int]:
        """The same merges for very long words, with the boundaries in a heap."""
        get, size, n = self.pairs.get, self.size, len(word)
        parts = [self.first[b] for b in word]
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(r, i) for i in range(n - 1) if (r := get(parts[i] * size + parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            best, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= n or get(parts[i] * size + parts[j]) != best:
                continue
            parts[i], parts[j], after[i] = best % size, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n and (r := get(parts[left] * size + parts[after[left]])) is not None:
                    heapq.heappush(heap, (r, left))
        return [p for p in parts if p >= 0]

    def _words(self, text: str) -> bytes:
        known, out = self.known, []
        for word in self.words.findall(text):
            found = known.get(word)
            if found is None:
                raw = word.encode("utf-8", "surrogatepass")
                merged = self.merge_short(raw) if len(raw) <= SHORT else self.merge_long(raw)
                found = array("I", merged).tobytes() if LITTLE else np.array(merged, "<u4").tobytes()
                if len(raw) <= SHORT:
                    known[word] = found
            out.append(found)
        return b"".join(out)

    def _plain(self, text: str) -> bytes:
        """Ids of a text without special tokens.

        A space after anything but white space always begins a word, so the stretches between
        such spaces can be encoded, and remembered, one by one.
        """
        if self.odd_space.search(text):
            return self._words(text)
        pieces = self.pieces
        start, *rest = text.split(" ")
        out = [self._words(start)]
        for piece in rest:
            found = pieces.get(piece)
            if found is None:
                found = self._words(" " + piece)
                if len(piece) <= SHORT:
                    pieces[piece] = found
            out.append(found)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        for kept in (self.known, self.pieces):
            if len(kept) > REMEMBERED:
                kept.clear()
        if not any(token in text for token in self.special):
            return self._plain(text)
        parts = self.splitter.split(text)
        return b"".join(np.array([self.special[x]], "<u4").tobytes() if x in self.special else self._plain(x) for x in parts)

    def decode(self, ids: bytes) -> str:
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


class BytePairs:
    """Column functions that encode and decode with one vocabulary file.

    The file is read once by the application and broadcast; executors need no copy of it.
    """

    def __init__(self, spark: SparkSession, path: str):
        shared = spark.sparkContext.broadcast(Vocabulary(path))

        @F.pandas_udf(T.BinaryType())
        def encode(texts: pd.Series) -> pd.Series:
            return texts.map(lambda x: shared.value.encode(x or ""))

        @F.pandas_udf(T.StringType())
        def decode(ids: pd.Series) -> pd.Series:
            return ids.map(lambda x: shared.value.decode(x or b""))

        self._encode, self._decode = encode, decode

    def encode(self, text: Column | str) -> Column:
        """Token ids as little-endian unsigned 32-bit integers in a binary column.

        A null or empty text has none. Special tokens written in a text become their id.
        """
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of a column of ids made by ``encode``; null gives an empty text."""
        return self._decode(ids)


def token_count(ids: Column | str) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
