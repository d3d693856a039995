"""Removes passages that repeat across a corpus: runs of consecutive lines, and runs of words wherever they stand."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

#: Lines in a window. Fewer repeated lines are left alone, unless they hold a passage of WORDS words.
WINDOW = 3
#: Words from which on a repeated passage is removed, whatever its lines are.
WORDS = 50
#: Words hashed at an anchor, half of WORDS. Of the first words of any WORDS - ANCHOR + 1 successive
#: anchors the one with the smallest hash is taken, so equal passages of WORDS words share an anchor at least.
ANCHOR = 25
#: Words in the short runs that the hash of ANCHOR words is made of.
SHORT = 5
#: Numbers of 64 bits in the map that tells which documents may have repeated passages (2 MB).
MAP = 1 << 18
BLANKS = " \t\r\u000b\f"
SPACES = BLANKS + "\n"


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once and not at every place where it is used."""
    return F.transform(F.array(value), use)[0]


def _upto(last: Column) -> Column:
    """0 to ``last``; empty below 0."""
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _words(text: Column) -> Column:
    # All white space becomes spaces first, and blank text has no words.
    spaced = reduce(lambda t, space: F.replace(t, F.lit(space), F.lit(" ")), SPACES.replace(" ", ""), text)
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def _word_hashes(text: Column) -> Column:
    return F.transform(_words(text), lambda w: F.xxhash64(w))


def _short_runs(hashes: Column) -> Column:
    """For each word a hash of SHORT words from it on."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + j) for j in range(1, SHORT)]))


def _run(short_runs: Column, i: Column) -> Column:
    """A hash of ANCHOR words from ``i`` on. A slice would copy the whole array each time."""
    return F.xxhash64(*[short_runs[i + j] for j in range(0, ANCHOR, SHORT)])


def _least_ahead(values: Column, size: int) -> Column:
    """For each element the smallest of it and the ``size`` - 1 after it, from minima over ever longer runs."""

    def reach(run: int, values: Column) -> Column:
        if run == size:
            return values
        step = min(run, size - run)
        return _bound(F.transform(values, lambda x, i: F.least(x, F.get(values, i + step))), lambda longer: reach(run + step, longer))

    return _bound(values, lambda values: reach(1, values))


def _lines_of_words(text: Column) -> Column:
    """For each word the number of its line."""
    return F.flatten(F.transform(F.split(text, "\n", -1), lambda line, at: F.array_repeat(at, F.size(_words(line)))))


def _solid_lines(text: Column) -> Column:
    """The lines without outer white space, blank ones left out."""
    return F.filter(F.transform(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS))), lambda line: line != "")


def _line_windows(text: Column, size: int) -> Column:
    """Two hashes of every ``size`` consecutive solid lines, with the numbers of the first and last."""

    def window(lines: Column, i: Column) -> Column:
        line = [lines[i + j] for j in range(size)]
        second, whole = F.xxhash64(F.lit("second"), *reversed(line)), F.lit(0).cast("long")
        none = F.lit(None).cast("int").alias("at")
        return F.struct(F.xxhash64(*line).alias("h1"), second.alias("h2"), whole.alias("around"), i.alias("first"), (i + size - 1).alias("last"), none)

    return _bound(_solid_lines(text), lambda lines: F.transform(_upto(F.size(lines) - size), lambda i: window(lines, i)))


def _in_words(line_of: Column, spans: Column) -> Column:
    """Spans of solid lines as spans of words, from the line of each word."""
    begins = F.filter(_upto(F.size(line_of)), lambda i: (i == 0) | (i == F.size(line_of)) | (F.get(line_of, i) != F.get(line_of, i - 1)))
    return _bound(begins, lambda b: F.transform(spans, lambda s: F.struct(b[s["first"]].alias("first"), (b[s["last"] + 1] - 1).alias("last"))))


def _anchors(text: Column) -> Column:
    """The anchors of a text: a hash of ANCHOR words, and where (``at``) the first of them stands.

    ``first`` and ``last`` bound the words of all passages that hold the anchor, which ``h2`` and
    ``around`` are hashes of.
    """

    def anchor(runs: Column, i: Column) -> Column:
        first, last = F.greatest(i - (WORDS - ANCHOR), F.lit(0)), F.least(i + WORDS, F.size(runs)) - 1
        return F.struct(
            _run(runs, i).alias("h1"),
            F.lit(0).cast("long").alias("h2"),
            # With the anchor between them, these two runs hold all words from first to last.
            F.xxhash64(i - first, last - i, _run(runs, first), _run(runs, last - ANCHOR + 1)).alias("around"),
            first.alias("first"),
            last.alias("last"),
            i.alias("at"),
        )

    def places(hashes: Column) -> Column:
        # The position in the lower half makes the first of equal hashes the smallest.
        ranked = F.transform(hashes, lambda h, i: F.shiftleft(h, 32) + i)
        chosen = F.slice(_least_ahead(ranked, WORDS - ANCHOR + 1), 1, F.greatest(F.size(hashes) - WORDS + 1, F.lit(0)))
        return F.transform(F.array_distinct(chosen), lambda r: r.bitwiseAND(0xFFFFFFFF).cast("int"))

    return _bound(_word_hashes(text), lambda hashes: _bound(_short_runs(hashes), lambda runs: F.transform(places(hashes), lambda i: anchor(runs, i))))


def _passages(text: Column, anchors: Column) -> Column:
    """Every WORDS consecutive words that hold one of the anchors: hashes of both halves, and the position of the first."""

    def starts(anchors: Column, words: Column) -> Column:
        def reached(anchor: Column, i: Column) -> Column:
            before = F.coalesce(F.get(anchors, i - 1), F.lit(-1))
            low, high = F.greatest(anchor - (WORDS - ANCHOR), before + 1), F.least(anchor, words - WORDS)
            return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))

        return F.flatten(F.transform(anchors, reached))

    def passage(runs: Column, i: Column) -> Column:
        return F.struct(_run(runs, i).alias("h1"), _run(runs, i + ANCHOR).alias("h2"), i.alias("first"))

    return _bound(
        _bound(_word_hashes(text), _short_runs),
        lambda runs: F.transform(_bound(F.sort_array(anchors), lambda a: starts(a, F.size(runs))), lambda i: passage(runs, i)),
    )


def _place() -> Column:
    return F.struct("id", "text_hash", "first")


def _with_origin(windows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The windows that stand in several places, with the ``origin``: the smallest id, then the smallest position."""
    repeated = windows.groupBy(*keys).agg(F.min(_place()).alias("origin"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return windows.join(stored(repeated.drop("n"), name), keys)


def _with_mark(rows: DataFrame, id_col: str, hash_col: Column, marked: DataFrame) -> DataFrame:
    """The rows with ``_marked``, which is true for all in ``marked`` (id, text_hash) and for a few others.

    The answer comes from a map of fixed size, so that only marked texts need a shuffle to meet
    what was found in them. The more documents are marked, the more others are taken for such.
    """
    spark, place, bit = rows.sparkSession, F.col("_place"), F.shiftrightunsigned("_place", 58).cast("int")
    bits = marked.select(F.xxhash64("id", "text_hash").alias("_place")).select(
        place.bitwiseAND(MAP - 1).alias("_number"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bits")
    )
    every = spark.range(MAP).select(F.col("id").alias("_number"), F.lit(0).cast("long").alias("_bits"))
    found = every.union(bits).groupBy("_number").agg(F.bit_or("_bits").alias("_bits"))
    placed = rows.withColumn("_place", F.xxhash64(id_col, hash_col))
    held = placed.join(F.broadcast(found), place.bitwiseAND(MAP - 1) == F.col("_number"))
    return held.withColumn("_marked", F.getbit("_bits", bit) == 1).drop("_place", "_number", "_bits")


def repeated_places(docs: DataFrame, size: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, lines, words, starts): where later occurrences of repeated passages stand.

    ``lines`` has the first and last solid line of each window of lines, ``words`` the first and last
    word of longer repeated parts, ``starts`` the first word of single passages of WORDS words.

    The anchors tell which parts of a text can repeat. Where the words around an anchor stand
    earlier too, all its passages do. Only where the same anchor stands among different words, at
    the ends of pasted parts, is every passage hashed, and for each such surrounding once.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    windows = texts.select("id", "text_hash", F.explode(F.concat(_line_windows(F.col("text"), size), _anchors(F.col("text")))).alias("w"))
    windows = stored(windows.select("id", "text_hash", "w.*"), "windows")
    repeated = windows.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), (F.min("around") < F.max("around")).alias("mixed")).where("n > 1")
    windows = stored(windows.join(stored(repeated.drop("n"), "repeated-windows"), ["h1", "h2"]), "windows-in-several-places")
    origins = windows.groupBy("h1", "h2", "around").agg(F.min(_place()).alias("origin"))
    placed = windows.join(stored(origins, "origins"), ["h1", "h2", "around"])
    later, span = _place() > F.col("origin"), F.struct("first", "last")
    marks = placed.groupBy("id", "text_hash").agg(
        F.collect_set(F.when(later & F.col("at").isNull(), span)).alias("lines"),
        F.collect_set(F.when(later & F.col("at").isNotNull(), span)).alias("words"),
        F.collect_set(F.when(~later & F.col("mixed"), F.col("at"))).alias("anchors"),
    )
    marks = stored(marks, "marks")

    # Never broadcast: the positions are many times larger in memory than in their files, by whose
    # size Spark would decide.
    anchors = marks.where(F.size("anchors") > 0).select("id", "text_hash", "anchors")
    anchored = _with_mark(texts, "id", F.col("text_hash"), anchors).where("_marked").join(anchors.hint("merge"), ["id", "text_hash"])
    passages = anchored.select("id", "text_hash", F.explode(_passages(F.col("text"), F.col("anchors"))).alias("p"))
    passages = stored(passages.select("id", "text_hash", "p.*"), "passages")
    single = _with_origin(passages, ["h1", "h2"], "repeated-passages").where(_place() > F.col("origin"))
    starts = single.groupBy("id", "text_hash").agg(F.collect_set("first").alias("starts"))
    found = marks.where("size(lines) > 0 or size(words) > 0").drop("anchors").join(starts, ["id", "text_hash"], "full")
    return found.select("id", "text_hash", *[F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("lines", "words", "starts")])


def _covered(spans: Column) -> Column:
    """The words in the spans (first, last), whose ends are in the order of their beginnings."""

    def own(spans: Column) -> Column:
        # Each span gives its words up to the next span, so that none is listed twice.
        def words(s: Column, i: Column) -> Column:
            last = F.least(s["last"], F.get(spans, i + 1)["first"] - 1)
            return F.when(s["first"] <= last, F.sequence(s["first"], last)).otherwise(F.array().cast("array<int>"))

        return F.flatten(F.transform(spans, words))

    return _bound(F.sort_array(spans), own)


def _runs(words: Column) -> Column:
    """Sorted numbers as runs of successive ones: (first, last)."""
    first = F.filter(words, lambda w, i: F.coalesce(F.get(words, i - 1) != w - 1, F.lit(True)))
    last = F.filter(words, lambda w, i: F.coalesce(F.get(words, i + 1) != w + 1, F.lit(True)))
    return F.zip_with(first, last, lambda a, b: F.struct(a.alias("first"), b.alias("last")))


def _without(text: Column, line_of: Column, covered: Column) -> Column:
    """(text, lines): the text without the covered words, and the number of lines that lost any.

    Lines that lose all their words go with their line break, and so do blank lines between them.
    """
    # Each piece is a word with the white space after it. The first piece has no word, and line
    # breaks around the text make its first and last line like the others.
    pieces = F.regexp_extract_all(F.concat(F.lit("\n"), text, F.lit("\n")), F.lit(r"\S*\s+"), F.lit(0))

    def space(piece: Column) -> Column:
        return F.substr(piece, F.length(F.rtrim(piece, F.lit(SPACES))) + 1)

    def joined(before: Column, after: Column) -> Column:
        """The white space left where words between ``before`` and ``after`` are gone."""
        both = F.concat(F.regexp_replace(before, r"[^\n]*$", ""), F.regexp_replace(after, r"^[^\n]*\n", ""))
        return F.when(~after.contains("\n"), before).when(before.contains("\n"), both).otherwise(after)

    def rebuilt(pieces: Column, gaps: Column) -> Column:
        def upto(gap: Column, i: Column) -> Column:
            """What is left between the gap before and this one, with the white space that closes it."""
            begin = F.when(i == 0, 0).otherwise(F.get(gaps, i - 1)["last"] + 2)
            kept, closing = F.array_join(F.slice(pieces, begin + 1, gap["first"] - begin), ""), pieces[gap["first"]]
            return F.concat(kept, F.rtrim(closing, F.lit(SPACES)), joined(space(closing), space(pieces[gap["last"] + 1])))

        rest = F.slice(pieces, F.element_at(gaps, -1)["last"] + 3, F.size(pieces))
        whole = F.concat(F.array_join(F.transform(gaps, upto), ""), F.array_join(rest, ""))
        return _bound(whole, lambda t: F.substr(t, F.lit(2), F.greatest(F.length(t) - 2, F.lit(0))))

    def touched(gaps: Column) -> Column:
        """Lines with a covered word, and the blank ones inside a run of covered words."""

        def lines(gap: Column, i: Column) -> Column:
            first, before = line_of[gap["first"]], F.get(line_of, F.get(gaps, i - 1)["last"])
            return line_of[gap["last"]] - first + F.when(before == first, 0).otherwise(1)

        return F.aggregate(F.transform(gaps, lines), F.lit(0), lambda a, b: a + b)

    gaps = _bound(F.sort_array(covered), _runs)
    parts = F.struct(pieces.alias("pieces"), gaps.alias("gaps"))
    return _bound(parts, lambda p: F.struct(rebuilt(p["pieces"], p["gaps"]).alias("text"), touched(p["gaps"]).alias("lines")))


def remove_repeated_windows(docs: DataFrame, size: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the passages that repeat ``size`` or more lines, or WORDS or more words.

    Words are compared without the white space between them, so a passage is found wherever in a
    line it was pasted. The first occurrence of a passage stays, and so everything removed still
    stands somewhere; of a passage that overlaps itself, such as five equal lines, what comes before
    the overlap stays. Adds ``lines_removed``, the number of lines removed in whole or in part; a
    column of that name in the input is replaced. All rows stay: a document that only repeats
    others ends with an empty text. Texts without repeated passages are unchanged to the byte,
    null texts too. Rows without an id are not compared. Rows repeating a whole row count as one
    place.
    """
    found = stored(repeated_places(docs, size, id_col, text_col), "repeated-places").select(
        F.col("id").alias("_covered_id"), F.col("text_hash").alias("_covered_hash"), *[F.col(c).alias(f"_{c}") for c in ("lines", "words", "starts")]
    )
    text = F.col(text_col)
    same = (F.col(id_col) == F.col("_covered_id")) & (F.xxhash64(text) == F.col("_covered_hash"))
    passages = F.transform("_starts", lambda i: F.struct(i.alias("first"), (i + WORDS - 1).alias("last")))

    def covered(line_of: Column) -> Column:
        return F.array_union(_covered(_in_words(line_of, F.col("_lines"))), F.array_union(_covered(F.col("_words")), _covered(passages)))

    without = _bound(_lines_of_words(text), lambda line_of: _bound(covered(line_of), lambda c: _without(text, line_of, c)))
    left = F.when(F.col("_covered_id").isNotNull(), without)
    columns = [c for c in docs.columns if c != "lines_removed"]
    # Never broadcast, as above.
    changing = found.select(F.col("_covered_id").alias("id"), F.col("_covered_hash").alias("text_hash"))
    marked = _with_mark(docs.select(*columns), id_col, F.xxhash64(text), changing)
    joined = marked.where("_marked").join(found.hint("merge"), same, "left").select(*columns, left.alias("_left"))
    changed = joined.select(
        *[F.coalesce("_left.text", text).alias(c) if c == text_col else F.col(c) for c in columns],
        F.coalesce("_left.lines", F.lit(0)).alias("lines_removed"),
    )
    return changed.union(marked.where("not _marked").select(*columns, F.lit(0).alias("lines_removed")))
