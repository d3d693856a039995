"""Replaces personal data in texts by keyed pseudonyms of the same format.

Each value is permuted by a Feistel network within the values of its own format: a card number
becomes another valid card number, a date another date. Equal values get equal pseudonyms in all
documents and layouts, different values different ones, and only the holder of the key can link them
back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Card numbers in groups of four, with all such groups beside them, of which some may be other
#: numbers; a date after them is not taken in, nor the start of an address or phone number.
FOURS = r"\d{4}(?:[ -](?!(?:19|2[01])\d\d-\d\d-\d\d(?![\d-]))\d{4}(?![\d.]\d|\d)){3,}+(?:[ -]\d{3}(?![ .-]?\d))?"
#: The usual layouts of a card number.
LAYOUTS = rf"(?:{FOURS}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}|\d{{13,19}})(?!\d)"
#: What is looked for, as Java regular expressions, in order of preference at one position. The
#: possessive quantifiers and look-behinds keep matching linear in long texts.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}+|[0-9A-F]{32,128}+)(?![0-9A-Za-z])",
    "date": r"(?<![\d-])(?:19|2[01])\d\d-\d\d-\d\d(?![\d-])",
    "day or month first": r"(?<![\d/.-])(?:\d\d/\d\d/|\d\d\.\d\d\.|\d\d-\d\d-)(?:19|2[01])\d\d(?![\d-]|[/.]\d)",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "phone": r"(?<![\w+])\+?\d{0,3}[ .-]?(?:\(\d{3}\)|\d{3})[ .-]\d{3}[ .-]\d{4}(?!\d)",
    "card": rf"(?<!\d){LAYOUTS}",
    # Digits grouped in another way, unless a card number of a usual layout follows among them.
    "grouped card": rf"(?<!\d)(?!(?:\d{{1,12}}[ -]){{1,12}}{LAYOUTS})\d(?:[ -]?\d){{12,18}}(?!\.?\d)",
}
ANY = "|".join(PATTERNS.values())
#: Dates are permuted as day numbers below DAY_BASE squared, from the first day on.
FIRST_DAY, DAY_BASE = "1900-01-01", 271
#: Layouts of a date once its separators are hyphens; the first that gives a date counts.
DATE_LAYOUTS = ("yyyy-MM-dd", "dd-MM-yyyy", "MM-dd-yyyy")


def _draw(key: str | Column, step: Column, half: Column) -> Column:
    """Hex digits that depend on the key, the round and one half of the value."""
    return F.sha2(F.concat_ws("|", F.lit(key), step.cast("string"), half.cast("string")), 256)


def _feistel(left: Column, right: Column, turn_left, turn_right) -> Column:
    """Change each half in turn by a function of the round and the other half."""

    def step(halves: Column, i: Column) -> Column:
        odd = F.struct(turn_left(halves["l"], i, halves["r"]).alias("l"), halves["r"].alias("r"))
        even = F.struct(halves["l"].alias("l"), turn_right(halves["r"], i, halves["l"]).alias("r"))
        return F.when(i % 2 == 1, odd).otherwise(even)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.alias("l"), right.alias("r")), step)


def permute_number(value: Column, base: int, key: str | Column) -> Column:
    """A keyed permutation of the whole numbers below ``base`` squared."""

    def turn(half: Column, i: Column, other: Column) -> Column:
        return (half + F.conv(F.substring(_draw(key, i, other), 1, 12), 16, 10).cast("long")) % base

    halves = _feistel((value / base).cast("long"), (value % base).cast("long"), turn, turn)
    return F.transform(F.array(halves), lambda h: h["l"] * base + h["r"])[0]


def permute_text(value: Column, key: str | Column, hex_digits: bool = False) -> Column:
    """A keyed permutation of the strings with digits, lower- and upper-case letters in the same places.

    Other characters stay. With ``hex_digits`` letters stay between a and f.
    """
    letters = 6 if hex_digits else 26

    def turn(half: Column, i: Column, other: Column) -> Column:
        draw = _draw(key, i, other)

        def shift(c: Column, at: Column) -> Column:
            by = F.conv(F.substr(draw, at % 20 * 3 + 1, F.lit(4)), 16, 10).cast("int")
            kinds = ((r"[0-9]", 48, 10), (r"[a-z]", 97, letters), (r"[A-Z]", 65, letters))
            moved = c
            for pattern, first, size in kinds:
                moved = F.when(c.rlike(pattern), F.char((F.ascii(c) - first + by) % size + first)).otherwise(moved)
            return moved

        return F.array_join(F.transform(F.split(half, ""), shift), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = _feistel(F.substr(value, F.lit(1), middle), F.substr(value, middle + 1), turn, turn)
    return F.transform(F.array(halves), lambda h: F.concat(h["l"], h["r"]))[0]


def _in_layout(digits: Column, layout: Column) -> Column:
    """The digits in place of those of ``layout``, with its separators."""
    return F.array_join(F.flatten(F.zip_with(F.split(layout, r"\d", -1), F.split(digits, ""), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _date(value: Column, key: Column) -> Column:
    """Another date in the same layout, or the value itself where it is no date."""
    plain, first = F.translate(value, "/.", "--"), F.lit(FIRST_DAY).cast("date")
    found = F.lit(None).cast("struct<day:int,layout:string>")
    for layout in reversed(DATE_LAYOUTS):
        day = F.datediff(F.try_to_date(plain, layout), first)
        found = F.when((day >= 0) & (day < DAY_BASE**2), F.struct(day.alias("day"), F.lit(layout).alias("layout"))).otherwise(found)

    def moved(f: Column) -> Column:
        new = F.date_add(first, permute_number(f["day"], DAY_BASE, key).cast("int"))
        written = F.lit(None).cast("string")
        for layout in DATE_LAYOUTS:
            written = F.when(f["layout"] == layout, F.date_format(new, layout)).otherwise(written)
        return _in_layout(_digits(written), value)

    return F.coalesce(F.transform(F.array(found), moved)[0], value)


def _replaced(value: Column, key: Column) -> Column:
    """The pseudonym of one match, or the match itself where it is not valid data of its kind."""
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    email = F.concat(permute_text(name, key), F.lit("@"), domain)

    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, x: n * 256 + x)
    octets = F.transform(F.array(permute_number(number, 1 << 16, key)), lambda n: F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(255) for s in (24, 16, 8, 0)]))[0]
    is_address = F.forall(parts, lambda x: x < 256)

    local = F.regexp_extract(value, r"^\+?\d{0,3}[ .-]?((?:\(\d{3}\)|\d{3})[ .-]\d{3}[ .-]\d{4})$", 1)

    return (
        F.when(value.contains("@"), email)
        .when(value.rlike(r"^[0-9A-Fa-f]{32,}$"), permute_text(value, key, hex_digits=True))
        .when(value.rlike(r"^(?:\d{4}-\d\d-\d\d|\d\d([/.-])\d\d\1\d{4})$"), _date(value, key))
        .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), F.when(is_address, octets).otherwise(value))
        .when(local != "", F.concat(F.substr(value, F.lit(1), F.length(value) - F.length(local)), _in_layout(permute_text(_digits(local), key), local)))
        .when(value.rlike(r"^\d{4}(?:[ -]\d{4}){3}"), _cards_in_fours(value, key))
        .when(_is_card(value), _card(value, key))
        .otherwise(value)
    )


def _is_card(value: Column) -> Column:
    return F.call_function("luhn_check", F.regexp_replace(value, "[ -]", ""))


def _card(value: Column, key: Column) -> Column:
    payload = permute_text(F.regexp_replace(_digits(value), r"\d$", ""), key)
    return F.transform(F.array(payload), lambda p: _in_layout(F.concat(p, check_digit(p)), value))[0]


def _cards_in_fours(value: Column, key: Column) -> Column:
    """Groups of four digits in which each card number is replaced, from the left, and other groups stay."""

    def step(done: Column, i: Column) -> Column:
        at = i * 5 + 1
        # 16 digits, or 19 where a group of three ends the value.
        short, long = F.substr(value, at, F.lit(19)), F.substr(value, at, F.lit(23))
        is_short = (F.length(short) == 19) & _is_card(short)
        is_long = long.rlike(r"^(?:\d{4}[ -]){4}\d{3}$") & (F.length(value) == at + 22) & _is_card(long)
        size = F.when(is_short, 19).when(is_long, 23).otherwise(0)

        def add(size: Column) -> Column:
            found = F.substr(value, at, size)
            rest = F.when(size > 0, F.substr(value, at + size, F.lit(1))).otherwise(F.substr(value, at, F.lit(5)))
            text = F.concat(done["text"], F.when(size > 0, _card(found, key)).otherwise(""), rest)
            return F.struct(text.alias("text"), (i + F.when(size > 0, (size + 1) / 5).otherwise(1).cast("int")).alias("next"))

        return F.when(i < done["next"], done).otherwise(F.transform(F.array(size), add)[0])

    groups = F.sequence(F.lit(0), ((F.length(value) - 1) / 5).cast("int"))
    return F.aggregate(groups, F.struct(F.lit("").alias("text"), F.lit(0).alias("next")), step)["text"]


def check_digit(payload: Column) -> Column:
    """The Luhn check digit that completes the digits of a card number."""
    digits = F.split(F.reverse(payload), "")
    counted = F.transform(digits, lambda d, i: d.cast("int") * (2 - i % 2))
    total = F.aggregate(counted, F.lit(0), lambda s, x: s + F.when(x > 9, x - 9).otherwise(x))
    return ((10 - total % 10) % 10).cast("string")


def pseudonymised(text: Column, key: Column) -> Column:
    """The text with every match replaced: the pieces between matches and the pseudonyms, joined in turn."""
    pieces = F.split(text, ANY, -1)
    values = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: _replaced(v, key))
    return F.array_join(F.flatten(F.zip_with(pieces, values, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The documents with personal data replaced in ``text_col``.

    E-mail names, phone numbers after the country code, card numbers with a right check digit, network addresses,
    calendar dates and long hexadecimal secrets are replaced; numbers that only look like these
    stay. Separators stay too and do not matter: a number or date written in two ways gets one
    pseudonym. Where both readings of 03/04/1999 are dates, the day comes first. Texts without such
    values are unchanged to the byte, null and empty ones too. Every row and every other column
    stays as it is, and an empty table stays empty.

    The key is read from a table of one row, so it does not show in query plans or event logs.
    """
    secret = "_key"
    while secret in docs.columns:
        secret += "_"
    text = F.col(text_col)
    keyed = docs.withColumn(secret, docs.sparkSession.createDataFrame([(key,)], "key string").scalar())
    return keyed.withColumn(text_col, F.when(text.rlike(r"\d|@|[A-Fa-f]{32}"), pseudonymised(text, F.col(secret))).otherwise(text)).select(*docs.columns)
