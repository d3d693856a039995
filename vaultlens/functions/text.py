"""Text expressions: canonical category spellings and display formatting."""

from __future__ import annotations

import itertools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..model import ACCOUNT_TYPES, COUNTRIES, SECTORS, SEGMENTS, TRANSACTION_TYPES
from .numeric import round1, round2, zero_if_missing


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """The value without leading or trailing blanks."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def folded(c) -> Column:
    """Matching key: lower case, outer blanks removed, inner runs of blanks made one space."""
    return F.lower(F.regexp_replace(trimmed(c), r"\s+", " "))


def _spellings(word: str) -> set[str]:
    """Every mix of composed and decomposed forms of the word's accented letters."""
    options = [sorted({ch, unicodedata.normalize("NFD", ch)}) for ch in unicodedata.normalize("NFC", word)]
    return {"".join(p) for p in itertools.product(*options)}


def _lookup(vocabulary) -> Column:
    pairs = {}
    for value in vocabulary:
        for key in _spellings(value.lower()):
            pairs[key] = value
    return F.create_map(*[F.lit(x) for kv in sorted(pairs.items()) for x in kv])


def canonical(c, vocabulary, otherwise: Column | None = None) -> Column:
    """The vocabulary's spelling of a value that matches it ignoring case, outer and
    repeated blanks and Unicode composition; other values are trimmed (or ``otherwise``)."""
    hit = F.try_element_at(_lookup(vocabulary), folded(c))
    return F.coalesce(hit, trimmed(c) if otherwise is None else otherwise)


def matches(c, vocabulary) -> Column:
    """True where the value matches one of the vocabulary's spellings (NULL for NULL)."""
    return F.when(_col(c).isNull(), F.lit(None).cast("boolean")).otherwise(
        F.try_element_at(_lookup(vocabulary), folded(c)).isNotNull()
    )


def canonical_country(c) -> Column:
    return canonical(c, COUNTRIES)


def canonical_segment(c) -> Column:
    """Segment in lower case without outer blanks."""
    return canonical(c, SEGMENTS, otherwise=F.lower(trimmed(c)))


def canonical_account_type(c) -> Column:
    """Account type in lower case without blanks."""
    return canonical(c, ACCOUNT_TYPES, otherwise=F.lower(trimmed(c)))


def canonical_sector(c) -> Column:
    return canonical(c, SECTORS)


def canonical_transaction_type(c, otherwise: Column | None = None) -> Column:
    """Known types in lower case; anything else (memos included) as written unless replaced."""
    return canonical(c, TRANSACTION_TYPES, otherwise=_col(c) if otherwise is None else otherwise)


def is_deposit_type(c) -> Column:
    """Checking or savings, ignoring case and outer blanks; NULL never qualifies."""
    return F.coalesce(F.lower(trimmed(c)).isin("checking", "savings"), F.lit(False))


def _fixed2(x: Column) -> Column:
    return F.format_string("%.2f", round2(x))


def format_currency(c) -> Column:
    """Short dollar text: ``$`` and two decimals, scaled to B, M or K from 1e9, 1e6, 1e3.

    Negative amounts are never scaled; NULL and NaN print as ``$0.00``. Decimals are
    rounded half to even on the scaled value, and there are no thousands separators.
    """
    v = zero_if_missing(c)
    return (
        F.when(v >= 1e9, F.concat(F.lit("$"), _fixed2(v / 1e9), F.lit("B")))
        .when(v >= 1e6, F.concat(F.lit("$"), _fixed2(v / 1e6), F.lit("M")))
        .when(v >= 1e3, F.concat(F.lit("$"), _fixed2(v / 1e3), F.lit("K")))
        .otherwise(F.concat(F.lit("$"), _fixed2(v)))
    )


def format_percentage(c) -> Column:
    """A value already in percent as text with two decimals and ``%``; NULL prints ``0.00%``."""
    return F.concat(_fixed2(zero_if_missing(c)), F.lit("%"))


def format_score(c, out_of: int | None = 100) -> Column:
    """One decimal, optionally followed by ``/100``."""
    text = F.format_string("%.1f", round1(zero_if_missing(c)))
    return F.concat(text, F.lit(f"/{out_of}")) if out_of else text


def format_id(prefix: str, number, width: int) -> Column:
    """Prefix plus the number zero-padded to ``width`` digits, growing past it if needed."""
    return F.format_string(f"{prefix}%0{width}d", _col(number).cast("long"))
