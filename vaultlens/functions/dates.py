"""Date parsing for statement months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def month_start(c) -> Column:
    """``YYYY-MM`` text to the first day of that month.

    Anything else fails the whole job instead of becoming NULL: a statement month that
    cannot be read is a broken export, not missing data.
    """
    m = F.col(c) if isinstance(c, str) else c
    return F.when(
        m.rlike(MONTH_PATTERN), F.to_date(F.concat(m, F.lit("-01")), "yyyy-MM-dd")
    ).otherwise(F.raise_error(F.concat(F.lit("statement month is not YYYY-MM: "), F.coalesce(m, F.lit("NULL")))))


def month_of(c) -> Column:
    """The ``YYYY-MM`` month of a date."""
    d = F.col(c) if isinstance(c, str) else c
    return F.date_format(d, "yyyy-MM")
