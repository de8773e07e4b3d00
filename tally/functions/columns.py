"""Column expressions shared by the operators.

Regular expressions end with ``\\z`` rather than ``$``: in Java ``$`` also matches before a final
line terminator, so ``,+$`` would strip the comma of ``"1,2,\\r"``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The open end of a type 2 version: the version is still valid.
OPEN_END = dt.date(9999, 12, 31)


def side_points(own: Column, other: Column, win: int = 3, draw: int = 1, loss: int = 0) -> Column:
    """Points of one side: ``win`` for more goals, ``draw`` for equal, ``loss`` for fewer.

    Null when either goal is null (every branch compares, so nulls fall through).
    """
    return (
        F.when(own > other, F.lit(win))
        .when(own == other, F.lit(draw))
        .when(own < other, F.lit(loss))
        .cast("bigint")
    )


def strip_ws(c: Column) -> Column:
    """Remove white space (space, tab, line breaks, form feed) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def collapse_ws(c: Column) -> Column:
    """Replace every run of white space by one space."""
    return F.regexp_replace(c, r"\s+", " ")


def name_key(c: Column) -> Column:
    """Comparison key of a club name: trimmed, inner white space collapsed, lower-cased."""
    return F.lower(collapse_ws(strip_ws(c)))


def strip_zeros(c: Column) -> Column:
    """Drop leading zeros, keeping one zero when nothing else is left."""
    return F.regexp_replace(c, r"^0+(?=[\s\S])", "")


def blank_line(c: Column) -> Column:
    """True when a line consists only of characters U+0000 to U+0020 (or is empty)."""
    return c.rlike(r"^[\x00-\x20]*\z")


def strip_trailing_commas(c: Column) -> Column:
    """Remove every trailing comma, as a Java ``split`` drops trailing empty fields."""
    return F.regexp_replace(c, r",+\z", "")


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units (a character outside the BMP counts twice)."""
    return (F.octet_length(F.encode(c, "UTF-16LE")) / 2).cast("bigint")


def is_iso_date(c: Column) -> Column:
    """True when the text is a real calendar date written ``yyyy-MM-dd``."""
    return c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(c, "yyyy-MM-dd").isNotNull()
