"""Parsing of numbers typed by people or read from uploaded CSV lines.

A field is a number when, after trimming, it is an optional sign, ASCII digits
with at most one decimal point and at least one digit, and an optional
exponent. Anything else (words, units, decimal commas, ``nan``, ``inf``,
non-ASCII digits) is rejected rather than guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with at most one decimal point, optional exponent.
# `\z` anchors at the very end; `$` would also accept a final line terminator.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Characters removed from both ends of a typed value.
SPACE_CHARS = " \t\r\n"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column, chars: str = SPACE_CHARS) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.btrim(_col(c), F.lit(chars))


def is_blank(c: str | Column, chars: str = SPACE_CHARS) -> Column:
    """True for an empty or all-white-space value, false for null."""
    return strip_space(c, chars) == F.lit("")


def parse_number(c: str | Column, finite: bool = True, chars: str = SPACE_CHARS) -> Column:
    """The field's value as double, or null when it is not a valid number.

    With ``finite`` a value that overflows to infinity is rejected as well.
    """
    text = strip_space(c, chars)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    if finite:
        value = F.when(F.abs(value) < F.lit(float("inf")), value)
    return value

