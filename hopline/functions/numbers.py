"""Lenient reading of numbers sent as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a double: optional sign, then decimal or exponent notation, or NaN or
# Infinity, with surrounding white space allowed.
DOUBLE_TEXT_PATTERN = r"^\s*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reads_as_double(text: str | Column) -> Column:
    """True when the trimmed text is a decimal, exponent, NaN or Infinity literal; NULL on NULL."""
    return _col(text).rlike(DOUBLE_TEXT_PATTERN)


def lenient_double(text: str | Column) -> Column:
    """The double a text reads as, or NULL when it is NULL, empty or unreadable.

    ``abc``, ``45,5`` and ``n/a`` give NULL; `` -97.1``, ``1e3``, ``NaN`` and ``Infinity`` parse.
    Java-only forms such as ``200d`` or hexadecimal floats are not numbers here.
    """
    c = _col(text)
    return F.when(reads_as_double(c), F.trim(c).try_cast("double"))


def outside_range(value: Column, low: float | Column, high: float | Column) -> Column:
    """True when a double is NaN or outside the inclusive range; NULL when the value is NULL."""
    lo = low if isinstance(low, Column) else F.lit(float(low))
    hi = high if isinstance(high, Column) else F.lit(float(high))
    return F.isnan(value) | (value < lo) | (value > hi)
