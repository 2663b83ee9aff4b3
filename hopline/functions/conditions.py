"""Conditions made of many others."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(checks: Iterable[Column]) -> Column:
    """True when one of the checks holds; false without checks.

    Checks are joined in pairs, so that even thousands make no deep expression.
    """
    checks = list(checks) or [F.lit(False)]
    while len(checks) > 1:
        pairs = [a | b for a, b in zip(checks[::2], checks[1::2])]
        checks = pairs + checks[len(pairs) * 2 :]
    return checks[0]
