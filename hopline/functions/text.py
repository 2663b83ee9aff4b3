"""Text keys and normalisation used to compare feed values loosely."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each value, so composed and decomposed accents compare equal."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def folded(c: str | Column, unicode_nfc: bool = True) -> Column:
    """NFC form, trimmed and lower-cased; an empty result becomes NULL.

    Apply it to few distinct values (for example after a pre-aggregation): the NFC step runs
    in Python.
    """
    v = nfc(_col(c)) if unicode_nfc else _col(c)
    out = F.lower(F.regexp_replace(v, r"^\s+|\s+$", ""))
    return F.when(out != "", out)


def phone_key(phone: str | Column, min_digits: int = 7) -> Column:
    """The ASCII digits of a phone number, or NULL when there are fewer than ``min_digits``."""
    digits = F.regexp_replace(_col(phone), "[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)


def host_key(url: str | Column) -> Column:
    """Host of a web address: lower-cased, after ``://`` up to the next ``/``, without ``www.``."""
    low = F.lower(_col(url))
    at = F.instr(low, "://")
    after = F.when(at > 0, low.substr(at + 3, F.lit(1 << 30)))
    host = F.substring_index(after, "/", 1)
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(host != "", host)


def normalized_id(c: str | Column) -> Column:
    """An id without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
