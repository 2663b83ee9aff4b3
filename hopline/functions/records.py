"""Expressions that identify a whole record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hopline.presets import RECORD_FIELDS


def record_struct(fields: Sequence[str] = RECORD_FIELDS) -> Column:
    """The record fields as one struct; structs compare field by field, NULL equal to NULL."""
    return F.struct(*[F.col(f) for f in fields])


def record_fingerprint(fields: Sequence[str] = RECORD_FIELDS, times: Sequence[str] = ()) -> Column:
    """A 256-bit digest of a record's exact text, NULL fields included.

    Two records get the same digest exactly when every field is equal (NULL equal to NULL,
    empty text distinct from NULL). ``times`` are timestamps, compared as moments in any time zone. Grouping and joining on the digest moves 64 characters
    per row through a shuffle instead of every field.
    """
    return F.sha2(F.to_json(F.struct(*[(F.unix_micros(f) if f in times else F.col(f)).cast("string").alias(f) for f in fields])), 256)
