"""Current state per brewery: the best-ranked record of each id, merged snapshot by snapshot.

A record outranks another of the same id when it has a greater file date, then a greater
``landed_at``, then a greater ``file_name``; among records of the same file the least by the
record fields (compared in order as text, NULL first) wins. The ranking is a total order, so
merging is order-independent and replaying a snapshot changes nothing.

The choice is one map-side-combined aggregation, never a per-id sort: the least of a struct whose first
fields fall as the rank rises. A chain id with very many records is reduced in every map task before
the only shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.presets import RECORD_FIELDS

RANK_COLUMNS = ("last_seen", "landed_at", "file_name")


def candidates(rows: DataFrame, key: str = "id", fields: Sequence[str] = RECORD_FIELDS,
               date_col: str = "snapshot_date") -> DataFrame:
    """The rows with a key, in the columns of the state."""
    others = [f for f in fields if f != key]
    return rows.where(F.col(key).isNotNull()).select(key, F.col(date_col).alias("last_seen"), "landed_at", "file_name", *others)


def best_records(rows: DataFrame, key: str = "id", fields: Sequence[str] = RECORD_FIELDS,
                 date_col: str = "snapshot_date") -> DataFrame:
    """One row per non-NULL key: ``key``, ``last_seen``, ``landed_at``, ``file_name`` and the other fields."""
    return merge_candidates(candidates(rows, key, fields, date_col), key, [f for f in fields if f != key])


def _falling(column: str, kind: str) -> Column:
    """A value that is the less, the greater the column is; NULL, the least of all, comes last."""
    if kind == "date":
        return F.coalesce(-F.unix_date(column), F.lit((1 << 31) - 1))
    if kind == "timestamp":
        return F.coalesce(-F.unix_micros(column), F.lit((1 << 63) - 1))
    # Bytes are compared in order and a text comes before its continuations, so "G" ends the turned digits.
    turned = F.translate(F.hex(F.encode(column, "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210")
    return F.coalesce(F.concat(turned, F.lit("G")), F.lit("H"))


def merge_candidates(cand: DataFrame, key: str = "id", others: Sequence[str] | None = None) -> DataFrame:
    """Reduce candidate rows (state rows and new rows alike) to the best row per key."""
    others = list(others if others is not None else [f for f in RECORD_FIELDS if f != key])
    kinds = dict(cand.dtypes)
    order = [_falling(c, kinds[c]).alias(f"falling_{c}") for c in RANK_COLUMNS]
    best = cand.groupBy(key).agg(F.min(F.struct(*order, *RANK_COLUMNS, *others)).alias("b"))
    return best.select(key, *[F.col(f"b.{c}").alias(c) for c in (*RANK_COLUMNS, *others)])


def merge(state: DataFrame | None, rows: DataFrame, key: str = "id", date_col: str = "snapshot_date") -> DataFrame:
    """The state after merging new landed rows (with ``date_col``) into it."""
    if state is None:
        return best_records(rows, key, date_col=date_col)
    new = candidates(rows, key, date_col=date_col)
    return merge_candidates(state.select(*new.columns).unionByName(new), key)


def publish(state: DataFrame, newest, key: str = "id") -> DataFrame:
    """The current-state view: id, last_seen, the other record fields and ``in_latest``."""
    others = [f for f in RECORD_FIELDS if f != key]
    return state.select(key, "last_seen", *others, (F.col("last_seen") == F.lit(newest)).alias("in_latest"))
