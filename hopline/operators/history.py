"""Operators over the sequence of snapshots: what changed, since when, and for how long.

A brewery's *content* on a date is the set of its distinct records that day (all record
fields, exact text, NULL equal to NULL). Sets are compared without collecting them: each distinct
record is reduced to a fingerprint, and a set to a digest of its fingerprints. Where one side may
lack a record, rows are grouped per ``(key, fingerprint)``
with one flag per side, and two sets are equal when both sides hold every fingerprint. A key
with many records (a chain sharing one id) is thus spread over many groups, and the per-key
step is a map-side-combined sum.

Snapshot dates are one row per day, so the table of each date and its neighbour is small and
bounded by the calendar; it is joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopline.functions.records import record_fingerprint


def with_fingerprint(df: DataFrame, name: str = "fp") -> DataFrame:
    """Add the record fingerprint of the sixteen record fields."""
    return df.withColumn(name, record_fingerprint())


def set_digest(fp: str = "fp") -> Column:
    """An aggregate that is equal for equal sets of distinct fingerprints, whatever their order.

    It has a fixed size (the number of members and 128 bits), so a key with many records needs no
    more memory than any other.
    """
    return F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64(fp)), F.bit_xor(F.xxhash64(F.lit("second"), fp)))


def date_neighbours(dates: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Each distinct date with the next and previous distinct date (NULL at the ends).

    The input is one row per snapshot date (bounded by the calendar), so a single ordered
    window over it is cheap.
    """
    d = dates.select(date_col).distinct()
    w = Window.orderBy(date_col)
    return d.select(
        date_col,
        F.lead(date_col).over(w).alias("next_date"),
        F.lag(date_col).over(w).alias("prev_date"),
    )


def set_changes(a: DataFrame, b: DataFrame, key: str = "id", fp: str = "fp") -> DataFrame:
    """Compare each key's set of fingerprints in ``a`` (before) and ``b`` (after).

    Returns ``key, change`` with change ``added`` (only in b), ``removed`` (only in a) or
    ``changed`` (both, different sets). Keys with equal sets are absent.
    """
    sides = (
        a.select(key, fp).distinct().withColumn("side", F.lit(1))
        .unionByName(b.select(key, fp).distinct().withColumn("side", F.lit(2)))
    )
    per_fp = sides.groupBy(key, fp).agg(
        F.max(F.col("side") == 1).cast("int").alias("in_a"),
        F.max(F.col("side") == 2).cast("int").alias("in_b"),
    )
    per_key = per_fp.groupBy(key).agg(
        F.sum("in_a").alias("n_a"),
        F.sum("in_b").alias("n_b"),
        F.sum(F.col("in_a") * F.col("in_b")).alias("n_both"),
    )
    change = (
        F.when(F.col("n_a") == 0, "added")
        .when(F.col("n_b") == 0, "removed")
        .when((F.col("n_both") != F.col("n_a")) | (F.col("n_both") != F.col("n_b")), "changed")
    )
    return per_key.select(key, change.alias("change")).where(F.col("change").isNotNull())


def content_runs(rows: DataFrame, dates: DataFrame, key: str = "id", date_col: str = "snapshot_date", fp: str = "fp") -> DataFrame:
    """Versions of each key: maximal runs of consecutive snapshot dates with the same content.

    ``rows`` holds ``key, date_col, fp`` for every record, and ``dates`` every snapshot date, also
    those without a keyed record. A date where the key is absent ends a run. Returns ``key, valid_from, valid_to``.
    """
    per_day = rows.select(key, date_col, fp).distinct().groupBy(key, date_col).agg(set_digest(fp).alias("content"))
    # One row per key and date: a key's window holds at most one row per snapshot date.
    w = Window.partitionBy(key).orderBy(date_col)
    same = (F.lag(date_col).over(w) == F.col("prev_date")) & (F.lag("content").over(w) == F.col("content"))
    starts = per_day.join(F.broadcast(date_neighbours(dates)), on=date_col).withColumn("start", F.when(same, 0).otherwise(1))
    numbered = starts.withColumn("version", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "version").agg(
        F.min(date_col).alias("valid_from"), F.max(date_col).alias("valid_to")
    ).drop("version")


def presence_changes(rows: DataFrame, key: str = "id", date_col: str = "snapshot_date") -> DataFrame:
    """Per snapshot date: distinct keys, keys new since the previous date, keys gone since it."""
    present = rows.select(key, date_col).where(F.col(key).isNotNull()).distinct()
    nb = F.broadcast(date_neighbours(rows.select(date_col)))
    shifted = (
        present.join(nb, on=date_col)
        .where(F.col("next_date").isNotNull())
        .select(key, F.col("next_date").alias(date_col))
    )
    sides = present.withColumn("side", F.lit(1)).unionByName(shifted.withColumn("side", F.lit(2)))
    per_key = sides.groupBy(key, date_col).agg(
        F.max(F.col("side") == 1).alias("cur"), F.max(F.col("side") == 2).alias("prev")
    )
    counts = per_key.groupBy(date_col).agg(
        F.count(F.when(F.col("cur"), 1)).alias("ids"),
        F.count(F.when(F.col("cur") & ~F.col("prev"), 1)).alias("added"),
        F.count(F.when(~F.col("cur") & F.col("prev"), 1)).alias("removed"),
    )
    # Dates on which no key is present still appear, with zero counts.
    all_dates = rows.select(date_col).distinct()
    return all_dates.join(counts, on=date_col, how="left").na.fill(0, ["ids", "added", "removed"])
