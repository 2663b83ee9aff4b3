"""Missing record fields filled from the same brewery's other snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopline.functions.conditions import any_of
from hopline.presets import REQUIRED_FIELDS

REPAIRABLE_FIELDS = tuple(f for f in REQUIRED_FIELDS if f != "id")


def known_values(records: DataFrame, fields: Sequence[str] = REPAIRABLE_FIELDS, key: str = "id", date_col: str = "snapshot_date") -> DataFrame:
    """For each key and date with a missing field: what the nearest date with a value says about each field.

    The nearest date is the greatest one up to the row's own or, without any, the least after it. A field
    stays NULL if the values on that date differ. Blank text is no value. Rows are first reduced to one
    per key and date, so a key with very many rows brings at most one row per calendar day to the
    ordered step.
    """
    said = {f: F.when(F.col(f).rlike(r"\S"), F.col(f)) for f in fields}
    by_day = records.where(F.col(key).isNotNull()).groupBy(key, date_col).agg(
        F.max(any_of(F.col(f).isNull() for f in fields)).alias("incomplete"),
        *[F.struct(F.min(said[f]).alias("low"), F.max(said[f]).alias("high")).alias(f) for f in fields],
    )
    of_key = Window.partitionBy(key).orderBy(date_col)
    until, later = of_key.rowsBetween(Window.unboundedPreceding, 0), of_key.rowsBetween(1, Window.unboundedFollowing)

    def nearest(field: str):
        value = F.when(F.col(field)["low"].isNotNull(), F.col(field))
        return F.coalesce(F.last(value, ignorenulls=True).over(until), F.first(value, ignorenulls=True).over(later))

    found = by_day.select(key, date_col, "incomplete", *[nearest(f).alias(f) for f in fields]).where("incomplete")
    return found.select(key, date_col, *[F.when(F.col(f)["low"] == F.col(f)["high"], F.col(f)["low"]).alias(f) for f in fields])


def repair(records: DataFrame, fields: Sequence[str] = REPAIRABLE_FIELDS, key: str = "id", date_col: str = "snapshot_date") -> DataFrame:
    """All records with missing fields filled where possible, and ``repaired``, the names of the filled fields.

    Values come from the records as given, never from repairs. ``repaired`` is NULL for a record without
    repairs. Only records that lack a field take part in the join; the others pass through unmoved.
    """
    incomplete = any_of(F.col(f).isNull() for f in fields) & F.col(key).isNotNull()
    known = known_values(records, fields, key, date_col).withColumnsRenamed({f: f"known_{f}" for f in fields})
    joined = records.where(incomplete).join(known, [key, date_col], "left")
    filled = [F.when(F.col(f).isNull() & F.col(f"known_{f}").isNotNull(), F.lit(f)) for f in fields]
    repaired = joined.select(
        *[F.coalesce(f, f"known_{f}").alias(f) if f in fields else F.col(f) for f in records.columns],
        F.nullif(F.concat_ws(", ", *filled), F.lit("")).alias("repaired"),
    )
    return records.where(~incomplete).withColumn("repaired", F.lit(None).cast("string")).unionByName(repaired)
