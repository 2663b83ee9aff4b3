"""Error exclusion and the published counts.

The summary counts the newest snapshot's records per brewery type, country and state, after
removing every record whose id has an error anywhere in the load. Ids are compared exactly, and a
NULL id matches nothing unless ``null_safe`` is set.

Scale notes: one id (a chain) may hold a large share of all rows. The error ids are a distinct
projection, combined map-side. Adaptive execution broadcasts them only when their measured size is
under the broadcast threshold; beyond it the join is shuffled and a hot id's partition is split.
Where whole records are moved, ``exclude`` also spreads each id's records over several groups.
The counts are combined map-side, so what they shuffle grows with the groups, not the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.operators.quality import PRESET_RULES, Rule, is_error
from hopline.operators.snapshots import latest_snapshot
from hopline.presets import SUMMARY_DIMENSIONS


def error_rows(df: DataFrame, rules: Sequence[Rule] = PRESET_RULES) -> DataFrame:
    """Records failing an error rule."""
    return df.where(is_error(rules))


def error_keys(df: DataFrame, rules: Sequence[Rule] = PRESET_RULES, key: str = "id") -> DataFrame:
    """The distinct keys of error records (a NULL key included when some error has it)."""
    return error_rows(df, rules).select(key).distinct()


def error_keys_from_findings(findings: DataFrame, key: str = "id", levels=("error",)) -> DataFrame:
    """The distinct keys of findings whose status is one of ``levels``."""
    return findings.where(F.col("status").isin(*levels)).select(key).distinct()


def exclude(df: DataFrame, bad: DataFrame, key: str = "id", null_safe: bool = False, spread: int = 1) -> DataFrame:
    """Records whose key is not among the ``bad`` keys.

    With ``null_safe`` a NULL key equals a NULL bad key, so NULL-key records are dropped when a
    NULL key is bad; otherwise NULL never matches and such records stay. With ``spread`` above 1 the records
    of a key, and those without one, are moved in that many groups by their content, and each bad key once
    per group. That keeps tasks small where one key has very many wide records.
    """
    if spread > 1:
        group = F.pmod(F.xxhash64(*df.columns), F.lit(spread)).cast("int")
        groups = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
        right = bad.select(F.col(key).alias("__bad_key")).distinct().select("__bad_key", groups.alias("__bad_group"))
        grouped = df.withColumn("__group", group)
        same = grouped[key].eqNullSafe(right["__bad_key"]) if null_safe else grouped[key] == right["__bad_key"]
        return grouped.join(right, same & (grouped["__group"] == right["__bad_group"]), "left_anti").drop("__group")
    if null_safe:
        right = bad.select(F.col(key).alias("__bad_key")).distinct()
        return df.join(right, df[key].eqNullSafe(right["__bad_key"]), "left_anti")
    right = bad.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(right, on=key, how="left_anti")


def count_by(df: DataFrame, dims: Sequence[str] = SUMMARY_DIMENSIONS, name: str = "quantity") -> DataFrame:
    """Rows per distinct combination of ``dims``; NULL is a group value; repeats counted."""
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias(name))


def counts_after_exclusion(
    rows: DataFrame,
    bad: DataFrame,
    dims: Sequence[str] = SUMMARY_DIMENSIONS,
    key: str = "id",
    null_safe: bool = False,
    name: str = "quantity",
    extra: dict | None = None,
) -> DataFrame:
    """Counts per ``dims`` of ``rows`` whose key is not bad.

    ``extra`` maps output names to boolean columns of ``rows``; each becomes a count of the rows
    where it holds.
    """
    flags = {f"__x_{n}": c for n, c in (extra or {}).items()}
    kept = exclude(rows.withColumns(flags) if flags else rows, bad, key, null_safe)
    return kept.groupBy(*dims).agg(F.count(F.lit(1)).alias(name), *[F.count_if(f"__x_{n}").alias(n) for n in extra or {}])


def summary(
    load: DataFrame,
    bad: DataFrame | None = None,
    dims: Sequence[str] = SUMMARY_DIMENSIONS,
    key: str = "id",
    null_safe: bool = False,
    date_col: str = "snapshot_date",
    rules: Sequence[Rule] = PRESET_RULES,
) -> DataFrame:
    """Counts of the newest snapshot of ``load`` after excluding bad keys.

    ``bad`` defaults to the error keys of the whole load.
    """
    if bad is None:
        bad = error_keys(load, rules, key)
    return counts_after_exclusion(latest_snapshot(load, date_col), bad, dims, key, null_safe)
