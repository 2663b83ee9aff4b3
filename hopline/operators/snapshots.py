"""Snapshots: which landed files are dated, which snapshot is newest, where a load starts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.functions.conditions import any_of
from hopline.functions.files import file_date
from hopline.presets import FLOOR_DATE

LISTED_DATES = 40


def dated(df: DataFrame, name_col: str = "file_name", date_col: str = "snapshot_date") -> DataFrame:
    """Rows of dated files, with the file date as ``date_col``; rows of other files are dropped."""
    return df.withColumn(date_col, file_date(name_col)).where(F.col(date_col).isNotNull())


def newest_date(df: DataFrame, date_col: str = "snapshot_date") -> Column:
    """The greatest date of a frame, as an uncorrelated scalar subquery."""
    return df.select(F.max(date_col)).scalar()


def latest_snapshot(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Every row of the newest snapshot date, all its files together.

    This is not the newest row per key: a record that left the feed is absent.
    """
    return df.where(F.col(date_col) == newest_date(df, date_col))


def file_dates(names: DataFrame, name_col: str = "file_name") -> list[date]:
    """The distinct dates of dated file names, newest first; at most one per calendar day."""
    found = names.select(file_date(name_col).alias("date")).distinct().where("date IS NOT NULL")
    return sorted((r[0] for r in found.collect()), reverse=True)


def read_dates(df: DataFrame, dates: list[date], name_col: str = "file_name", date_col: str = "snapshot_date") -> DataFrame:
    """Rows of the files of some dates only, with their file date.

    A filter on the name is pushed into the scan: up to ``LISTED_DATES`` dates by the ends of the names, more
    by their months. Its size therefore stays moderate for a history of any length.
    """
    if len(dates) <= LISTED_DATES:
        ends = [F.col(name_col).endswith(f"_{day:%Y%m%d}.json") for day in dates]
    else:
        ends = [F.col(name_col).contains(month) for month in sorted({f"_{day:%Y%m}" for day in dates})]
    named = df.where(any_of(ends)).withColumn(date_col, file_date(name_col))
    return named.where(F.col(date_col).isin(dates))


def high_water_mark(df: DataFrame, date_col: str = "snapshot_date", floor: str = FLOOR_DATE) -> DataFrame:
    """One row: ``mark``, the newest loaded date or ``floor``, and ``mark_text`` as ``YYYYMMDD``."""
    mark = F.coalesce(F.max(date_col), F.lit(floor).cast("date"))
    return df.agg(mark.alias("mark")).withColumn("mark_text", F.date_format("mark", "yyyyMMdd"))


def latest_file(df: DataFrame, name_col: str = "file_name") -> DataFrame:
    """One row: the greatest file name in binary order and how many rows it holds (0 if none)."""
    per_file = df.groupBy(name_col).agg(F.count(F.lit(1)).alias("rows"))
    return per_file.agg(
        F.max(name_col).alias("latest_file"),
        F.coalesce(F.max_by("rows", name_col), F.lit(0)).cast("long").alias("rows"),
    )
