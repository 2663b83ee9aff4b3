"""Inputs the reports share: the load of dated rows and the newest snapshot read by file name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hopline import session
from hopline.operators.snapshots import dated, file_dates, read_dates


def load(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every dated landed file, with ``snapshot_date`` = the file date."""
    return dated(session.records(spark, root))


def newest(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest file date; other files' data can be skipped at the scan."""
    return newest_dates(spark, root, 1)


def newest_dates(spark: SparkSession, root: str, count: int) -> DataFrame:
    """Rows of the ``count`` newest file dates."""
    records = session.records(spark, root)
    return read_dates(records, file_dates(records)[:count])


def after(spark: SparkSession, root: str, mark: str) -> DataFrame:
    """Rows of the file dates after ``mark``; other files' data can be skipped at the scan."""
    records = session.records(spark, root)
    return read_dates(records, [d for d in file_dates(records) if d > date.fromisoformat(mark)])


def on(spark: SparkSession, root: str, day: date) -> DataFrame:
    """Rows of one file date; other files' data can be skipped at the scan."""
    return read_dates(session.records(spark, root), [day])
