"""Landed day files that hold one JSON array each, indented over many lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.functions.files import landed_name
from hopline.operators.snapshots import dated
from hopline.presets import RECORD_SCHEMA


def read_day_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per array element of the dated files of a folder, with ``file_name`` and ``snapshot_date``.

    Files whose names do not end in a date are not opened. A file is read by one task, as a JSON
    document cannot be split; an unreadable file fails the read instead of losing its records.
    """
    reader = spark.read.schema(RECORD_SCHEMA).option("multiLine", True).option("mode", "FAILFAST")
    rows = reader.option("pathGlobFilter", f"*_{'[0-9]' * 8}.json").json(folder)
    return dated(rows.withColumn("file_name", landed_name(F.col("_metadata.file_path"))))
