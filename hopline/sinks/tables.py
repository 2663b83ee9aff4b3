"""Writing tables: partitioned overwrite or append, schema checks and evolution, dated landing.

Tables are addressed by path. Each write also stores the table's schema in a hidden ``_schema``
folder inside the table (Spark's file readers skip names starting with ``_``). Reads use that
schema, so partition values keep their text (``01`` stays ``01``), and a table written empty
stays readable.

Overwrites of Parquet tables are not atomic: a failed overwrite can leave the table partly
written. The writer therefore checks everything it can (type changes) before it starts, and
lets a failed write raise so that no later stage runs on stale data.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA_DIR = "_schema"


class SchemaChangeError(ValueError):
    """A load would change the type of a column the stored table already has."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _fs_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _schema_file(path: str) -> str:
    return f"{path.rstrip('/')}/{SCHEMA_DIR}/schema.json"


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema a table was last written with, or None when there is no table.

    The schema is a few hundred bytes of table metadata, read through the Hadoop file system
    API without a Spark job.
    """
    text = read_note(spark, _schema_file(path))
    return None if text is None else T.StructType.fromJson(json.loads(text))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """A stored table, read with the schema it was written with (or ``schema`` when given)."""
    schema = schema or stored_schema(spark, path)
    if schema is None:
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.format(fmt).schema(schema).load(path)


def check_types(old: T.StructType, new: T.StructType) -> None:
    """Raise when a column present in both schemas changes its type."""
    old_types = {f.name: f.dataType for f in old.fields}
    changed = [
        f"{f.name}: {old_types[f.name].simpleString()} -> {f.dataType.simpleString()}"
        for f in new.fields
        if f.name in old_types and old_types[f.name] != f.dataType
    ]
    if changed:
        raise SchemaChangeError("column type changes: " + ", ".join(changed))


def evolve(df: DataFrame, old: T.StructType) -> DataFrame:
    """The frame with every old column it lacks added as NULL (new columns are kept)."""
    missing = [f for f in old.fields if f.name not in df.columns]
    if not missing:
        return df
    return df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})


def _save_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    write_note(spark, _schema_file(path), schema.json())


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None when there is none."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Replace the text of a small file."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    fmt: str = "parquet",
    evolve_schema: bool = True,
    dynamic: bool = False,
    rebalance: bool = True,
) -> T.StructType:
    """Write ``df`` as the table at ``path`` and return the schema written.

    * ``mode="overwrite"`` replaces the table (static: partitions absent from ``df`` are
      dropped) or, with ``dynamic``, only the partitions ``df`` has; ``mode="append"`` adds.
    * With ``evolve_schema`` columns of the stored table that ``df`` lacks are kept as NULL; a
      changed column type is rejected before anything is written.
    * ``rebalance`` asks adaptive execution for evenly sized output partitions by the partition
      columns, so one hot partition value does not end up in a single task.
    """
    spark = df.sparkSession
    old = stored_schema(spark, path)
    if old is not None:
        check_types(old, df.schema)
        if evolve_schema:
            df = evolve(df, old)
    ordered = [c for c in df.columns if c not in partition_by] + list(partition_by)
    df = df.select(*ordered)
    if rebalance and partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    if mode == "append":
        # Data without a schema would look like no table, and a retry would append it again.
        _save_schema(spark, path, df.schema)
    writer.save(path)
    _save_schema(spark, path, df.schema)
    return df.schema


def land_snapshot(df: DataFrame, path: str, day, date_col: str = "snapshot_date") -> T.StructType:
    """Land raw records as JSON Lines under ``date_col = day``; other landed days stay.

    NULL fields are written out as ``null`` so a landed record keeps every field. Landing the
    same day again replaces that day only.
    """
    landed = df.withColumn(date_col, F.lit(day).cast("date"))
    spark = df.sparkSession
    ordered = [c for c in landed.columns if c != date_col] + [date_col]
    (
        landed.select(*ordered)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy(date_col)
        .json(path)
    )
    schema = landed.select(*ordered).schema
    _save_schema(spark, path, schema)
    return schema


def read_landed(spark: SparkSession, path: str, schema: T.StructType, after=None, on=None,
                date_col: str = "snapshot_date") -> DataFrame:
    """Landed JSON Lines, optionally only dates after ``after`` or equal to ``on``.

    The date filter is on the partition column, so other dates' folders are not listed or read.
    """
    df = spark.read.schema(schema).json(path)
    if after is not None:
        df = df.where(F.col(date_col) > F.lit(after).cast("date"))
    if on is not None:
        df = df.where(F.col(date_col) == F.lit(on).cast("date"))
    return df
