"""Where jobs keep the tables they write, and how they read the input tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate and published tables below it, so every executor sees them and
    a lost executor loses nothing. A local session without the setting gets a fresh temporary
    folder; a cluster session without it is an error, because a machine-local folder would be
    invisible to the other executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="hopline-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/hopline/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The frame written as Parquet below the checkpoint root and read back.

    Later steps read the table instead of computing the frame again, also after an executor is
    lost, and adaptive execution sees its real size.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of a folder of Parquet tables (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def records(spark: SparkSession, root: str) -> DataFrame:
    """The landed snapshot records."""
    return read_input(spark, root, "brewery_records")


def api_pages(spark: SparkSession, root: str) -> DataFrame:
    """The raw responses of one paged fetch.

    A key that an object repeats keeps its last value, as in most JSON readers; Spark's own default
    rejects the whole body.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_input(spark, root, "api_pages")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The declarative validation rules."""
    return read_input(spark, root, "quality_rules")
