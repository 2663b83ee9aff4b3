"""Shared fixtures: one local Spark session, the input folders and a DuckDB runner."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("brewery_records", "api_pages", "quality_rules")


def data_dir(scale: str) -> str:
    """Folder of one scale of the input tables, below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("hopline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hopline-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


class Result:
    """Columns and rows of a DuckDB result, with Arrow's exact types."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows


def duck(root: str, sql: str) -> Result:
    """Run a statement in DuckDB with the input tables of ``root`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    rows = [tuple(r[c] for c in table.column_names) for r in table.to_pylist()]
    return Result(table.column_names, rows)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        # pandas cannot tell NULL from NaN in a float column; both compare as missing.
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_result(res: Result) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in res.rows)


def rows_of_spark(df) -> Counter:
    out = Counter()
    for r in df.collect():
        out[tuple(_norm(x) for x in r)] += 1
    return out


def assert_same(spark_df, duck_df: Result) -> None:
    """Same column names in the same order, and the same multiset of rows."""
    assert list(spark_df.columns) == list(duck_df.columns)
    got, want = rows_of_spark(spark_df), rows_of_result(duck_df)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
