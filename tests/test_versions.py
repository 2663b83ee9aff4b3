"""Versioned tables: whole versions only, also after failures, and earlier versions stay readable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hopline.plans import versions as V
from hopline.plans.stages import append_stage
from hopline.sinks.tables import SchemaChangeError
from hopline.sinks.versions import VersionedTable
from tests.conftest import assert_same, duck


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, f"{tmp_path}/table")


def ids(df) -> list[int]:
    return sorted(r.id for r in df.collect())


def test_versions_append_replace_and_come_back(spark, table):
    assert table.read() is None and table.versions() == []
    table.publish(spark.range(2).withColumn("odd", F.col("id") % 2), partition_by=["odd"])
    table.publish(spark.range(5, 7).withColumn("odd", F.col("id") % 2), append=True, partition_by=["odd"])
    table.publish(spark.range(9, 10).withColumn("name", F.lit("new")))
    assert [ids(table.read(v)) for v in table.versions()] == [[0, 1], [0, 1, 5, 6], [9]]
    assert table.restore(2) == 4 and ids(table.read()) == [0, 1, 5, 6] and ids(table.read(3)) == [9]
    with pytest.raises(FileNotFoundError):
        table.read(8)


def test_fields_that_come_and_go_are_null(spark, table):
    table.publish(spark.createDataFrame([(1, "")], "id long, name string"), partition_by=["id"])
    table.publish(spark.createDataFrame([(2, 0.5)], "id long, size double"), append=True, partition_by=["id"])
    rows = {r.id: (r.name, r.size) for r in table.read().select("id", "name", "size").collect()}
    assert rows == {1: ("", None), 2: (None, 0.5)}
    with pytest.raises(SchemaChangeError):
        table.publish(spark.createDataFrame([("3",)], "id string"))


def test_a_failed_write_leaves_the_last_version(spark, table, monkeypatch):
    table.publish(spark.range(3))
    failing = spark.range(8).select(F.when(F.col("id") > 5, F.raise_error("lost").cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        table.publish(failing, append=True)
    # The data is written, but the run ends before its version is named.
    monkeypatch.setattr(VersionedTable, "_commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        table.publish(spark.range(7))
    assert table.versions() == [1] and ids(table.read()) == [0, 1, 2]
    monkeypatch.undo()
    assert table.publish(spark.range(1), append=True) == 2 and ids(table.read()) == [0, 0, 1, 2]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_versions_grow_with_the_landings(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same(V.record_table_versions(spark, root), duck(root, V.RECORD_TABLE_VERSIONS_SQL))


def test_loads_add_only_newer_dates(spark, table):
    rows = spark.createDataFrame([("a", "", "2024-09-01"), (None, None, "2024-09-02")], "id string, country string, day string")
    rows = rows.select("id", "country", F.col("country").alias("state"), F.col("day").cast("date").alias("snapshot_date"))
    assert append_stage(rows.where("id = 'a'"), table, "2024-09-03") == 1
    assert append_stage(rows, table, "2024-09-04") == 2 and append_stage(rows, table) is None
    assert {tuple(r) for r in table.read().select(rows.columns).collect()} == {tuple(r) for r in rows.collect()}
    assert table.note() == "2024-09-02" and table.read().select("created_on").distinct().count() == 2
