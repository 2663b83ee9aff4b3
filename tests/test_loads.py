"""Loads and writes of the record table, checked against DuckDB statements and by properties."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hopline.plans import feed as FE
from hopline.plans import gold as G
from hopline.plans import loads as L
from hopline.plans import quality as Q
from hopline.plans.sql_fragments import DATED_CTE, RECORD_COLUMNS
from hopline.sinks.tables import SchemaChangeError, read_table, write_table
from tests.conftest import assert_same, duck

CASES = [
    (L.bronze_ingest, FE.BRONZE_INGEST_SQL),
    (L.partitioned_overwrite, L.PARTITIONED_OVERWRITE_SQL),
    (L.empty_input_guard, L.EMPTY_INPUT_GUARD_SQL),
    (L.relayout_bronze_history, L.RELAYOUT_BRONZE_HISTORY_SQL),
    (L.day_by_day_backfill, L.DAY_BY_DAY_BACKFILL_SQL),
    (L.current_state_upsert, L.CURRENT_STATE_UPSERT_SQL),
    (L.gold_summary_job, G.GOLD_SUMMARY_SQL),
    (L.quality_findings_job, Q.QUALITY_FINDINGS_SQL),
    (L.findings_current_load, Q.QUALITY_FINDINGS_CURRENT_LOAD_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("query,sql", CASES[:6], ids=IDS[:6])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), duck(odd, sql))


def test_full_reload_keeps_every_dated_row(spark, sf001):
    ts = datetime(2024, 10, 1, 6, 0, 0)
    got = L.silver_full_reload(spark, sf001, run_ts=ts)
    sql = f"WITH {DATED_CTE} SELECT file_name, landed_at, {RECORD_COLUMNS}, snapshot_date, TIMESTAMP '2024-10-01 06:00:00' AS created_on FROM dated"
    assert_same(got, duck(sf001, sql))


def test_append_loads_hold_every_dated_row_once(spark, sf001):
    got = L.silver_append_load(spark, sf001)
    loads = got.select("created_on").distinct().count()
    assert loads == got.select("snapshot_date").distinct().count()
    sql = f"WITH {DATED_CTE} SELECT file_name, landed_at, {RECORD_COLUMNS}, snapshot_date FROM dated"
    assert_same(got.drop("created_on"), duck(sf001, sql))


def test_schema_evolution_keeps_old_columns_as_null(spark, sf001):
    got = L.schema_evolution(spark, sf001)
    assert got.columns[-3:] == ["updated_at", "file_name", "landed_at"]
    assert got.where(F.col("file_name").isNotNull() | F.col("landed_at").isNotNull()).count() == 0
    assert got.count() == FE.fetched_records(spark, sf001).count()


def test_type_change_rejected_before_writing(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([("a", "1")], "k string, v string"), path)
    with pytest.raises(SchemaChangeError):
        write_table(spark.createDataFrame([("b", 2)], "k string, v int"), path)
    assert [tuple(r) for r in read_table(spark, path).collect()] == [("a", "1")]


def test_partition_values_survive_round_trip(spark, tmp_path):
    path = str(tmp_path / "p")
    rows = [(1, "x/y", "01"), (2, "c:d", "Kärnten"), (3, "", "a"), (4, None, "b")]
    write_table(spark.createDataFrame(rows, "n int, country string, state string"), path, partition_by=("country", "state"))
    back = {tuple(r) for r in read_table(spark, path).collect()}
    assert back == {(1, "x/y", "01"), (2, "c:d", "Kärnten"), (3, None, "a"), (4, None, "b")}


def test_static_overwrite_drops_absent_partitions(spark, tmp_path):
    path = str(tmp_path / "s")
    write_table(spark.createDataFrame([("A", 1), ("B", 2)], "country string, n int"), path, partition_by=("country",))
    write_table(spark.createDataFrame([("A", 3)], "country string, n int"), path, partition_by=("country",))
    assert [tuple(r) for r in read_table(spark, path).collect()] == [(3, "A")]


def test_empty_table_stays_readable(spark, tmp_path):
    path = str(tmp_path / "e")
    write_table(spark.createDataFrame([], "brewery_type string, country string, quantity bigint"), path, partition_by=("country",))
    assert read_table(spark, path).count() == 0
