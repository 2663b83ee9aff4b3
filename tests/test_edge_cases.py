"""Inputs at the edge: long histories, mixed and invalid JSON, clock changes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from hopline.functions.records import record_fingerprint
from hopline.operators.snapshots import read_dates


def test_thousands_of_dates_are_read_and_filtered_at_the_scan(spark, tmp_path):
    days = [date(2011, 1, 1) + timedelta(k) for k in range(5000)]
    names = [(f"a_{d:%Y%m%d}.json",) for d in days] + [("a_20110101_refetch.json",), ("a_20110199.json",)]
    spark.createDataFrame(names, "file_name string").write.parquet(f"{tmp_path}/names")
    rows = read_dates(spark.read.parquet(f"{tmp_path}/names"), days[::2])
    assert {r.snapshot_date for r in rows.collect()} == set(days[::2])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in plan and "StringContains(file_name,_201101)" in plan
    assert read_dates(rows.select("file_name"), []).count() == 0


def test_landings_at_a_clock_change_differ(spark):
    times = spark.createDataFrame([(1_730_611_800,), (1_730_615_400,)], "at long").select(F.timestamp_seconds("at").alias("landed_at"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert times.select(record_fingerprint(["landed_at"], times=["landed_at"])).distinct().count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
