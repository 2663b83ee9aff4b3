"""How steps move and hold records, which decides whether they work on large inputs."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hopline.operators import state as ST
from hopline.operators.geography import nearest
from hopline.operators.summary import exclude
from hopline.plans.follow_up import restated_summaries
from hopline.plans.standard import standardize
from hopline.presets import LANDED_SCHEMA, RECORD_FIELDS


@pytest.fixture
def settings(spark):
    """Changes settings of the session for one test."""
    before = {}

    def change(name, value):
        before.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield change
    for name, value in before.items():
        spark.conf.set(name, value)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _landed(spark, count: int, **values):
    """Records of one file; ``values`` are expressions of the row number ``i``."""
    given = {"file_name": "'breweries_20240901.json'", "landed_at": "timestamp'2024-09-01 05:00:00'", **values}
    return spark.range(count).withColumnRenamed("id", "i").select(
        *[F.expr(given.get(f.name, "NULL")).cast(f.dataType).alias(f.name) for f in LANDED_SCHEMA.fields]
    )


def test_restated_summaries_leave_records_in_place(spark, settings, tmp_path):
    settings("spark.sql.autoBroadcastJoinThreshold", "20000")
    _landed(spark, 50_000, id="uuid()", name="uuid()", landed_at="timestamp'2024-09-03 05:00:00'").write.parquet(f"{tmp_path}/brewery_records.parquet")
    assert "SortMergeJoin [file_name" not in _plan(restated_summaries(spark, str(tmp_path)))


def test_nearest_places_leave_far_pairs_out_before_ordering(spark):
    places = spark.range(50).selectExpr("string(id) AS id", "double(id) AS longitude", "double(id) AS latitude")
    assert any("Join" in line and "<=" in line for line in _plan(nearest(places)).splitlines())


def test_excluding_ids_spreads_the_records_of_one(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.shuffle.partitions", "16")
    rows = _landed(spark, 3000, id="CASE WHEN i % 2 = 0 THEN 'chain' WHEN i % 3 > 0 THEN string(i) END", name="i")
    bad = spark.createDataFrame([("1",), (None,)], "id string")
    for null_safe, count in ((False, 2999), (True, 2499)):
        kept = exclude(rows, bad, null_safe=null_safe, spread=8)
        assert kept.count() == count and kept.columns == rows.columns
        assert kept.where("id = 'chain'").select(F.spark_partition_id()).distinct().count() > 3


def test_merge_moves_records_once(spark):
    rows = _landed(spark, 3, id="i").withColumn("snapshot_date", F.lit(date(2024, 9, 1)))
    assert _plan(ST.merge(ST.best_records(rows), rows)).count("Exchange hashpartitioning") == 2


def test_merge_ranks_by_date_then_landing_then_file_then_content(spark):
    early, late = datetime(2024, 9, 1, 5), datetime(2024, 9, 1, 6)
    columns = "id string, snapshot_date date, landed_at timestamp, file_name string, name string"
    rows = [
        ("a", date(2024, 9, 1), late, "x", "older date"), ("a", date(2024, 9, 2), early, "x", "newer date"),
        ("b", date(2024, 9, 1), None, "x", "no landing"), ("b", date(2024, 9, 1), early, "a", "landed"),
        ("c", date(2024, 9, 1), early, "f", "shorter"), ("c", date(2024, 9, 1), early, "f_2", "longer"),
        ("d", date(2024, 9, 1), early, "f", "two"), ("d", date(2024, 9, 1), early, "f", "one"),
        ("e", date(2024, 9, 1), early, "z", "ascii"), ("e", date(2024, 9, 1), early, "é", "accent"),
        (None, date(2024, 9, 1), early, "f", "no id"),
    ]
    best = ST.best_records(spark.createDataFrame(rows, columns), fields=("id", "name"))
    assert {r["id"]: r["name"] for r in best.collect()} == {"a": "newer date", "b": "landed", "c": "longer", "d": "one", "e": "accent"}


def test_standardizing_compares_records_not_their_dates(spark):
    load = _landed(spark, 4, id="i % 2", name="'x'").crossJoin(spark.createDataFrame([(date(2024, 9, d),) for d in (1, 2)], "snapshot_date date"))
    result = standardize(load)
    assert "hashpartitioning(snapshot_date" not in _plan(result)
    assert result.count() == 4 and result.columns == ["snapshot_date", *RECORD_FIELDS]
