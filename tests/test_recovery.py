"""Small made-up inputs for cases the feed's own tables do not hold."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hopline.functions.files import landed_name
from hopline.operators import estimates, graph, history
from hopline.operators.snapshots import file_dates, read_dates
from hopline.plans import stages
from hopline.presets import RECORD_FIELDS


def test_landed_name_of_any_file_system(spark):
    paths = {
        "hdfs://nn:8020/land/a_20240901.json/part-0000.json": "a_20240901.json",
        "s3a://bucket/land/a%20b+c_20240901.json": "a b+c_20240901.json",
        "/land/x_20240902.json/part-1.json": "x_20240902.json",
    }
    found = spark.createDataFrame([(p,) for p in paths], "p string").select("p", landed_name("p")).collect()
    assert dict(map(tuple, found)) == paths
    with pytest.raises(Exception, match="no file name"):
        spark.createDataFrame([("hdfs://nn/land/",)], "p string").select(landed_name("p")).collect()


def test_long_chains_and_shared_keys_form_components(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (5, None)], "a long, b long")
    found = dict(map(tuple, graph.connected_components(chain).collect()))
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
    rows = spark.createDataFrame([("a", "k"), ("b", "k"), ("b", "m"), ("c", "m"), ("d", "n")], "id string, key string")
    assert sorted(map(tuple, graph.clusters(rows).collect())) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)]


def test_a_date_without_keyed_records_ends_a_version(spark):
    days = [date(2024, 9, d) for d in (1, 2, 3)]
    rows = spark.createDataFrame([("x", days[0], "v"), ("x", days[2], "v")], "id string, snapshot_date date, fp string")
    dates = spark.createDataFrame([(d,) for d in days], "snapshot_date date")
    assert history.content_runs(rows, dates).count() == 2


def test_estimates_count_empty_text_and_samples_draw_equal_rows_apart(spark):
    rows = spark.createDataFrame([("g", ""), ("g", "a"), ("g", None)], "g string, v string")
    assert estimates.distinct_estimate(rows, ["g"], "v").first()[1] == pytest.approx(2)
    same = spark.createDataFrame([("g", "x")] * 50 + [("g", "y")] * 50, "g string, v string")
    sample = [r.v for r in estimates.sample_per_group(same, "g", 10, 1).collect()]
    assert len(sample) == 10 and len(set(sample)) == 2


def test_files_of_a_date_are_chosen_by_the_end_of_their_names(spark):
    names = ["a_20240901.json", "b_y_20240902.json", "a_20240902.txt", "a_20249999.json"]
    rows = spark.createDataFrame([(n,) for n in names], "file_name string")
    assert file_dates(rows) == [date(2024, 9, 2), date(2024, 9, 1)]
    assert [r.file_name for r in read_dates(rows, file_dates(rows)[:1]).collect()] == ["b_y_20240902.json"]


def test_a_failed_day_is_published_by_the_next_run(spark, tmp_path, monkeypatch):
    record = ", ".join(f'"{f}": "1"' for f in RECORD_FIELDS)
    responses = spark.createDataFrame(
        [(1, "http://feed.example/?page=1", 1, 50, datetime(2024, 10, 1), 200, "application/json", "[{" + record + "}]")],
        "request_id long, url string, page int, per_page int, requested_at timestamp, status_code int, content_type string, body string",
    )
    layout = stages.Layout(f"{tmp_path}/tables")

    def fail(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(stages, "quality_stage", fail)
        with pytest.raises(RuntimeError):
            stages.run_day(spark, responses, layout, "2024-10-01")
    published = stages.run_day(spark, responses, layout, "2024-10-01")
    assert published.agg(F.sum("quantity")).first()[0] == 1
    assert stages.run_day(spark, responses, layout, "2024-10-01") is None


def test_the_record_table_keeps_empty_and_missing_text_apart(spark, tmp_path):
    rows = [("1", country, "01", datetime(2024, 9, day)) for day in (1, 2) for country in ("", None, "X")]
    landed = spark.createDataFrame(rows, "id string, country string, state string, at timestamp").withColumn("snapshot_date", F.to_date("at"))
    for day in (1, 2):
        load = stages.silver_stage(landed.where(F.dayofmonth("at") == day), f"{tmp_path}/records", mode="append")
        assert sorted(map(repr, (r.country for r in load.collect()))) == ["''", "'X'", "None"]
    assert load.columns == [*landed.columns, "created_on"]
