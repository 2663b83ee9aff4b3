"""Validation reports against their DuckDB statements at sf0.01 and on the odd rows."""

import pytest
from pyspark.sql import functions as F

from hopline.plans import quality as Q
from hopline.presets import RECORD_FIELDS
from tests.conftest import assert_same, duck

CASES = [
    (Q.quality_findings, Q.QUALITY_FINDINGS_SQL),
    (Q.severity_filter, Q.SEVERITY_FILTER_SQL),
    (Q.required_fields, Q.REQUIRED_FIELDS_SQL),
    (Q.missing_count_distribution, Q.MISSING_COUNT_SQL),
    (Q.postal_pattern, Q.POSTAL_PATTERN_SQL),
    (Q.phone_pattern, Q.PHONE_PATTERN_SQL),
    (Q.longitude_range, Q.LONGITUDE_RANGE_SQL),
    (Q.latitude_range, Q.LATITUDE_RANGE_SQL),
    (Q.failed_fields, Q.FAILED_FIELDS_SQL),
    (Q.severity_counts, Q.SEVERITY_SQL),
    (Q.findings_by_field, Q.FINDINGS_BY_FIELD_SQL),
    (Q.daily_quality_trend, Q.DAILY_QUALITY_TREND_SQL),
    (Q.errors_by_file, Q.ERRORS_BY_FILE_SQL),
    (Q.error_rate_by_country, Q.ERROR_RATE_BY_COUNTRY_SQL),
    (Q.coordinate_parse_report, Q.COORDINATE_PARSE_REPORT_SQL),
    (Q.findings_of_load_after, Q.QUALITY_FINDINGS_CURRENT_LOAD_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), duck(odd, sql))


def test_rule_table_with_default_rules_equals_preset(spark, sf001):
    from_table = Q.rule_table_validation(spark, sf001)
    preset = (
        Q.quality_findings(spark, sf001)
        .groupBy("field_status", "status")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    assert sorted(from_table.collect()) == sorted(preset.collect())


def test_rule_table_with_changed_rules(spark, tmp_path):
    # Made-up records and rules: another order and severity, an inactive rule, a pattern without anchors, no upper bound.
    names = ["id", "city", "phone", "latitude"]
    rows = [("a", None, "12", "5"), (None, "x", "ab", "-5"), ("b", "x", "a1", "NaN"), ("c", "x", None, "none"), ("d", None, "x", "99")]
    others = [f"CAST(NULL AS STRING) AS {f}" for f in RECORD_FIELDS if f not in names]
    records = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    records.selectExpr("'breweries_20240901.json' AS file_name", "*", *others).write.parquet(f"{tmp_path}/brewery_records.parquet")
    rules = [
        (1, 3, "city", "not_null", None, None, None, "warning", True),
        (2, 1, "phone", "matches", "[0-9]", None, None, "error", True),
        (3, 2, "latitude", "between", None, 0.0, None, "warning", True),
        (4, 4, "id", "not_null", None, None, None, "error", False),
    ]
    schema = "rule_id int, position int, field string, check_kind string, pattern string, min_value double, max_value double, severity string, active boolean"
    spark.createDataFrame(rules, schema).write.parquet(f"{tmp_path}/quality_rules.parquet")
    found = {tuple(r) for r in Q.rule_table_validation(spark, str(tmp_path)).collect()}
    assert found == {("city", "warning", 1), ("phone, latitude", "error", 1), ("latitude", "warning", 1), ("phone, city", "error", 1)}


def test_severity_counts_add_up(spark, sf001):
    total = sum(r["rows"] for r in Q.severity_counts(spark, sf001).collect())
    trend = Q.daily_quality_trend(spark, sf001).collect()
    assert total == sum(r["rows"] for r in trend)
    assert all(r["errors"] + r["warnings"] + r["clean"] == r["rows"] for r in trend)
