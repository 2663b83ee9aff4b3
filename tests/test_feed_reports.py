"""Fetch reports against their DuckDB statements, and payload shapes on built rows."""

import json

import pytest
from hopline.plans import feed as FE
from tests.conftest import assert_same, duck

CASES = [
    (FE.fetched_records, FE.BRONZE_INGEST_SQL),
    (FE.payload_quarantine, FE.API_PAYLOAD_QUARANTINE_SQL),
    (FE.page_completeness, FE.PAGE_COMPLETENESS_CHECK_SQL),
    (FE.fetch_vs_last_snapshot_diff, FE.FETCH_VS_LAST_SNAPSHOT_DIFF_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), duck(odd, sql))


def _responses(spark, rows):
    cols = "request_id long, url string, page int, per_page int, requested_at timestamp, status_code int, content_type string, body string"
    from datetime import datetime

    data = [
        (i, u, p, 50, datetime(2024, 10, 1, 6, 0, i), s, "application/json", b)
        for i, (u, p, s, b) in enumerate(rows)
    ]
    return spark.createDataFrame(data, cols)


def test_schema_drift_counts(spark, sf001):
    prof = {r["key"]: r for r in FE.schema_drift(spark, sf001).collect()}
    total = prof["id"]["present"] + prof["id"]["missing"]
    assert all(r["present"] + r["missing"] == total for r in prof.values())
    assert prof["updated_at"]["declared"] is False and prof["updated_at"]["present"] > 0
    assert prof["longitude"]["numbers"] > 0 and prof["longitude"]["strings"] > 0
    assert all(r["nulls"] + r["numbers"] + r["strings"] <= r["present"] for r in prof.values())
