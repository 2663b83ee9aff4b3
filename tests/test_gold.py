"""Summary reports against their DuckDB statements at sf0.01."""

import pytest

from hopline.plans import gold
from tests.conftest import assert_same, duck

CASES = [
    (gold.summary_counts, gold.GOLD_SUMMARY_SQL),
    (gold.summary_null_safe, gold.GOLD_SUMMARY_NULL_SAFE_SQL),
    (gold.summary_newest_findings, gold.GOLD_SUMMARY_LAST_DAY_FINDINGS_SQL),
    (gold.summary_by_day, gold.GOLD_SUMMARY_BY_DAY_SQL),
    (gold.summary_with_warnings, gold.GOLD_WITH_WARNING_COUNTS_SQL),
    (gold.rollup_by_country, gold.GOLD_ROLLUP_COUNTRY_SQL),
    (gold.normalized_counts, gold.NORMALIZED_DIMENSION_COUNTS_SQL),
    (gold.distinct_brewery_counts, gold.DISTINCT_BREWERY_COUNTS_SQL),
    (gold.type_mix_by_state, gold.TYPE_MIX_BY_STATE_SQL),
    (gold.top_states_by_country, gold.TOP_STATES_BY_COUNTRY_SQL),
    (gold.stale_exclusions, gold.STALE_EXCLUSIONS_SQL),
    (gold.exclude_errors, gold.EXCLUDE_ERRORS_SQL),
    (gold.distinct_error_keys, gold.DISTINCT_ERROR_KEYS_SQL),
    (gold.count_by_dimensions, gold.COUNT_BY_DIMENSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("query,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), duck(odd, sql))
