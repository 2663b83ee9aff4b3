"""Dependencies between the record fields of the newest snapshot, as a source of new validation rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopline import session
from hopline.operators import dependencies as D
from hopline.plans import common
from hopline.plans.sql_fragments import DATED_CTE, NEWEST_CTE, RECORD_COLUMNS
from hopline.presets import RECORD_FIELDS


def field_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """How well each record field determines each other one in the newest snapshot."""
    return D.dependencies(common.newest(spark, root))


def dependency_violations(spark: SparkSession, root: str) -> DataFrame:
    """Records of the newest snapshot that break a dependency nearly all others follow, with the usual value."""
    newest = common.newest(spark, root)
    return D.violations(newest, session.stored(D.dependencies(newest), "dependencies"))


_PAIRS = " UNION ALL ".join(
    f"SELECT '{a}' AS determinant, '{b}' AS dependent, {a} AS value, {b} AS found FROM r" for a in RECORD_FIELDS for b in RECORD_FIELDS if a != b
)
_CTES = f"""WITH {DATED_CTE}, {NEWEST_CTE}, r AS (SELECT DISTINCT {RECORD_COLUMNS} FROM newest),
p AS ({_PAIRS}),
c AS (SELECT determinant, dependent, value, found, count(*) AS n FROM p WHERE value IS NOT NULL AND found IS NOT NULL GROUP BY ALL),
v AS (SELECT determinant, dependent, value, sum(n) AS records, max(n) AS conforming FROM c GROUP BY ALL HAVING sum(n) > 1),
d AS (SELECT determinant, dependent, coalesce(sum(records), 0)::BIGINT AS records, coalesce(sum(conforming), 0)::BIGINT AS conforming
      FROM (SELECT DISTINCT determinant, dependent FROM p) LEFT JOIN v USING (determinant, dependent) GROUP BY ALL)"""

FIELD_DEPENDENCIES_SQL = f"""{_CTES}
SELECT *, 2 * records >= (SELECT count(*) FROM r) AND 100 * conforming >= 99 * records AS holds FROM d"""
