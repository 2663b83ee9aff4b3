"""Reports on the published summary: counts of valid records of the newest snapshot.

Each public function takes a session and the folder holding the input tables and returns the
report as a DataFrame. ``*_SQL`` constants state the same results in DuckDB over the input
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopline.functions.text import folded
from hopline.operators import summary as S
from hopline.operators.quality import WARNING, is_error, validate
from hopline.operators.snapshots import newest_date
from hopline.plans import common
from hopline.plans.sql_fragments import (
    COUNTED_CTE,
    DATED_CTE,
    ERROR_IDS_CTE,
    IS_ERROR,
    NEWEST_CTE,
    STATUS,
)
from hopline.presets import LANDED_SCHEMA, SUMMARY_DIMENSIONS

EXCLUSION_GROUPS = 8  # for the records of one id

_GOLD_CTES = f"WITH {DATED_CTE}, {NEWEST_CTE}, {ERROR_IDS_CTE}, {COUNTED_CTE}"


def summary_counts(spark: SparkSession, root: str, null_safe: bool = False) -> DataFrame:
    """Newest-snapshot counts per type, country and state after excluding ids with an error."""
    bad = S.error_keys(common.load(spark, root))
    return S.counts_after_exclusion(common.newest(spark, root), bad, null_safe=null_safe)


GOLD_SUMMARY_SQL = f"""{_GOLD_CTES}
SELECT brewery_type, country, state, count(*)::BIGINT AS quantity
FROM counted GROUP BY ALL"""


def summary_null_safe(spark: SparkSession, root: str) -> DataFrame:
    """The summary with NULL ids equal to each other, so records without an id are excluded."""
    return summary_counts(spark, root, null_safe=True)


GOLD_SUMMARY_NULL_SAFE_SQL = f"""WITH {DATED_CTE}, {NEWEST_CTE}
SELECT brewery_type, country, state, count(*)::BIGINT AS quantity
FROM newest
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM dated WHERE {IS_ERROR} AND id IS NOT NULL)
GROUP BY ALL"""


def summary_newest_findings(spark: SparkSession, root: str) -> DataFrame:
    """The summary where only errors of the newest snapshot exclude an id (repairs count again)."""
    rows = common.newest(spark, root)
    return S.counts_after_exclusion(rows, S.error_keys(rows))


GOLD_SUMMARY_LAST_DAY_FINDINGS_SQL = f"""WITH {DATED_CTE}, {NEWEST_CTE}
SELECT brewery_type, country, state, count(*)::BIGINT AS quantity
FROM newest
WHERE id IS NULL OR id NOT IN (SELECT id FROM newest WHERE {IS_ERROR} AND id IS NOT NULL)
GROUP BY ALL"""


def summary_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The summary each snapshot date would have published, excluding that date's error ids."""
    load = common.load(spark, root)
    bad = load.where(is_error()).select("snapshot_date", "id").where(F.col("id").isNotNull()).distinct()
    pre = load.groupBy("snapshot_date", "id", *SUMMARY_DIMENSIONS).agg(F.count(F.lit(1)).alias("n"))
    kept = pre.join(bad, on=["snapshot_date", "id"], how="left_anti")
    return kept.groupBy("snapshot_date", *SUMMARY_DIMENSIONS).agg(F.sum("n").cast("long").alias("quantity"))


GOLD_SUMMARY_BY_DAY_SQL = f"""WITH {DATED_CTE},
bad AS (SELECT DISTINCT snapshot_date, id FROM dated WHERE {IS_ERROR} AND id IS NOT NULL)
SELECT d.snapshot_date, brewery_type, country, state, count(*)::BIGINT AS quantity
FROM dated d
WHERE d.id IS NULL OR NOT EXISTS (SELECT 1 FROM bad b WHERE b.snapshot_date = d.snapshot_date AND b.id = d.id)
GROUP BY ALL"""


def summary_with_warnings(spark: SparkSession, root: str) -> DataFrame:
    """The summary plus, per group, how many counted records carry warnings."""
    rows = validate(common.newest(spark, root))
    bad = S.error_keys(common.load(spark, root))
    return S.counts_after_exclusion(rows, bad, extra={"warnings": F.col("status") == WARNING})


GOLD_WITH_WARNING_COUNTS_SQL = f"""{_GOLD_CTES}
SELECT brewery_type, country, state, count(*)::BIGINT AS quantity,
       count(*) FILTER (WHERE ({STATUS}) = 'warning')::BIGINT AS warnings
FROM counted GROUP BY ALL"""


def rollup_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Counted records per country and type, with subtotals per country and a grand total."""
    bad = S.error_keys(common.load(spark, root))
    pre = S.counts_after_exclusion(common.newest(spark, root), bad, dims=("country", "brewery_type"))
    rolled = pre.rollup("country", "brewery_type").agg(
        F.sum("quantity").cast("long").alias("quantity"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, "type").when(F.col("gid") == 1, "country").otherwise("total")
    return rolled.select(level.alias("level"), "country", "brewery_type", "quantity")


GOLD_ROLLUP_COUNTRY_SQL = f"""{_GOLD_CTES}
SELECT CASE grouping(country, brewery_type) WHEN 0 THEN 'type' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       country, brewery_type, count(*)::BIGINT AS quantity
FROM counted GROUP BY ROLLUP (country, brewery_type)"""


def normalized_counts(spark: SparkSession, root: str) -> DataFrame:
    """The summary with spelling variants of type, country and state merged.

    Values are folded (Unicode NFC, trimmed, lower-cased, empty as NULL) after the exact
    summary is computed, so the Python normalisation runs once per distinct group, not per row.
    """
    exact = summary_counts(spark, root)
    keys = {d: folded(d) for d in SUMMARY_DIMENSIONS}
    return exact.withColumns(keys).groupBy(*SUMMARY_DIMENSIONS).agg(
        F.sum("quantity").cast("long").alias("quantity")
    )


_FOLDED = ", ".join(rf"nullif(lower(regexp_replace(nfc_normalize({d}), '^\s+|\s+$', '', 'g')), '') AS {d}" for d in SUMMARY_DIMENSIONS)
NORMALIZED_DIMENSION_COUNTS_SQL = f"""{_GOLD_CTES}
SELECT brewery_type, country, state, count(*)::BIGINT AS quantity FROM (SELECT {_FOLDED} FROM counted) GROUP BY ALL"""


def distinct_brewery_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per group of the newest snapshot (no exclusion): rows and distinct non-NULL ids."""
    rows = common.newest(spark, root)
    return rows.groupBy(*SUMMARY_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("ids")
    )


DISTINCT_BREWERY_COUNTS_SQL = f"""WITH {DATED_CTE}, {NEWEST_CTE}
SELECT brewery_type, country, state, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS ids
FROM newest GROUP BY ALL"""


def type_mix_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Each type's share of the counted records of its country and state.

    The window runs over the summary groups, whose number is bounded by the distinct
    dimension values, not by the records.
    """
    groups = summary_counts(spark, root)
    w = Window.partitionBy("country", "state")
    return groups.select(
        "country",
        "state",
        "brewery_type",
        "quantity",
        F.sum("quantity").over(w).cast("long").alias("state_total"),
    ).withColumn("share", F.col("quantity") / F.col("state_total"))


TYPE_MIX_BY_STATE_SQL = f"""{_GOLD_CTES},
g AS (SELECT brewery_type, country, state, count(*)::BIGINT AS quantity FROM counted GROUP BY ALL)
SELECT country, state, brewery_type, quantity,
       (sum(quantity) OVER (PARTITION BY country, state))::BIGINT AS state_total,
       quantity / sum(quantity) OVER (PARTITION BY country, state) AS share
FROM g"""


def top_states_by_country(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per country, the ``k`` states with the most counted records (a top-k report)."""
    per_state = summary_counts(spark, root).groupBy("country", "state").agg(
        F.sum("quantity").cast("long").alias("quantity")
    )
    w = Window.partitionBy("country").orderBy(F.desc("quantity"), F.asc_nulls_last("state"))
    ranked = per_state.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("country", "rank", "state", "quantity")


TOP_STATES_BY_COUNTRY_SQL = f"""{_GOLD_CTES},
s AS (SELECT country, state, count(*)::BIGINT AS quantity FROM counted GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY quantity DESC, state ASC NULLS LAST)::INT AS rank FROM s)
SELECT country, rank, state, quantity FROM r WHERE rank <= 3"""


def stale_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Ids excluded from the newest summary only by errors of older snapshots.

    One aggregation per id over the load: rows on the newest date, an error on it, and the
    latest earlier error date.
    """
    load = common.load(spark, root)
    newest = F.col("snapshot_date") == newest_date(load)
    err = is_error()
    per_id = load.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.when(newest, 1)).alias("newest_rows"),
        F.max(F.when(newest & err, 1)).alias("newest_error"),
        F.max(F.when(~newest & err, F.col("snapshot_date"))).alias("last_error_date"),
    )
    return per_id.where(
        (F.col("newest_rows") > 0) & F.col("newest_error").isNull() & F.col("last_error_date").isNotNull()
    ).select("id", "last_error_date", "newest_rows")


STALE_EXCLUSIONS_SQL = f"""WITH {DATED_CTE},
d AS (SELECT max(snapshot_date) AS d FROM dated),
per_id AS (
  SELECT id,
         count(*) FILTER (WHERE snapshot_date = (SELECT d FROM d)) AS newest_rows,
         count(*) FILTER (WHERE snapshot_date = (SELECT d FROM d) AND {IS_ERROR}) AS newest_errors,
         max(snapshot_date) FILTER (WHERE snapshot_date < (SELECT d FROM d) AND {IS_ERROR}) AS last_error_date
  FROM dated WHERE id IS NOT NULL GROUP BY id)
SELECT id, last_error_date, newest_rows::BIGINT AS newest_rows FROM per_id
WHERE newest_rows > 0 AND newest_errors = 0 AND last_error_date IS NOT NULL"""


def exclude_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every load row whose id is not the id of any error row; NULL ids kept."""
    load = common.load(spark, root)
    kept = S.exclude(load, S.error_keys(load), spread=EXCLUSION_GROUPS)
    return kept.select(*LANDED_SCHEMA.fieldNames())


EXCLUDE_ERRORS_SQL = f"""WITH {DATED_CTE}, {ERROR_IDS_CTE}
SELECT file_name, landed_at, id, name, brewery_type, address_1, address_2, address_3, city, state_province,
       postal_code, country, longitude, latitude, phone, website_url, state, street
FROM dated WHERE id IS NULL OR id NOT IN (SELECT id FROM error_ids)"""


def distinct_error_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ids of error rows with how many error rows carry each (NULL id as one row)."""
    return S.error_rows(common.load(spark, root)).groupBy("id").agg(F.count(F.lit(1)).alias("error_rows"))


DISTINCT_ERROR_KEYS_SQL = f"""WITH {DATED_CTE}
SELECT id, count(*)::BIGINT AS error_rows FROM dated WHERE {IS_ERROR} GROUP BY id"""


def count_by_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the whole load per type, country and state, without exclusion."""
    return S.count_by(common.load(spark, root))


COUNT_BY_DIMENSIONS_SQL = f"""WITH {DATED_CTE}
SELECT brewery_type, country, state, count(*)::BIGINT AS quantity FROM dated GROUP BY ALL"""
