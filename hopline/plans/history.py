"""Reports over the history of snapshots: changes, versions, churn, duplicates and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopline.functions.text import normalized_id
from hopline.operators import history as H
from hopline.operators.snapshots import newest_date
from hopline.plans import common
from hopline.plans.sql_fragments import DATED_CTE, RECORD_COLUMNS


def _keyed(df: DataFrame) -> DataFrame:
    return H.with_fingerprint(df.where(F.col("id").isNotNull()))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Breweries added, removed or changed between the two newest snapshot dates."""
    load = common.newest_dates(spark, root, 2)
    d2 = newest_date(load)
    d1 = newest_date(load.where(F.col("snapshot_date") < d2))
    a = _keyed(load.where(F.col("snapshot_date") == d1))
    b = _keyed(load.where(F.col("snapshot_date") == d2))
    return H.set_changes(a, b)


_SET_DIFF_SQL = """
sa AS (SELECT DISTINCT id, {cols} FROM a WHERE id IS NOT NULL),
sb AS (SELECT DISTINCT id, {cols} FROM b WHERE id IS NOT NULL),
ka AS (SELECT DISTINCT id FROM sa), kb AS (SELECT DISTINCT id FROM sb),
diff AS (SELECT id FROM ((SELECT * FROM sa EXCEPT SELECT * FROM sb) UNION ALL (SELECT * FROM sb EXCEPT SELECT * FROM sa)))
SELECT id, CASE WHEN id NOT IN (SELECT id FROM ka) THEN 'added'
                WHEN id NOT IN (SELECT id FROM kb) THEN 'removed' ELSE 'changed' END AS change
FROM (SELECT DISTINCT id FROM diff)""".format(cols=RECORD_COLUMNS)

SNAPSHOT_DIFF_SQL = f"""WITH {DATED_CTE},
ds AS (SELECT DISTINCT snapshot_date FROM dated ORDER BY 1 DESC LIMIT 2),
a AS (SELECT * FROM dated WHERE snapshot_date = (SELECT min(snapshot_date) FROM ds) AND (SELECT count(*) FROM ds) = 2),
b AS (SELECT * FROM dated WHERE snapshot_date = (SELECT max(snapshot_date) FROM ds)),{_SET_DIFF_SQL}"""


def scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each brewery: runs of consecutive snapshot dates with identical content."""
    load = common.load(spark, root)
    runs = H.content_runs(_keyed(load), load.select("snapshot_date"))
    return runs.withColumn("is_current", F.col("valid_to") == newest_date(load)).select(
        "id", "valid_from", "valid_to", "is_current"
    )


SCD2_HISTORY_SQL = f"""WITH {DATED_CTE},
r AS (SELECT DISTINCT id, snapshot_date, to_json(struct_pack({RECORD_COLUMNS})) AS rec FROM dated WHERE id IS NOT NULL),
c AS (SELECT id, snapshot_date, string_agg(rec, '|' ORDER BY rec) AS content FROM r GROUP BY ALL),
ds AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS dn FROM (SELECT DISTINCT snapshot_date FROM dated)),
x AS (SELECT c.*, ds.dn, lag(ds.dn) OVER (PARTITION BY id ORDER BY ds.dn) AS pdn,
             lag(content) OVER (PARTITION BY id ORDER BY ds.dn) AS pc FROM c JOIN ds USING (snapshot_date)),
y AS (SELECT *, sum(CASE WHEN pdn = dn - 1 AND pc = content THEN 0 ELSE 1 END)
                OVER (PARTITION BY id ORDER BY dn ROWS UNBOUNDED PRECEDING) AS v FROM x)
SELECT id, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM dated) AS is_current
FROM y GROUP BY id, v"""


def brewery_lifespan(spark: SparkSession, root: str) -> DataFrame:
    """Per id: first and last date listed, dates present, and distinct record versions."""
    rows = _keyed(common.load(spark, root))
    return rows.groupBy("id").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.countDistinct("snapshot_date").alias("days_present"),
        F.countDistinct("fp").alias("versions"),
    )


BREWERY_LIFESPAN_SQL = f"""WITH {DATED_CTE}
SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(DISTINCT snapshot_date)::BIGINT AS days_present,
       (SELECT count(*) FROM (SELECT DISTINCT {RECORD_COLUMNS} FROM dated d2 WHERE d2.id = d.id))::BIGINT AS versions
FROM dated d WHERE id IS NOT NULL GROUP BY id"""


def churn_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot date: breweries listed, and how many appeared or left since the previous date."""
    return H.presence_changes(common.load(spark, root)).select("snapshot_date", "ids", "added", "removed")


CHURN_BY_DAY_SQL = f"""WITH {DATED_CTE},
p AS (SELECT DISTINCT snapshot_date, id FROM dated WHERE id IS NOT NULL),
ds AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev FROM (SELECT DISTINCT snapshot_date FROM dated))
SELECT ds.snapshot_date,
       (SELECT count(*) FROM p WHERE p.snapshot_date = ds.snapshot_date)::BIGINT AS ids,
       (SELECT count(*) FROM p WHERE p.snapshot_date = ds.snapshot_date
          AND NOT EXISTS (SELECT 1 FROM p q WHERE q.snapshot_date = ds.prev AND q.id = p.id))::BIGINT AS added,
       (SELECT count(*) FROM p WHERE p.snapshot_date = ds.prev
          AND NOT EXISTS (SELECT 1 FROM p q WHERE q.snapshot_date = ds.snapshot_date AND q.id = p.id))::BIGINT AS removed
FROM ds"""


def duplicate_id_report(spark: SparkSession, root: str) -> DataFrame:
    """Ids listed more than once on one snapshot date, with their distinct record count."""
    rows = _keyed(common.load(spark, root))
    return (
        rows.groupBy("snapshot_date", "id")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("fp").alias("distinct_records"))
        .where(F.col("rows") > 1)
    )


DUPLICATE_ID_REPORT_SQL = f"""WITH {DATED_CTE},
r AS (SELECT snapshot_date, id, count(*)::BIGINT AS rows FROM dated WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
d AS (SELECT snapshot_date, id, count(*)::BIGINT AS distinct_records
      FROM (SELECT DISTINCT snapshot_date, {RECORD_COLUMNS} FROM dated WHERE id IS NOT NULL) GROUP BY ALL)
SELECT r.snapshot_date, r.id, r.rows, d.distinct_records FROM r JOIN d USING (snapshot_date, id)"""


def id_variant_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Ids that differ only in case or surrounding white space."""
    rows = common.load(spark, root).where(F.col("id").isNotNull())
    per_id = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_id.groupBy(normalized_id("id").alias("normalized_id"))
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").cast("long").alias("rows"))
        .where(F.col("variants") >= 2)
    )


ID_VARIANT_COLLISIONS_SQL = f"""WITH {DATED_CTE}
SELECT lower(regexp_replace(id, '^\\s+|\\s+$', '', 'g')) AS normalized_id,
       count(DISTINCT id)::BIGINT AS variants, count(*)::BIGINT AS rows
FROM dated WHERE id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2"""


def top_ids_by_rows(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` ids with the most rows, with their share of all rows (a top-k report)."""
    load = common.load(spark, root)
    total = load.select(F.count(F.lit(1))).scalar()
    per_id = load.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    top = per_id.orderBy(F.desc("rows"), F.asc("id")).limit(k)
    w = Window.orderBy(F.desc("rows"), F.asc("id"))
    return top.select(
        F.row_number().over(w).alias("rank"),
        "id",
        "rows",
        (F.col("rows") / total).cast("double").alias("share"),
    )


TOP_IDS_BY_ROWS_SQL = f"""WITH {DATED_CTE},
c AS (SELECT id, count(*)::BIGINT AS rows FROM dated WHERE id IS NOT NULL GROUP BY id),
r AS (SELECT row_number() OVER (ORDER BY rows DESC, id ASC)::INT AS rank, id, rows,
             rows / (SELECT count(*) FROM dated) AS share FROM c)
SELECT * FROM r WHERE rank <= 10"""


def state_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Records whose checked region differs from the unchecked one used for grouping."""
    load = common.load(spark, root)
    return (
        load.where(~F.col("state").eqNullSafe(F.col("state_province")))
        .groupBy("country", "state_province", "state")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


STATE_MISMATCH_REPORT_SQL = f"""WITH {DATED_CTE}
SELECT country, state_province, state, count(*)::BIGINT AS rows
FROM dated WHERE state IS DISTINCT FROM state_province GROUP BY ALL"""


def volume_drop_alerts(spark: SparkSession, root: str, drop: float = 0.1) -> DataFrame:
    """Dates on which a country's record count fell by more than ``drop`` against the previous date."""
    load = common.load(spark, root)
    counts = load.groupBy("snapshot_date", "country").agg(F.count(F.lit(1)).alias("rows"))
    nb = F.broadcast(H.date_neighbours(load.select("snapshot_date")))
    prev = (
        counts.join(nb, on="snapshot_date")
        .where(F.col("next_date").isNotNull())
        .select(F.col("next_date").alias("d"), F.col("country").alias("c"), F.col("rows").alias("previous_rows"))
    )
    cur = counts.select(
        F.col("snapshot_date").alias("d2"), F.col("country").alias("c2"), F.col("rows").alias("cur_rows")
    )
    joined = prev.join(cur, (prev["d"] == cur["d2"]) & prev["c"].eqNullSafe(cur["c2"]), "left").select(
        F.col("d").alias("snapshot_date"),
        F.col("c").alias("country"),
        F.coalesce("cur_rows", F.lit(0)).alias("rows"),
        "previous_rows",
    )
    # Exact decimal arithmetic: 0.9 times a count must not round.
    keep = F.lit(f"{1.0 - drop:.6f}").cast("decimal(10,6)")
    return joined.where((F.col("previous_rows") > 0) & (F.col("rows") < F.col("previous_rows") * keep))


VOLUME_DROP_ALERTS_SQL = f"""WITH {DATED_CTE},
c AS (SELECT snapshot_date, country, count(*) AS rows FROM dated GROUP BY ALL),
ds AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next FROM (SELECT DISTINCT snapshot_date FROM dated)),
p AS (SELECT ds.next AS snapshot_date, c.country, c.rows AS previous_rows FROM c JOIN ds USING (snapshot_date) WHERE ds.next IS NOT NULL)
SELECT p.snapshot_date, p.country, coalesce(c.rows, 0)::BIGINT AS rows, p.previous_rows::BIGINT AS previous_rows
FROM p LEFT JOIN c ON c.snapshot_date = p.snapshot_date AND c.country IS NOT DISTINCT FROM p.country
WHERE p.previous_rows > 0 AND coalesce(c.rows, 0) < 0.9 * p.previous_rows"""
