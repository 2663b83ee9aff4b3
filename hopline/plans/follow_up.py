"""Reports that someone acts on: issues to repair, summaries to republish, listings to merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopline import session
from hopline.functions.text import normalized_id
from hopline.operators import feed as FD
from hopline.operators import quality as Q
from hopline.plans import common
from hopline.plans.feed import FETCHED_CTES, FIELDS_FROM_ELEM
from hopline.plans.sql_fragments import DATED_CTE, IS_ERROR, LAT_BAD, LON_BAD, PHONE_BAD, POSTAL_BAD
from hopline.presets import FIELD_STATUS_ORDER, SUMMARY_DIMENSIONS

ADDRESS_FIELDS = ("address_1", "city", "state_province", "country")


def quality_issue_register(spark: SparkSession, root: str) -> DataFrame:
    """Every quality issue of every brewery, from the snapshot that first shows it to its repair.

    An issue lasts over the dates that list the brewery and on which some row of it fails the
    field; dates without the brewery do not interrupt it. Rows are first reduced to one per id and
    date, so a brewery contributes at most one row per calendar day to the ordered steps.
    """
    fields = [f for f in FIELD_STATUS_ORDER if f != "id"]
    fails = {f: Q.any_of(r.fails() for r in Q.PRESET_RULES if r.field == f) for f in fields}
    by_day = common.load(spark, root).where("id IS NOT NULL").groupBy("id", "snapshot_date").agg(
        *[F.max(fails[f]).alias(f"fails_{f}") for f in fields],
        *[F.max(F.col(f).isNull() & fails[f]).alias(f"gone_{f}") for f in fields],
    )
    of_id = Window.partitionBy("id").orderBy("snapshot_date")
    states = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"fails_{f}").alias("fails"), F.col(f"gone_{f}").alias("gone")) for f in fields])
    failing = by_day.select(
        "id",
        "snapshot_date",
        F.row_number().over(of_id).alias("listing"),
        F.lead("snapshot_date").over(of_id).alias("next_date"),
        F.filter(states, lambda s: s["fails"]).alias("states"),
    ).select("id", "snapshot_date", "listing", "next_date", F.inline("states"))
    run = F.col("listing") - F.row_number().over(Window.partitionBy("id", "field").orderBy("snapshot_date"))
    return (
        failing.withColumn("run", run)
        .groupBy("id", "field", "run")
        .agg(
            F.min("snapshot_date").alias("opened_on"),
            F.max("snapshot_date").alias("last_seen_on"),
            F.when(F.max("gone"), Q.ERROR).otherwise(Q.WARNING).alias("severity"),
            F.max_by("next_date", "snapshot_date").alias("repaired_on"),
        )
        .drop("run")
    )


_FIELD_FAILS = {
    "postal_code": f"(postal_code IS NULL OR {POSTAL_BAD})", "phone": PHONE_BAD, "longitude": LON_BAD, "latitude": LAT_BAD,
}
_STATES = ", ".join(
    f"{{'field': '{f}', 'fails': coalesce({_FIELD_FAILS.get(f, f + ' IS NULL')}, false), 'gone': {f} IS NULL}}"
    for f in FIELD_STATUS_ORDER
    if f != "id"
)
QUALITY_ISSUE_REGISTER_SQL = f"""WITH {DATED_CTE},
l AS (SELECT id, snapshot_date, row_number() OVER w AS listing, lead(snapshot_date) OVER w AS next_date
      FROM (SELECT DISTINCT id, snapshot_date FROM dated WHERE id IS NOT NULL) WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)),
s AS (SELECT id, snapshot_date, unnest([{_STATES}]) AS s FROM dated WHERE id IS NOT NULL),
f AS (SELECT id, snapshot_date, s.field AS field, bool_or(s.gone) AS gone FROM s WHERE s.fails GROUP BY ALL),
r AS (SELECT *, listing - row_number() OVER (PARTITION BY id, field ORDER BY snapshot_date) AS run FROM f JOIN l USING (id, snapshot_date))
SELECT id, field, min(snapshot_date) AS opened_on, max(snapshot_date) AS last_seen_on,
       CASE WHEN bool_or(gone) THEN 'error' ELSE 'warning' END AS severity,
       CASE WHEN bool_or(next_date IS NULL) THEN NULL ELSE max(next_date) END AS repaired_on
FROM r GROUP BY id, field, run"""


def restated_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Counts of daily summaries that files landing after their date have made wrong.

    ``published`` counts the files that landed in time, ``corrected`` all files of the date. Rows of
    dates without late files are left out before anything is counted.
    """
    load = common.load(spark, root)
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros(F.min("landed_at")) / 86_400_000_000).cast("int"))
    files = load.groupBy("file_name", "snapshot_date").agg(utc_day.alias("landed_on")).select(
        "file_name", "snapshot_date", (F.col("landed_on") <= F.col("snapshot_date")).alias("on_time")
    )
    # Stored, the few files are known to be small before the join, so the records stay where they are.
    files = session.stored(files, "file-arrivals")
    late = files.where(~F.col("on_time")).select("snapshot_date").distinct()
    rows = load.join(files.join(late, "snapshot_date", "left_semi").select("file_name", "on_time"), "file_name")

    # One row per date, id and group, with its counts and whether the id has an error in either view.
    grouped = rows.groupBy("snapshot_date", "id", *SUMMARY_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("on_time").alias("n_on_time"),
        F.max(Q.is_error()).alias("bad"),
        F.max(Q.is_error() & F.col("on_time")).alias("bad_on_time"),
    )
    bad = grouped.where("bad AND id IS NOT NULL").groupBy("snapshot_date", "id").agg(F.max("bad_on_time").alias("excluded_on_time"))
    joined = grouped.drop("bad", "bad_on_time").join(bad, ["snapshot_date", "id"], "left")
    counts = joined.groupBy("snapshot_date", *SUMMARY_DIMENSIONS).agg(
        F.sum(F.when(F.coalesce("excluded_on_time", F.lit(False)), 0).otherwise(F.col("n_on_time"))).alias("published"),
        F.sum(F.when(F.col("excluded_on_time").isNotNull(), 0).otherwise(F.col("n"))).alias("corrected"),
    )
    return counts.where("published != corrected")


def _summary_sql(rows: str, published: str, corrected: str) -> str:
    return f"""SELECT snapshot_date, brewery_type, country, state, {published} AS published, {corrected} AS corrected FROM {rows} r
WHERE NOT EXISTS (SELECT 1 FROM {rows} b WHERE b.snapshot_date = r.snapshot_date AND b.id = r.id AND {IS_ERROR})"""


RESTATED_SUMMARIES_SQL = f"""WITH {DATED_CTE},
f AS (SELECT file_name, min(landed_at)::DATE <= snapshot_date AS on_time FROM dated GROUP BY file_name, snapshot_date),
early AS (SELECT dated.* FROM dated JOIN f USING (file_name) WHERE on_time),
c AS ({_summary_sql("early", "1", "0")} UNION ALL {_summary_sql("dated", "0", "1")})
SELECT snapshot_date, brewery_type, country, state, sum(published)::BIGINT AS published, sum(corrected)::BIGINT AS corrected
FROM c GROUP BY ALL HAVING sum(published) <> sum(corrected)"""


def new_listing_matches(spark: SparkSession, root: str) -> DataFrame:
    """Known breweries at the address of a brewery that a new fetch lists under an unknown id.

    ``still_listed`` tells a doubled entry (the known id is fetched too) from a renamed one. Ids and
    addresses are compared without surrounding white space and case.
    """

    def listings(records: DataFrame) -> DataFrame:
        keys = [normalized_id(c).alias(c) for c in ("id", *ADDRESS_FIELDS)]
        return records.select(*keys).where("id != ''").distinct()

    def placed(rows: DataFrame) -> DataFrame:
        return rows.where(" AND ".join(f"{c} != ''" for c in ADDRESS_FIELDS))

    fetched = session.stored(listings(FD.records(session.api_pages(spark, root))), "fetched-listings")
    known = listings(common.load(spark, root))
    fetched_ids = fetched.select(F.col("id").alias("known_id")).distinct().withColumn("listed", F.lit(True))
    unknown = placed(fetched).join(known.select("id"), "id", "left_anti").withColumnRenamed("id", "new_id")
    pairs = unknown.join(placed(known).withColumnRenamed("id", "known_id"), list(ADDRESS_FIELDS)).select("new_id", "known_id").distinct()
    return pairs.join(fetched_ids, "known_id", "left").select(
        "new_id", "known_id", F.coalesce("listed", F.lit(False)).alias("still_listed")
    )


_KEYS = ", ".join(rf"lower(regexp_replace({c}, '^\s+|\s+$', '', 'g')) AS {c}" for c in ("id", *ADDRESS_FIELDS))
_SAME_ADDRESS = " AND ".join(f"f.{c} = h.{c} AND f.{c} <> ''" for c in ADDRESS_FIELDS)
NEW_LISTING_MATCHES_SQL = f"""WITH {DATED_CTE}, {FETCHED_CTES},
r AS (SELECT {FIELDS_FROM_ELEM} FROM e),
f AS (SELECT DISTINCT {_KEYS} FROM r), h AS (SELECT DISTINCT {_KEYS} FROM dated)
SELECT DISTINCT f.id AS new_id, h.id AS known_id, h.id IN (SELECT id FROM f WHERE id IS NOT NULL) AS still_listed
FROM f JOIN h ON {_SAME_ADDRESS}
WHERE f.id <> '' AND h.id <> '' AND f.id NOT IN (SELECT id FROM h WHERE id IS NOT NULL)"""
