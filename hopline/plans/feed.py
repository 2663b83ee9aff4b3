"""Reports on one paged fetch of the feed: its records, rejected responses, completeness and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline import session
from hopline.operators import feed as FD
from hopline.operators import history as H
from hopline.plans import common
from hopline.plans.sql_fragments import DATED_CTE, NEWEST_CTE, RECORD_COLUMNS
from hopline.presets import RECORD_FIELDS

FETCH_DAY = "2024-10-01"


def fetched_records(spark: SparkSession, root: str, day: str = FETCH_DAY) -> DataFrame:
    """The records a fetch yields for its day: one row per element of each page's kept response."""
    recs = FD.records(session.api_pages(spark, root))
    return recs.select(F.lit(day).cast("date").alias("snapshot_date"), "url", *RECORD_FIELDS)


def _kept_sql(require_objects: bool) -> str:
    objects = (
        " AND coalesce(CASE WHEN jt = 'ARRAY' THEN"
        " list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')) END, true)"
        if require_objects
        else ""
    )
    return f"""t AS (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) END AS jt FROM api_pages),
u AS (SELECT *, status_code = 200 AND coalesce(jt = 'ARRAY', false){objects} AS usable FROM t),
k AS (SELECT * FROM u WHERE usable QUALIFY row_number() OVER (PARTITION BY url ORDER BY requested_at DESC, request_id DESC) = 1),
e AS (SELECT k.url, k.page, je.key::INT AS position, je.value AS elem FROM k, json_each(k.body) je)"""


FIELDS_FROM_ELEM = ", ".join(f"elem->>'$.{f}' AS {f}" for f in RECORD_FIELDS)

# The elements ``e`` of each page's latest usable response.
FETCHED_CTES = _kept_sql(True)

BRONZE_INGEST_SQL = f"""WITH {FETCHED_CTES}
SELECT DATE '2024-10-01' AS snapshot_date, url, {FIELDS_FROM_ELEM} FROM e"""


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Responses that must not become data, with the reason and whether the page recovered."""
    return FD.quarantine(session.api_pages(spark, root))


API_PAYLOAD_QUARANTINE_SQL = f"""WITH {_kept_sql(False)}
SELECT u.request_id, u.url,
       CASE WHEN u.status_code <> 200 THEN 'http_status'
            WHEN u.jt IS NULL THEN 'not_json'
            WHEN u.jt <> 'ARRAY' THEN 'not_array' ELSE 'duplicate' END AS reason,
       u.url IN (SELECT url FROM k) AS recovered
FROM u WHERE u.request_id NOT IN (SELECT request_id FROM k)"""


def page_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each paged sequence was fetched completely."""
    return FD.completeness(session.api_pages(spark, root))


PAGE_COMPLETENESS_CHECK_SQL = r"""WITH t AS (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) END AS jt FROM api_pages),
u AS (
  SELECT regexp_replace(regexp_replace(url, '([?&])page=[^&]*(&|$)', '\1'), '[?&]$', '') AS sequence, page,
         status_code = 200 AND coalesce(jt = 'ARRAY', false) AS usable,
         CASE WHEN jt = 'ARRAY' THEN json_array_length(body) END AS n
  FROM t),
p AS (SELECT sequence, page, bool_or(usable) AS usable, bool_or(usable AND n > 0) AS nonempty,
             bool_or(usable AND n = 0) AS empty FROM u GROUP BY ALL),
s AS (SELECT sequence, count(*)::BIGINT AS pages_requested, count(*) FILTER (WHERE usable)::BIGINT AS pages_usable,
             coalesce(max(page) FILTER (WHERE nonempty), 0)::INT AS last_page,
             max(page) FILTER (WHERE empty) AS last_empty FROM p GROUP BY ALL)
SELECT sequence, pages_requested, pages_usable, last_page,
       (last_page - (SELECT count(*) FROM p WHERE p.sequence = s.sequence AND usable AND page BETWEEN 1 AND s.last_page))::BIGINT
         AS missing_pages,
       coalesce(last_empty > last_page, false) AS empty_tail,
       (last_page - (SELECT count(*) FROM p WHERE p.sequence = s.sequence AND usable AND page BETWEEN 1 AND s.last_page)) = 0
         AND coalesce(last_empty > last_page, false) AS complete
FROM s"""


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Keys and value kinds the feed sends, against the declared record fields."""
    return FD.key_profile(session.api_pages(spark, root))


def rest_json_source(spark: SparkSession, root: str) -> DataFrame:
    """Raw record texts of each page's kept response: ``url, page, position, record``.

    The responses table stands for what the endpoint answers; a live endpoint is read with
    ``hopline.sources.rest`` into the same response columns.
    """
    return FD.split_records(session.api_pages(spark, root))


def json_multiline_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every status-200 body read as one JSON document with the declared record schema."""
    pages = session.api_pages(spark, root).where(F.col("status_code") == 200)
    return FD.scan_payloads(pages)


def fetch_vs_last_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Breweries added, removed or changed between the newest landed snapshot and a new fetch."""
    a = H.with_fingerprint(common.newest(spark, root).where(F.col("id").isNotNull()))
    b = H.with_fingerprint(fetched_records(spark, root).where(F.col("id").isNotNull()))
    return H.set_changes(a, b)


FETCH_VS_LAST_SNAPSHOT_DIFF_SQL = f"""WITH {DATED_CTE}, {NEWEST_CTE}, {_kept_sql(True)},
a AS (SELECT {RECORD_COLUMNS} FROM newest),
b AS (SELECT {FIELDS_FROM_ELEM} FROM e),
sa AS (SELECT DISTINCT * FROM a WHERE id IS NOT NULL),
sb AS (SELECT DISTINCT * FROM b WHERE id IS NOT NULL),
diff AS (SELECT id FROM ((SELECT * FROM sa EXCEPT SELECT * FROM sb) UNION ALL (SELECT * FROM sb EXCEPT SELECT * FROM sa)))
SELECT id, CASE WHEN id NOT IN (SELECT id FROM sa) THEN 'added'
                WHEN id NOT IN (SELECT id FROM sb) THEN 'removed' ELSE 'changed' END AS change
FROM (SELECT DISTINCT id FROM diff)"""
