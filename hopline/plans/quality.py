"""Reports on validation: which records fail which rules, and how feed quality develops.

Validation is a projection (no shuffle); each report then aggregates. Reports that break
failures down per field first aggregate per ``(field_status, status, ...)`` and only then split
the field lists, so the split runs once per distinct list rather than once per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline import session
from hopline.functions.numbers import lenient_double, reads_as_double
from hopline.operators.quality import (
    ERROR,
    PRESET_RULES,
    WARNING,
    findings,
    missing_count,
    rules_from_table,
    validate,
)
from hopline.plans import common
from hopline.plans.sql_fragments import (
    DATED_CTE,
    FIELD_STATUS,
    LAT_BAD,
    LON_BAD,
    NEWEST_CTE,
    PHONE_BAD,
    POSTAL_BAD,
    RECORD_COLUMNS,
    STATUS,
)
from hopline.presets import (
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    RECORD_FIELDS,
    REQUIRED_FIELDS,
)

_VALIDATED_CTE = f"v AS (SELECT *, {FIELD_STATUS} AS field_status, {STATUS} AS status FROM dated)"


def quality_findings(spark: SparkSession, root: str) -> DataFrame:
    """Flagged records of the load: the record fields plus ``field_status`` and ``status``."""
    load = common.load(spark, root).select(*RECORD_FIELDS)
    return findings(load)


QUALITY_FINDINGS_SQL = f"""WITH {DATED_CTE}, {_VALIDATED_CTE}
SELECT {RECORD_COLUMNS}, field_status, status FROM v WHERE status IS NOT NULL"""


def severity_filter(spark: SparkSession, root: str) -> DataFrame:
    """Ids and failed fields of the error findings; the input of the summary's exclusion."""
    return quality_findings(spark, root).where(F.col("status") == ERROR).select("id", "field_status")


SEVERITY_FILTER_SQL = f"""WITH {DATED_CTE}, {_VALIDATED_CTE}
SELECT id, field_status FROM v WHERE status = 'error'"""


def required_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per required field: rows where it is NULL and rows where it is the empty string."""
    load = common.load(spark, root)
    aggs = []
    for f in REQUIRED_FIELDS:
        aggs.append(F.count(F.when(F.col(f).isNull(), 1)).alias(f"{f}__null"))
        aggs.append(F.count(F.when(F.col(f) == "", 1)).alias(f"{f}__empty"))
    wide = load.agg(*aggs)
    pairs = ", ".join(f"'{f}', `{f}__null`, `{f}__empty`" for f in REQUIRED_FIELDS)
    return wide.selectExpr(f"stack({len(REQUIRED_FIELDS)}, {pairs}) AS (field, null_rows, empty_rows)")


REQUIRED_FIELDS_SQL = f"""WITH {DATED_CTE}
SELECT f.field,
       (SELECT count(*) FROM dated WHERE CASE f.field
          WHEN 'id' THEN id IS NULL WHEN 'name' THEN name IS NULL WHEN 'brewery_type' THEN brewery_type IS NULL
          WHEN 'address_1' THEN address_1 IS NULL WHEN 'city' THEN city IS NULL
          WHEN 'state_province' THEN state_province IS NULL WHEN 'postal_code' THEN postal_code IS NULL
          ELSE country IS NULL END)::BIGINT AS null_rows,
       (SELECT count(*) FROM dated WHERE CASE f.field
          WHEN 'id' THEN id = '' WHEN 'name' THEN name = '' WHEN 'brewery_type' THEN brewery_type = ''
          WHEN 'address_1' THEN address_1 = '' WHEN 'city' THEN city = ''
          WHEN 'state_province' THEN state_province = '' WHEN 'postal_code' THEN postal_code = ''
          ELSE country = '' END)::BIGINT AS empty_rows
FROM (VALUES ('id'), ('name'), ('brewery_type'), ('address_1'), ('city'), ('state_province'),
             ('postal_code'), ('country')) AS f(field)"""


def missing_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many records miss 0, 1, ... 8 required fields."""
    load = common.load(spark, root)
    return load.groupBy(missing_count().alias("missing")).agg(F.count(F.lit(1)).alias("rows"))


MISSING_COUNT_SQL = f"""WITH {DATED_CTE}
SELECT ((id IS NULL)::INT + (name IS NULL)::INT + (brewery_type IS NULL)::INT + (address_1 IS NULL)::INT
      + (city IS NULL)::INT + (state_province IS NULL)::INT + (postal_code IS NULL)::INT
      + (country IS NULL)::INT)::INT AS missing, count(*)::BIGINT AS rows
FROM dated GROUP BY 1"""


def _failing_values(spark: SparkSession, root: str, field: str) -> DataFrame:
    rule_fails = [r.fails() for r in PRESET_RULES if r.field == field and r.kind != "not_null"]
    cond = rule_fails[0]
    for c in rule_fails[1:]:
        cond = cond | c
    load = common.load(spark, root).select(field)
    return load.where(cond).groupBy(field).agg(F.count(F.lit(1)).alias("rows"))


def postal_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Postal codes that are not only digits and hyphens, with how many records carry each."""
    return _failing_values(spark, root, "postal_code")


POSTAL_PATTERN_SQL = f"""WITH {DATED_CTE}
SELECT postal_code, count(*)::BIGINT AS rows FROM dated WHERE {POSTAL_BAD} GROUP BY 1"""


def phone_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Phone values that are not only digits, with how many records carry each."""
    return _failing_values(spark, root, "phone")


PHONE_PATTERN_SQL = f"""WITH {DATED_CTE}
SELECT phone, count(*)::BIGINT AS rows FROM dated WHERE {PHONE_BAD} GROUP BY 1"""


def longitude_range(spark: SparkSession, root: str) -> DataFrame:
    """Longitude texts that read as NaN or a value outside [-180, 180], with their counts."""
    return _failing_values(spark, root, "longitude")


LONGITUDE_RANGE_SQL = f"""WITH {DATED_CTE}
SELECT longitude, count(*)::BIGINT AS rows FROM dated WHERE {LON_BAD} GROUP BY 1"""


def latitude_range(spark: SparkSession, root: str) -> DataFrame:
    """Latitude texts that read as NaN or a value outside [-90, 90], with their counts."""
    return _failing_values(spark, root, "latitude")


LATITUDE_RANGE_SQL = f"""WITH {DATED_CTE}
SELECT latitude, count(*)::BIGINT AS rows FROM dated WHERE {LAT_BAD} GROUP BY 1"""


def failed_fields(spark: SparkSession, root: str) -> DataFrame:
    """How many records carry each distinct non-empty list of failed fields."""
    v = validate(common.load(spark, root))
    return v.where(F.col("field_status") != "").groupBy("field_status").agg(F.count(F.lit(1)).alias("rows"))


FAILED_FIELDS_SQL = f"""WITH {DATED_CTE}, {_VALIDATED_CTE}
SELECT field_status, count(*)::BIGINT AS rows FROM v WHERE field_status <> '' GROUP BY 1"""


def severity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per status: error, warning, and NULL for clean records."""
    v = validate(common.load(spark, root))
    return v.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


SEVERITY_SQL = f"""WITH {DATED_CTE}, {_VALIDATED_CTE}
SELECT status, count(*)::BIGINT AS rows FROM v GROUP BY 1"""


def rule_table_validation(spark: SparkSession, root: str) -> DataFrame:
    """Flagged records per failed-field list and status under the rule table's active rules."""
    rules = rules_from_table(session.quality_rules(spark, root))
    v = validate(common.load(spark, root), rules)
    return (
        v.where(F.col("status").isNotNull())
        .groupBy("field_status", "status")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _status_split(df: DataFrame, *keys: str) -> DataFrame:
    v = validate(df)
    return v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("status") == ERROR, 1)).alias("errors"),
        F.count(F.when(F.col("status") == WARNING, 1)).alias("warnings"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("clean"),
    )


_STATUS_SPLIT_SQL = """count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE status = 'error')::BIGINT AS errors,
       count(*) FILTER (WHERE status = 'warning')::BIGINT AS warnings,
       count(*) FILTER (WHERE status IS NULL)::BIGINT AS clean"""


def findings_by_field(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot date and field: records failing the field, and how many of them are errors."""
    v = validate(common.load(spark, root))
    per_list = (
        v.where(F.col("field_status") != "")
        .groupBy("snapshot_date", "field_status", "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_field = per_list.withColumn("field", F.explode(F.split("field_status", ", ")))
    return per_field.groupBy("snapshot_date", "field").agg(
        F.sum("n").cast("long").alias("failed_rows"),
        F.coalesce(F.sum(F.when(F.col("status") == ERROR, F.col("n"))), F.lit(0)).cast("long").alias("error_rows"),
    )


FINDINGS_BY_FIELD_SQL = f"""WITH {DATED_CTE}, {_VALIDATED_CTE},
f AS (SELECT snapshot_date, status, unnest(string_split(field_status, ', ')) AS field FROM v WHERE field_status <> '')
SELECT snapshot_date, field, count(*)::BIGINT AS failed_rows,
       count(*) FILTER (WHERE status = 'error')::BIGINT AS error_rows
FROM f GROUP BY ALL"""


def daily_quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot date: records, errors, warnings and clean records."""
    return _status_split(common.load(spark, root), "snapshot_date")


DAILY_QUALITY_TREND_SQL = f"""WITH {DATED_CTE}, {_VALIDATED_CTE}
SELECT snapshot_date, {_STATUS_SPLIT_SQL} FROM v GROUP BY 1"""


def errors_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per dated landed file: records, errors, warnings and clean records."""
    return _status_split(common.load(spark, root), "file_name")


ERRORS_BY_FILE_SQL = f"""WITH {DATED_CTE}, {_VALIDATED_CTE}
SELECT file_name, {_STATUS_SPLIT_SQL} FROM v GROUP BY 1"""


def error_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country of the newest snapshot: error and warning counts and shares."""
    split = _status_split(common.newest(spark, root), "country")
    return split.select(
        "country",
        "rows",
        "errors",
        "warnings",
        (F.col("errors") / F.col("rows")).alias("error_share"),
        (F.col("warnings") / F.col("rows")).alias("warning_share"),
    )


ERROR_RATE_BY_COUNTRY_SQL = f"""WITH {DATED_CTE}, {NEWEST_CTE},
v AS (SELECT *, {STATUS} AS status FROM newest)
SELECT country, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE status = 'error')::BIGINT AS errors,
       count(*) FILTER (WHERE status = 'warning')::BIGINT AS warnings,
       count(*) FILTER (WHERE status = 'error') / count(*) AS error_share,
       count(*) FILTER (WHERE status = 'warning') / count(*) AS warning_share
FROM v GROUP BY 1"""


def coordinate_kinds(values: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Classify coordinate texts as null, empty, unreadable, nan, out_of_range or valid.

    ``values`` has one column per coordinate named in ``ranges``; the result has one row per
    coordinate and kind that occurs, with a count.
    """
    names = list(ranges)
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    long = values.selectExpr(f"stack({len(names)}, {pairs}) AS (coordinate, text)")
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    for n in names:
        lo = F.when(F.col("coordinate") == n, F.lit(float(ranges[n][0]))).otherwise(lo)
        hi = F.when(F.col("coordinate") == n, F.lit(float(ranges[n][1]))).otherwise(hi)
    text = F.col("text")
    v = lenient_double(text)
    kind = (
        F.when(text.isNull(), "null")
        .when(text.rlike(r"^\s*$"), "empty")
        .when(~reads_as_double(text) | v.isNull(), "unreadable")
        .when(F.isnan(v), "nan")
        .when((v < lo) | (v > hi), "out_of_range")
        .otherwise("valid")
    )
    return long.groupBy("coordinate", kind.alias("kind")).agg(F.count(F.lit(1)).alias("rows"))


def coordinate_parse_report(spark: SparkSession, root: str) -> DataFrame:
    """How many longitude and latitude texts fall in each parse kind."""
    load = common.load(spark, root).select("longitude", "latitude")
    return coordinate_kinds(load, {"longitude": LONGITUDE_RANGE, "latitude": LATITUDE_RANGE})


def _kind_sql(col: str, lo: int, hi: int) -> str:
    num = r"\s*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*"
    v = f"TRY_CAST(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)"
    return (
        f"CASE WHEN {col} IS NULL THEN 'null' WHEN regexp_full_match({col}, '\\s*') THEN 'empty' "
        f"WHEN NOT regexp_full_match({col}, '{num}') OR {v} IS NULL THEN 'unreadable' "
        f"WHEN isnan({v}) THEN 'nan' WHEN {v} < {lo} OR {v} > {hi} THEN 'out_of_range' ELSE 'valid' END"
    )


COORDINATE_PARSE_REPORT_SQL = f"""WITH {DATED_CTE},
k AS (SELECT 'longitude' AS coordinate, {_kind_sql('longitude', -180, 180)} AS kind FROM dated
      UNION ALL SELECT 'latitude', {_kind_sql('latitude', -90, 90)} FROM dated)
SELECT coordinate, kind, count(*)::BIGINT AS rows FROM k GROUP BY ALL"""


def findings_of_load_after(spark: SparkSession, root: str, mark: str = "2024-09-20") -> DataFrame:
    """Flagged records of the load after ``mark`` per snapshot date, failed fields and status."""
    load = common.load(spark, root).where(F.col("snapshot_date") > F.lit(mark).cast("date"))
    return (
        findings(load)
        .groupBy("snapshot_date", "field_status", "status")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


QUALITY_FINDINGS_CURRENT_LOAD_SQL = f"""WITH {DATED_CTE}, {_VALIDATED_CTE}
SELECT snapshot_date, field_status, status, count(*)::BIGINT AS rows
FROM v WHERE status IS NOT NULL AND snapshot_date > DATE '2024-09-20' GROUP BY ALL"""
