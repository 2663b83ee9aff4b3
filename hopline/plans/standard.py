"""The standardized record table: cleaned, typed records with one spelling per place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline import session
from hopline.functions.numbers import lenient_double, outside_range
from hopline.functions.text import nfc
from hopline.plans import common
from hopline.plans.sql_fragments import DATED_CTE
from hopline.plans.stages import Layout
from hopline.presets import LATITUDE_RANGE, LONGITUDE_RANGE, RECORD_FIELDS
from hopline.sinks.tables import read_table, write_table

PLACES = ("country", "state", "state_province")


def _cleaned(field: str):
    text = F.regexp_replace(nfc(field), r"^\s+|\s+$", "")
    if field in ("id", "brewery_type"):
        text = F.lower(text)
    elif field == "phone":
        text = F.regexp_replace(text, "[^0-9]", "")
    elif field in ("longitude", "latitude"):
        value = lenient_double(text)
        return F.when(~outside_range(value, *(LONGITUDE_RANGE if field == "longitude" else LATITUDE_RANGE)), value)
    return F.when(text != "", text)


def standardize(load: DataFrame) -> DataFrame:
    """The distinct cleaned records of each snapshot date.

    Text is in Unicode NFC without surrounding white space, empty text is NULL, coordinates are
    numbers, phones digits. Countries and states take their commonest spelling over all dates.
    Most records recur on every date, so each distinct one is cleaned once, with its dates beside it.
    """
    recurring = load.groupBy(*RECORD_FIELDS).agg(F.count(F.lit(1)).alias("n"), F.collect_set("snapshot_date").alias("dates"))
    clean = session.stored(recurring.select(*[_cleaned(f).alias(f) for f in RECORD_FIELDS], "n", "dates"), "cleaned-records")
    out = clean
    for place in PLACES:
        spelled = clean.where(F.col(place).isNotNull()).groupBy(place).agg(F.sum("n").alias("n"))
        usual = spelled.groupBy(F.lower(place).alias("key")).agg(F.min(F.struct(-F.col("n"), place))[place].alias("usual"))
        out = out.join(usual, F.lower(place) == F.col("key"), "left").withColumn(place, F.col("usual")).drop("key", "usual")
    # Records that are now equal are merged with their dates side by side: one row each, not one per date.
    merged = out.groupBy(*RECORD_FIELDS).agg(F.array_distinct(F.flatten(F.collect_list("dates"))).alias("dates"))
    return merged.select(F.explode("dates").alias("snapshot_date"), *RECORD_FIELDS)


def standardized_records(spark: SparkSession, root: str) -> DataFrame:
    """Publish the standardized table of all snapshots; the record table stays as loaded."""
    layout = Layout(session.new_workspace(spark, "standardized"))
    write_table(standardize(common.load(spark, root)), layout.standardized, partition_by=("snapshot_date",))
    return read_table(spark, layout.standardized).select("snapshot_date", *RECORD_FIELDS)


def _clean_sql(field: str) -> str:
    text = rf"regexp_replace(nfc_normalize({field}), '^\s+|\s+$', '', 'g')"
    if field in ("id", "brewery_type"):
        text = f"lower({text})"
    if field == "phone":
        text = f"regexp_replace({text}, '[^0-9]', '', 'g')"
    if field in ("longitude", "latitude"):
        limit = 180 if field == "longitude" else 90
        number = rf"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({text} AS DOUBLE) END"
        return f"CASE WHEN {number} BETWEEN -{limit} AND {limit} THEN {number} END AS {field}"
    return f"nullif({text}, '') AS {field}"


def _usual_sql(place: str) -> str:
    return f"""u_{place} AS (SELECT lower({place}) AS k, arg_min({place}, (-n, encode({place}))) AS usual
  FROM (SELECT {place}, count(*) AS n FROM c WHERE {place} IS NOT NULL GROUP BY 1) GROUP BY 1)"""


STANDARDIZED_RECORDS_SQL = f"""WITH {DATED_CTE},
c AS (SELECT snapshot_date, {", ".join(_clean_sql(f) for f in RECORD_FIELDS)} FROM dated),
{", ".join(_usual_sql(p) for p in PLACES)}
SELECT DISTINCT snapshot_date, {", ".join(f"u_{f}.usual AS {f}" if f in PLACES else f"c.{f}" for f in RECORD_FIELDS)}
FROM c {" ".join(f"LEFT JOIN u_{p} ON lower(c.{p}) = u_{p}.k" for p in PLACES)}"""
