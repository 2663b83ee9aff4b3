"""Ways to lose fewer records of the summary: repaired fields, and rules tried before they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopline import session
from hopline.operators import rule_trials
from hopline.operators.repairs import REPAIRABLE_FIELDS, repair
from hopline.plans import common
from hopline.plans.sql_fragments import DATED_CTE
from hopline.plans.stages import Layout, gold_stage, quality_stage
from hopline.presets import RECORD_FIELDS
from hopline.sinks.tables import read_table, write_table


def publish_repaired(load: DataFrame, layout: Layout) -> DataFrame:
    """Write the repaired records to a table of their own and publish the summary from them.

    The record table stays as loaded. Returns the repaired table.
    """
    write_table(repair(load), layout.repaired, partition_by=("snapshot_date",))
    repaired = read_table(load.sparkSession, layout.repaired)
    gold_stage(repaired, quality_stage(repaired, layout.findings), layout.gold)
    return repaired


def repaired_records(spark: SparkSession, root: str) -> DataFrame:
    """Every dated record, with missing required fields filled from the same brewery's other snapshots."""
    load = common.load(spark, root).select("snapshot_date", "file_name", *RECORD_FIELDS)
    repaired = publish_repaired(load, Layout(session.new_workspace(spark, "repaired")))
    return repaired.select(*load.columns, "repaired")


def rule_what_if(spark: SparkSession, root: str) -> DataFrame:
    """How many records the published summary would count with and without each validation rule."""
    return rule_trials.try_rules(common.load(spark, root), session.quality_rules(spark, root))


def _repair_sql(field: str) -> str:
    return f"""v_{field} AS (SELECT id, snapshot_date, min({field}) AS low, max({field}) AS high FROM dated
  WHERE regexp_matches({field}, '\\S') GROUP BY ALL),
k_{field} AS (SELECT g.id, g.snapshot_date, CASE WHEN n.low = n.high THEN n.low END AS value
  FROM (SELECT DISTINCT id, snapshot_date FROM dated WHERE {field} IS NULL) g, LATERAL (
    SELECT low, high FROM v_{field} v WHERE v.id = g.id
    ORDER BY v.snapshot_date > g.snapshot_date, abs(v.snapshot_date - g.snapshot_date) LIMIT 1) n)"""


_FILLED = ", ".join(f"coalesce(d.{f}, k_{f}.value) AS {f}" if f in REPAIRABLE_FIELDS else f"d.{f}" for f in RECORD_FIELDS)
_NAMES = ", ".join(f"CASE WHEN d.{f} IS NULL AND k_{f}.value IS NOT NULL THEN '{f}' END" for f in REPAIRABLE_FIELDS)
_JOINS = " ".join(f"LEFT JOIN k_{f} ON d.id = k_{f}.id AND d.snapshot_date = k_{f}.snapshot_date" for f in REPAIRABLE_FIELDS)
REPAIRED_RECORDS_SQL = f"""WITH {DATED_CTE}, {", ".join(map(_repair_sql, REPAIRABLE_FIELDS))}
SELECT d.snapshot_date, d.file_name, {_FILLED}, nullif(concat_ws(', ', {_NAMES}), '') AS repaired FROM dated d {_JOINS}"""
