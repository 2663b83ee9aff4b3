"""The published summary followed from run to run: why it changed, and its upkeep without recounting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopline import session
from hopline.operators import changes as C
from hopline.operators.snapshots import dated, file_dates
from hopline.plans.sql_fragments import DATED_CTE, IS_ERROR
from hopline.presets import SUMMARY_DIMENSIONS
from hopline.sinks.versions import VersionedTable

RESULT = ("previous", *C.CAUSES, "quantity")


def summary_change_causes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a published count, split into breweries added, removed, altered and excluded."""
    records = session.records(spark, root)
    found = C.causes(C.per_id(dated(records)), file_dates(records))
    before = Window.partitionBy(*SUMMARY_DIMENSIONS).orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("previous", F.coalesce(F.sum(C.total_change()).over(before), F.lit(0)))
    return found.withColumn("quantity", F.col("previous") + C.total_change()).select("run_date", *SUMMARY_DIMENSIONS, *RESULT)


class RunningSummary:
    """The published counts, kept up to date by each day's changes instead of recounted.

    One versioned table holds all that the next run needs: the ``counted`` rows of the last day per id, the
    ``excluded`` ids and the ``summary``. A run reads this and the new day's records, no older ones, and
    publishes all three together, so a run that fails is simply repeated.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path)

    def _part(self, kind: str) -> DataFrame | None:
        state = self.table.read()
        return None if state is None else state.where(F.col("kind") == kind).drop("kind")

    def counts(self) -> DataFrame | None:
        """The newest published summary, or None before the first run."""
        summary = self._part("summary")
        return None if summary is None else summary.select(*SUMMARY_DIMENSIONS, F.col("n").alias("quantity"))

    def last_run(self) -> date | None:
        counted = self._part("counted")
        return None if counted is None else counted.agg(F.max("snapshot_date")).first()[0]

    def advance(self, rows: DataFrame) -> DataFrame:
        """Take in the records of the next snapshot date; returns what changed, as ``summary_change_causes``.

        Records of dates up to the last run are refused.
        """
        days = sorted(r[0] for r in rows.select("snapshot_date").distinct().collect())
        last = self.last_run()
        if len(days) != 1 or (last and days[0] <= last):
            raise ValueError(f"expected the records of one date after {last}, got {days}")
        today = C.per_id(rows)
        columns = ["id", "snapshot_date", *SUMMARY_DIMENSIONS, "n"]
        counted, excluded, summary = today.limit(0).select(columns), today.limit(0).select("id"), today.limit(0).select(*SUMMARY_DIMENSIONS, "n")
        if last:
            counted, excluded, summary = (self._part(kind) for kind in ("counted", "excluded", "summary"))
        today = session.stored(today.join(excluded.select("id"), "id", "left_anti"), "day-per-id")
        both = counted.select(*columns, F.lit(False).alias("bad")).unionByName(today)
        found = session.stored(C.causes(both, [last, *days] if last else days).where(F.col("run_date") == F.lit(days[0])), "summary-changes")

        old = summary.select(*SUMMARY_DIMENSIONS, F.col("n").alias("previous"))
        steps = old.unionByName(found.select(*SUMMARY_DIMENSIONS, *C.CAUSES), allowMissingColumns=True)
        counts = steps.groupBy(*SUMMARY_DIMENSIONS).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("previous", *C.CAUSES)])
        counts = session.stored(counts.withColumn("quantity", F.col("previous") + C.total_change()), "summary-counts")
        newly = today.where("bad AND id IS NOT NULL").select("id").distinct()
        parts = {
            "counted": today.join(newly, "id", "left_anti").select(columns),
            "excluded": excluded.select("id").union(newly),
            "summary": counts.where("quantity > 0").select(*SUMMARY_DIMENSIONS, F.col("quantity").alias("n")),
        }
        state = None
        for kind, part in parts.items():
            part = part.withColumn("kind", F.lit(kind))
            state = part if state is None else state.unionByName(part, allowMissingColumns=True)
        self.table.publish(state, partition_by=["kind"])
        changed = counts.where(" OR ".join(f"{c} != 0" for c in C.CAUSES))
        return changed.select(F.lit(days[0]).alias("run_date"), *SUMMARY_DIMENSIONS, *RESULT)


SUMMARY_CHANGE_CAUSES_SQL = f"""WITH {DATED_CTE},
runs AS (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p FROM (SELECT DISTINCT snapshot_date FROM dated)),
bad AS (SELECT id, min(snapshot_date) AS since FROM dated WHERE {IS_ERROR} AND id IS NOT NULL GROUP BY 1),
seen AS (SELECT DISTINCT id, snapshot_date AS d FROM dated),
c AS (SELECT r.id, snapshot_date AS d, brewery_type, country, state, count(*) AS n
      FROM dated r LEFT JOIN bad ON bad.id = r.id WHERE since IS NULL OR snapshot_date < since GROUP BY ALL),
e AS (SELECT id, d, brewery_type, country, state, n FROM c
      UNION ALL SELECT id, runs.d, brewery_type, country, state, -n FROM c JOIN runs ON runs.p = c.d),
i AS (SELECT e.id, e.d, runs.p, brewery_type, country, state, sum(n) AS n FROM e JOIN runs ON runs.d = e.d GROUP BY ALL),
w AS (SELECT i.*, CASE WHEN bad.since = i.d THEN 'excluded'
        WHEN NOT EXISTS (SELECT 1 FROM seen s WHERE s.id IS NOT DISTINCT FROM i.id AND s.d = i.p) THEN 'added'
        WHEN NOT EXISTS (SELECT 1 FROM seen s WHERE s.id IS NOT DISTINCT FROM i.id AND s.d = i.d) THEN 'removed'
        ELSE 'altered' END AS cause FROM i LEFT JOIN bad ON bad.id = i.id),
g AS (SELECT d AS run_date, brewery_type, country, state, coalesce(sum(n) FILTER (cause = 'added'), 0)::BIGINT AS added,
        coalesce(sum(n) FILTER (cause = 'removed'), 0)::BIGINT AS removed, coalesce(sum(n) FILTER (cause = 'altered'), 0)::BIGINT AS altered,
        coalesce(sum(n) FILTER (cause = 'excluded'), 0)::BIGINT AS excluded FROM w GROUP BY ALL),
q AS (SELECT *, sum(added + removed + altered + excluded) OVER (PARTITION BY brewery_type, country, state ORDER BY run_date)::BIGINT AS quantity FROM g)
SELECT run_date, brewery_type, country, state, quantity - added - removed - altered - excluded AS previous,
       added, removed, altered, excluded, quantity FROM q WHERE added != 0 OR removed != 0 OR altered != 0 OR excluded != 0"""
