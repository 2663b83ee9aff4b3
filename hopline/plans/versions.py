"""The record table as published after each day's landings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline import session
from hopline.operators.snapshots import dated
from hopline.plans.sql_fragments import DATED_CTE
from hopline.sinks.versions import VersionedTable


def landing_date(landed_at: str = "landed_at"):
    """The UTC date of a landing time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(landed_at) / 86_400_000_000).cast("int"))


def publish_landings(spark: SparkSession, root: str, table: VersionedTable) -> dict[int, object]:
    """One run per landing date: add the dated files that landed on it. Returns each version's date.

    The rows are sorted into landing dates once, so each run reads only its own.
    """
    records = dated(session.records(spark, root))
    files = records.groupBy("file_name").agg(landing_date(F.min("landed_at")).alias("landed_on"))
    waiting = session.new_workspace(spark, "landings")
    records.join(session.stored(files, "landed-files"), "file_name").hint("rebalance", "landed_on").write.partitionBy("landed_on").parquet(waiting)
    schema = records.schema.add("landed_on", "date")
    landed = spark.read.schema(schema).parquet(waiting)
    days = sorted(r[0] for r in landed.select("landed_on").distinct().collect())
    return {table.publish(landed.where(F.col("landed_on") == F.lit(day)).drop("landed_on"), append=True): day for day in days}


def record_table_versions(spark: SparkSession, root: str) -> DataFrame:
    """Publish the record table after each day's landings and describe every version as read back."""
    table = VersionedTable(spark, f"{session.new_workspace(spark, 'versions')}/records")
    published = publish_landings(spark, root, table)
    described = [
        table.read(version).agg(
            F.lit(version).cast("long").alias("version"),
            F.lit(day).alias("published_on"),
            F.max("snapshot_date").alias("newest_snapshot"),
            F.countDistinct("file_name").alias("files"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("id").alias("ids"),
        )
        for version, day in published.items()
    ]
    if not described:
        return spark.createDataFrame([], "version long, published_on date, newest_snapshot date, files long, rows long, ids long")
    return reduce(DataFrame.unionByName, described)


RECORD_TABLE_VERSIONS_SQL = f"""WITH {DATED_CTE},
f AS (SELECT file_name, CAST(timezone('UTC', min(landed_at)) AS DATE) AS landed_on FROM dated GROUP BY 1),
d AS (SELECT landed_on, row_number() OVER (ORDER BY landed_on)::BIGINT AS version FROM f GROUP BY 1)
SELECT d.version, d.landed_on AS published_on, max(r.snapshot_date) AS newest_snapshot,
       count(DISTINCT r.file_name)::BIGINT AS files, count(*)::BIGINT AS rows, count(DISTINCT r.id)::BIGINT AS ids
FROM d JOIN f ON f.landed_on <= d.landed_on JOIN dated r ON r.file_name = f.file_name GROUP BY ALL"""
