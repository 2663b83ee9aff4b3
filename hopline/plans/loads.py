"""Loads and writes of the record table, each run in its own folder under the checkpoint root.

Every function takes a session and the folder of input tables, runs the stage functions against
a fresh workspace (``session.new_workspace``) and returns the result as a DataFrame. Loads are
returned as read back from the record table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline import session
from hopline.operators import feed as FD
from hopline.operators import state as ST
from hopline.operators import summary as S
from hopline.operators.quality import is_error
from hopline.operators.snapshots import dated, file_dates, newest_date, read_dates
from hopline.plans import common
from hopline.plans.sql_fragments import DATED_CTE, IS_ERROR, RECORD_COLUMNS
from hopline.plans.stages import SILVER_PARTITIONS, Layout, append_stage, bronze_stage, current_mark, gold_stage, quality_stage, silver_stage
from hopline.presets import LANDED_SCHEMA, RECORD_FIELDS, SUMMARY_DIMENSIONS
from hopline.sources.documents import read_day_documents
from hopline.sinks.tables import read_landed, read_table, stored_schema, write_table
from hopline.sinks.versions import VersionedTable

LANDED_COLUMNS = LANDED_SCHEMA.fieldNames()


def _layout(spark: SparkSession, label: str) -> Layout:
    return Layout(session.new_workspace(spark, label))


def bronze_ingest(spark: SparkSession, root: str, day: str = "2024-10-01") -> DataFrame:
    """Land one day's fetch as JSON Lines under its date, quarantine the rest, and read the day back."""
    layout = _layout(spark, "bronze")
    responses = session.api_pages(spark, root)
    bronze_stage(responses, layout, day)
    back = read_landed(spark, layout.bronze, stored_schema(spark, layout.bronze), on=day)
    return back.select("snapshot_date", "url", *RECORD_FIELDS)


def silver_full_reload(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Rebuild the record table from every dated landed file, whatever it held before."""
    layout = _layout(spark, "silver-full-reload")
    landed = common.load(spark, root)
    load = silver_stage(landed, layout.silver, run_ts, rerun=True)
    if load is None:
        load = landed.withColumn("created_on", F.lit(None).cast("timestamp"))
    return load.select(*LANDED_COLUMNS, "snapshot_date", "created_on")


def silver_append_load(spark: SparkSession, root: str) -> DataFrame:
    """Day-by-day incremental loads appending to the record table, from an empty table.

    One load per snapshot date in ascending order; each reads that date's files only and appends them
    if they are newer than the table's mark. Every load is a version of the table, so none is ever seen in
    part. The result is every load's rows, with each load's timestamp.
    """
    table = VersionedTable(spark, _layout(spark, "silver-append").silver)
    landed = common.load(spark, root)
    dates = sorted(file_dates(landed))
    for d in dates:
        append_stage(common.on(spark, root, d), table)
    if not dates:
        return landed.select(*LANDED_COLUMNS, "snapshot_date").withColumn("created_on", F.lit(None).cast("timestamp"))
    return table.read().select(*LANDED_COLUMNS, "snapshot_date", "created_on")


def empty_input_guard(spark: SparkSession, root: str, start_after: str = "2024-09-20") -> DataFrame:
    """A second incremental run with nothing new writes nothing and leaves the table as it was."""
    layout = _layout(spark, "empty-input-guard")
    landed = common.load(spark, root)
    first = silver_stage(common.after(spark, root, start_after), layout.silver)
    second = silver_stage(landed, layout.silver)
    if second is not None:
        raise RuntimeError("the run without new snapshots wrote to the record table")
    if first is None:
        return landed.where(F.lit(False)).select(*LANDED_COLUMNS, "snapshot_date")
    return first.select(*LANDED_COLUMNS, "snapshot_date")


def partitioned_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Write the load partitioned by country then state and count each partition as read back."""
    layout = _layout(spark, "partitioned-overwrite")
    write_table(common.load(spark, root), layout.silver, partition_by=("country", "state"))
    back = read_table(spark, layout.silver)
    return back.groupBy("country", "state").agg(F.count(F.lit(1)).alias("rows"))


def silver_partition_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and data files of each country and state partition of the record table."""
    layout = _layout(spark, "partition-sizes")
    write_table(common.load(spark, root), layout.silver, partition_by=SILVER_PARTITIONS)
    file = F.col("_metadata.file_path").alias("file")
    per_file = read_table(spark, layout.silver).groupBy(*SILVER_PARTITIONS, file).agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(*SILVER_PARTITIONS).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))


def processing_date_loads(spark: SparkSession, root: str) -> DataFrame:
    """When each dated file loads if runs start after the day of the last load, not its newest snapshot.

    One run per day on which files land. A file that lands after a run on or past its own date is
    never loaded; one dated ahead of the runs is loaded again. Each run reads only the dates it loads.
    """
    layout = _layout(spark, "processing-date")
    records = session.records(spark, root)
    landed_on = F.date_from_unix_date(F.floor(F.unix_micros(F.min("landed_at")) / 86_400_000_000).cast("int"))
    files = dated(records.groupBy("file_name").agg(landed_on.alias("landed_on")), date_col="file_date")
    files = session.stored(files, "landed-files")
    arrivals = [tuple(r) for r in files.select("landed_on", "file_date").distinct().collect()]  # pairs of calendar days

    log = f"{layout.root}/loaded_files"
    write_table(spark.createDataFrame([], "file_name string, loaded_on date"), log)
    for day in sorted({arrived for arrived, _ in arrivals}):
        mark = current_mark(spark, layout.silver, "created_on")
        dates = {file_date for arrived, file_date in arrivals if arrived <= day and file_date > mark}
        names = files.where(F.col("landed_on") <= F.lit(day)).select("file_name")
        rows = read_dates(records, sorted(dates)).join(names, "file_name", "left_semi")
        if silver_stage(rows, layout.silver, run_ts=day.isoformat(), mark=mark, partition_by=("snapshot_date",)) is not None:
            loaded = read_table(spark, layout.silver).select("file_name", F.col("created_on").cast("date").alias("loaded_on"))
            write_table(loaded.distinct(), log, mode="append")
    loads = read_table(spark, log).groupBy("file_name").agg(F.min("loaded_on").alias("first_loaded_on"), F.count(F.lit(1)).alias("loads"))
    return files.join(loads, "file_name", "left").select(
        "file_name", "file_date", "landed_on", "first_loaded_on", F.coalesce("loads", F.lit(0)).cast("long").alias("loads")
    )


def day_document_load(spark: SparkSession, landing: str) -> DataFrame:
    """Load a folder of day files, each one JSON array, into a new record table."""
    layout = _layout(spark, "documents")
    landed = read_day_documents(spark, landing)
    load = silver_stage(landed, layout.silver)
    if load is None:
        load = landed.withColumn("created_on", F.lit(None).cast("timestamp"))
    return load.select("file_name", *RECORD_FIELDS, "snapshot_date", "created_on")


def endpoint_to_landing(spark: SparkSession, root: str, day: str = "2024-10-01") -> DataFrame:
    """Walk the feeds of a paged endpoint to their ends, land the records, and report each page asked for."""
    layout = _layout(spark, "endpoint")
    responses = session.api_pages(spark, root)
    pages = FD.walk_pages(responses)
    bronze_stage(FD.received(responses, pages), layout, day)
    landed = read_landed(spark, layout.bronze, stored_schema(spark, layout.bronze), on=day)
    records = landed.groupBy("url").agg(F.count(F.lit(1)).alias("records"))
    return pages.join(records, "url", "left").select("url", "page", "attempts", "outcome", F.coalesce("records", F.lit(0)).alias("records"))


def schema_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Replace a stored table with a load of other fields; old columns stay as NULL."""
    layout = _layout(spark, "schema-evolution")
    first = common.newest(spark, root).select(*LANDED_COLUMNS)
    write_table(first, layout.silver)
    fields = tuple(RECORD_FIELDS) + ("updated_at",)
    second = FD.records(session.api_pages(spark, root), fields).select(*fields)
    write_table(second, layout.silver)
    return read_table(spark, layout.silver)


def relayout_bronze_history(spark: SparkSession, root: str) -> DataFrame:
    """Re-land every dated file's rows as JSON Lines partitioned by snapshot date, then profile them."""
    layout = _layout(spark, "relayout")
    rows = common.load(spark, root).select(*RECORD_FIELDS, "file_name", "snapshot_date")
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy("snapshot_date")
        .json(layout.bronze)
    )
    schema = rows.schema
    back = spark.read.schema(schema).json(layout.bronze)
    return back.groupBy("snapshot_date").agg(
        F.countDistinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("ids"),
    )


def gold_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The published summary as the chain computes it: findings table, then counts.

    The load is every dated landed file; its findings replace the findings table, the error ids
    are read from that table, and the counts replace the summary table (partitioned by country).
    """
    layout = _layout(spark, "gold")
    load = common.load(spark, root)
    found = quality_stage(load, layout.findings)
    summary = gold_stage(load, found, layout.gold)
    if summary is None:
        return spark.createDataFrame([], "brewery_type string, country string, state string, quantity bigint")
    return summary


def quality_findings_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate the load and replace the findings table; the table read back is the result."""
    layout = _layout(spark, "quality")
    return quality_stage(common.load(spark, root), layout.findings)


def findings_current_load(spark: SparkSession, root: str, mark: str = "2024-09-20") -> DataFrame:
    """Validate only the load after ``mark``; its findings replace the table, counted per group."""
    layout = _layout(spark, "quality-current")
    load = common.after(spark, root, mark)
    found = quality_stage(load, layout.findings, keep=("snapshot_date",))
    return found.groupBy("snapshot_date", "field_status", "status").agg(F.count(F.lit(1)).alias("rows"))


def day_by_day_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Replay the chain from empty, one snapshot date per run; error ids accumulate across runs.

    Run d loads date d above the previous mark, adds its error ids to the stored error-id table,
    and publishes date d's counts under ``run_date = d``.
    """
    layout = _layout(spark, "backfill")
    landed = common.load(spark, root)
    dates = sorted(file_dates(landed))
    errors_path = f"{layout.root}/error_ids"
    for d in dates:
        # Each run's record table holds one snapshot date, so it is laid out by that date.
        load = silver_stage(common.on(spark, root, d), layout.silver, partition_by=("snapshot_date",))
        if load is None:
            continue
        ids = load.where(is_error()).select("id").where(F.col("id").isNotNull()).distinct()
        write_table(ids.withColumn("run_date", F.lit(d)), errors_path, mode="append")
        bad = read_table(spark, errors_path).select("id")
        counts = S.counts_after_exclusion(load, bad, SUMMARY_DIMENSIONS)
        write_table(counts.withColumn("run_date", F.lit(d)), layout.gold, partition_by=("run_date",),
                    dynamic=True)
    if not dates:
        return spark.createDataFrame([], "run_date date, brewery_type string, country string, state string, quantity bigint")
    return read_table(spark, layout.gold).select("run_date", *SUMMARY_DIMENSIONS, "quantity")


def current_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge every snapshot in date order into a current-state table keyed by id.

    Each merge reads the stored state, merges the snapshot and writes the next version of the
    table, so a replayed snapshot changes nothing.
    """
    layout = _layout(spark, "current-state")
    landed = common.load(spark, root)
    dates = sorted(file_dates(landed))
    version = 0
    state = None
    for d in dates:
        merged = ST.merge(state, common.on(spark, root, d))
        version += 1
        path = f"{layout.root}/state/v{version:05d}"
        write_table(merged, path)
        state = read_table(spark, path)
    if state is None:
        return spark.createDataFrame([], _state_schema())
    return ST.publish(state, newest_date(landed))


def _state_schema() -> str:
    others = ", ".join(f"{f} string" for f in RECORD_FIELDS if f != "id")
    return f"id string, last_seen date, {others}, in_latest boolean"


PARTITIONED_OVERWRITE_SQL = f"""WITH {DATED_CTE}
SELECT nullif(country, '') AS country, nullif(state, '') AS state, count(*)::BIGINT AS rows FROM dated GROUP BY ALL"""

EMPTY_INPUT_GUARD_SQL = f"""WITH {DATED_CTE}
SELECT file_name, landed_at, {RECORD_COLUMNS}, snapshot_date FROM dated WHERE snapshot_date > DATE '2024-09-20'"""

RELAYOUT_BRONZE_HISTORY_SQL = f"""WITH {DATED_CTE}
SELECT snapshot_date, count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS rows,
       count(DISTINCT id)::BIGINT AS ids FROM dated GROUP BY 1"""

DAY_BY_DAY_BACKFILL_SQL = f"""WITH {DATED_CTE},
fe AS (SELECT id, min(snapshot_date) AS first_error FROM dated WHERE {IS_ERROR} AND id IS NOT NULL GROUP BY id)
SELECT d.snapshot_date AS run_date, d.brewery_type, d.country, d.state, count(*)::BIGINT AS quantity
FROM dated d LEFT JOIN fe ON fe.id = d.id
WHERE fe.first_error IS NULL OR fe.first_error > d.snapshot_date GROUP BY ALL"""

CURRENT_STATE_UPSERT_SQL = f"""WITH {DATED_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, landed_at DESC, file_name DESC,
        id ASC NULLS FIRST, name ASC NULLS FIRST, brewery_type ASC NULLS FIRST, address_1 ASC NULLS FIRST, address_2 ASC NULLS FIRST, address_3 ASC NULLS FIRST, city ASC NULLS FIRST, state_province ASC NULLS FIRST, postal_code ASC NULLS FIRST, country ASC NULLS FIRST, longitude ASC NULLS FIRST, latitude ASC NULLS FIRST, phone ASC NULLS FIRST, website_url ASC NULLS FIRST, state ASC NULLS FIRST, street ASC NULLS FIRST) AS rn
      FROM dated WHERE id IS NOT NULL)
SELECT id, snapshot_date AS last_seen, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, country, longitude, latitude, phone, website_url, state, street,
       snapshot_date = (SELECT max(snapshot_date) FROM dated) AS in_latest
FROM r WHERE rn = 1"""
