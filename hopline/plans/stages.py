"""The daily chain as Spark jobs: land a fetch, load new snapshots, validate, publish counts.

Stages share data through tables in one folder layout (``Layout``). Each stage is a function of
DataFrames and paths; ``run_day`` chains them in one session. A stage that fails raises, so a
later stage never runs on stale data.

* bronze  -- the day's fetched records, landed as JSON Lines under ``snapshot_date``; unusable
  responses are written to a quarantine table.
* silver  -- snapshots after the high-water mark, with load time (``created_on``), written
  partitioned by ``country`` then ``state``. An incremental run replaces the table with its
  load; ``mode="append"`` keeps earlier loads. Nothing new means no write.
* quality -- the load's flagged records, written unpartitioned.
* gold    -- the newest snapshot's counts per type, country and state after excluding ids with
  an error in the findings table, written partitioned by ``country``.

Validation and counting use the load as computed, not the partitioned copy read back: a
partitioned write turns an empty-string partition value into NULL, which would change both the
rules' outcome and the groups.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopline.operators import feed as FD
from hopline.session import checkpoint_root
from hopline.operators import summary as S
from hopline.operators.quality import PRESET_RULES, findings
from hopline.presets import FLOOR_DATE, RECORD_FIELDS, RECORD_SCHEMA, SUMMARY_DIMENSIONS
from hopline.sinks.tables import land_snapshot, read_landed, read_note, read_table, stored_schema, write_note, write_table
from hopline.sinks.versions import VersionedTable
from hopline.functions.files import base_name

SILVER_PARTITIONS = ("country", "state")
GOLD_PARTITIONS = ("country",)


@dataclass(frozen=True)
class Layout:
    """Folder layout of one deployment's tables."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def published(self) -> str:
        """File that holds the newest snapshot date whose counts are published."""
        return f"{self.root}/published.txt"

    @property
    def standardized(self) -> str:
        return f"{self.root}/standardized"

    @property
    def repaired(self) -> str:
        return f"{self.root}/repaired"

    @property
    def findings(self) -> str:
        return f"{self.root}/findings"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"


def now_utc() -> datetime:
    """The run timestamp when none is given: read once, the same for every row of a load."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


# bronze ---------------------------------------------------------------------------------------

def bronze_stage(responses: DataFrame, layout: Layout, day) -> None:
    """Land the day's records from a fetch and quarantine its unusable responses."""
    records = FD.records(responses)
    land_snapshot(records, layout.bronze, day)
    rejected = FD.quarantine(responses, require_objects=True).withColumn("snapshot_date", F.lit(day).cast("date"))
    write_table(rejected, layout.quarantine, partition_by=("snapshot_date",), dynamic=True)


def landed_from_bronze(spark: SparkSession, bronze_path: str, after=None) -> DataFrame:
    """Landed bronze records after ``after`` with ``file_name`` (the landed part file) as lineage."""
    schema = stored_schema(spark, bronze_path)
    if schema is None:
        schema = T.StructType(RECORD_SCHEMA.fields + [T.StructField("url", T.StringType()),
                                                      T.StructField("snapshot_date", T.DateType())])
    rows = read_landed(spark, bronze_path, schema, after=after)
    return rows.withColumn("file_name", base_name(F.col("_metadata.file_path")))


# silver ---------------------------------------------------------------------------------------

def _load(new: DataFrame, run_ts, partition_by) -> tuple[DataFrame, list[str]]:
    """The rows with their load time and the columns to partition them by.

    Text columns to partition by are copied for it (``country_partition``), as a partition value loses
    the difference between empty and missing text.
    """
    load = new.withColumn("created_on", F.lit(run_ts or now_utc()).cast("timestamp"))
    copies = {c: f"{c}_partition" for c in partition_by if dict(load.dtypes)[c] == "string"}
    return load.withColumns({copy: F.col(c) for c, copy in copies.items()}), [copies.get(c, c) for c in partition_by]


def append_stage(landed: DataFrame, table: VersionedTable, run_ts: datetime | str | None = None,
                 date_col: str = "snapshot_date", partition_by=SILVER_PARTITIONS) -> int | None:
    """Add the snapshots after the table's newest one, which each version notes, as its next version.

    Returns the version, or None when nothing is new and nothing was written. A load that fails midway
    adds nothing, so the next run starts from the same date.
    """
    new = landed.where(F.col(date_col) > F.lit(table.note() or FLOOR_DATE).cast("date"))
    newest = new.agg(F.max(date_col)).first()[0]
    if newest is None:
        return None
    load, columns = _load(new, run_ts, partition_by)
    return table.publish(load, append=True, partition_by=columns, note=newest.isoformat())


def current_mark(spark: SparkSession, table_path: str, date_col: str = "snapshot_date", floor: str = FLOOR_DATE):
    """The newest loaded snapshot date of a table; ``floor`` when the table is missing or empty.

    With ``date_col="created_on"`` it is the day of the last load instead.
    Any other failure to read the table raises.
    """
    schema = stored_schema(spark, table_path)
    if schema is None or date_col not in schema.fieldNames():
        return datetime.fromisoformat(floor).date()
    mark = read_table(spark, table_path, schema).agg(F.max(F.col(date_col).cast("date"))).first()[0]
    return mark or datetime.fromisoformat(floor).date()


def silver_stage(
    landed: DataFrame,
    silver_path: str,
    run_ts: datetime | str | None = None,
    rerun: bool = False,
    mode: str = "overwrite",
    until=None,
    date_col: str = "snapshot_date",
    partition_by=SILVER_PARTITIONS,
    mark=None,
) -> DataFrame | None:
    """Load snapshots newer than ``mark`` (all of them with ``rerun``) into silver.

    Without a ``mark`` the load starts after the newest date in the table.

    Returns the load as read back from the table, or None when nothing qualified and nothing was written.
    ``until`` bounds the load to snapshot dates on or before it (day-by-day runs).
    """
    spark = landed.sparkSession
    new = landed
    if not rerun:
        mark = mark or current_mark(spark, silver_path, date_col)
        new = new.where(F.col(date_col) > F.lit(mark))
    if until is not None:
        new = new.where(F.col(date_col) <= F.lit(until).cast("date"))
    if new.isEmpty():
        return None
    load, columns = _load(new, run_ts, partition_by)
    write_table(load, silver_path, partition_by=columns, mode=mode)
    stored = read_table(spark, silver_path).select(*landed.columns, "created_on")
    return stored if mode == "overwrite" or rerun else stored.where(F.col(date_col) > F.lit(mark))


# quality --------------------------------------------------------------------------------------

def quality_stage(load: DataFrame, findings_path: str, rules=PRESET_RULES, keep=()) -> DataFrame:
    """Validate the load and replace the findings table; returns the findings table read back.

    Lineage columns are dropped before checking unless named in ``keep``.
    """
    cols = [c for c in load.columns if c in RECORD_FIELDS or c in keep]
    flagged = findings(load.select(*cols), rules)
    write_table(flagged, findings_path, evolve_schema=False)
    return read_table(load.sparkSession, findings_path)


# gold -----------------------------------------------------------------------------------------

def gold_stage(load: DataFrame, findings_table: DataFrame, gold_path: str, null_safe: bool = False,
               date_col: str = "snapshot_date") -> DataFrame | None:
    """Count the load's newest snapshot minus error ids and replace the summary table.

    Returns the summary as computed, or None when the load is empty (the table is kept). The
    summary (one row per group) is checkpointed to the checkpoint folder first: it is computed
    once, and the returned frame does not depend on landed files a later run may replace.
    """
    if load.isEmpty():
        return None
    checkpoint_root(load.sparkSession)
    bad = S.error_keys_from_findings(findings_table)
    newest = load.where(F.col(date_col) == load.select(F.max(date_col)).scalar())
    summary = S.counts_after_exclusion(newest, bad, SUMMARY_DIMENSIONS, null_safe=null_safe).checkpoint()
    write_table(summary, gold_path, partition_by=GOLD_PARTITIONS, evolve_schema=True)
    return summary


# chain ----------------------------------------------------------------------------------------

def run_day(spark: SparkSession, responses: DataFrame, layout: Layout, day, run_ts: datetime | None = None) -> DataFrame | None:
    """One daily run: land the fetch, load what is new, validate it, publish the counts.

    The date after which the run loads is noted before its first table changes, and moves only when
    the counts are published. A run after a failure in any stage therefore loads and publishes the
    same snapshots again.

    Returns the published counts as computed, or None when no new snapshot was loaded.
    """
    bronze_stage(responses, layout, day)
    landed = landed_from_bronze(spark, layout.bronze)
    noted = read_note(spark, layout.published)
    mark = date.fromisoformat(noted) if noted else current_mark(spark, layout.silver)
    write_note(spark, layout.published, mark.isoformat())
    load = silver_stage(landed, layout.silver, run_ts, mark=mark)
    if load is None:
        return None
    newest = load.agg(F.max("snapshot_date")).first()[0]
    found = quality_stage(load, layout.findings)
    published = gold_stage(load, found, layout.gold)
    write_note(spark, layout.published, newest.isoformat())
    return published
