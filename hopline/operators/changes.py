"""Why published counts change from one run to the next.

Each run counts the records of its snapshot date, without the ids that had an error on that date or before.
An id's rows leave a group or enter it for one cause: the id is newly ``excluded``, it is ``added`` or
``removed`` as it wasn't listed on the date before or isn't on this one, or its record was ``altered``. Rows
are first combined per id, date and group, so an id with very many rows is as light as any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopline.operators.quality import PRESET_RULES, Rule, is_error
from hopline.presets import SUMMARY_DIMENSIONS

CAUSES = ("added", "removed", "altered", "excluded")


def per_id(load: DataFrame, dims: Sequence[str] = SUMMARY_DIMENSIONS, rules: Sequence[Rule] = PRESET_RULES) -> DataFrame:
    """``id, snapshot_date``, the dimensions, ``n`` rows and whether one of them has an error."""
    return load.groupBy("id", "snapshot_date", *dims).agg(F.count(F.lit(1)).alias("n"), F.max(is_error(rules)).alias("bad"))


def causes(rows: DataFrame, runs: list[date], dims: Sequence[str] = SUMMARY_DIMENSIONS) -> DataFrame:
    """``run_date``, the dimensions and the signed sum of each cause, where one of them isn't 0.

    ``rows`` are those of ``per_id`` and ``runs`` the dates of all runs, at most one per day. NULL ids count
    as one id that is never excluded.
    """
    runs = sorted(runs)
    calendar = rows.sparkSession.createDataFrame(
        list(zip(runs, [None, *runs], [*runs[1:], None])), "snapshot_date date, run_before date, run_after date"
    )
    groups = F.collect_list(F.struct(*dims, "n")).alias("groups")
    ids = rows.groupBy("id", "snapshot_date").agg(groups, F.max("bad").alias("bad")).join(F.broadcast(calendar), "snapshot_date")
    by_id = Window.partitionBy("id")
    in_order = by_id.orderBy("snapshot_date")
    ids = ids.withColumns(
        {
            "seen_before": F.lag("snapshot_date").over(in_order),
            "seen_after": F.lead("snapshot_date").over(in_order),
            "excluded_on": F.min(F.when(F.col("bad") & F.col("id").isNotNull(), F.col("snapshot_date"))).over(by_id),
        }
    ).where("excluded_on IS NULL OR snapshot_date < excluded_on")
    entering = F.struct(
        F.col("snapshot_date").alias("run_date"), F.lit(1).alias("sign"), F.when(F.col("seen_before") == F.col("run_before"), "altered").otherwise("added").alias("cause")
    )
    leaving = F.struct(
        F.col("run_after").alias("run_date"),
        F.lit(-1).alias("sign"),
        F.when(F.col("excluded_on") == F.col("run_after"), "excluded").when(F.col("seen_after") == F.col("run_after"), "altered").otherwise("removed").alias("cause"),
    )
    moves = ids.select("groups", F.explode(F.array(entering, leaving)).alias("move")).select("move.*", F.explode("groups").alias("group"))
    moves = moves.where("run_date IS NOT NULL").select("run_date", "cause", "group.*", (F.col("sign") * F.col("group.n")).alias("change"))
    sums = [F.coalesce(F.sum(F.when(F.col("cause") == c, F.col("change"))), F.lit(0)).alias(c) for c in CAUSES]
    return moves.groupBy("run_date", *dims).agg(*sums).where(" OR ".join(f"{c} != 0" for c in CAUSES))


def total_change():
    """What all causes together add to a group."""
    return sum((F.col(c) for c in CAUSES[1:]), F.col(CAUSES[0]))
