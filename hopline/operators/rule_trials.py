"""What a change of the validation rules would do to the published counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions.conditions import any_of
from hopline.operators.quality import ERROR, rule_from_row
from hopline.operators.snapshots import newest_date


def try_rules(load: DataFrame, rules_df: DataFrame, key: str = "id", date_col: str = "snapshot_date") -> DataFrame:
    """For each rule of the table, active or not: ``failing`` rows, and the rows counted with and without it.

    The counted rows are those of the newest date whose key fails no error rule on any date; NULL keys
    always count. ``counted_with`` puts the rule into the active error rules, ``counted_without`` takes it
    out. All rules are tried in one pass, which keeps one row of flags per key.
    """
    rows = rules_df.orderBy("rule_id").collect()  # configuration, a row per rule
    current = {k for k, r in enumerate(rows) if r["active"] and r["severity"] == ERROR}
    checked = load.select(key, (F.col(date_col) == newest_date(load, date_col)).alias("newest"), *[rule_from_row(r).fails().alias(f"fails_{k}") for k, r in enumerate(rows)])
    by_key = checked.groupBy(key).agg(
        F.count_if("newest").alias("rows"),
        *[F.count_if(f"fails_{k}").alias(f"failing_{k}") for k in range(len(rows))],
    )

    def counted(chosen: set[int]):
        excluded = any_of(F.col(f"failing_{k}") > 0 for k in sorted(chosen)) & F.col(key).isNotNull()
        return F.coalesce(F.sum(F.when(~excluded, F.col("rows"))), F.lit(0))

    trials = [
        F.struct(
            F.lit(r["rule_id"]).cast("int").alias("rule_id"),
            F.coalesce(F.sum(f"failing_{k}"), F.lit(0)).alias("failing"),
            counted(current | {k}).alias("counted_with"),
            counted(current - {k}).alias("counted_without"),
        )
        for k, r in enumerate(rows)
    ]
    none = F.array().cast("array<struct<rule_id:int,failing:bigint,counted_with:bigint,counted_without:bigint>>")
    return by_key.agg((F.array(*trials) if trials else none).alias("trials")).select(F.inline("trials"))
