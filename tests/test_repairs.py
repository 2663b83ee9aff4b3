"""Repaired records and rules tried before a change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hopline.operators.quality import rules_from_table
from hopline.operators.repairs import repair
from hopline.operators.rule_trials import try_rules
from hopline.operators.summary import summary
from hopline.plans import common, repairs
from hopline.plans.stages import Layout
from hopline.session import quality_rules
from hopline.sinks.tables import read_table
from tests.conftest import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_repairs_match_the_statement(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same(repairs.repaired_records(spark, root), duck(root, repairs.REPAIRED_RECORDS_SQL))


def test_repairs_take_the_nearest_earlier_value_first(spark):
    # Made-up snapshots of a few breweries.
    rows = [
        ("a", 1, "old"), ("a", 2, None), ("a", 3, "new"),  # the earlier value wins
        ("b", 1, None), ("b", 2, None), ("b", 4, "late"),  # only later values; repairs are no source
        ("c", 1, "x"), ("c", 1, "y"), ("c", 2, None),  # the nearest date disagrees with itself
        ("d", 1, "same"), ("d", 1, None), ("d", 1, "  "), ("d", 2, None),  # blank text is no value and stays
        (None, 1, None), (None, 1, "z"),
    ]
    records = spark.createDataFrame(rows, "id string, day int, city string")
    got = rows_of_spark(repair(records, ["city"], date_col="day").where("repaired IS NOT NULL"))
    assert got == {("a", 2, "old", "city"): 1, ("b", 1, "late", "city"): 1, ("b", 2, "late", "city"): 1, ("d", 1, "same", "city"): 1, ("d", 2, "same", "city"): 1}
    assert repair(records, ["city"], date_col="day").count() == len(rows)


def test_the_summary_is_published_from_repaired_records(spark, odd, tmp_path):
    load, layout = common.load(spark, odd), Layout(str(tmp_path))
    repaired = repairs.publish_repaired(load, layout)
    published = read_table(spark, layout.gold).agg(F.sum("quantity")).first()[0]
    assert published == summary(repaired).agg(F.sum("quantity")).first()[0]
    assert published >= summary(load).agg(F.sum("quantity")).first()[0]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_trials_equal_summaries_with_changed_rules(spark, request, scale):
    root = request.getfixturevalue(scale)
    load, table = common.load(spark, root), quality_rules(spark, root)
    got = {r.rule_id: r for r in repairs.rule_what_if(spark, root).collect()}
    assert len(got) == table.count()
    for rule_id in (min(got), max(got)):
        own, others = F.col("rule_id") == rule_id, (F.col("severity") == "error") & F.col("active")
        for rules, counted in (
            (table.where(own | others).withColumns({"active": F.lit(True), "severity": F.lit("error")}), got[rule_id].counted_with),
            (table.where(~own & others), got[rule_id].counted_without),
        ):
            assert summary(load, rules=rules_from_table(rules)).agg(F.sum("quantity")).first()[0] == counted
        (rule,) = rules_from_table(table.where(own).withColumn("active", F.lit(True)))
        assert load.where(rule.fails()).count() == got[rule_id].failing


def test_trials_of_no_rules_or_records(spark, odd):
    load, table = common.load(spark, odd), quality_rules(spark, odd)
    assert try_rules(load, table.limit(0)).count() == 0
    assert {tuple(r)[1:] for r in try_rules(load.limit(0), table).collect()} == {(0, 0, 0)}
