"""Causes of summary changes, and the summary kept up to date day by day against full recounts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hopline.plans import changes, common
from hopline.plans.loads import DAY_BY_DAY_BACKFILL_SQL
from tests.conftest import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_causes_match_the_statement(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same(changes.summary_change_causes(spark, root), duck(root, changes.SUMMARY_CHANGE_CAUSES_SQL))


def test_upkeep_equals_a_recount_after_each_day(spark, odd, tmp_path):
    load = common.load(spark, odd)
    causes = rows_of_spark(changes.summary_change_causes(spark, odd).where("run_date <= '2024-09-05'"))
    recounts = duck(odd, DAY_BY_DAY_BACKFILL_SQL).rows
    running, found = changes.RunningSummary(spark, f"{tmp_path}/summary"), None
    for day in range(1, 6):
        rows = load.where(F.col("snapshot_date") == F.lit(f"2024-09-0{day}").cast("date"))
        step = running.advance(rows)
        found = step if found is None else found.union(step)
        counts = {tuple(r) for r in running.counts().collect()}
        assert counts == {tuple(r[1:]) for r in recounts if r[0].day == day}
    assert rows_of_spark(found) == causes
    with pytest.raises(ValueError, match="after 2024-09-05"):
        running.advance(rows)
