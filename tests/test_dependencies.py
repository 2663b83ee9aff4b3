"""Dependencies between record fields, and planted records that break one."""

from __future__ import annotations

import pytest

from hopline.operators import dependencies as D
from hopline.plans import dependencies
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_dependencies_match_the_statement(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same(dependencies.field_dependencies(spark, root), duck(root, dependencies.FIELD_DEPENDENCIES_SQL))


def test_planted_exceptions_are_listed(spark):
    # Made-up records: the country follows from the state, but for one record.
    rows = [(str(k), f"s{k % 7}", "ab"[k % 7 > 3]) for k in range(400)] + [("odd", "s1", "b"), ("none", "s1", None)]
    records = spark.createDataFrame(rows + rows[:50], "id string, state string, country string")
    fields = ["id", "state", "country"]
    found = D.dependencies(records, fields)
    assert {(r.determinant, r.dependent) for r in found.where("holds").collect()} == {("state", "country")}
    assert [tuple(r) for r in D.violations(records, found, fields).collect()] == [("odd", "state", "country", "s1", "b", "a")]
    assert D.violations(records.limit(0), D.dependencies(records.limit(0), fields), fields).count() == 0
