"""Neighbours, estimated positions and misplaced coordinates against statements and brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hopline.operators import geography as G
from hopline.plans import places as P
from tests.conftest import assert_same, duck

CASES = [
    (P.nearest_breweries, P.NEAREST_BREWERIES_SQL),
    (P.estimated_coordinates, P.ESTIMATED_COORDINATES_SQL),
    (P.misplaced_coordinates, P.MISPLACED_COORDINATES_SQL),
]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_the_statement(spark, request, scale, query, sql):
    root = request.getfixturevalue(scale)
    assert_same(query(spark, root), duck(root, sql))


def metres(a, b):
    (x, y), (u, v) = (map(math.radians, p[1:]) for p in (a, b))
    share = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return math.floor(2 * G.EARTH_RADIUS_M * math.asin(min(1, math.sqrt(share))) + 0.5)


def test_neighbours_across_the_date_line_at_poles_and_in_crowds(spark):
    # Made-up places: a crowd at one point, a chain with one id, both sides of the date line, the poles.
    rows = [(f"crowd{k:02}", 10.0, 50.0) for k in range(20)]
    rows += [("chain", 10.0 + k / 1000, 50.0) for k in range(20)]
    rows += [(f"line{k}", 179.999 * (-1) ** k, 10 + k / 1e4) for k in range(8)]
    rows += [("n1", 0.0, 90.0), ("n2", 120.0, 89.99), ("n3", -120.0, 89.99), ("s", 5.0, -90.0), ("180", 180.0, 0.0), ("-180", -180.0, 0.0)]
    got = {tuple(r) for r in G.nearest(spark.createDataFrame(rows + rows[:5], "id string, longitude double, latitude double")).collect()}
    want = set()
    for place in rows:
        near = sorted((metres(place, other), *other) for other in rows if other[0] != place[0])[:5]
        want |= {(*place, k, *other, m) for k, (m, *other) in enumerate(near, 1)}
    assert got == want


def test_few_places_and_none(spark):
    two = spark.createDataFrame([("a", 1.0, 2.0), ("b", 1.0, 3.0)], "id string, longitude double, latitude double")
    assert sorted((r.id, r.rank, r.neighbour_id) for r in G.nearest(two).collect()) == [("a", 1, "b"), ("b", 1, "a")]
    assert G.nearest(two.limit(0)).count() == 0


def test_order_statistics_of_many_equal_and_far_values(spark):
    values = [0.05] * 7 + [-3.2, 0.01, 0.09, 12.0, 12.0, 170.5]
    rows = spark.createDataFrame([("a", v) for v in values] + [("b", 1.5)], "k string, v double")
    ranks = {"first": F.lit(1), "middle": F.expr("(total + 1) div 2"), "last": F.col("total")}
    got = {tuple(r) for r in G.at_ranks(rows, ["k"], "v", ranks).collect()}
    assert got == {("a", -3.2, sorted(values)[6], 170.5), ("b", 1.5, 1.5, 1.5)}
