"""Reports on where breweries are: neighbours, estimated positions and positions that can't be right."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.functions.conditions import any_of
from hopline.operators import geography as G
from hopline.plans import common
from hopline.plans.sql_fragments import DATED_CTE, NEWEST_CTE
from hopline.session import stored

# Areas to estimate a position from, finest first, and the fields that name them.
AREAS = {
    "postal_code": ("country", "postal_code"),
    "city": ("country", "state_province", "city"),
    "state": ("country", "state_province"),
}
ADDRESS = ("country", "state_province", "city", "postal_code")


def nearest_breweries(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other breweries of every located brewery of the newest snapshot."""
    located = G.with_coordinates(common.newest(spark, root)).where("id IS NOT NULL AND longitude IS NOT NULL")
    return G.nearest(located)


def estimated_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """A position for each address without usable coordinates in the newest snapshot.

    It is the median position of the breweries located in the same postal code or else city or state;
    ``basis`` tells which. A missing or empty field names no area.
    """
    rows = stored(G.with_coordinates(common.newest(spark, root)).where("id IS NOT NULL").select("id", *ADDRESS, *G.AXES).distinct(), "addresses")
    located = rows.where("longitude IS NOT NULL")
    unplaced = rows.where("longitude IS NULL").drop(*G.AXES)

    def named(area: str):
        fields = AREAS[area]
        return F.when(~any_of(F.coalesce(f, F.lit("")) == "" for f in fields), F.struct(F.lit(area).alias("basis"), F.to_json(F.array(*fields)).alias("area")))

    areas = F.explode(F.array_compact(F.array(*map(named, AREAS)))).alias("in")
    places = located.select("id", *G.AXES, areas).select("in.*", "id", *G.AXES).distinct()
    middle = {"low": F.expr("(total + 1) div 2"), "high": F.expr("(total + 2) div 2")}
    medians = G.at_ranks(G.by_axis(places), ["basis", "area", "axis"], "degrees", middle)
    of_axis = {a: F.max(F.when(F.col("axis") == a, (F.col("low") + F.col("high")) / 2)).alias(a) for a in G.AXES}
    centres = stored(medians.groupBy("basis", "area").agg(*of_axis.values()), "area-centres")

    found = unplaced
    for area in AREAS:
        centre = centres.where(F.col("basis") == area).select(F.col("area").alias(f"{area}_area"), F.struct("basis", *G.AXES).alias(f"{area}_centre"))
        found = found.join(centre, named(area)["area"] == F.col(f"{area}_area"), "left")
    best = F.coalesce(*[f"{area}_centre" for area in AREAS])
    return found.select("id", *ADDRESS, best["basis"].alias("basis"), *[best[a].alias(a) for a in G.AXES])


_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _degrees(field: str, limit: int) -> str:
    text = rf"regexp_replace({field}, '^\s+|\s+$', '', 'g')"
    value = f"CASE WHEN regexp_full_match({text}, '{_NUMBER}') THEN TRY_CAST({text} AS DOUBLE) END"
    return f"CASE WHEN {value} BETWEEN -{limit} AND {limit} THEN {value} + 0.0::DOUBLE END"


_LON, _LAT = _degrees("longitude", 180), _degrees("latitude", 90)
_SHARE = "sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2"
NEAREST_BREWERIES_SQL = f"""WITH {DATED_CTE}, {NEWEST_CTE},
p AS (SELECT DISTINCT id, {_LON} AS lon, {_LAT} AS lat FROM newest WHERE id IS NOT NULL AND {_LON} IS NOT NULL AND {_LAT} IS NOT NULL),
d AS (SELECT a.*, b.id AS neighbour_id, b.lon AS neighbour_longitude, b.lat AS neighbour_latitude,
             round(2 * {G.EARTH_RADIUS_M} * asin(sqrt(least({_SHARE}, 1))))::BIGINT AS distance_m FROM p a JOIN p b ON a.id <> b.id),
r AS (SELECT *, row_number() OVER (PARTITION BY id, lon, lat
             ORDER BY distance_m, encode(neighbour_id), neighbour_longitude, neighbour_latitude)::INT AS rank FROM d)
SELECT id, lon AS longitude, lat AS latitude, rank, neighbour_id, neighbour_longitude, neighbour_latitude, distance_m FROM r WHERE rank <= 5"""

_AREA_SQL = " UNION ALL ".join(
    f"SELECT '{area}' AS basis, {k} AS fineness, [{', '.join(fields)}] AS area, * FROM n WHERE {' AND '.join(f'{f} <> {chr(39) * 2}' for f in fields)}"
    for k, (area, fields) in enumerate(AREAS.items())
)
ESTIMATED_COORDINATES_SQL = f"""WITH {DATED_CTE}, {NEWEST_CTE},
n AS (SELECT DISTINCT id, {", ".join(ADDRESS)}, {_LON} AS lon, {_LAT} AS lat, lon IS NOT NULL AND lat IS NOT NULL AS located
      FROM newest WHERE id IS NOT NULL),
a AS ({_AREA_SQL}),
m AS (SELECT basis, fineness, area, median(lon) AS longitude, median(lat) AS latitude
      FROM (SELECT DISTINCT basis, fineness, area, id, lon, lat FROM a WHERE located) GROUP BY ALL),
b AS (SELECT id, {", ".join(ADDRESS)}, arg_min(m, fineness) AS m FROM a JOIN m USING (basis, fineness, area) WHERE NOT located GROUP BY ALL),
u AS (SELECT DISTINCT id, {", ".join(ADDRESS)} FROM n WHERE NOT located)
SELECT u.*, m.basis AS basis, m.longitude AS longitude, m.latitude AS latitude
FROM u LEFT JOIN b ON {" AND ".join(f"u.{c} IS NOT DISTINCT FROM b.{c}" for c in ("id", *ADDRESS))}"""


def misplaced_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Places far outside the area of their state's other places, over all snapshots.

    A coordinate is misplaced if it lies more than three times the quartiles' distance beyond them.
    """
    keys = ["country", "state_province"]
    rows = G.with_coordinates(common.load(spark, root)).where("id IS NOT NULL AND country IS NOT NULL AND state_province IS NOT NULL")
    places = stored(rows.where("longitude IS NOT NULL").select("id", *keys, *G.AXES).distinct(), "state-places")
    quartiles = {"q1": F.expr("(total + 3) div 4"), "q3": F.expr("(3 * total + 3) div 4")}
    spread = G.at_ranks(G.by_axis(places), [*keys, "axis"], "degrees", quartiles)
    reach = 3 * (F.col("q3") - F.col("q1"))
    usual = F.struct((F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))
    states = spread.groupBy(*keys).agg(*[F.max(F.when(F.col("axis") == a, usual)).alias(f"usual_{a}") for a in G.AXES])
    outside = [F.when(~F.col(a).between(F.col(f"usual_{a}.low"), F.col(f"usual_{a}.high")), a) for a in G.AXES]
    found = places.join(states, keys).withColumn("misplaced", F.concat_ws(", ", *outside))
    return found.where("misplaced != ''").select("id", *keys, *G.AXES, "misplaced")


MISPLACED_COORDINATES_SQL = f"""WITH {DATED_CTE},
p AS (SELECT DISTINCT id, country, state_province, {_LON} AS longitude, {_LAT} AS latitude FROM dated
      WHERE id IS NOT NULL AND country IS NOT NULL AND state_province IS NOT NULL AND {_LON} IS NOT NULL AND {_LAT} IS NOT NULL),
q AS (SELECT country, state_province, quantile_disc(longitude, [0.25, 0.75]) AS x, quantile_disc(latitude, [0.25, 0.75]) AS y FROM p GROUP BY ALL),
m AS (SELECT p.*, concat_ws(', ',
        CASE WHEN longitude < x[1] - 3 * (x[2] - x[1]) OR longitude > x[2] + 3 * (x[2] - x[1]) THEN 'longitude' END,
        CASE WHEN latitude < y[1] - 3 * (y[2] - y[1]) OR latitude > y[2] + 3 * (y[2] - y[1]) THEN 'latitude' END) AS misplaced
      FROM p JOIN q USING (country, state_province))
SELECT * FROM m WHERE misplaced <> ''"""
