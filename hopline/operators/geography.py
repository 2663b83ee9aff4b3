"""Places on the globe: nearest neighbours, and areas summed up by exact quantiles.

Nothing here pairs all places or sorts a whole area in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopline.functions.numbers import lenient_double, outside_range
from hopline.presets import LATITUDE_RANGE, LONGITUDE_RANGE
from hopline.session import stored

EARTH_RADIUS_M = 6_371_000
AXES = ("longitude", "latitude")
FINEST = 18  # halvings of the globe's bounding cube; the smallest cells are 49 m wide
BIN_DEGREES = 0.1


def with_coordinates(records: DataFrame) -> DataFrame:
    """Coordinates as numbers; both are NULL unless both are readable and in range."""
    longitude, latitude = lenient_double("longitude"), lenient_double("latitude")
    usable = ~outside_range(longitude, *LONGITUDE_RANGE) & ~outside_range(latitude, *LATITUDE_RANGE)
    # Adding zero turns -0.0 into 0.0, the same number.
    return records.withColumns({"longitude": F.when(usable, longitude + 0.0), "latitude": F.when(usable, latitude + 0.0)})


def distance_m(longitude: Column, latitude: Column, other_longitude: Column, other_latitude: Column) -> Column:
    """Great-circle distance in whole metres."""

    def half(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))

    share = half(latitude, other_latitude) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half(longitude, other_longitude)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(share, F.lit(1.0))))).cast("long")


def _cell(level: Column) -> list[Column]:
    """The cube that holds a place when the globe's bounding cube is halved ``level`` times along each side."""
    longitude, latitude = F.radians("longitude"), F.radians("latitude")
    sides = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return [F.floor((side + 1) / 2 * F.pow(F.lit(2.0), level)).cast("int").alias(axis) for axis, side in zip("xyz", sides)]


def nearest(places: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` nearest places with another id for each distinct ``id, longitude, latitude``.

    Columns: the place, ``rank``, the ``neighbour_`` place and ``distance_m``. Equal distances are ordered by
    the neighbour's id and coordinates. The search is exact: a place looks for neighbours in the smallest cube
    around it that holds enough other ids, and then in all cubes of twice that width next to it, which
    contain everything at most as far away. What is further away than the smallest cube is wide is left out
    before pairs are ordered. Cubes lie in space, so the date line and the poles are ordinary places. Of many ids at one point only the first ``count + 1`` can be neighbours, so such a
    point costs each place near it a fixed number of pairs.
    """
    places = stored(places.select("id", *AXES).distinct(), "places")
    at_point = Window.partitionBy(*AXES).orderBy("id")
    offered = places.withColumn("nth", F.row_number().over(at_point)).where(F.col("nth") <= count + 1).drop("nth")
    offered = stored(offered, "offered-places")

    levels, cell = F.explode(F.sequence(F.lit(0), F.lit(FINEST))).alias("level"), ["level", "x", "y", "z"]
    # Each id sets one of 64 bits, so a cube never seems to hold more ids than it does. Too few only widen the search.
    bit = F.expr("shiftleft(1L, int(xxhash64(id) & 63))").alias("bit")
    held = offered.select(*AXES, bit, levels).select("level", *_cell(F.col("level")), "bit").groupBy(*cell).agg(F.bit_or("bit").alias("bits"))
    enough = held.where(F.bit_count("bits") > count).select(*cell, F.lit(True).alias("enough"))
    points = offered.select(*AXES).distinct().select("*", levels).select("*", *_cell(F.col("level")))
    smallest = F.coalesce(F.max(F.when(F.col("enough"), F.col("level"))), F.lit(0)).alias("smallest")
    chosen = places.join(points.join(enough, cell, "left").groupBy(*AXES).agg(smallest), list(AXES))
    chosen = chosen.select("id", *AXES, "smallest", F.greatest(F.col("smallest") - 1, F.lit(0)).alias("level"))
    step = F.array(*map(F.lit, (-1, 0, 1)))
    around = chosen.select("*", *_cell(F.col("level")))
    for axis in "xyz":
        around = around.withColumn("step", F.explode(step)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")

    others = offered.select("*", levels).select("level", *_cell(F.col("level")), *[F.col(c).alias(f"neighbour_{c}") for c in ("id", *AXES)])
    # The diagonal of the smallest cube as an arc, with a metre for rounding; the whole globe is in the cube of level 0.
    half_diagonal = F.sqrt(F.lit(3.0)) / F.pow(F.lit(2.0), F.col("smallest"))
    widest = 2 * EARTH_RADIUS_M * F.asin(F.least(half_diagonal, F.lit(1.0))) + 1
    pairs = around.join(others, cell).where("id != neighbour_id").select(
        "id", *AXES, "neighbour_id", "neighbour_longitude", "neighbour_latitude", widest.alias("widest"),
        distance_m(*map(F.col, (*AXES, "neighbour_longitude", "neighbour_latitude"))).alias("distance_m"),
    ).where("distance_m <= widest").drop("widest")
    order = Window.partitionBy("id", *AXES).orderBy("distance_m", "neighbour_id", "neighbour_longitude", "neighbour_latitude")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("id", *AXES, "rank", "neighbour_id", "neighbour_longitude", "neighbour_latitude", "distance_m")


def at_ranks(rows: DataFrame, keys: Sequence[str], value: str, ranks: Mapping[str, Column], width: float = BIN_DEGREES) -> DataFrame:
    """Exact order statistics per group: one column for each of ``ranks``.

    A rank is a position from 1 among the group's sorted values, as an expression of their number ``total``.
    Keys must not be NULL. Values are counted in bins of a ``width`` first, and only the bin that holds a
    rank is sorted, so a group with very many values is not sorted by one task.
    """
    counted = stored(rows.groupBy(*keys, F.col(value).alias("value")).agg(F.count("*").alias("n")).withColumn("bin", F.floor(F.col("value") / width)), "counted-values")
    group = Window.partitionBy(*keys)
    bins = counted.groupBy(*keys, "bin").agg(F.sum("n").alias("n"))
    bins = bins.withColumns({"total": F.sum("n").over(group), "upto": F.sum("n").over(group.orderBy("bin"))})
    sought = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), rank.cast("long").alias("rank")) for name, rank in ranks.items()]))
    before = F.col("upto") - F.col("n")
    wanted = bins.withColumn("sought", sought).where((F.col("sought.rank") > before) & (F.col("sought.rank") <= F.col("upto")))
    wanted = wanted.select(*keys, "bin", "sought.name", (F.col("sought.rank") - before).alias("place"))
    in_bin = Window.partitionBy(*keys, "bin", "name").orderBy("value")
    found = counted.join(wanted, [*keys, "bin"]).withColumn("upto", F.sum("n").over(in_bin)).where("upto >= place")
    return found.groupBy(*keys).agg(*[F.min(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in ranks])


def by_axis(places: DataFrame) -> DataFrame:
    """One row per place and coordinate, with ``axis`` and ``degrees`` in place of both coordinates."""
    return places.unpivot([c for c in places.columns if c not in AXES], list(AXES), "axis", "degrees")
