"""Order MinHash fingerprints of whole texts, with DataFrame functions only.

Runs of ``RUN_WORDS`` words are numbered by occurrence, so a repeated run counts each time. Each of
``GROUPS`` groups takes the least-hashed run from each of its ``PICKS`` slots, keeps these runs in
the order in which they stand in the text, and hashes them together. Two texts agree in a group only
if they share its runs in the same order, so the share of equal groups falls with the edit distance,
also where words only moved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUPS = 64
PICKS = 2
RUN_WORDS = 2
_LAST = (1 << 26) - 1  # greatest place in a text that is told apart from later ones


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint``, an array of ``GROUPS`` hashes, for each text.

    ``keys`` identify a row. If the input is already partitioned by one of them, nothing more is
    shuffled. A NULL text counts as empty. A group in whose slots a short text has no run is NULL.
    Equal texts have equal fingerprints.
    """
    words = texts.select(*keys, F.split(F.coalesce(F.col(text_col), F.lit("")), " ").alias("words"))
    following = [lambda i, k=k: F.get("words", i + k) for k in range(1, RUN_WORDS)]
    runs = F.transform("words", lambda word, i: F.xxhash64(word, *[word_after(i) for word_after in following]))
    rows = words.select(*keys, F.posexplode(runs).alias("place", "run"))
    # The run's hash comes first, as the sort is fastest when its first column tells rows apart.
    occurrence = F.row_number().over(Window.partitionBy("run", *keys).orderBy("place"))
    hashed = rows.select(*keys, "place", F.xxhash64("run", occurrence).alias("hash"))
    slot = F.pmod("hash", F.lit(GROUPS * PICKS)).cast("int")
    placed = F.col("hash").bitwiseAND(F.lit(~_LAST)).bitwiseOR(F.least("place", F.lit(_LAST)).cast("long"))
    least = hashed.groupBy(*keys, slot.alias("slot")).agg(F.min(placed).alias("least"))
    slots = F.map_from_entries(F.collect_list(F.struct("slot", "least"))).alias("slots")
    groups = F.transform(F.sequence(F.lit(0), F.lit(GROUPS - 1)), _tuple)
    return least.groupBy(*keys).agg(slots).select(*keys, groups.alias("fingerprint"))


def _tuple(group: Column) -> Column:
    """The hash of a group's runs in text order; NULL without any."""
    picks = F.filter(F.array(*[F.element_at("slots", group * PICKS + k) for k in range(PICKS)]), F.isnotnull)
    parts = F.transform(picks, lambda p: F.struct(p.bitwiseAND(F.lit(_LAST)).alias("place"), p.bitwiseAND(F.lit(~_LAST)).alias("run")))
    return F.when(F.size(picks) > 0, F.xxhash64(F.transform(F.array_sort(parts), lambda p: p["run"])))


def likeness(left: str, right: str) -> Column:
    """The share of equal groups among those that either fingerprint has, 0 to 1."""
    pairs = F.arrays_zip(F.col(left).alias("a"), F.col(right).alias("b"))
    used = F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull())
    return F.size(F.filter(used, lambda p: p["a"] == p["b"])) / F.greatest(F.size(used), F.lit(1))


def in_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All texts in ranges of ascending ids, each with the first text of the next range as a guest.

    Columns: ``range``, ``guest``, ``doc_id`` and ``text``. Within a range, ordered by ``guest`` and
    ``doc_id``, each own row is followed by the next document of the whole table; the last document
    is followed by the first. The result is partitioned by ``range``, so a later window or grouping
    by it does not move the texts again. Documents without an id are left out.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    # Each text becomes many rows, so tasks get a quarter of the usual share, from about four ranges.
    tasks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = 4 * tasks
    shares = [k / wanted for k in range(1, wanted)]
    bounds = sorted(set(rows.agg(F.percentile_approx("doc_id", shares, 100 * wanted)).first()[0] or []))
    step = math.isqrt(len(bounds)) + 1
    every, coarse = (F.array(*map(F.lit, b)).cast("array<long>") for b in (bounds, bounds[::step]))

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda b: b < F.col("doc_id")))

    # Count the bounds below an id: first every step-th bound, then those of one step.
    skipped = F.greatest(below(coarse) - 1, F.lit(0)) * step
    ranged = rows.withColumn("range", (skipped + below(F.slice(every, skipped + 1, step))).cast("int"))
    firsts = sorted((r["range"], r["first"]) for r in ranged.groupBy("range").agg(F.min("doc_id").alias("first")).collect())
    before = [(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    visits = F.broadcast(docs.sparkSession.createDataFrame(before, "doc_id long, visited int"))  # one row per range
    places = F.array(F.struct("range", F.lit(False).alias("guest")), F.struct(F.col("visited").alias("range"), F.lit(True).alias("guest")))
    placed = ranged.join(visits, "doc_id", "left").select("doc_id", "text", F.explode(places).alias("at"))
    return placed.select("at.range", "at.guest", "doc_id", "text").where("range IS NOT NULL").repartition(tasks, "range")
