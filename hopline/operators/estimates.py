"""Cheap estimates and samples: distinct counts from mergeable sketches, seeded samples per group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# HLL sketch size 2^14: relative standard error about 0.8%, so a 5% error bound is more than six
# standard errors. Small counts are held as exact coupon lists and come out exact.
HLL_LG_K = 14


def distinct_estimate(df: DataFrame, keys: Sequence[str], value: str, name: str = "ids_estimate",
                      lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per group of ``keys``, as a double.

    The sketch is built map-side and merged, so a hot group costs no more than any other, and
    stored sketches of different days can be merged later with ``hll_union_agg``.
    """
    # The sketch skips empty text, which is a value here, so every value gets a first character.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), F.col(value).cast("string")), lg_k)
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("double").alias(name))


def _uniform(seed: int, cols: Sequence[str]) -> Column:
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_per_group(df: DataFrame, group: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, group size)`` rows per group, uniformly without replacement, seeded.

    Each row gets a pseudo-random number from a hash of the seed and its content; a group's
    sample is its ``n`` smallest numbers. A first pass keeps only rows below a per-group
    threshold that leaves a little more than ``n`` rows in expectation, so the final per-group
    ranking sorts a bounded number of rows; when a threshold keeps too few, it is doubled and
    the step repeats, so the sample is always complete.
    """
    cols = df.columns
    # Equal rows are numbered, so each has a random number of its own.
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    numbered = counted.withColumn("__n", F.explode(F.sequence(F.lit(1), F.col("__n"))))
    ranked = numbered.withColumn("__u", _uniform(seed, [*cols, "__n"])).drop("__n")
    sizes = {r[0]: r[1] for r in df.groupBy(group).count().collect()}
    margin = n + 10 * math.sqrt(n) + 50
    fractions = {g: min(1.0, margin / c) for g, c in sizes.items()}
    while True:
        cond = F.lit(False)
        for g, p in fractions.items():
            cond = cond | ((F.col(group) == F.lit(g)) & (F.col("__u") <= F.lit(p)))
        cand = ranked.where(cond)
        got = {r[0]: r[1] for r in cand.groupBy(group).count().collect()}
        short = [g for g, c in sizes.items() if got.get(g, 0) < min(n, c)]
        if not short:
            break
        for g in short:
            fractions[g] = min(1.0, fractions[g] * 2)
    w = Window.partitionBy(group).orderBy("__u")
    return cand.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= n).drop("__u", "__r")
