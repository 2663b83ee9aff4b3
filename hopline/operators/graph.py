"""Connected components of a link graph, in a number of rounds that grows with its logarithm.

Each round links every node to the least node it can see: first its larger neighbours to the least
of all its neighbours, then its smaller neighbours and itself to the least of those. Long chains
shrink by a factor each round until every component is a star around its least node. Both steps
are aggregations and joins, so a node with very many links is combined before it is shuffled and
its links are split between tasks. Each round is a table in the checkpoint folder: the plan does
not grow, and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.session import stored


def _least(rows: DataFrame, node: str, other: str) -> DataFrame:
    """Each node's least neighbour.

    Grouping by the node's hash too leaves the result partitioned by both, so a join by node
    shuffles it once more; only then can adaptive execution split the other side's hot nodes.
    """
    return rows.groupBy(node, F.xxhash64(node)).agg(F.min(other).alias("least")).select(node, "least")


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component`` for every node with a link to another; component = its least node.

    Links have no direction; repeated links, links of a node to itself and NULLs add nothing.
    """
    ends = [F.greatest(left, right).alias("high"), F.least(left, right).alias("low")]
    pairs = stored(links.dropna(subset=[left, right]).select(*ends).where("high != low").distinct(), "links")
    state = None
    while True:
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            pairs.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        seen = both.where("other > node").join(_least(both, "node", "other"), "node")
        seen = seen.select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        lower = seen.join(_least(seen, "high", "low"), "high")
        moved = lower.select("high", F.col("least").alias("low")).union(
            lower.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        )
        pairs = stored(moved.distinct(), "links")
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            break
        state = now
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def clusters(rows: DataFrame, node: str = "id", key: str = "key") -> DataFrame:
    """``node, cluster_id, cluster_size`` for ids that share a key with another, also through others.

    Each id is linked to the least id with the same key; a key of very many ids adds one link for
    each of them, not one for each pair.
    """
    rows = stored(rows.select(node, key).distinct(), "keys")
    links = rows.join(_least(rows, key, node), key).select(F.col(node).alias("a"), F.col("least").alias("b"))
    found = stored(connected_components(links), "components")
    sizes = found.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return found.join(sizes, "component").select(F.col("node").alias(node), F.col("component").alias("cluster_id"), "cluster_size")
