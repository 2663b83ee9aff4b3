"""Near-duplicate documents by compressed MinHash registers, confirmed on whole shingle sets.

Each document's distinct word shingles give ``REGISTERS`` minima under as many hash functions. A
register keeps a minimum as HyperMinHash does: its number of leading zeros and the next ``MANTISSA``
bits, two bytes in all. Documents that agree in a band of registers are compared:

1. identical shingle sets are reduced to one representative;
2. each representative is linked to the first one of each band it shares, if they are similar;
3. groups that met in some band but are not yet joined are compared member by member, in blocks;
4. connected components over the confirmed links name the groups.

Step 2 makes one pair per document and band, however many share the band. Step 3 covers the pairs
that step 2 leaves out, where they can still join two groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.llm.words import shingle_set
from hopline.operators.graph import connected_components
from hopline.session import stored

BAND_ROWS = 6
BANDS = 42
REGISTERS = BAND_ROWS * BANDS
MANTISSA = 10
SLACK = 0.15  # an estimate's greatest error that still leads to confirmation: six standard deviations
BLOCK = 500
_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _rng.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The compressed minima of a non-empty shingle set."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1024):
        part = shingles[at : at + 1024, None] * _FACTORS
        part += _TERMS
        np.minimum(least, part.min(0), out=least)
    # Float exponents count the leading zeros; fractions hold the bits after the first one.
    fraction, exponent = np.frexp((least >> np.uint64(11)).astype(np.float64) + 0.5)
    return ((53 - exponent) << MANTISSA | ((2 * fraction - 1) * (1 << MANTISSA)).astype(np.int64)).astype("<u2")


def collision_rate(sizes: np.ndarray) -> np.ndarray:
    """How often registers of disjoint sets agree by chance; ``sizes`` holds two set sizes per row.

    Two minima fall into the same cell of width w with probability w * n * m * (1 - x) ** (n + m - 2)
    at x; the sum over a range of leading zeros is an integral with a closed form.
    """
    n, m = sizes[:, :1].astype(np.float64), sizes[:, 1:].astype(np.float64)
    high = 0.5 ** np.arange(40)
    mass = (1 - high / 2) ** (n + m - 1) - (1 - high) ** (n + m - 1)
    return (n * m / (n + m - 1) * mass * high / 2 ** (MANTISSA + 1)).sum(1)


def estimate(matches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, corrected for chance collisions."""
    chance = collision_rate(sizes)
    return (matches / REGISTERS - chance) / (1 - chance)


def _sketches(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Per row: ``doc_id, n_shingles, set_key`` and ``registers``; the last two NULL for no shingles."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), size) for t in batch.column(1)]
            columns = [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "registers"])

    schema = f"doc_id {dict(docs.dtypes)[id_col]}, n_shingles long, set_key binary, registers binary"
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(sketch, schema)


def _with_sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``doc, shingles`` of the wanted documents."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), size).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc", "shingles"])

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(wanted, "doc", "left_semi")
    return texts.mapInArrow(sets, f"doc {dict(docs.dtypes)[id_col]}, shingles array<long>").dropDuplicates(["doc"])


def _similar(shared, left, right, percent: int):
    """``shared / union >= percent / 100`` in whole numbers, for columns and for arrays."""
    return 100 * shared >= percent * (left + right - shared)


def _confirmed(pairs: DataFrame, firsts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole shingle sets are similar enough.

    Sets are fetched only for pairs whose estimate comes near the threshold.
    """

    @F.pandas_udf("double")
    def estimated(left: pd.Series, right: pd.Series, left_size: pd.Series, right_size: pd.Series) -> pd.Series:
        if left.empty:
            return pd.Series([], dtype="float64")
        a, b = (np.frombuffer(b"".join(side), "<u2").reshape(-1, REGISTERS) for side in (left, right))
        return pd.Series(estimate((a == b).sum(1), np.stack([left_size, right_size], 1)))

    for end in ("a", "b"):
        own = firsts.select(F.col("doc").alias(end), F.col("registers").alias(f"registers_{end}"), F.col("n_shingles").alias(f"n_{end}"))
        pairs = pairs.join(own, end)
    likely = pairs.where(estimated("registers_a", "registers_b", "n_a", "n_b") >= percent / 100 - SLACK).select("a", "b")
    for end in ("a", "b"):
        likely = likely.join(sets.select(F.col("doc").alias(end), F.col("shingles").alias(f"set_{end}")), end)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return likely.where(_similar(shared, F.size("set_a"), F.size("set_b"), percent)).select("a", "b")


def _cross_links(members: DataFrame, met: DataFrame, percent: int) -> DataFrame:
    """Links between groups: of each ``host`` with its ``guest`` groups, and of these with each other.

    Everything that met at a host is compared with its guests in blocks, so a task holds about two
    blocks of documents, however large the groups are. A block returns no more links than join its groups.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("n"))
    guest_sizes = met.join(sizes.withColumnRenamed("component", "guest"), "guest").groupBy("host").agg(F.sum("n").alias("guests"))
    spread = stored(
        guest_sizes.join(sizes.withColumnRenamed("component", "host"), "host").select(
            "host",
            F.ceil((F.col("n") + F.col("guests")) / BLOCK).cast("int").alias("rows"),
            F.ceil(F.col("guests") / BLOCK).cast("int").alias("columns"),
        ),
        "blocks",
    )
    meeting = met.select("host", F.col("guest").alias("component"))
    guests = members.join(meeting, "component").join(spread, "host")
    hosts = members.join(spread, members["component"] == spread["host"])
    fields = ["host", "component", "doc", "registers", "shingles"]

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("doc"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    left = [side.select(*fields, F.lit(False).alias("asks"), block("rows").alias("i"), every("columns").alias("j")) for side in (hosts, guests)]
    right = guests.select(*fields, F.lit(True).alias("asks"), every("rows").alias("i"), block("columns").alias("j"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own, asking = rows[~rows["asks"]], rows[rows["asks"]]
        found: list[tuple] = []
        if len(own) and len(asking):
            docs, groups = own["doc"].tolist(), own["component"].to_numpy()
            sizes = own["shingles"].map(len).to_numpy()
            table = np.frombuffer(b"".join(own["registers"]), "<u2").reshape(-1, REGISTERS)
            shingles = np.concatenate(own["shingles"].tolist())
            order = np.argsort(shingles, kind="stable")
            shingles, owners = shingles[order], np.repeat(np.arange(len(own)), sizes)[order]
            root = {group: group for group in rows["component"]}

            def top(group):
                while root[group] != group:
                    group = root[group]
                return group

            for doc, group, registers_, asked in zip(asking["doc"], asking["component"], asking["registers"], asking["shingles"]):
                matches = (table == np.frombuffer(registers_, "<u2")).sum(1)
                # The correction only lowers an estimate, so it is worked out where it can matter.
                likely = np.flatnonzero((groups != group) & (matches >= REGISTERS * (percent / 100 - SLACK)))
                corrected = estimate(matches[likely], np.stack([sizes[likely], np.full(len(likely), len(asked))], 1))
                likely = likely[corrected >= percent / 100 - SLACK]
                if not len(likely):
                    continue
                first, last = np.searchsorted(shingles, asked, "left"), np.searchsorted(shingles, asked, "right")
                counts = last - first
                hits = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
                shared = np.bincount(owners[hits], minlength=len(own))
                for k in likely[_similar(shared, sizes, len(asked), percent)[likely]]:
                    if top(groups[k]) != top(group):
                        root[top(groups[k])] = top(group)
                        found.append((docs[k], doc))
        return pd.DataFrame(found, columns=["a", "b"])

    kind = dict(members.dtypes)["doc"]
    return left[0].union(left[1]).union(right).groupBy("host", "i", "j").applyInPandas(compare, f"a {kind}, b {kind}")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per input row: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of distinct word shingles have a Jaccard similarity of at
    least ``percent`` / 100; ``component_id`` is the least id reachable over links, and the document
    with that id is kept. Words are split at ASCII white space, with A-Z in lower case; a text of
    fewer words is one shingle. NULL, empty and blank texts have none and are linked with nothing.
    Rows without an id are linked with nothing and kept. Rows that repeat an id should have the same
    text. Other columns are ignored. An empty table gives an empty result.

    Two documents at the least similarity share no band with a probability of five in a million.
    """
    sketches = stored(_sketches(docs, id_col, text_col, shingle_words), "sketches")
    same = sketches.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    firsts = stored(same.groupBy("set_key", "registers", "n_shingles").agg(F.min("doc_id").alias("doc")), "representatives")

    width = 2 * BAND_ROWS
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substring("registers", k * width + 1, F.lit(width)))
    )
    banded = firsts.select("doc", F.explode(bands).alias("band"))
    leads = banded.groupBy("band").agg(F.min("doc").alias("lead"), F.count("*").alias("n")).where("n > 1")
    shared = stored(banded.join(stored(leads, "leads"), "band"), "shared-bands")
    sets = stored(_with_sets(docs, shared.select("doc").distinct(), id_col, text_col, shingle_words), "shingles")
    pairs = shared.where("doc != lead").select(F.col("lead").alias("a"), F.col("doc").alias("b")).distinct()
    links = stored(_confirmed(pairs, firsts, sets, percent), "links")

    found = stored(connected_components(links).select(F.col("node").alias("doc"), "component"), "components")
    members = sets.join(firsts.select("doc", "registers"), "doc").join(found, "doc", "left")
    members = stored(members.select("doc", F.coalesce("component", "doc").alias("component"), "registers", "shingles"), "members")
    # In a band of two documents the only pair is already compared.
    sizes = members.groupBy("component").agg(F.count("*").alias("n"))
    present = shared.where("n > 2").select("band", "doc").join(members.select("doc", "component"), "doc")
    present = stored(present.select("band", "component").distinct().join(sizes, "component"), "present")
    hosts = present.groupBy("band").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("groups")).where("groups > 1")
    met = present.join(stored(hosts.select("band", F.col("top.component").alias("host")), "hosts"), "band")
    met = stored(met.where("component != host").select("host", F.col("component").alias("guest")).distinct(), "meetings")
    links = links.union(_cross_links(members, met, percent))
    found = connected_components(links).select(F.col("node").alias("doc"), "component")

    reached = firsts.join(found, "doc", "left").select("set_key", F.coalesce("component", "doc").alias("component"))
    result = sketches.join(stored(reached, "reached"), "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns; see ``near_duplicates``."""
    gone = near_duplicates(docs, id_col, text_col, shingle_words, percent).where("NOT kept AND doc_id IS NOT NULL")
    return docs.join(gone.select(F.col("doc_id").alias(id_col)), id_col, "left_anti").select(docs.columns)
