"""Groups of documents linked by similar sets of word shingles, found exactly.

The range of shingle hashes is cut into parts, more of them than the shingles by which two similar sets of some
size can differ. So similar sets hold exactly the same shingles in several parts, while sets that only share a
passage rarely do in one. An index lists each set under a signature of each of its parts. Lists of one set are
left out, and pairs that meet in about as many short lists as similar sets do are compared.
In a long list not all sets are compared with each other, but each with the list's first set, its lead.
What the others have in common is then derived from how they differ from the lead: with ``x`` the lead, ``|y & z| = |y & x| + |z & x| - |x| +
|(y ^ x) & (z ^ x)|``. Sets that are all similar to their lead are one group already and need no more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.llm.terms import Bitmap, text_groups
from hopline.llm.words import mix, shingle_set
from hopline.operators.graph import connected_components
from hopline.session import stored

SIZE_RATIO = 1.5  # of the largest to the least set of a size class
PARTS_PER_DIFFERENCE = 1.3  # above 1, so that some parts are equal although others hold no shingle
BUCKET_BITS = 10
SHARED_BITS = 27
TEXT_BYTES = 4 << 20  # that a task works on at once
SMALL_BLOCK = 16
DIFFERENCES_AT_ONCE = 4_000_000


def _size_classes() -> np.ndarray:
    sizes = [1]
    while sizes[-1] < 1 << 31:
        sizes.append(max(sizes[-1] + 1, int(sizes[-1] * SIZE_RATIO)))
    return np.array(sizes)


_FIRST_SIZES = _size_classes()


def _signatures(own: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A set's signatures, how many of them a similar set has at least, and whether they are of a higher size class.

    Two sets are compared in the size class of the larger one, so a set also has the signatures of the
    classes of larger sets that can be similar to it.
    """
    found = [(np.empty(0, np.uint64), 0, False)]
    first, last = np.searchsorted(_FIRST_SIZES, [len(own), len(own) * 100 // percent], "right").tolist()
    hashes = mix(own)
    for size_class in range(first, last + 1) if len(own) else ():
        # Similar sets of at most n shingles differ by no more than 2n * (1 - similarity) / (1 + similarity).
        apart = 2 * (int(_FIRST_SIZES[size_class]) - 1) * (100 - percent) // (100 + percent)
        parts = int(apart * PARTS_PER_DIFFERENCE) + 2
        part = (own >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        signatures = mix(np.add.reduceat(hashes, starts) + np.uint64(size_class))
        if len(starts) <= apart:
            # Too few parts hold shingles. Two such sets share one of their first shingles instead.
            few = len(own) - -(-percent * len(own) // 100) + 1
            signatures = np.concatenate([signatures, mix(hashes[:few] + np.uint64(size_class + 64))])
        found.append((signatures, max(len(starts) - apart, 1), size_class > first))
    counts = [len(signatures) for signatures, _, _ in found]
    return np.concatenate([f[0] for f in found]), np.repeat([f[1] for f in found], counts), np.repeat([f[2] for f in found], counts)


def _digests(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Per row its id, set size and a digest of its set (NULL without words)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for text in batch.column(1):
                own = shingle_set(text.as_py(), words)
                sizes.append(len(own))
                keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key"])

    schema = f"doc_id {dict(docs.dtypes)[id_col]}, n_shingles long, set_key binary"
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(read, schema)


def _wanted_texts(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc, text`` of the wanted documents, and of a few more."""
    chosen = Bitmap(wanted.select(F.xxhash64("doc").alias("hash")), "hash")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.filter(pa.array(chosen.may_hold(batch.column(2).to_numpy())))
            yield kept.select(["doc", "text"])

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("hash"))
    return texts.mapInArrow(read, f"doc {dict(docs.dtypes)[id_col]}, text string")


def _shared_signatures(texts: DataFrame, words: int, percent: int) -> Callable[[np.ndarray], np.ndarray]:
    """A test for signatures that more than one set has; it lets a few others through.

    Signatures are moved in buckets, as four bytes each. The result has ``2 ** SHARED_BITS`` cells for any table.
    """
    low_bits = SHARED_BITS - BUCKET_BITS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = np.arange(1 << BUCKET_BITS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
        for batch in batches:
            for group in text_groups(batch, size=TEXT_BYTES):
                found = np.sort(np.concatenate([_signatures(shingle_set(t.as_py(), words), percent)[0] for t in group.column(1)]))
                ends = np.append(np.searchsorted(found, firsts), len(found))
                rest = (found >> np.uint64(32 - BUCKET_BITS)).astype(np.uint32)
                packed = [rest[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(packed)), pa.int32()), pa.array(packed, pa.binary())], ["bucket", "rest"])

    def repeated(bucket: pa.Table) -> pa.Table:
        rest = np.sort(np.frombuffer(b"".join(bucket.column("rest").to_pylist()), np.uint32))
        cells = np.zeros(1 << low_bits, bool)
        cells[rest[1:][rest[1:] == rest[:-1]] >> np.uint32(32 - low_bits)] = True
        return pa.table({"bucket": bucket.column("bucket")[:1], "cells": pa.array([np.packbits(cells, bitorder="little").tobytes()], pa.binary())})

    packed = texts.mapInArrow(pack, "bucket int, rest binary")
    found = packed.groupBy("bucket").applyInArrow(repeated, "bucket int, cells binary").toArrow()
    shared = np.zeros((1 << BUCKET_BITS, 1 << low_bits >> 3), np.uint8)
    for bucket, cells in zip(found["bucket"].to_pylist(), found["cells"].to_pylist()):
        shared[bucket] = np.frombuffer(cells, np.uint8)
    shared = shared.reshape(-1)

    def may_be_shared(signatures: np.ndarray) -> np.ndarray:
        cells = signatures >> np.uint64(64 - SHARED_BITS)
        return shared[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1 != 0

    return may_be_shared


def _blocks(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``signature, doc, n_shingles, needed, higher, sets``: the sets listed under each shared signature."""
    may_be_shared = _shared_signatures(texts, words, percent)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch, size=TEXT_BYTES):
                rows, sizes = [], []
                for text in group.column(1):
                    own = shingle_set(text.as_py(), words)
                    signatures, needed, higher = _signatures(own, percent)
                    kept = may_be_shared(signatures)
                    rows.append((signatures[kept], needed[kept], higher[kept]))
                    sizes.append(len(own))
                signatures, needed, higher = map(np.concatenate, zip(*rows))
                owners = np.repeat(np.arange(len(group)), [len(r[0]) for r in rows])
                columns = [pa.array(signatures.view(np.int64)), group.column(0).take(pa.array(owners)), pa.array(np.array(sizes)[owners])]
                columns += [pa.array(needed.astype(np.int64)), pa.array(higher.astype(bool))]
                yield pa.RecordBatch.from_arrays(columns, ["signature", "doc", "n_shingles", "needed", "higher"])

    schema = f"signature long, doc {dict(texts.dtypes)['doc']}, n_shingles long, needed long, higher boolean"
    lists = stored(texts.mapInArrow(read, schema), "lists")
    sizes = lists.groupBy("signature").agg(F.count("*").alias("sets"), F.bool_and("higher").alias("only_higher"))
    return stored(lists.join(sizes.where("sets > 1 AND NOT only_higher").drop("only_higher"), "signature"), "blocks")


def _near_pairs(blocks: DataFrame, percent: int) -> DataFrame:
    """``lead, doc``: the pairs of sets that meet in small blocks at least half as often as similar ones meet at all."""
    small = blocks.where(F.col("sets") <= SMALL_BLOCK)
    a, b = (small.select("signature", *[F.col(c).alias(f"{c}_{side}") for c in ("doc", "n_shingles", "needed", "higher")]) for side in "ab")
    fewer, more = F.least("n_shingles_a", "n_shingles_b"), F.greatest("n_shingles_a", "n_shingles_b")
    met = a.join(b, "signature").where("doc_a < doc_b AND NOT (higher_a AND higher_b)").where(100 * fewer >= percent * more)
    times = met.groupBy(F.col("doc_a").alias("lead"), F.col("doc_b").alias("doc")).agg(
        F.count("*").alias("times"), F.min(F.greatest("needed_a", "needed_b")).alias("needed")
    )
    return times.where("2 * times >= needed").select("lead", "doc")


def _led(blocks: DataFrame) -> DataFrame:
    """``lead, doc``: the sets of large blocks and their leads.

    Similar sets that meet in small blocks too rarely meet in many large ones, so sets that are in few large
    blocks are left out.
    """
    large = blocks.where(F.col("sets") > SMALL_BLOCK).select("signature", "doc", "higher", "needed")
    often = large.groupBy("doc", "higher").agg(F.count("*").alias("times"), F.min("needed").alias("needed")).where("2 * times >= needed")
    large = stored(large.join(often.select("doc", "higher"), ["doc", "higher"], "left_semi").select("signature", "doc"), "large-blocks")
    leads = large.groupBy("signature").agg(F.min("doc").alias("lead"))
    return large.join(leads, "signature").where("doc != lead").select("lead", "doc")


def _similar(shared, left, right, percent: int):
    """``shared / union >= percent / 100`` in whole numbers, for columns and for arrays."""
    return 100 * shared >= percent * (left + right - shared)


def _compared(candidates: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``lead, doc, leads, n, n_lead, shared, linked, differing`` for candidates ``lead, doc, leads``.

    ``differing`` holds the shingles that only one of both sets has, where ``leads`` is set.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch, batch.schema.get_field_index("text"), TEXT_BYTES):
                sizes, differing = [], []
                for leads, text_lead, text in zip(*(group.column(c) for c in ("leads", "text_lead", "text"))):
                    lead, own = shingle_set(text_lead.as_py(), words), shingle_set(text.as_py(), words)
                    apart = np.setxor1d(lead, own, assume_unique=True)
                    sizes.append((len(own), len(lead), (len(own) + len(lead) - len(apart)) // 2))
                    differing.append(apart.view(np.int64) if leads.as_py() else None)
                n, n_lead, shared = np.array(sizes, np.int64).reshape(-1, 3).T
                counts = [pa.array(c) for c in (n, n_lead, shared, _similar(shared, n, n_lead, percent))]
                columns = [*(group.column(c) for c in ("lead", "doc", "leads")), *counts, pa.array(differing, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["lead", "doc", "leads", "n", "n_lead", "shared", "linked", "differing"])

    kind = dict(texts.dtypes)["doc"]
    both = candidates.join(texts.select(F.col("doc").alias("lead"), F.col("text").alias("text_lead")), "lead").join(texts, "doc")
    schema = f"lead {kind}, doc {kind}, leads boolean, n long, n_lead long, shared long, linked boolean, differing array<long>"
    return both.mapInArrow(compare, schema)


def _derived_links(related: DataFrame, percent: int) -> DataFrame:
    """Links among the sets that met at a lead, where not all of them are similar to it.

    ``related`` has a row per lead and set. Every set that is not similar to the lead asks all others. The
    rows of a lead are worked on in blocks of about ``DIFFERENCES_AT_ONCE`` shingles, by how they differ
    from the lead, and a block returns no more links than join its sets.
    """
    sizes = related.groupBy("lead").agg(
        F.sum(F.size("differing")).alias("all"), F.sum(F.when(~F.col("linked"), F.size("differing"))).alias("apart"), F.count("*").alias("sets")
    )
    spread = sizes.where("apart IS NOT NULL AND sets > 1").select(
        "lead", *[F.ceil((F.col(c) + 1) / DIFFERENCES_AT_ONCE).cast("int").alias(name) for c, name in (("all", "rows"), ("apart", "columns"))]
    )
    members = related.join(stored(spread, "open-leads"), "lead")

    def block(count: str):
        return F.pmod(F.xxhash64("doc"), F.col(count)).cast("int")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    fields = ["lead", "doc", "n", "n_lead", "shared", "linked", "differing"]
    own = members.select(*fields, F.lit(False).alias("asks"), block("rows").alias("i"), every("columns").alias("j"))
    asking = members.where("NOT linked").select(*fields, F.lit(True).alias("asks"), every("rows").alias("i"), block("columns").alias("j"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own, asking = rows[~rows["asks"]].reset_index(drop=True), rows[rows["asks"]]
        found: list[tuple] = []
        if len(own) and len(asking):
            docs, n, shared = own["doc"].tolist(), own["n"].to_numpy(), own["shared"].to_numpy()
            owners = np.repeat(np.arange(len(own)), own["differing"].map(len))
            shingles = np.concatenate(own["differing"].tolist())
            order = np.argsort(shingles, kind="stable")
            shingles, owners = shingles[order], owners[order]
            # Sets that are similar to the lead are in one group from the start.
            group = np.where(own["linked"], -1, np.arange(len(own)))
            place = {doc: k for k, doc in enumerate(docs)}
            for doc, size, common, n_lead, differing in zip(*(asking[c] for c in ("doc", "n", "shared", "n_lead", "differing"))):
                first, last = np.searchsorted(shingles, differing, "left"), np.searchsorted(shingles, differing, "right")
                counts = last - first
                hits = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
                both = shared + common - n_lead + np.bincount(owners[hits], minlength=len(own))
                near = np.flatnonzero(_similar(both, n, size, percent))
                own_group = group[place[doc]] if doc in place else None
                groups, at = np.unique(group[near], return_index=True)
                for other, k in zip(groups.tolist(), near[at].tolist()):
                    if other != own_group and docs[k] != doc:
                        found.append((docs[k], doc))
                if own_group is not None and len(near):
                    group[np.isin(group, groups)] = own_group if -1 not in groups else -1
        return pd.DataFrame(found, columns=["a", "b"])

    kind = dict(related.dtypes)["doc"]
    return own.union(asking).groupBy("lead", "i", "j").applyInPandas(compare, f"a {kind}, b {kind}")


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per input row: its id, ``n_shingles`` and ``component_id``.

    Documents are linked if their sets of distinct word shingles have a Jaccard similarity of ``percent``
    / 100 or above; ``component_id`` is the least id reachable over links. Words are split at ASCII white
    space, with A-Z in lower case; a text of fewer words is one shingle. NULL, empty and blank texts have
    none and are linked with nothing, as are rows without an id. Rows that repeat an id should have the
    same text. Other columns are ignored. An empty table gives an empty result.
    """
    signed = stored(_digests(docs, id_col, text_col, shingle_words), "signed-sets")
    same = signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    firsts = stored(same.groupBy("set_key").agg(F.min("doc_id").alias("doc")), "distinct-sets")
    blocks = _blocks(_wanted_texts(docs, firsts, id_col, text_col), shingle_words, percent)
    met = _led(blocks).withColumn("leads", F.lit(True)).union(_near_pairs(blocks, percent).withColumn("leads", F.lit(False)))
    candidates = stored(met.groupBy("lead", "doc").agg(F.max("leads").alias("leads")), "candidates")
    wanted = candidates.select("doc").union(candidates.select("lead")).distinct()
    texts = _wanted_texts(docs, wanted, id_col, text_col).dropDuplicates(["doc"])
    related = stored(_compared(candidates, texts, shingle_words, percent), "related")
    links = related.where("linked").select("lead", "doc").union(_derived_links(related.where("leads"), percent))
    found = connected_components(links, "lead", "doc").select(F.col("node").alias("doc"), "component")
    reached = firsts.join(found, "doc", "left").select("set_key", F.coalesce("component", "doc").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.join(stored(reached, "reached"), "set_key", "left").select("doc_id", "n_shingles", component.alias("component_id"))
