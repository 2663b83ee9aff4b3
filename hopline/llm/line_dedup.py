"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join. A line is its set of distinct words, ordered by rarity in the corpus.
A word that only one of two sets has parts at most two neighbours in that order, so similar sets have
many pairs of neighbours in common, and at least one among their first, rarest pairs (prefix filter).
Few unlike lines share such a pair, and most pairs occur in one line only and are never moved with it.
Two sets must also differ little in size (length filter) and have enough words before and after the
shared pair (positional filter). A 64-bit outline of each set, in which every word flips one bit, bounds
from below how many words two sets don't share. What remains is confirmed on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.llm.terms import Bitmap
from hopline.llm.words import SEPARATORS, mix, word_hashes
from hopline.session import stored

RARITY_BITS = 20
RARITY_CELLS = 1 << RARITY_BITS
PERCENT = 80
SMALL_GROUP = 50
BLOCK = 500
GROUP_BYTES = 1 << 20
LINE_SHIFT = 40


def _words_of_lines(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Hash and line number of each word of a text, and its number of lines."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    blank, feeds = np.isin(data, list(SEPARATORS), kind="table"), np.flatnonzero(data == ord("\n"))
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank])[:-1])
    return word_hashes(text), np.searchsorted(feeds, starts), len(feeds) + 1


def _groups(batch: pa.RecordBatch, text: int = 1) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in groups of about ``GROUP_BYTES`` of text, to be worked on together."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    bounds = [0, *np.flatnonzero(np.diff(total // GROUP_BYTES)) + 1, len(batch)]
    for start, end in zip(bounds, bounds[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def _hash_of(at: str) -> Column:
    """A line's hash from its place."""
    return F.xxhash64(f"{at}.doc_id").bitwiseXOR(F.shiftleft(F.col(f"{at}.line").cast("long"), LINE_SHIFT))


def _cells(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def word_order(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The place of each of ``RARITY_CELLS`` hash cells when they are ordered by how often their words occur.

    Any order that is the same for all lines keeps the join exact. So words may share a cell, and a task
    reports only cells with clearly more words than its average; the table has the same small size for
    every corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_CELLS, np.int64)
        for batch in batches:
            for group in _groups(batch, 0):
                total += np.bincount(np.concatenate([_cells(word_hashes(t.as_py())) for t in group.column(0)]), minlength=RARITY_CELLS)
        average = total.mean()
        cells = np.flatnonzero(total > average + 5 * average**0.5 + 1)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    often = np.zeros(RARITY_CELLS, np.int64)
    found = docs.select(F.col(text_col)).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    often[found["cell"].to_numpy()] = found["n"].to_numpy()
    order = np.empty(RARITY_CELLS, np.uint64)
    order[np.argsort(often, kind="stable")] = np.arange(RARITY_CELLS, dtype=np.uint64)
    return order


def _line_sets(texts: list[str | None], order: np.ndarray):
    """The distinct words of all lines with words of some texts: words, their number per line, the lines' texts and numbers.

    Hashes are changed so that they rise from rare to common words, and each line's words are sorted.
    """
    found = [_words_of_lines(text) for text in texts]
    words, lines = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    owners = np.repeat(np.arange(len(texts)), [len(words) for words, _, _ in found])
    starts = np.flatnonzero(np.diff(lines, prepend=-1) | np.diff(owners, prepend=-1))
    words = order[_cells(words)] << np.uint64(64 - RARITY_BITS) | words & np.uint64((1 << 64 - RARITY_BITS) - 1)
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(words)]):
        words[start:end].sort()
    new = np.ones(len(words), bool)
    new[1:] = words[1:] != words[:-1]
    new[starts] = True
    sizes = np.add.reduceat(new, starts, dtype=np.int64) if len(starts) else starts
    return words[new], sizes, owners[starts], lines[starts]


def _prefix(size):
    """How many of a set's first pairs of neighbours must be looked up.

    Of two similar sets with ``s`` words together, ``c >= PERCENT * s / (100 + PERCENT)`` are shared. Each of
    the ``s - 2 * c`` others parts at most one of the ``c - 1`` pairs that the shared words form.
    """
    together = size + -(-PERCENT * size // 100)
    return size + 1 - -(-(2 * PERCENT - 100) * together // (100 + PERCENT))


def _lines(docs: DataFrame, order: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """One row per line with words: its place, its set's size, 128-bit key and outline, and its first pairs of neighbours.

    The pairs are hashes. Sets of up to three words have none: they are similar enough only if they are equal.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _groups(batch):
                words, sizes, owners, numbers = _line_sets(group.column(1).to_pylist(), order)
                starts, used = np.cumsum(sizes) - sizes, np.where(sizes > 3, _prefix(sizes), 0)
                keys = [np.add.reduceat(mix(words + np.uint64(k)), starts) if len(starts) else words for k in (1, 2)]
                outlines = np.bitwise_xor.reduceat(np.uint64(1) << (words & np.uint64(63)), starts) if len(starts) else words
                ends = np.cumsum(used)
                at = np.arange(used.sum()) + np.repeat(starts - ends + used, used)
                pairs = mix(mix(words[at]) + words[at + 1])
                columns = [
                    group.column(0).take(pa.array(owners)),
                    pa.array(numbers.astype(np.int32)),
                    pa.array(sizes.astype(np.int32)),
                    *(pa.array(k.view(np.int64)) for k in (*keys, outlines)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(pairs.view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "n", "key_a", "key_b", "outline", "pairs"])

    schema = f"doc_id {dict(docs.dtypes)[id_col]}, line int, n int, key_a long, key_b long, outline long, pairs array<long>"
    return docs.select(F.col(id_col), F.col(text_col)).where(F.col(id_col).isNotNull()).mapInArrow(split, schema)


def _index(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """``at, n, outline, place, word``: the pairs of neighbours ``word`` of the lines ``firsts``.

    Pairs that only one of these lines has are left out, but for a few.
    """
    wanted = Bitmap(firsts.select(_hash_of("at").alias("hash")), "hash")
    lines = lines.withColumn("at", F.struct("doc_id", "line"))
    lines = lines.select("doc_id", "line", "n", "outline", "pairs", _hash_of("at").alias("hash"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.may_hold(batch.column(1).to_numpy())))
            yield pa.RecordBatch.from_arrays([batch.column(0).flatten()], ["word"])

    names = lines.select("pairs", "hash").mapInArrow(name, "word long")
    shared = Bitmap(names.groupBy("word").agg(F.count("*").alias("lines")).where("lines > 1"), "word")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.may_hold(batch.column(5).to_numpy())))
            pairs, sizes = batch.column(4).flatten().to_numpy(), np.diff(batch.column(4).offsets.to_numpy())
            places = np.arange(len(pairs)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = np.flatnonzero(shared.may_hold(pairs))
            owners = pa.array(np.repeat(np.arange(len(batch)), sizes)[kept])
            columns = [*(batch.column(k).take(owners) for k in range(4)), pa.array(places[kept].astype(np.int32)), pa.array(pairs[kept])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "n", "outline", "place", "word"])

    found = lines.mapInArrow(read, f"doc_id {dict(lines.dtypes)['doc_id']}, line int, n int, outline long, place int, word long")
    found = found.select(F.struct("doc_id", "line").alias("at"), "n", "outline", "place", "word")
    return found.join(firsts.select("at"), "at", "left_semi")


def _sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``at, words`` for the wanted lines ``at`` (document id and line number), and for a few more.

    Texts are not shuffled: each task picks the wanted lines by a bitmap of fixed size.
    """
    chosen = Bitmap(wanted.select(_hash_of("at").alias("hash")), "hash")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _groups(batch):
                owners, numbers, sets = [], [], []
                for row, (text, doc) in enumerate(zip(group.column(1), group.column(2).to_numpy().view(np.uint64))):
                    words, lines, n_lines = _words_of_lines(text.as_py())
                    found = np.flatnonzero(chosen.may_hold(doc ^ np.arange(n_lines, dtype=np.uint64) << np.uint64(LINE_SHIFT)))
                    bounds = zip(np.searchsorted(lines, found), np.searchsorted(lines, found, "right"))
                    sets.extend(np.unique(words[a:b]).view(np.int64) for a, b in bounds)
                    owners.append(np.full(len(found), row))
                    numbers.append(found)
                columns = [group.column(0).take(pa.array(np.concatenate(owners))), pa.array(np.concatenate(numbers).astype(np.int32)), pa.array(sets, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "words"])

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col), F.col(text_col), F.xxhash64(id_col).alias("hash"))
    found = texts.mapInArrow(read, f"doc_id {dict(docs.dtypes)[id_col]}, line int, words array<long>")
    return found.select(F.struct("doc_id", "line").alias("at"), "words")


def _enough(shared, left, right):
    """``shared / union >= PERCENT / 100`` in whole numbers, for columns and for arrays."""
    return 100 * shared >= PERCENT * (left + right - shared)


def _plausible(differing, left, right):
    """Whether sets that differ in at least ``differing`` words can be similar enough."""
    return (100 + PERCENT) * differing <= (100 - PERCENT) * (left + right)


def _candidates(left: DataFrame, right: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join of index rows ``_a`` and ``_b`` that agree in ``on`` and pass all filters.

    An inner join gives each pair once, the earlier line as ``a``.
    """
    n_a, n_b = F.col("n_a"), F.col("n_b")
    most = F.least("place_a", "place_b") + F.least(n_a - F.col("place_a"), n_b - F.col("place_b"))
    differing = F.bit_count(F.col("outline_a").bitwiseXOR(F.col("outline_b")))
    met = reduce(and_, (F.col(f"{c}_a") == F.col(f"{c}_b") for c in on))
    order = F.col("at_a") < F.col("at_b") if how == "inner" else F.col("at_a") != F.col("at_b")
    return left.join(right, met & order & _enough(most, n_a, n_b) & _plausible(differing, n_a, n_b), how)


def _named(rows: DataFrame, end: str) -> DataFrame:
    return rows.select(*[F.col(c).alias(f"{c}_{end}") for c in rows.columns])


def _in_blocks(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of each word as ``own`` and ``asking`` rows, in groups ``word, i, j`` of two blocks.

    Block ``i`` of a word's own rows meets block ``j`` of its asking rows, for all blocks.
    """
    sizes = rows.groupBy("word").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows, fields = rows.join(sizes, "word"), rows.columns
    block, others = F.pmod(F.xxhash64("at"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return rows.select(*fields, block.alias("i"), others.alias("j")), rows.select(*fields, others.alias("i"), block.alias("j"))


def _repeats_in_large_groups(candidates: DataFrame, sets: DataFrame, known: DataFrame) -> DataFrame:
    """Candidates ``at`` similar to an earlier line with the same rare word, without those ``known`` to be.

    Only groups with other candidates are compared, and only these are looked up in them.
    The lines of a word are compared block by block, so a task holds two blocks, and only the lines
    to remove are returned.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        own, asks = group[~group["asks"]], group[group["asks"]]
        found = []
        if len(own) and len(asks):
            sizes, places = own["words"].map(len).to_numpy(), list(zip(own["doc_id"], own["line"]))
            words = np.concatenate(own["words"].tolist())
            order = np.argsort(words, kind="stable")
            words, owners = words[order], np.repeat(np.arange(len(own)), sizes)[order]
            for doc, line, asked in zip(asks["doc_id"], asks["line"], asks["words"]):
                first, last = np.searchsorted(words, asked, "left"), np.searchsorted(words, asked, "right")
                counts = last - first
                hits = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
                shared = np.bincount(owners[hits], minlength=len(own))
                if any(places[k] < (doc, line) for k in np.flatnonzero(_enough(shared, sizes, len(asked)))):
                    found.append((doc, line))
        return pd.DataFrame(found, columns=["doc_id", "line"])

    candidates = candidates.join(known.withColumn("known", F.lit(True)), "at", "left")
    candidates = stored(candidates.join(candidates.where("known IS NULL").select("word").distinct(), "word", "left_semi"), "open-candidates")
    own, asking = _in_blocks(candidates.join(sets, "at"))
    asking = asking.where("known IS NULL")
    both = own.withColumn("asks", F.lit(False)).union(asking.withColumn("asks", F.lit(True)))
    kind = dict(sets.select("at.*").dtypes)["doc_id"]
    groups = both.select("word", "i", "j", "at.*", "words", "asks").groupBy("word", "i", "j")
    return groups.applyInPandas(compare, f"doc_id {kind}, line int").select(F.struct("doc_id", "line").alias("at"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, line`` of each line to remove, with lines numbered from 0.

    A line goes if an earlier line, by document id and line number, has the same words or a Jaccard
    similarity of ``PERCENT`` / 100 or more to it, whether or not that line itself stays. Lines end
    at line feeds; words are split at ASCII white space, with A-Z in lower case. Blank lines stay, as
    do all lines of documents without an id; NULL texts have no words. Documents that repeat an id
    should have the same text. Other columns are ignored. An empty table gives an empty result.
    """
    lines = stored(_lines(docs, word_order(docs, text_col), id_col, text_col), "lines")
    at = F.struct("doc_id", "line")
    firsts = stored(lines.groupBy("key_a", "key_b").agg(F.min(at).alias("at")), "distinct-lines")

    index = stored(_index(lines, firsts), "word-pairs")
    sizes = index.groupBy("word").agg(F.count("*").alias("lines")).where("lines > 1")
    index = stored(index.join(sizes, "word"), "line-index")
    small, large = index.where(F.col("lines") <= SMALL_GROUP).drop("lines"), index.where(F.col("lines") > SMALL_GROUP).drop("lines")
    pairs = _candidates(_named(small, "a"), _named(small, "b"), ["word"], "inner").select("at_a", "at_b").distinct()
    # Most lines of a large group are similar to its first one, and then need no other comparison.
    leads = large.groupBy("word").agg(F.min(F.struct("at", "n", "outline", "place")).alias("lead")).select("word", "lead.*")
    pairs = pairs.union(_candidates(_named(leads, "a"), _named(large, "b"), ["word"], "inner").select("at_a", "at_b")).distinct()
    pairs = stored(pairs, "line-pairs")
    # A large group gives each line with any candidate once, not the pairs.
    own, asking = _in_blocks(large)
    large = _candidates(_named(asking, "a"), _named(own, "b"), ["word", "i", "j"], "left_semi")
    large = stored(large.select(F.col("word_a").alias("word"), F.col("at_a").alias("at")).distinct(), "line-candidates")
    wanted = pairs.select(F.col("at_a").alias("at")).union(pairs.select("at_b")).union(large.select("at")).distinct()
    sets = stored(_sets(docs, wanted, id_col, text_col), "line-sets")
    for end in "ab":
        pairs = pairs.join(sets.select(F.col("at").alias(f"at_{end}"), F.col("words").alias(f"words_{end}")), f"at_{end}")
    shared = F.size(F.array_intersect("words_a", "words_b"))
    similar = pairs.where(_enough(shared, F.size("words_a"), F.size("words_b"))).select(F.col("at_b").alias("at"))
    similar = stored(similar.distinct(), "similar-pairs")
    gone = stored(similar.union(_repeats_in_large_groups(large, sets, similar)).distinct(), "similar-lines")

    marked = firsts.join(gone.withColumn("similar", F.lit(True)), "at", "left").select("key_a", "key_b", F.col("at").alias("first"), "similar")
    found = lines.select("key_a", "key_b", at.alias("at")).join(stored(marked, "marked-lines"), ["key_a", "key_b"])
    return found.where("similar OR at != first").select("at.doc_id", "at.line")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the lines of ``repeated_lines`` taken out of their texts."""
    gone = repeated_lines(docs, id_col, text_col).groupBy("doc_id").agg(F.collect_set("line").alias("gone"))
    name = max(docs.columns, key=len) + "_gone"
    joined = docs.join(gone.select(F.col("doc_id").alias(id_col), F.col("gone").alias(name)), id_col, "left")
    kept = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains(name, i))
    text = F.when(F.col(name).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn(text_col, text).select(docs.columns)
