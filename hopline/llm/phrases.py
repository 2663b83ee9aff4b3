"""Phrases of two to four words that occur together far more often than their parts do apart.

Phrases are counted one word longer at a time. A phrase of ``k + 1`` words is a pair of overlapping
phrases of ``k`` words, and only pairs of frequent ones are looked at. The ``RANKED`` most frequent ones
are numbered by rank, which cuts the table of all their pairs into square tiles of 2 ** 16 cells. A task
sends for each tile either its cells in order, two bytes for each occurrence, or, where that is smaller,
the counts of all cells; they are added up by address. All other pairs are sent as sorted keys with
counts. What tasks hold and what is broadcast has a fixed size: ranks, and for each length a bitmap of
hashed frequent phrases, which can only let too many pairs through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopline.llm.terms import Bitmap, TermReader, text_groups
from hopline.llm.words import mix
from hopline.session import stored

BREAKS = b".,;:!?\n\x0b\x0c\r"
SEPARATORS = b" \t" + BREAKS
TEXT_BYTES = 8 << 20
RANKED = 1 << 16
CELLS = 1 << 16
CELL_TYPE, COUNT_TYPE = np.dtype("<u2"), np.dtype("<u4")
DENSE = CELLS * COUNT_TYPE.itemsize // CELL_TYPE.itemsize  # occurrences from which counts are smaller
KEYS_PER_BUCKET = 1 << 21
HELD_BYTES = 64 << 20
PAIR = np.dtype([("left", "<i8"), ("right", "<i8"), ("n", "<i8")])
UNKNOWN = "und"
LONGEST = 4


@dataclass
class Frequent:
    """What tasks know of the frequent phrases of one length."""

    bitmap: Bitmap
    by_rank: np.ndarray

    def __post_init__(self) -> None:
        self.order = np.argsort(self.by_rank)
        self.keys = self.by_rank[self.order]

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)


def _frequent(phrases: DataFrame) -> Frequent:
    bitmap = Bitmap(phrases, "key")
    # The least size class from which on there are at most RANKED phrases.
    size_class = F.floor(16 * F.log2("n"))
    classes = sorted(phrases.groupBy(size_class).count().collect(), reverse=True)
    total = np.cumsum([n for _, n in classes])
    taken = [c for (c, _), all_n in zip(classes, total) if all_n <= RANKED]
    if not taken:
        return Frequent(bitmap, np.empty(0, np.int64))
    top = phrases.where(size_class >= taken[-1]).select("key", "n").toArrow()
    return Frequent(bitmap, top["key"].to_numpy()[np.argsort(-top["n"].to_numpy(), kind="stable")])


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The keys of the phrases that pairs of overlapping phrases make."""
    return mix(mix(left.view(np.uint64)) + right.view(np.uint64)).view(np.int64)


def _word_keys(reader: TermReader, group: pa.RecordBatch):
    """Per word of some texts: its key, which also tells the language, and its place in the joined texts."""
    joined, hashes, starts, ends, owners = reader.read(group.column(1).to_pylist())
    return joined, mix(hashes + group.column(2).to_numpy().view(np.uint64)[owners]).view(np.int64), starts, ends, owners


def _words(docs: DataFrame) -> DataFrame:
    """``key, lang, word, n`` of every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TermReader(SEPARATORS)
        for batch in batches:
            for group in text_groups(batch, size=TEXT_BYTES):
                joined, keys, starts, ends, owners = _word_keys(reader, group)
                keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
                words = [joined[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                columns = [pa.array(keys), group.column(0).take(pa.array(owners[first])), pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "lang", "word", "n"])

    found = docs.mapInArrow(count, "key long, lang string, word string, n long")
    return found.groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))


def _rows(tiles: np.ndarray, values: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
    """One row per tile with the bytes of its values, which come sorted by tile; and the tiles' bounds."""
    bounds = np.append(np.flatnonzero(np.concatenate([[True], tiles[1:] != tiles[:-1]])[: len(tiles)]), len(tiles))
    offsets = (bounds * values.itemsize).astype(np.int32)
    cells = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(tiles[bounds[:-1]].astype(np.int64)), cells], ["tile", "cells"]), bounds


def _tiles(left: np.ndarray, right: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pairs of ranks as tiles."""
    tile, cell = left >> 8 << 8 | right >> 8, (left & 255) << 8 | right & 255
    codes = np.sort((tile << 16 | cell).astype(np.uint32))
    cells = (codes & np.uint32(CELLS - 1)).astype(CELL_TYPE)
    rows, bounds = _rows(codes >> np.uint32(16), cells)
    dense = np.diff(bounds) >= DENSE
    yield rows.filter(pa.array(~dense))
    for k in np.flatnonzero(dense):
        counts = np.bincount(cells[bounds[k] : bounds[k + 1]], minlength=CELLS).astype(COUNT_TYPE)
        yield pa.RecordBatch.from_arrays([rows.column(0)[k : k + 1], pa.array([counts.tobytes()])], ["tile", "cells"])


def _keyed(left: np.ndarray, right: np.ndarray, buckets: int) -> pa.RecordBatch:
    """All other pairs, counted and sorted; buckets of keys are numbered below 0."""
    keys, first, counts = np.unique(_joined(left, right).view(np.uint64), return_index=True, return_counts=True)
    pairs = np.empty(len(keys), PAIR)
    pairs["left"], pairs["right"], pairs["n"] = left[first], right[first], counts
    return _rows(-1 - (keys >> np.uint64(32)).astype(np.int64) * buckets // (1 << 32), pairs)[0]


def _pairs(docs: DataFrame, known: list[Frequent], buckets: int) -> DataFrame:
    """``tile, cells``: the pairs of overlapping phrases of ``len(known)`` words that may be frequent."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TermReader(SEPARATORS)
        for batch in batches:
            for group in text_groups(batch, size=TEXT_BYTES):
                joined, keys, starts, _, _ = _word_keys(reader, group)
                breaks = np.flatnonzero(np.isin(np.frombuffer(joined, np.uint8), list(BREAKS), kind="table"))
                pieces = np.searchsorted(breaks, starts)
                at = np.flatnonzero(known[0].bitmap.may_hold(keys))
                for length, frequent in enumerate(known, 1):
                    # Places whose next word also starts a phrase that may be frequent, in the same piece.
                    paired = np.flatnonzero((np.diff(at) == 1) & (pieces[at[1:]] == pieces[at[:-1]])) if len(at) else at
                    here = at[paired]
                    left, right = keys[here], keys[here + 1]
                    if length < len(known):
                        longer = _joined(left, right)
                        fit = known[length].bitmap.may_hold(longer)
                        at, keys = here[fit], keys.copy()
                        keys[at] = longer[fit]
                ranks = known[-1].ranks(left), known[-1].ranks(right)
                ranked = (ranks[0] >= 0) & (ranks[1] >= 0)
                yield from _tiles(ranks[0][ranked], ranks[1][ranked])
                yield _keyed(left[~ranked], right[~ranked], buckets)

    return docs.mapInArrow(collect, "tile long, cells binary")


class _Total:
    """Adds up the rows of one tile or bucket."""

    def __init__(self, tile: int) -> None:
        self.tile, self._waiting, self._size = tile, [], 0
        self._sum = np.zeros(CELLS, np.int64) if tile >= 0 else np.empty(0, PAIR)

    def add(self, cells: pa.Buffer) -> None:
        self._waiting.append(cells)
        self._size += cells.size
        if self._size > HELD_BYTES:
            self.settle()

    def settle(self) -> np.ndarray:
        if self.tile >= 0:
            full = CELLS * COUNT_TYPE.itemsize
            for cells in self._waiting:
                if cells.size == full:
                    self._sum += np.frombuffer(cells, COUNT_TYPE)
            cells = [np.frombuffer(c, CELL_TYPE) for c in self._waiting if c.size != full]
            if cells:
                self._sum += np.bincount(np.concatenate(cells), minlength=CELLS)
        else:
            pairs = np.concatenate([self._sum, *(np.frombuffer(c, PAIR) for c in self._waiting)])
            pairs = pairs[np.argsort(_joined(pairs["left"].copy(), pairs["right"].copy()), kind="stable")]
            new = np.flatnonzero(np.concatenate([[True], (pairs["left"][1:] != pairs["left"][:-1]) | (pairs["right"][1:] != pairs["right"][:-1])]))
            self._sum = pairs[new]
            self._sum["n"] = np.add.reduceat(pairs["n"], new)
        self._waiting, self._size = [], 0
        return self._sum


def _frequent_pairs(tiles: DataFrame, by_rank: np.ndarray, least: int) -> DataFrame:
    """``key, left, right, n`` of the pairs that occur ``least`` times in all rows of their tile."""

    def rows(total: _Total) -> pa.RecordBatch:
        found = total.settle()
        if total.tile >= 0:
            cells = np.flatnonzero(found >= least)
            left, right, n = by_rank[(total.tile >> 8 << 8) + (cells >> 8)], by_rank[((total.tile & 255) << 8) + (cells & 255)], found[cells]
        else:
            found = found[found["n"] >= least]
            left, right, n = (found[name].copy() for name in PAIR.names)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (_joined(left, right), left, right, n)], ["key", "left", "right", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for tile, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                if total is None or tile != total.tile:
                    if total:
                        yield rows(total)
                    total = _Total(tile)
                total.add(cells.as_buffer())
        if total:
            yield rows(total)

    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(add, "key long, left long, right long, n long")


def frequent_phrases(docs: DataFrame, least: int = 30, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, list[DataFrame]]:
    """How many words each language has (``lang, n``), and the frequent phrases of one to ``LONGEST`` words.

    Each table of phrases has ``key, lang, words, n`` and the counts of the two parts for every cut, from
    the first word on: ``firsts`` and ``rests``; ``left`` and ``right`` are the keys of the phrase without its
    last and without its first word.
    """
    lang = F.coalesce(lang_col, F.lit(UNKNOWN))
    docs = docs.select(lang.alias("lang"), F.col(text_col), F.xxhash64(lang).alias("salt"))
    words = stored(_words(docs), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    buckets = (words.agg(F.sum("n")).first()[0] or 0) // KEYS_PER_BUCKET + 1
    none = F.array().cast("array<long>")
    phrases = words.where(F.col("n") >= least).select("key", "lang", F.array("word").alias("words"), "n", none.alias("firsts"), none.alias("rests"))
    levels, known = [phrases], []
    while len(levels) < LONGEST:
        known.append(_frequent(levels[-1]))
        pairs = _frequent_pairs(_pairs(docs, known, buckets), known[-1].by_rank, least)
        left, right = (levels[-1].select(F.col("key").alias(side), F.struct("lang", "words", "n", "firsts", "rests").alias(name)) for side, name in (("left", "a"), ("right", "b")))
        longer = stored(pairs, "phrase-pairs").join(left, "left").join(right, "right").select(
            "key",
            "a.lang",
            F.concat("a.words", F.slice("b.words", -1, 1)).alias("words"),
            "n",
            F.concat("a.firsts", F.array("a.n")).alias("firsts"),
            F.concat(F.array("b.n"), "b.rests").alias("rests"),
            "left",
            "right",
        )
        levels.append(stored(longer, "phrases"))
    return totals, levels


def collocations(
    docs: DataFrame, least: int = 30, best: int = 2000, covered: int = 80, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are split at spaces and tabs, with A-Z in lower case; phrases don't cross ``BREAKS``. A phrase
    of two to ``LONGEST`` words counts if it occurs ``a >= least`` times. Of its cuts into two parts with
    counts ``l`` and ``r`` the one with the lowest score ``2000000 * a / (l + r)``, rounded down, decides; the
    first of them if several do. Phrases inside a longer one with ``covered`` % of their count or more are
    left out. ``n`` counts all words of the language. NULL languages are ``UNKNOWN``; NULL texts have no words.
    """
    totals, levels = frequent_phrases(docs, least, text_col, lang_col)
    candidates = None
    for place, phrases in enumerate(levels[1:], 1):
        if place + 1 < len(levels):
            longer = levels[place + 1]
            inside = longer.select(F.col("left").alias("key"), "n").union(longer.select("right", "n"))
            greatest = inside.groupBy("key").agg(F.max("n").alias("longest"))
            phrases = phrases.join(greatest, "key", "left").where(f"longest IS NULL OR 100 * longest < {covered} * n")
        phrases = phrases.select("lang", "words", "n", "firsts", "rests")
        candidates = phrases if candidates is None else candidates.union(phrases)
    # Decimals, as the product may exceed 64 bits.
    score = "(cast(n as decimal(20, 0)) * 2000000) div (firsts[i] + rests[i])"
    cuts = f"transform(sequence(0, size(firsts) - 1), i -> struct({score} as score, i as cut, firsts[i] as l, rests[i] as r))"
    scored = candidates.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), F.array_min(F.expr(cuts)).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
