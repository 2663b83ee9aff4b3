"""Packing documents into fixed-length training sequences by repeated length patterns."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopline.llm.encoding import encoder
from hopline.session import stored

BINS = 128
PIECES = "doc_id {id}, piece int, start long, length int, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary: bytes, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Length and checksum of each document's pieces: its ids and the end id, cut to ``capacity``.

    Only documents longer than a sequence are cut; their first piece takes the remainder.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, end = encoder(vocabulary).encode, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = encode_text(text.as_py()) + end
                total = len(ids) // 4
                cut = total % capacity or capacity
                bounds = [0, *range(cut, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc.as_py(), piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [batch.schema.types[0], pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = PIECES.format(id=dict(docs.dtypes)[id_col])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(encode, schema)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[active] = 0
        best = int(gain.argmax())
        if gain[best] <= 1e-7 * max(1.0, b.max()):
            break
        active[best] = True
        while True:
            chosen = np.flatnonzero(active)
            fit = np.linalg.lstsq(a[:, chosen], b, rcond=None)[0]
            if (fit > 0).all():
                x[:] = 0
                x[chosen] = fit
                break
            now, low = x[chosen], fit <= 0
            step = (now[low] / np.maximum(now[low] - fit[low], 1e-300)).min()
            x[chosen] = now + step * (fit - now)
            active[chosen[x[chosen] <= 1e-12]] = False
            x[~active] = 0
    return x


def plan_sequences(counts: np.ndarray, bins: int = BINS) -> list[tuple[int, list[int]]]:
    """Sequences as (repeats, piece lengths); ``counts[n]`` pieces of length n are placed.

    Patterns of up to three length bins that fill a sequence are fitted to the histogram by
    non-negative least squares and repeated as often as rounding and the remaining pieces allow;
    each takes the longest pieces of its bins, and last the longest that still fits. The residual
    goes, longest first, into the fullest sequence that has room. The work depends on the number
    of different lengths, not on the number of pieces.
    """
    capacity = len(counts) - 1
    bins = min(bins, capacity)
    left, width = counts.astype(np.int64).copy(), -(-capacity // bins)
    plan: list[tuple[int, list[int]]] = [(int(left[capacity]), [capacity])] if left[capacity] else []
    left[capacity] = 0
    open_groups: dict[int, list[tuple[int, list[int]]]] = {}

    def keep(repeats: int, lengths: list[int]) -> None:
        open_groups.setdefault(capacity - sum(lengths), []).append((repeats, lengths))

    def longest(low: int, high: int) -> int:
        found = np.flatnonzero(left[max(low, 1) : high + 1])
        return int(found[-1]) + max(low, 1) if len(found) else 0

    full = capacity // width
    patterns = [(a, b, full - a - b) for a in range(full, 0, -1) for b in range(min(a, full - a), -1, -1) if full - a - b <= b]
    matrix = np.zeros((full + 2, len(patterns)))
    for column, pattern in enumerate(patterns):
        np.add.at(matrix[:, column], [n for n in pattern if n], 1)
    histogram = np.bincount(-(-np.arange(capacity + 1) // width), weights=left, minlength=full + 2)[: full + 2]
    repeats = np.rint(nonnegative_least_squares(matrix, histogram)).astype(np.int64)
    for column in np.argsort(-repeats, kind="stable"):
        rest, pattern = int(repeats[column]), [n for n in patterns[column] if n]
        while rest > 0:
            lengths: list[int] = []
            for slot, n in enumerate(pattern):
                space, last = capacity - sum(lengths), slot == len(pattern) - 1
                length = longest(1 if last else (n - 1) * width + 1, space if last else min(n * width, space))
                if not length:
                    break
                lengths.append(length)
                left[length] -= 1
            np.add.at(left, lengths, 1)
            if len(lengths) < len(pattern):
                break
            times = min(rest, *(int(left[n]) // lengths.count(n) for n in lengths))
            np.subtract.at(left, lengths, times)
            keep(times, lengths)
            rest -= times
    rooms = sum(1 << space for space in open_groups)  # bit n: a sequence with room for n is open
    for length in range(capacity, 0, -1):
        while left[length]:
            n = int(left[length])
            if fitting := rooms >> length:
                space = length + (fitting & -fitting).bit_length() - 1
                times, lengths = open_groups[space].pop()
                if not open_groups[space]:
                    rooms ^= 1 << space
                placed = min(n, times)
                made = [(placed, [*lengths, length]), (times - placed, lengths)]
                left[length] -= placed
            else:
                each = capacity // length
                made = [(n // each, [length] * each), (int(n % each > 0), [length] * (n % each))]
                left[length] = 0
            for times, lengths in made:
                if times:
                    keep(times, lengths)
                    rooms |= 1 << (capacity - sum(lengths))
    return plan + [group for groups in open_groups.values() for group in groups]


def _slots(plan: list[tuple[int, list[int]]], capacity: int) -> tuple[np.ndarray, ...]:
    """Where the pieces of each length go: runs of ranks with their first sequence and offset."""
    taken, rows, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for repeats, lengths in plan:
        offset = 0
        for length in lengths:
            rows.append(((length << 44) + taken[length], sequence, offset))
            taken[length] += repeats
            offset += length
        sequence += repeats
    table = np.array(sorted(rows) or [(0, 0, 0)], np.int64)
    return table[:, 0], table[:, 1], table[:, 2]


def pack(
    docs: DataFrame,
    vocabulary: bytes,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document with its ``sequence_id`` and ``offset`` in that sequence.

    Sequences hold at most ``capacity`` tokens and no gaps. The driver sees only the histogram of
    piece lengths, ``capacity`` numbers. Pieces of one length are numbered in parallel, in salted
    runs whose sizes are added up first, so a length that many documents share is no hot spot.

    A NULL or empty text is one piece with the end id alone. Rows with the same or no id are packed
    like any others. Other columns are ignored. An empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, vocabulary, capacity, end_id, id_col, text_col), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    starts, sequences, offsets = _slots(plan_sequences(counts), capacity)

    runs = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("run", F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(runs)).cast("int"))
    before = Window.partitionBy("length").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    sizes = salted.groupBy("length", "run").count()
    firsts = sizes.select("length", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("length", "run").orderBy("doc_id", "piece"))
    ranked = salted.withColumn("inside", inside - 1).join(firsts, ["length", "run"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy().astype(np.int64) << 44) + rank.to_numpy()
        at = np.searchsorted(starts, key, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + key - starts[at], "offset": offsets[at]})

    placed = ranked.withColumn("place", place("length", F.col("first") + F.col("inside")))
    return placed.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "place.sequence_id", "place.offset"
    )
