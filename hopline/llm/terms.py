"""Words of many texts at once as 64-bit hashes, for any set of ASCII separators, and bitmaps of hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.llm.words import mix

CHUNK = 1 << 20
GROUP_BYTES = 16 << 20
BITMAP_BITS = 26
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BACK = pow(_STEP, -1, 1 << 64)
_VALUES = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_UP, _DOWN = _powers(_STEP, CHUNK), _powers(_BACK, CHUNK)


def text_groups(batch: pa.RecordBatch, text: int = 1, size: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in groups of about ``size`` bytes of text; a longer text is a group of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for row, length in enumerate(lengths.tolist()):
        if row > start and total + length > size:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += length
    if start < len(batch):
        yield batch.slice(start)


class TermReader:
    """Finds the words of texts: the longest runs of bytes that are not ``separators``.

    Only A-Z are lower-cased. A word that is longer than ``CHUNK`` bytes is hashed in parts.
    """

    def __init__(self, separators: bytes) -> None:
        self._code = _VALUES.copy()
        self._code[list(separators)] = 0
        self._blank = self._code == 0

    def read(self, texts: Sequence[str | None]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The joined texts, and for every word its hash, start, end and the number of its text."""
        pieces = [(t or "").encode("utf-8", "replace").lower() for t in texts]
        joined = b"\n".join(pieces)
        data = np.frombuffer(joined, np.uint8)
        inside = np.zeros(len(data) + 2, bool)
        np.logical_not(self._blank[data], out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        ends_of_texts = np.cumsum([len(p) + 1 for p in pieces])
        return joined, self._hashes(data, starts, ends), starts, ends, np.searchsorted(ends_of_texts, starts, "right")

    def _hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes, at = np.zeros(len(starts), np.uint64), 0
        while at < len(starts):
            first = int(starts[at])
            after = int(np.searchsorted(ends, first + CHUNK, "right"))
            if after == at:
                word = data[first : int(ends[at])]
                for part in range(0, len(word), CHUNK):
                    codes = self._code[word[part : part + CHUNK]]
                    hashes[at] = mix(hashes[at : at + 1] + (codes * _UP[: len(codes)]).sum(keepdims=True))[0]
                at += 1
                continue
            codes = self._code[data[first : int(ends[after - 1])]]
            begin = starts[at:after] - first
            hashes[at:after] = mix(np.add.reduceat(codes * _UP[: len(codes)], begin) * _DOWN[begin])
            at = after
        return hashes


class Bitmap:
    """Which of ``2 ** BITMAP_BITS`` cells hold a hash of a column; the size is the same for any table.

    It lets through all hashes of the column and a few others; the more rows, the more others.
    """

    def __init__(self, rows: DataFrame, column: str) -> None:
        cell = F.shiftrightunsigned(column, 64 - BITMAP_BITS)
        bit = F.expr(f"shiftleft(1L, int(shiftrightunsigned({column}, {64 - BITMAP_BITS}) & 63))")
        found = rows.groupBy(F.shiftright(cell, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self._bits = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
        self._bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        cells = hashes.view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
        return self._bits[cells >> np.uint64(6)] >> (cells & np.uint64(63)) & np.uint64(1) != 0
