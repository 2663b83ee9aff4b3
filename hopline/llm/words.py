"""64-bit hashes of the words and word shingles of whole texts, computed with numpy."""

from __future__ import annotations

import numpy as np

SEPARATORS = b" \t\n\x0b\x0c\r"
CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

_code = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_code[list(SEPARATORS)] = 0
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for at least ``size`` exponents; grown by doubling."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.ones(1, np.uint64)
        while len(table) < max(size, 1 << 14):
            step = np.uint64(pow(base, len(table), 1 << 64))
            table = np.concatenate([table, table * step])
        _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _pieces(data: bytes):
    """The text in pieces of about ``CHUNK`` bytes that end between two words."""
    at = 0
    while len(data) - at > CHUNK:
        cut = at + CHUNK
        while cut < len(data) and data[cut] not in SEPARATORS:
            cut += 1
        yield data[at:cut]
        at = cut
    yield data[at:]


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of a text, in order; words are split at ASCII white space.

    Only A-Z are lower-cased. NULL and blank texts have no words.
    """
    found = []
    for piece in _pieces((text or "").encode("utf-8", "replace").lower()):
        code = _code[np.frombuffer(piece, np.uint8)]
        inside = code != 0
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        if len(starts):
            sums = np.add.reduceat(code * _power_table(_BASE, len(code))[: len(code)], starts)
            found.append(mix(sums * _power_table(_INVERSE, len(code))[starts]))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        shingles = mix(shingles * np.uint64(_BASE) + words[k : len(words) - size + 1 + k])
    return np.unique(shingles)
