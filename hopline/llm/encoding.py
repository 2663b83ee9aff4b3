"""Whole texts as token ids of a ``tokenizers`` vocabulary, each distinct word encoded once."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from pathlib import Path

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Byte-level tokenizers never join characters across the borders of these words. A run of Latin
# letters ends where an ASCII character other than a letter follows, so it is the same word
# whatever punctuation comes after it.
_WORD = re.compile(
    " ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+(?![^\\x00-@\\[-`{-\\x7f])"
    f"| ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]"
)
_BORDER = re.compile(f"(?<=[^{WHITE_SPACE}]) (?=[^{WHITE_SPACE}])")
PART = 1 << 20
KNOWN_WORDS = 1_000_000
WORDS_PER_CALL = 256


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content; ``folder`` defaults to the environment's TOKENIZER_DIR.

    Jobs read it on the driver and ship it with their tasks, so executors need no copy.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def _parts(text: str):
    """A long text in parts of about ``PART`` characters, cut where a word begins."""
    at = 0
    while len(text) - at > PART and (border := _BORDER.search(text, at + PART)):
        yield text[at : border.start()]
        at = border.start()
    yield text[at:]


class WordEncoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Special tokens' strings in a text are ordinary text. A byte-level tokenizer encodes words
    independently of each other, so each distinct word goes through the library once and is
    then looked up; the memory for known words is bounded.
    """

    def __init__(self, vocabulary: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self.size = self._tokenizer.get_vocab_size()
        (self._line_feed,) = self._tokenizer.encode("\n", add_special_tokens=False).ids
        self._known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; NULL is the empty text."""
        found = []
        for part in _parts(text or ""):
            words = _WORD.findall(part)
            try:
                found.append(b"".join(map(self._known.__getitem__, words)))
            except KeyError:
                self._learn(words)
                found.append(b"".join(map(self._known.__getitem__, words)))
        return found[0] if len(found) == 1 else b"".join(found)

    def _learn(self, words: list[str]) -> None:
        new = list(set(words).difference(self._known))
        if len(self._known) + len(new) > KNOWN_WORDS:
            self._known, new = {}, list(set(words))
        blank = [w for w in new if w.isspace()]
        for word, e in zip(blank, self._tokenizer.encode_batch_fast(blank, add_special_tokens=False)):
            self._known[word] = array("I", e.ids).tobytes()
        # A line feed between two words is a token of its own, so many words share one call.
        new = [w for w in new if not w.isspace()]
        groups = [new[i : i + WORDS_PER_CALL] for i in range(0, len(new), WORDS_PER_CALL)]
        lines = self._tokenizer.encode_batch_fast(["\n".join(g) for g in groups], add_special_tokens=False)
        for group, line in zip(groups, lines):
            ids = array("I", line.ids)
            packed, at = ids.tobytes(), 0
            for word in group[:-1]:
                end = ids.index(self._line_feed, at)
                self._known[word] = packed[4 * at : 4 * end]
                at = end + 1
            self._known[group[-1]] = packed[4 * at :]


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> WordEncoder:
    """One encoder per vocabulary and worker process, reused by its later tasks."""
    return WordEncoder(vocabulary)
