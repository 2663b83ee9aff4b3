"""Byte-level BPE from a rank file, merged by recursive DuckDB queries inside Spark tasks."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import duckdb
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
KNOWN_WORDS = 600_000
GROUP_CHARS = 4 << 20

# `place` is word * 2**32 + position. Each step takes every unfinished word's tokens in order, finds
# the neighbouring pair with the least rank, leftmost first, and puts its merged token in the pair's
# place. A word without such a pair is finished. `choice` holds rank * 2**32 + position.
MERGE_SQL = """
WITH RECURSIVE state(place, token, done) AS (
    SELECT (word << 32) | pos, token, false FROM parts
    UNION ALL
    (WITH neighbours AS (
        SELECT place, token, lead(token) OVER in_order AS following,
               lead(place) OVER in_order AS next_place, lag(place) OVER in_order AS previous
        FROM state WHERE NOT done WINDOW in_order AS (ORDER BY place)
    ), ranked AS (
        SELECT place, token, previous, merged
        FROM neighbours LEFT JOIN merges
          ON merges.first = token AND merges.second = following AND next_place >> 32 = place >> 32
    ), best AS (
        SELECT place >> 32 AS word, min((merged << 32) | (place & 4294967295)) AS choice FROM ranked GROUP BY word
    )
    SELECT place, CASE WHEN place & 4294967295 = choice & 4294967295 THEN choice >> 32 ELSE token END, choice IS NULL
    FROM ranked JOIN best ON word = place >> 32
    WHERE choice IS NULL OR previous IS DISTINCT FROM (word << 32) | (choice & 4294967295))
)
SELECT place >> 32 AS word, array_to_string(list(token ORDER BY place), ',') AS ids,
       array_to_string(list(hex(piece) ORDER BY place), '') AS bytes
FROM state JOIN vocabulary USING (token) WHERE done GROUP BY word
"""


class BytePairCodec:
    """Encodes words with a rank file and decodes their ids; see ``MERGE_SQL``."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, rank_file.splitlines())}
        merges = [
            (ranks[piece[:k]], ranks[piece[k:]], rank)
            for piece, rank in ranks.items()
            for k in range(1, len(piece))
            if piece[:k] in ranks and piece[k:] in ranks
        ]
        self._ranks = ranks
        self._single = [ranks.get(bytes([b]), -1) for b in range(256)]
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        first, second, merged = zip(*merges) if merges else ((), (), ())
        self._load("merges", first=first, second=second, merged=merged)
        self._load("vocabulary", token=list(ranks.values()), piece=pa.array(list(ranks), pa.binary()))
        self._ids: dict[str, str] = {}  # of each known word, as decimal numbers joined by commas
        self._bytes: dict[str, bytes] = {}

    def _load(self, name: str, **columns) -> None:
        table = pa.table({k: v if isinstance(v, pa.Array) else pa.array(v, pa.int64()) for k, v in columns.items()})
        self._db.register("incoming", table)
        self._db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM incoming")
        self._db.unregister("incoming")

    def learn(self, words: set[str]) -> None:
        """Merge the words that are not known yet; the memory for known words is bounded."""
        if len(self._ids) + len(words) > KNOWN_WORDS:
            self._ids, self._bytes = {}, {}
        new = list(words.difference(self._ids))
        raw = [w.encode("utf-8", "replace") for w in new]
        parts: tuple[list[int], list[int], list[int]] = ([], [], [])
        for i, piece in enumerate(raw):
            if piece in self._ranks:  # a word in the vocabulary is one token, whatever its merges give
                tokens = [self._ranks[piece]]
            else:
                tokens = [self._single[b] for b in piece]
            parts[0].extend([i] * len(tokens))
            parts[1].extend(range(len(tokens)))
            parts[2].extend(tokens)
        self._load("parts", word=parts[0], pos=parts[1], token=parts[2])
        for i, ids, data in self._db.execute(MERGE_SQL).fetchall():
            self._ids[new[i]], self._bytes[new[i]] = ids, bytes.fromhex(data)

    def digest(self, words: list[str]) -> tuple[int, str, str]:
        """Token count, SHA-256 of the decimal ids joined by commas, and SHA-256 of the decoded bytes."""
        ids = ",".join(map(self._ids.__getitem__, words)).encode()
        decoded = b"".join(map(self._bytes.__getitem__, words))
        return ids.count(b",") + bool(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        words = _WORD.findall(text)
        self.learn(set(words))
        return [int(i) for w in words for i in self._ids[w].split(",")]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ids stand for."""
        self._load("ids", token=ids, pos=range(len(ids)))
        sql = "SELECT string_agg(hex(piece), '' ORDER BY pos) FROM ids JOIN vocabulary USING (token)"
        return bytes.fromhex(self._db.execute(sql).fetchall()[0][0] or "")


@lru_cache(maxsize=1)
def codec(rank_file: bytes) -> BytePairCodec:
    """One codec per rank file and worker process, reused by its later tasks."""
    return BytePairCodec(rank_file)


def round_trip(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    A task merges each distinct word of a group of documents once. NULL counts as the empty text,
    which has no tokens; repeated rows are encoded again; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = codec(rank_file)
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            at = 0
            while at < len(batch):
                group, size = [], 0
                while at + len(group) < len(batch) and size < GROUP_CHARS:
                    text = texts[at + len(group)].as_py() or ""
                    group.append(_WORD.findall(text))
                    size += len(text)
                words.learn(set(chain.from_iterable(group)))
                n, encoded, decoded = zip(*map(words.digest, group))
                columns = [ids.slice(at, len(group)), pa.array(n, pa.int64()), pa.array(encoded), pa.array(decoded)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
                at += len(group)

    schema = f"doc_id {dict(docs.dtypes)[id_col]}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)
