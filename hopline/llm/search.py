"""Ranked search for the documents that share the rarest words with each query.

The index has one row per shard of about ``GROUP_BYTES`` of text. A shard keeps a list of documents
per word, in compressed blocks, and for every block the greatest weight any of its documents gives the
word. A query reads its lists in the order of what they can add at most. The lists that are needed to
reach the ``k``-th best score found so far are read whole; in the others a document is looked up only
while its score and the greatest weight of the block it would be in can still reach that score, so most
of their blocks are never unpacked. Each task keeps the best documents of its shards, and Spark merges
them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopline.llm.terms import TermReader, text_groups
from hopline.session import stored

# All ASCII characters but digits and letters separate words.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
BLOCK = 128
TERMS_AT_ONCE = 100_000
FIRST_LOOK = 16
SCALE = 1_000_000_000
_LISTS = "terms array<long>, n_documents array<int>, first_blocks array<int>"
_BLOCKS = "last array<int>, most array<int>, offsets array<int>, widths array<int>, postings binary"
INDEX_SCHEMA = f"look int, n_texts long, documents array<long>, damping array<long>, {_LISTS}, {_BLOCKS}"


def corpus_size(docs: DataFrame, text_col: str = "text") -> tuple[int, int]:
    """How many texts hold a word, and how many words all texts hold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, texts, words = TermReader(SEPARATORS), 0, 0
        for batch in batches:
            for group in text_groups(batch, 0, 1 << 20):
                owners = reader.read(group.column(0).to_pylist())[-1]
                texts, words = texts + len(np.unique(owners)), words + len(owners)
        yield pa.RecordBatch.from_pydict({"texts": [texts], "words": [words]})

    counted = docs.select(F.col(text_col)).mapInArrow(count, "texts long, words long")
    texts, words = counted.agg(F.sum("texts"), F.sum("words")).first()
    return texts or 0, words or 0


def _packed(gaps: np.ndarray, counts: np.ndarray, widths: np.ndarray) -> bytes:
    """Gaps and counts in as many bytes each as their block needs, one posting after the other."""
    raw = np.stack([gaps, counts], 1).astype("<u4").view(np.uint8).reshape(-1, 8)
    used = np.arange(4) < widths[:, :, None]
    return raw[used.reshape(-1, 8)].tobytes()


def _bytes_needed(greatest: np.ndarray) -> np.ndarray:
    return 1 + (greatest >> 8 > 0) + 2 * (greatest >> 16 > 0)


def _shard(ids: np.ndarray, texts: list[str | None], reader: TermReader, n_texts: int, n_words: int) -> dict:
    """One row of the index: the lists of some documents, which are numbered by ascending id."""
    by_id = np.argsort(ids, kind="stable")
    _, words, _, _, owners = reader.read([texts[k] for k in by_id.tolist()])
    words = words.view(np.int64)
    order = np.argsort(words, kind="stable")
    words, owners = words[order], owners[order]
    new_word = np.concatenate([[True], words[1:] != words[:-1]])[: len(words)]
    at = np.flatnonzero(new_word | np.concatenate([[True], owners[1:] != owners[:-1]])[: len(words)])
    counts = np.diff(at, append=len(words))
    postings, new_word = owners[at], new_word[at]
    lists = np.flatnonzero(new_word)
    sizes = np.diff(lists, append=len(postings))
    damping = 50 + 50 * np.bincount(owners, minlength=len(ids)).astype(np.int64) * n_texts // max(n_words, 1)

    blocks = -(-sizes // BLOCK)
    first_blocks = np.cumsum(blocks) - blocks
    starts = np.repeat(lists - first_blocks * BLOCK, blocks) + BLOCK * np.arange(blocks.sum())
    lengths = np.diff(starts, append=len(postings))
    gaps = np.diff(postings, prepend=0)
    gaps[lists] = postings[lists]
    if len(starts):
        weights = SCALE * counts // (1000 * counts + 20 * damping[postings])
        most = np.maximum.reduceat(weights, starts)
        widths = np.stack([_bytes_needed(np.maximum.reduceat(x, starts)) for x in (gaps, counts)], 1)
    else:
        most, widths = starts, np.zeros((0, 2), np.int64)
    return {
        "look": int(ids.min() % FIRST_LOOK),
        "n_texts": len(np.unique(owners)),
        "documents": ids[by_id],
        "damping": damping,
        "terms": words[at][lists],
        "n_documents": sizes,
        "first_blocks": np.append(first_blocks, len(starts)),
        "last": postings[starts + lengths - 1],
        "most": most,
        "offsets": np.append(0, np.cumsum(lengths * widths.sum(1))),
        "widths": 8 * widths[:, 0] + widths[:, 1],
        "postings": _packed(gaps, counts, np.repeat(widths, lengths, axis=0)),
    }


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all texts, stored; ids are whole numbers. Rows without an id are left out.

    NULL texts and texts without words are in no list. Rows that repeat an id are separate documents.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col))
    n_texts, n_words = corpus_size(docs, text_col)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TermReader(SEPARATORS)
        for batch in batches:
            for group in text_groups(batch):
                row = _shard(group.column(0).to_numpy(), group.column(1).to_pylist(), reader, n_texts, n_words)
                yield pa.RecordBatch.from_pylist([row], schema)

    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in INDEX_SCHEMA.split(", "))])
    return stored(docs.mapInArrow(build, INDEX_SCHEMA), "search-index")


class Shard:
    """The lists of one index row."""

    def __init__(self, row: dict) -> None:
        for name, value in row.items():
            setattr(self, name, value)
        self._unpacked: dict[int, np.ndarray] = {}

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents in some blocks of one list, and the weight each of them gives the word."""
        for block in blocks.tolist():
            if block not in self._unpacked:
                self._unpacked[block] = self._unpack(block)
        return tuple(np.concatenate([self._unpacked[b] for b in blocks.tolist()], axis=1))

    def _unpack(self, block: int) -> np.ndarray:
        gap, count = divmod(int(self.widths[block]), 8)
        raw = self.postings[self.offsets[block] : self.offsets[block + 1]].reshape(-1, gap + count)
        values = np.zeros((len(raw), 8), np.uint8)
        values[:, :gap], values[:, 4 : 4 + count] = raw[:, :gap], raw[:, gap:]
        gaps, counts = values.view("<u4").astype(np.int64).T
        # A block's gaps lead up to its last document.
        documents = self.last[block] - gaps.sum() + np.cumsum(gaps)
        return np.stack([documents, SCALE * counts // (1000 * counts + 20 * self.damping[documents])])

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``k`` documents with the highest scores of ``least`` or more, and their scores."""
        place = np.searchsorted(self.terms, terms)
        held = np.flatnonzero(self.terms[np.minimum(place, len(self.terms) - 1)] == terms) if len(self.terms) else place[:0]
        first, end = self.first_blocks[place[held]], self.first_blocks[place[held] + 1]
        weights = weights[held]
        bounds = weights * np.array([self.most[a:b].max() for a, b in zip(first, end)], np.int64)
        order = np.argsort(-bounds, kind="stable")
        # What the lists from each place of the order on can add together.
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        scores, turn = np.zeros(len(self.documents), np.int64), 0
        while turn < len(order) and rest[turn] >= least:
            one = order[turn]
            documents, found = self.read(np.arange(first[one], end[one]))
            scores[documents] += weights[one] * found
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            turn += 1
        chosen = np.flatnonzero(scores)
        for place in range(turn, len(order)):
            one = order[place]
            chosen = chosen[scores[chosen] + rest[place] >= least]
            blocks = first[one] + np.searchsorted(self.last[first[one] : end[one]], chosen)
            most = np.where(blocks < end[one], self.most[np.minimum(blocks, end[one] - 1)], 0)
            hopeful = scores[chosen] + weights[one] * most + rest[place + 1] >= least
            chosen, blocks = chosen[hopeful], blocks[hopeful]
            wanted = np.unique(blocks[blocks < end[one]])
            if len(wanted):
                documents, found = self.read(wanted)
                scores[documents] += weights[one] * found
        chosen = chosen[scores[chosen] >= least]
        chosen = chosen[np.argsort(-scores[chosen], kind="stable")][:k]
        return self.documents[chosen], scores[chosen]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for row in range(len(batch)):
            values = {name: batch.column(name)[row] for name in batch.schema.names}
            yield Shard(
                {n: np.frombuffer(v.as_buffer(), np.uint8) if n == "postings" else v.values.to_numpy() for n, v in values.items()}
            )


def _queries(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``item, terms``: the distinct words of all texts with the same id."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TermReader(SEPARATORS)
        for batch in batches:
            terms = [np.unique(reader.read([t])[1]).view(np.int64) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.int64()))], ["item", "terms"])

    rows = queries.select(F.col(id_col), F.col(text_col)).mapInArrow(read, f"item {dict(queries.dtypes)[id_col]}, terms array<long>")
    return rows.groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def _best(index: DataFrame, items: list[np.ndarray], weights: list[np.ndarray], least: np.ndarray, k: int) -> DataFrame:
    """``item, doc_id, score``: the best documents of each task's shards; ``item`` is a place in ``items``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = least.copy()
        kept = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
        for shard in _shards(batches):
            for item, (terms, weight) in enumerate(zip(items, weights)):
                found = shard.best(terms, weight, k, int(needed[item]))
                if len(found[0]):
                    documents, scores = (np.concatenate(x) for x in zip(kept[item], found))
                    order = np.lexsort((documents, -scores))[:k]
                    kept[item] = documents[order], scores[order]
                    if len(order) == k:
                        needed[item] = max(needed[item], scores[order[-1]])
        places = np.repeat(np.arange(len(items), dtype=np.int32), [len(d) for d, _ in kept])
        columns = [np.concatenate([x[side] for x in kept]) for side in (0, 1)] if kept else [np.empty(0, np.int64)] * 2
        yield pa.RecordBatch.from_arrays([pa.array(places), *map(pa.array, columns)], ["item", "doc_id", "score"])

    read = index.drop("look", "n_texts", "n_documents")
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = read.mapInArrow(find, "item int, doc_id long, score long")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def _document_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of some words, given in ascending order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for shard in _shards(batches):
            _, own, asked = np.intersect1d(shard.terms, terms, assume_unique=True, return_indices=True)
            total[asked] += shard.n_documents[own]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    found = index.select("terms", "n_documents").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(terms), np.int64)
    total[found["term"].to_numpy()] = found["n"].to_numpy()
    return total


def search(index: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``id_col, rank, doc_id, score``: the ``k`` best documents of each query with a score above 0.

    A word of a query that ``df`` of ``n`` documents hold weighs ``1000 * ln((2 * n + 2) / (2 * df + 1))``;
    a document adds to it the more, the more often it holds the word and the shorter it
    is. Equal scores are ranked by id. Queries without known words have no rows; queries with the same
    id are one query. Queries are searched for in blocks of about ``TERMS_AT_ONCE`` words, which bounds
    what a task holds. One shard in ``FIRST_LOOK`` is searched first: what its documents reach, the
    documents of the others must reach too, so few of them are sent to be merged.
    """
    asked = stored(_queries(queries, id_col, text_col), "queries")
    n_texts = index.agg(F.sum("n_texts")).first()[0] or 0
    parts = (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_AT_ONCE + 1
    found = []
    for part in range(parts):
        block = asked.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).toArrow()
        items = [np.sort(t.values.to_numpy()) for t in block["terms"]]
        terms = np.unique(np.concatenate([np.empty(0, np.int64), *items]))
        counts = _document_counts(index, terms)
        weights = np.floor(1000 * np.log((2 * n_texts + 2) / (2 * counts + 1))).astype(np.int64)
        weights = [weights[np.searchsorted(terms, t)] for t in items]
        least = np.ones(len(items), np.int64)
        first = stored(_best(index.where("look = 0"), items, weights, least, k), "first-look")
        for item, score in first.where(F.col("rank") == k).select("item", "score").collect():
            least[item] = max(1, score)
        others = _best(index.where("look != 0"), items, weights, least, k)
        both = first.drop("rank").union(others.drop("rank"))
        ranked = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        best = both.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        names = index.sparkSession.createDataFrame(block.select(["item"]).append_column("place", pa.array(range(len(items)), pa.int32())))
        named = best.join(names.select(F.col("item").alias(id_col), F.col("place").alias("item")), "item")
        found.append(named.select(id_col, "rank", "doc_id", "score"))
    result = found[0]
    for part in found[1:]:
        result = result.union(part)
    return result
