"""Document quality by attention over passages, learned from document labels."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.llm.words import word_hashes

PASSAGE_WORDS = 100
SAMPLE = 3000
PART = 1 << 20
_CLASSES = 10  # kinds of characters; see _kinds
FEATURES = _CLASSES * _CLASSES + 3


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Each code point's kind, up to U+3000: space, line end, lower, upper, digit, full stop or
    comma, other sentence marks, brackets and quotes, other ASCII signs, anything else."""
    kinds = np.full(0x3000, 9, np.int64)
    for c in range(len(kinds)):
        char = chr(c)
        if char.isalpha():
            kinds[c] = 3 if char.isupper() else 2
        elif char.isdigit():
            kinds[c] = 4
    for kind, chars in enumerate((" \t\r", "\n", "", "", "", ".,", "!?:;-", "()[]{}\"'`"), 0):
        kinds[[ord(c) for c in chars]] = kind
    signs = np.arange(33, 127)
    kinds[signs[kinds[signs] == 9]] = 8
    return kinds


def passage_features(text: str | None) -> np.ndarray:
    """One row of numbers for each passage of ``PASSAGE_WORDS`` words; at least one row.

    A passage is encoded by the shares of its neighbouring pairs of character kinds, its share of
    different words, the share of words equal to the one before, and its mean word length.
    """
    text = text or ""
    rows = []
    for at in range(0, max(len(text), 1), PART):
        part = text[at : at + PART]
        code = np.frombuffer(part.encode("utf-32-le", "replace"), "<u4")
        kind = np.concatenate([[1], _kinds()[np.minimum(code, 0x2FFF)], [1]])
        begins = (kind[1:] > 1) & (kind[:-1] <= 1)
        passage = np.maximum(np.cumsum(begins) - 1, 0) // PASSAGE_WORDS
        count = int(passage[-1]) + 1
        pairs = np.bincount(
            passage * _CLASSES**2 + kind[:-1] * _CLASSES + kind[1:], minlength=count * _CLASSES**2
        ).reshape(count, -1)[:, : _CLASSES**2]
        features = np.zeros((count, FEATURES), np.float32)
        features[:, :-3] = pairs / pairs.sum(1, keepdims=True)
        words = word_hashes(part)
        for i in range(min(count, -(-len(words) // PASSAGE_WORDS))):
            own = words[i * PASSAGE_WORDS : (i + 1) * PASSAGE_WORDS]
            features[i, -3:] = len(np.unique(own)) / len(own), (own[1:] == own[:-1]).mean() if len(own) > 1 else 0, 0
        features[:, -1] = np.minimum(pairs.sum(1) / PASSAGE_WORDS / 10, 3)
        rows.append(features)
    return np.concatenate(rows)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated attention over the passages of a document and a logistic score of their mean.

    A passage x gets the weight softmax(w . (tanh(V x) * sigmoid(U x))) within its document; the
    weighted mean of the passages is the document's representation.
    """

    def __init__(self, hidden: int = 8, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.shift, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.p = {
            "V": rng.normal(0, 0.1, (FEATURES, hidden)).astype(np.float32),
            "U": rng.normal(0, 0.1, (FEATURES, hidden)).astype(np.float32),
            "w": rng.normal(0, 0.1, hidden).astype(np.float32),
            "c": np.zeros(FEATURES, np.float32),
            "b": np.zeros(1, np.float32),
        }

    def _forward(self, x: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        tanh, gate = np.tanh(x @ self.p["V"]), _sigmoid(x @ self.p["U"])
        logit = (tanh * gate) @ self.p["w"]
        weight = np.exp(logit - np.repeat(np.maximum.reduceat(logit, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        z = np.add.reduceat(weight[:, None] * x, starts)
        return tanh, gate, weight, z, _sigmoid(z @ self.p["c"] + self.p["b"])

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, steps: int = 150, rate: float = 0.05, decay: float = 1e-3) -> AttentionModel:
        """Learn from the passages and 0/1 label of each document, with Adam over all of them."""
        sizes = np.array([len(d) for d in documents])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        x = np.concatenate(documents).astype(np.float32)
        self.shift, self.scale = x.mean(0), x.std(0) + 1e-3
        x = np.clip((x - self.shift) / self.scale, -5, 5)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            tanh, gate, weight, z, score = self._forward(x, starts, sizes)
            error = ((score - labels) / len(labels)).astype(np.float32)
            pull = np.repeat(error, sizes) * weight * ((x - np.repeat(z, sizes, 0)) @ self.p["c"])
            grow = {
                "c": z.T @ error,
                "b": np.array([error.sum()]),
                "w": (tanh * gate).T @ pull,
                "V": x.T @ (pull[:, None] * self.p["w"] * gate * (1 - tanh**2)),
                "U": x.T @ (pull[:, None] * self.p["w"] * tanh * gate * (1 - gate)),
            }
            for k, g in grow.items():
                g = g + decay * self.p[k] * (k != "b")
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                self.p[k] = self.p[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def score(self, text: str | None) -> float:
        """How likely label 1 is for a text, 0 to 1."""
        x = np.clip((passage_features(text) - self.shift) / self.scale, -5, 5)
        return float(self._forward(x, np.array([0]), np.array([len(x)]))[-1][0])


def learn_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample: int = SAMPLE,
) -> AttentionModel:
    """Fit the model on about ``sample`` labelled documents, chosen by a hash of their ids.

    The sample's ids are few, so they go to the documents instead of the texts to them, and only
    encoded passages reach the driver. NULL labels are ignored. Without any label every text
    scores 0.5.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label")).where("label IN (0, 1) AND doc_id IS NOT NULL")
    share = min(1.0, sample / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = [passage_features(t.as_py()).astype("<f4").tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(passages, pa.binary())], ["doc_id", "label", "passages"])

    found = texts.select("doc_id", "label", "text").mapInArrow(encode, f"doc_id {dict(texts.dtypes)['doc_id']}, label double, passages binary")
    rows = sorted(found.toPandas().itertuples(index=False), key=lambda r: (r.doc_id, r.label, r.passages))
    model = AttentionModel()
    if rows:
        model.fit([np.frombuffer(r.passages, "<f4").reshape(-1, FEATURES) for r in rows], np.array([r.label for r in rows]))
    return model


def score_quality(docs: DataFrame, model: AttentionModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``, the score of each whole text; it replaces one of that name.

    NULL and empty texts are one passage without words and get a score like any other.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(name, score(F.col(text_col)))
