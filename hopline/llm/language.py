"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 400
DOCUMENT_GRAMS = 300
SAMPLE = 2000
PART = 1 << 20
UNKNOWN = "und"
_BITS = np.uint64(21)  # of one code point


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point: is it a letter?"""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters, as numbers in ascending order, and their counts.

    Case is ignored, and every run of other characters than letters counts as one space.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    text = text or ""
    for at in range(0, len(text), PART):
        code = np.frombuffer(f" {text[at : at + PART].lower()} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
        letter = _letters()[code]
        code = np.where(letter, code, np.uint64(32))[letter | np.concatenate([[True], letter[:-1]])]
        pairs = code[:-1] << _BITS | code[1:]
        grams = np.concatenate([code[code != 32], pairs, pairs[:-1] << _BITS | code[2:]])
        found.append(np.unique(grams, return_counts=True))
    if len(found) < 2:
        return found[0] if found else (np.empty(0, np.uint64), np.empty(0, np.int64))
    grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(where, weights=np.concatenate([n for _, n in found])).astype(np.int64)


def learn_profiles(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample: int = SAMPLE,
    grams_each: int = 4 * PROFILE,
) -> pd.DataFrame:
    """The ``PROFILE`` most frequent n-grams of each language: ``lang``, ``gram`` and ``rank``.

    Learns from about ``sample`` documents of each language, chosen by a hash of their ids, and from the
    ``grams_each`` most frequent n-grams of each of these; rows without a text or language teach nothing.
    """
    rows = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("text IS NOT NULL AND lang IS NOT NULL")
    shares = rows.groupBy("lang").agg(F.least(F.lit(1.0), sample / F.count("*")).alias("share"))
    chosen = rows.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                grams, counts = gram_counts(text.as_py())
                top = np.argsort(-counts, kind="stable")[:grams_each]
                langs = pa.array([lang.as_py()] * len(top), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [langs, pa.array(grams[top].astype(np.int64)), pa.array(counts[top].astype(np.int64))], ["lang", "gram", "n"]
                )

    totals = chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return totals.select("lang", "gram", (F.row_number().over(order) - 1).alias("rank")).where(F.col("rank") < PROFILE).toPandas()


class Profiles:
    """Compares documents with learned profiles."""

    def __init__(self, table: pd.DataFrame) -> None:
        self.langs = sorted(table["lang"].unique())
        self.grams = np.sort(table["gram"].unique().astype(np.uint64))
        self.ranks = np.full((len(self.grams), len(self.langs)), -1, np.int64)
        where = np.searchsorted(self.grams, table["gram"].to_numpy(np.uint64))
        self.ranks[where, np.searchsorted(self.langs, table["lang"])] = table["rank"]

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language with the least out-of-place distance, and 1 minus that distance.

        The distance is the mean difference between an n-gram's rank in the text and in the
        profile, as a share of the profile's length; an n-gram that the profile lacks counts 1.
        Without letters or profiles the answer is ``und`` with score 0. Ties go to the language
        that comes first in the alphabet.
        """
        grams, counts = gram_counts(text)
        if not len(self.langs) or not (grams > 32).any() or not (grams < 1 << 21).any():
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:DOCUMENT_GRAMS]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == top)[:, None], self.ranks[at], -1)
        apart = np.abs(ranks - np.arange(len(top))[:, None]) / PROFILE
        distance = np.where(ranks < 0, 1.0, np.minimum(apart, 1.0)).mean(0)
        best = int(distance.argmin())
        return self.langs[best], float(1 - distance[best])


def identify(docs: DataFrame, profiles: pd.DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score``, which replace any of these names.

    Only the text is looked at, all of it. See ``Profiles.identify`` for texts without letters.
    """
    known = Profiles(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([known.identify(t) for t in texts], columns=["lang_pred", "score"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    found = max(docs.columns, key=len) + "_found"  # longer than every other name, so it clashes with none
    predicted = docs.withColumn(found, predict(F.col(text_col)))
    return predicted.select(*kept, f"{found}.lang_pred", f"{found}.score")
