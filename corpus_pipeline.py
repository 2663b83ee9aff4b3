"""From raw documents to packed training sequences, one stored table per stage.

Each stage is a function ``(spark, docs, folder) -> DataFrame``. Its result is written as Parquet
and read back as the next stage's documents, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.llm import exact_dedup, language, near_dedup, packing, quality
from hopline.llm.encoding import vocabulary
from hopline.llm.queries import ACCEPTED, TOKENIZER
from hopline.session import read_input, stored

LEAST_LIKENESS = 0.25  # to the nearest language profile; prose in a learned language has 0.4 or more


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the model learned from ``labels`` does not accept."""
    model = quality.learn_quality(docs, read_input(spark, folder, "labels"))
    name = max(docs.columns, key=len) + "_quality"
    return quality.score_quality(docs, model, name=name).where(F.col(name) >= ACCEPTED).select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts unlike every language that ``lang`` names."""
    found = language.identify(docs, language.learn_profiles(docs))
    accepted = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LIKENESS)
    return found.where(accepted).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by similar sets of five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack(docs, vocabulary(TOKENIZER))


STAGES = [
    ("quality classifier", good_quality),
    ("language ID", known_language),
    ("exact dedup", without_copies),
    ("MinHash near-dedup", without_near_copies),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_input(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
