"""Exact duplicates of whole texts, found with DataFrame functions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalised(text: str) -> Column:
    """The text with A-Z in lower case; NULL counts as the empty text."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are grouped by their 128-bit MD5 and, inside a hash group, by their bytes, so texts that
    only share the hash stay apart. Copies are combined before the shuffle: however many there are,
    one row per distinct text and task moves. Each row then finds its group by both digests in a
    join of short rows, whose large partitions adaptive execution splits.

    ``keep`` names the id that stays, ``smallest`` or ``largest``. Rows without an id are counted,
    and stay only where no copy has an id; rows that repeat an id with the same text share its fate.
    Other columns are ignored. An empty table gives an empty result.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(text_col).alias("body"))
    digests = [F.unhex(F.md5("body")).alias("content_hash"), F.sha2("body", 256).alias("text_sha256")]
    texts = (
        rows.select("doc_id", "body", digests[0])
        .groupBy("content_hash", "body")
        .agg(pick("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("content_hash", digests[1], "keep_id", "group_size")
    )
    return (
        rows.select("doc_id", *digests)
        .join(texts, ["content_hash", "text_sha256"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; rows without an id stay too."""
    gone = duplicate_groups(docs, id_col, text_col, keep).where("NOT kept AND doc_id IS NOT NULL")
    return docs.join(gone.select(F.col("doc_id").alias(id_col)), id_col, "left_anti").select(docs.columns)
