"""Corpus jobs over a folder of Parquet tables, one function ``(spark, folder)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopline.llm import (
    byte_bpe,
    exact_dedup,
    fingerprints,
    language,
    line_dedup,
    near_dedup,
    packing,
    phrases,
    quality,
    search,
    set_join,
    token_files,
    warc,
)
from hopline.llm.encoding import vocabulary
from hopline.session import new_workspace, read_input

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"
ACCEPTED = 0.7


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is set aside for evaluation: a quarter of all, by the CRC-32 of its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2048 with as few sequences as possible."""
    return packing.pack(read_input(spark, folder, "documents"), vocabulary(TOKENIZER))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group texts that are equal but for the case of A-Z; the newest copy, by id, stays."""
    return exact_dedup.duplicate_groups(read_input(spark, folder, "documents"), keep="largest")


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store the corpus as bit-packed token files and list each document as read back from them."""
    target = new_workspace(spark, "tokens")
    files = token_files.write_tokens(read_input(spark, folder, "documents"), target, vocabulary(TOKENIZER), end_id=2)
    return token_files.read_documents(files)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from profiles learned on the documents not held out."""
    docs = read_input(spark, folder, "documents")
    profiles = language.learn_profiles(docs.where(~held_out()))
    found = language.identify(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model learned on the labels not held out."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    model = quality.learn_quality(docs, read_input(spark, folder, "labels").where(~held_out()))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def round_trip_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the multilingual ranks, as digests to compare."""
    return byte_bpe.round_trip(read_input(spark, folder, "documents"), vocabulary(RANKS))


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a copy whose second half comes from the next document.

    Shows how the likeness of fingerprints follows an edit: ``near_edited`` compares a document with
    its edited copy, ``near_next`` with the next document by id.
    """
    in_order = Window.partitionBy("range").orderBy("guest", "doc_id")
    half = F.floor(F.char_length("text") / 2).cast("int")
    texts = fingerprints.in_ranges(read_input(spark, folder, "documents")).withColumn("following", F.lead("text").over(in_order))
    edited = F.concat(F.expr("substring(text, 1, char_length(text) - char_length(text) div 2)"), F.substring("following", F.lit(1), half))
    texts = texts.withColumn("edited", F.when(~F.col("guest"), edited))
    keys = ["range", "guest", "doc_id"]
    sides = F.array(F.struct(F.lit(False).alias("changed"), "text"), F.struct(F.lit(True).alias("changed"), F.col("edited").alias("text")))
    both = texts.select(*keys, F.explode(sides).alias("side")).select(*keys, "side.changed", "side.text").where("text IS NOT NULL")
    found = fingerprints.fingerprints(both, [*keys, "changed"]).groupBy(*keys).agg(
        F.max(F.when(~F.col("changed"), F.col("fingerprint"))).alias("own"), F.max(F.when(F.col("changed"), F.col("fingerprint"))).alias("edited")
    )
    found = found.withColumn("following", F.lead("own").over(in_order)).where(~F.col("guest"))
    digests = texts.where(~F.col("guest")).select(
        "range", "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")
    )

    def text(fingerprint: str) -> Column:
        return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h), 16, "0")), "", "-")

    return digests.join(found, ["range", "doc_id"]).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        text("own").alias("fingerprint"),
        text("edited").alias("edited_fingerprint"),
        fingerprints.likeness("own", "edited").alias("near_edited"),
        fingerprints.likeness("own", "following").alias("near_next"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of two-word shingles have a Jaccard similarity of 0.8 or more."""
    return near_dedup.near_duplicates(read_input(spark, folder, "documents"), shingle_words=2, percent=80)


def derive_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write metadata and plain-text records for all stored pages and list them with their places."""
    responses = warc.responses_of_pages(read_input(spark, folder, "pages"))
    return warc.derive(responses, new_workspace(spark, "warc")).withColumnRenamed("key", "page_id")


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which of its lines repeat an earlier line of the corpus."""
    docs = read_input(spark, folder, "documents")
    gone = line_dedup.repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("removed_lines"))
    lines = docs.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"))
    return lines.join(gone, "doc_id", "left").select("doc_id", "n_lines", F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most, with their counts."""
    return phrases.collocations(read_input(spark, folder, "documents"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more, exactly."""
    return set_join.similar_groups(read_input(spark, folder, "documents"))


def find_benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to see where its text may come from."""
    index = search.build_index(read_input(spark, folder, "documents"))
    return search.search(index, read_input(spark, folder, "benchmark")).select("item_id", "rank", "doc_id", "score")
