"""Text-preparation jobs over a folder of tables, each taking ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (cascade, host_paths, packing, phrase_index, repeats, segments, simhash, top_vectors,
               warc)
from .columns import row_key
from .tokens import share_tokenizer

SEQUENCE_TOKENS = 2048


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def word_tokenizer_path() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per web page, its article as plain text and how long that is."""
    pages = _read(spark, base_dir, "pages").select("page_id", "url", "html")
    return host_paths.extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per web page, what its record says once the page has been archived and read back."""
    return warc.archive_round_trip(_read(spark, base_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many of its words repeat ten-word passages of benchmark items, and
    which items (as a digest of their sorted ids)."""
    index = phrase_index.build_index(_read(spark, base_dir, "documents"))
    found = phrase_index.search(index, _read(spark, base_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return phrase_index.coverage(index, found).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the probability that it is toxic. A fifth of the documents, by a checksum of
    their ids, is held out: their labels are never learnt from."""
    docs, labels = _read(spark, base_dir, "documents"), _read(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = segments.fit(docs, labels.where(~held_out))
    return segments.find_toxic(docs, model, F.col("doc_id")).select(
        F.col("key").alias("doc_id"),
        F.coalesce(F.crc32(F.col("key").cast("string").cast("binary")) % 5 == 0,
                   F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the measures its quality is judged by, and whether it is kept."""
    return cascade.judge(_read(spark, base_dir, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rejected_by")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return pack_documents(_read(spark, base_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    tokenizer = share_tokenizer(docs.sparkSession, word_tokenizer_path())
    pieces = packing.token_pieces(docs.select("doc_id", "text"), tokenizer,
                                  capacity=SEQUENCE_TOKENS)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
                        ["doc_id", "piece", "ids_crc32"], SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the smallest document it is nearly equal to,
    directly or through others."""
    found = simhash.near_duplicates(_read(spark, base_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most similar embeddings of every fiftieth one, by exact integer inner product."""
    vectors = top_vectors.quantised(_read(spark, base_dir, "embeddings"))
    return top_vectors.nearest(vectors, vectors.where("id % 50 = 0")).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many words lie in passages that the corpus repeats, and a digest of the
    words that remain without them."""
    kept = repeats.remove_repeats(_read(spark, base_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no ten-word passage of a benchmark item."""
    keyed = docs.withColumn("_row_key", row_key("doc_id", "text"))
    index = phrase_index.build_index(keyed, "_row_key")
    found = phrase_index.search(index, benchmark).select(F.col("id").alias("_row_key")).distinct()
    return keyed.join(found, "_row_key", "left_anti").select(*docs.columns)
