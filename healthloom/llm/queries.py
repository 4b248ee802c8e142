"""The corpus operators applied to whole tables of a data folder, each returning a digest per row.

Tokenizer files come from ``tokenizer_dir``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from healthloom.llm import (
    bpe, decontamination, filter_audit, importance, line_dedup, near_duplicates, packing, quality, sharding, token_counts,
    token_files, toxicity)
from healthloom.llm.pieces import read_tokenizer
from healthloom.llm.tables import remove_at_exit, shared_path
from healthloom.runtime import table_path

SHARDS = 16
END_ID = 2
PACKED_END_ID = 1


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str, folder: str | None) -> str:
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, _tokenizer("word_bpe_49k.json", tokenizer_dir))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to compact files and digest what they give back."""
    path = shared_path(spark, "token-files")
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    token_files.write_token_files(docs, path, _tokenizer("word_bpe_49k.json", tokenizer_dir), END_ID)
    remove_at_exit(spark, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal every document to one of 16 shards by its id, and say where one more shard would put it."""
    docs = _read(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    dealt = sharding.assign_shards(sharding.assign_shards(docs, SHARDS), SHARDS + 1, column="grown_shard")
    return sharding.number_slots(dealt).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with byte-level BPE, decode it again, and digest both."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_and_decode(docs, _tokenizer("byte_bpe_50k.json", tokenizer_dir))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents share, and digest what each document keeps."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word runs are at least 85 % alike; the smallest id of a group is kept."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_groups(docs, width=3, percent=85).drop("text_key")


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain benchmark passages, with the item and the words found."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.benchmark_leaks(docs, _read(spark, data_dir, "benchmark")).drop("text_key")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that a fifth of the labels are held out from."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = _read(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score_documents(docs, toxicity.learn(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and keep those whose make-up is that of their language."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality.judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")


def document_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark's words and draw a tenth of those with 20 words or more."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return importance.resample(docs, _read(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words")


def document_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document's tokens into sequences of 2,048 along the curve and digest the pieces."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.pack_documents(docs, _tokenizer("word_bpe_49k.json", tokenizer_dir), PACKED_END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language in every order: short, repetitive, loud or marked-up texts, and copies."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    checked = filter_audit.with_labels(filter_audit.check_texts(docs), _read(spark, data_dir, "labels"))
    return filter_audit.audit_filters(checked, "ABCDE")
