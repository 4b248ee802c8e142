"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before kept, and its result is
written before the next begins, so a stage can be run again on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from healthloom.llm import bpe, decontamination, line_dedup, near_duplicates, quality
from healthloom.llm.pieces import read_tokenizer
from healthloom.llm.tables import stored
from healthloom.runtime import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.judge_quality(docs).filter("kept").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share; ``n_chars`` follows the new text."""
    kept = line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return decontamination.drop_leaking(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts with byte-level BPE; ``round_trip`` says whether the ids give the text back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = bpe.encode_and_decode(docs.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit("")))), read_tokenizer(path))
    return coded.select("*", F.size("ids").alias("n_tokens"), (F.xxhash64("decoded") == F.col("text_key")).alias("round_trip")).drop("text_key", "decoded")


STAGES = [
    ("quality rules", keep_good_quality),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
