"""A corpus pipeline: from raw documents to token ids of clean, distinct documents.

Each stage takes all documents that the stage before it kept and returns them in the columns of
the input table; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontaminate, language, lines, pieces, simhash
from loglens.llm.common import stored


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a known language; ``lang`` becomes the identified one."""
    found = language.identify(docs, declared=F.col("lang"), host=F.col("source")).where(language.accepted())
    return found.withColumn("lang", F.col("language")).select(*docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that repeat or nearly repeat an earlier line; documents left without lines stay, empty."""
    found = lines.drop_repeated_lines(docs)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or edited."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return decontaminate.benchmark_leaks(docs, benchmark).where(F.size("leaks") == 0).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode each document: ``doc_id``, ``token_ids``, ``n_tokens`` and whether they decode to its text."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("benchmarks", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
