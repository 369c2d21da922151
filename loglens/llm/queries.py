"""Corpus jobs over a folder of tables: each reads its whole table and runs one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontaminate, language, lines, phrases, pieces, quality, secrets, simhash, substrings, token_files, tokens, warc
from loglens.session import fresh_location


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose SimHash fingerprints over four-word shingles differ in at most 4 bits."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, radius=4)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether it passes the quality rules of its host."""
    return quality.quality_report(_table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's record after all pages were archived and the archives read back."""
    return warc.archive_round_trip(_table(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, from its text, its declared language and its source."""
    docs = _table(spark, tables_dir, "documents")
    found = language.identify(docs, declared=F.col("lang"), host=F.col("source"))
    return found.select("doc_id", F.col("lang").alias("declared"), "language", "confidence", language.accepted().alias("kept"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each web page, from its markup's text and declaration, its address suffix and its host."""
    pages = _table(spark, tables_dir, "pages")
    found = language.identify(pages, declared=language.markup_language(F.col("html")), host=language.address_host(F.col("url")),
                              suffix=language.address_suffix(F.col("url")), text_col="html")
    return found.select("page_id", "language", "confidence", language.accepted().alias("kept"))


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat, or nearly repeat, an earlier line of the corpus."""
    return lines.drop_repeated_lines(_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids, with a check that they decode to its text."""
    return pieces.encode_documents(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def document_section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each line of each document, counted from one encoding of the whole document."""
    return tokens.section_tokens(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document and benchmark item of which it holds an exact or edited copy, with the alignment's score."""
    found = decontaminate.benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in each document, by kind and place."""
    return secrets.find_secrets(_table(spark, tables_dir, "documents"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document once strings of 50 bytes that start in an earlier document are removed."""
    found = substrings.drop_repeated_strings(_table(spark, tables_dir, "documents"), length=50)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda s, x: s + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in binary files, with a checksum of the ids read back by key."""
    docs = _table(spark, tables_dir, "documents")
    store = token_files.write_tokens(docs, fresh_location(spark, "token-files"), _tokenizer("byte_bpe_50k.json"), end_id=2)
    copies = docs.groupBy("doc_id").agg(F.count("*").cast("int").alias("n"))
    keys = copies.select("doc_id", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    return token_files.read_tokens(spark, store, keys).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of two to five words that keep together most in each language."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))
