"""One function per job over a folder of corpus tables, each taking (spark, base)."""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from martlake.llm import (archives, decontaminate, embeddings, html_text, licenses, lines, packing, periodic, quality, sharding, simhash,
                          token_files)
from martlake.llm.storage import new_path

SHARDS = 40


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """License notices in the documents, to keep or drop them by their terms."""
    return licenses.license_notices(_table(spark, base, "documents"))


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Embeddings with their number of near-duplicates, their component and whether they are its first."""
    return embeddings.near_duplicates(_table(spark, base, "embeddings"))


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every line of the documents with its component of near-equal lines and whether it is the one to keep."""
    return lines.line_components(_table(spark, base, "documents"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items that stand in documents, with their places."""
    return decontaminate.benchmark_matches(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprints of the documents and their near-duplicate components."""
    return simhash.near_duplicates(_table(spark, base, "documents"))


def balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """Documents in shards of equal row counts that keep copies together."""
    placed = sharding.assign_shards(_table(spark, base, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_index(spark: SparkSession, base: str) -> DataFrame:
    """Token files of all documents, and where each document's ids lie in them."""
    return token_files.token_index(_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def main_text(spark: SparkSession, base: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_main_text(_table(spark, base, "pages"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality.score_quality(_table(spark, base, "documents"), _table(spark, base, "labels"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Documents packed into training sequences."""
    return packing.pack(_table(spark, base, "documents"))


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Web archives of all pages, and what each page's record in them says."""
    pages = _table(spark, base, "pages")
    found = archives.read_archives(archives.write_archives(pages, new_path(spark, "archives")))
    kind = pages.schema["page_id"].dataType.simpleString()
    return found.select(archives.page_id_of("record_id", kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        archives.page_id_of("refers_to", kind).alias("refers_to"), "damage")


def periodic_runs(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of the documents that repeat the same words over and over: their number, the longest one, and checksums."""
    return periodic.run_digests(periodic.periodic_runs(_table(spark, base, "documents")))
