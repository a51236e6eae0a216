"""Prepares a training corpus: quality filter, line and document deduplication, decontamination, packing.

Each stage takes (spark, docs, base) and returns what is left of ``docs``, the last one the
packed sequences. Its result is written and read again before the next stage.
"""

from pyspark.sql import DataFrame, SparkSession

from martlake.llm import decontaminate, lines, packing, quality, simhash
from martlake.llm.storage import save


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, spark.read.parquet(f"{base}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without lines that repeat earlier ones."""
    return lines.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in which no benchmark item stands, whole or in part."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents' pieces with their places in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
