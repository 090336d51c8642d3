"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, documents, folder of tables) and returns a
DataFrame. Its result is written as Parquet and read again as the next
stage's documents, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from consentlake.llm.decontaminate import without_benchmark_text
from consentlake.llm.packing import pack_documents
from consentlake.llm.personal_data import without_personal_data
from consentlake.llm.quality_rules import good_documents
from consentlake.llm.simhash import without_near_duplicates
from consentlake.llm.texts import table
from consentlake.session import new_run_folder


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return good_documents(docs, table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat benchmark text."""
    return without_benchmark_text(docs, table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks personal data in the texts."""
    return without_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the tokenized documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies every stage to the folder's documents."""
    docs = table(spark, folder, "documents")
    written = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{written}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
