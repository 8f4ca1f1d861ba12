"""The training-data pipeline: from raw documents to packed sequences.

``STAGES`` lists (name, function); each function takes (spark, documents, base
folder of the tables) and returns what the next one works on. ``run`` applies
them in turn and keeps each result as Parquet in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import decontamination, language_id, near_duplicates, packing, secret_scan
from postlens.session import scratch_path
from postlens.sources.tables import Tables


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that are like no language the labelled ones are written in."""
    return language_id.recognised(docs, language_id.fit(language_id.learning_rows(docs)))


def one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.deduplicated(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.without_leaks(docs, Tables(spark, base).benchmark)


def without_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Mask secrets; the documents stay, with their new length."""
    clean = secret_scan.masked(docs, secret_scan.fit(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 2,048."""
    return packing.packed(packing.token_pieces(docs))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply every stage to the ``documents`` table under ``base``."""
    docs = Tables(spark, base).documents
    folder = scratch_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
