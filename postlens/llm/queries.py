"""The text operators over a folder of tables: each function takes (spark, base folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (centroid_clusters, decontamination, language_id, near_duplicates, packing, page_text,
                          repeated_passages, secret_scan, sharding, toxicity, vector_links)
from postlens.llm.common import held_out
from postlens.session import scratch_path
from postlens.sources.tables import Tables


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 80 % or more of their four-word shingles, one row per document."""
    groups = near_duplicates.near_duplicate_groups(Tables(spark, base).documents, words=4, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2,048 tokens."""
    return packing.packed(packing.token_pieces(Tables(spark, base).documents))


def sharded_documents(spark: SparkSession, base: str, shards: int = 8) -> DataFrame:
    """Every document's shard; the shards hold nearly equal bytes."""
    records = sharding.with_slots(Tables(spark, base).documents)
    folder = scratch_path(spark, "slot-map")
    sharding.save_map(spark, sharding.rebalanced(sharding.slot_bytes(records), shards), 1, folder)
    placed = sharding.sharded(records, sharding.load_map(spark, folder, 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language, by models of the documents that aren't held out."""
    documents = Tables(spark, base).documents
    models = language_id.fit(language_id.learning_rows(documents))
    found = language_id.identified(documents, models)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def page_main_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every page."""
    return page_text.page_texts(Tables(spark, base).pages)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity and offending spans, learned from labels of documents that aren't held out."""
    tables = Tables(spark, base)
    known = tables.labels.select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    found = toxicity.toxic_documents(tables.documents, toxicity.fit(tables.documents, known))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "spans")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document, as ``kind:start:end`` lists and counts by kind."""
    documents = Tables(spark, base).documents
    found = secret_scan.secret_spans(documents, secret_scan.fit(documents))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base_spans = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base_spans).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def linked_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.9 or more."""
    found = vector_links.vector_links(Tables(spark, base).embeddings, similarity=0.9)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def document_benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every place where a document holds a benchmark passage."""
    tables = Tables(spark, base)
    return decontamination.benchmark_leaks(tables.documents, tables.benchmark)


def clustered_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every 64-component embedding after five moves of 40 centroids."""
    return centroid_clusters.clustered(Tables(spark, base).embeddings)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    cut = repeated_passages.without_repeated_passages(Tables(spark, base).documents)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
