"""End-to-end jobs: read, compute, and publish to files or result collections.

Each job takes its inputs as DataFrames and its outputs as folder paths, so
it runs the same on a laptop folder and on shared cluster storage. Writers
are distributed: rows go from the tasks to the files, never through the
driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.lexicon import Lexicon
from postlens.operators import reports as RP
from postlens.operators.aggregates import count_by_nested_field, word_count
from postlens.operators.archive import kept_posts, page_ledger, quota_per_search
from postlens.operators.geo import join_towns_provinces
from postlens.operators.posts import current_posts
from postlens.plans.common import current_of, lexicon_of, open_tables
from postlens.plans.posts import CURRENT_POSTS_SQL, SPACE_TOKENS_SQL, WORD_TOKENS_SQL
from postlens.plans.reports import TOWNS_WITH_PROVINCES_SQL, color_sql
from postlens.session import scratch_path
from postlens.sources.collections import read_collection, write_collection
from postlens.sources.json_io import append_posts_json, read_json_arrays
from postlens.sources.text_io import read_counts_text, write_counts_text
from postlens.sources.views import sql_over_views


# --------------------------------------------------------------------------- word count

def word_count_job(spark: SparkSession, lines: DataFrame, out: str, column: str = "value") -> DataFrame:
    """Count space-separated tokens of text lines and replace ``out`` with ``(word,count)`` part files.

    Returns the counts read back from the written files.
    """
    write_counts_text(word_count(lines, column), out, key="word", count="count")
    return read_counts_text(spark, out, key="word", count="count")


def run_word_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of the raw dump (single-space split), written as (word,count) part files and read back."""
    t = open_tables(spark, base)
    return word_count_job(spark, t.dump_lines, scratch_path(spark, "word-count"))


# --------------------------------------------------------------------------- gazetteer

def run_gazetteer_join_job(spark: SparkSession, base: str) -> DataFrame:
    """Each town with its province name, joined on province code."""
    t = open_tables(spark, base)
    return join_towns_provinces(t.towns, t.provinces)


# --------------------------------------------------------------------------- document SQL

# Customers per shipping zip: the document demo's main SQL over the collection view.
CUSTOMERS_PER_ZIP_SQL = """
SELECT shippingAddress.zip AS zip, count(custid) AS customers
FROM {view}
GROUP BY shippingAddress.zip
"""

# The demo's side queries over the same view.
DOCUMENT_SIDE_SQL = {
    "documents": "SELECT count(*) AS documents FROM {view}",
    "orders_per_customer": "SELECT custid, array_size(orders) AS n FROM {view}",
    "with_discount": "SELECT custid, discountCode FROM {view} WHERE discountCode IS NOT NULL",
    "shipping_zip": "SELECT custid, shippingAddress.zip AS zip FROM {view}",
}


def document_sql_demo(spark: SparkSession, docs: DataFrame, store: str, view: str = "shopper_docs") -> DataFrame:
    """Register a document collection as a SQL view and run the demo queries over it.

    Returns customers per shipping zip; each side query's rows are written to
    a collection of its name in ``store``.
    """
    main = sql_over_views(spark, CUSTOMERS_PER_ZIP_SQL.format(view=view), **{view: docs})
    for name, sql in DOCUMENT_SIDE_SQL.items():
        write_collection(spark.sql(sql.format(view=view)), store, name)
    return main


def run_document_sql_demo(spark: SparkSession, base: str) -> DataFrame:
    """Customers per shipping zip, by SQL over the document collection registered as a view."""
    t = open_tables(spark, base)
    return document_sql_demo(spark, t.shopper_docs, scratch_path(spark, "documents"))


def customers_per_zip(docs: DataFrame) -> DataFrame:
    """The demo's main query in DataFrame form."""
    return count_by_nested_field(docs, "shippingAddress.zip", "custid", "zip", "customers")


# --------------------------------------------------------------------------- result collections

def tracked_tag_report(posts: DataFrame, lexicon: Lexicon, store: str, name: str) -> DataFrame:
    """Append tracked-tag mention records (``label, value, color``) to a result collection."""
    records = RP.tracked_tag_records(posts, lexicon)
    write_collection(records, store, name, mode="append")
    return records


def run_tracked_tag_report(spark: SparkSession, base: str) -> DataFrame:
    """Tracked-tag mention records appended to a fresh result collection, read back."""
    t = open_tables(spark, base)
    store = scratch_path(spark, "results")
    tracked_tag_report(t.posts, lexicon_of(t), store, "tracked_tags")
    return read_collection(spark, store, "tracked_tags",
                           schema="label string, value bigint, color string")


def run_language_report(spark: SparkSession, base: str) -> DataFrame:
    """Posts per language as records with share, label and colour."""
    return RP.language_report(open_tables(spark, base).posts)


def import_json_arrays(spark: SparkSession, paths: dict[str, str], store: str) -> dict[str, DataFrame]:
    """Load files that each hold one top-level JSON array into named collections, one document per element.

    ``paths`` maps each collection to its file or folder of files.
    """
    loaded = {}
    for name, path in paths.items():
        write_collection(read_json_arrays(spark, path), store, name, mode="overwrite")
        loaded[name] = read_collection(spark, store, name)
    return loaded


# --------------------------------------------------------------------------- search quotas

def collect_search_quota(posts: DataFrame, pages: DataFrame, searches: DataFrame, out: str,
                         rows_per_file: int = 1000) -> DataFrame:
    """Per configured search, its newest matching posts up to the search's quota, paged.

    The kept posts are appended as JSON Lines under ``out/posts`` in files of
    at most ``rows_per_file`` rows, each row with its ``search_id``, ``rank``
    and ``page``, and one ledger row per page (size, next cursor) under
    ``out/ledger``. Returns ``search_id, id, rank, page``.
    """
    kept = quota_per_search(current_posts(posts, pages), searches)
    # The kept posts are computed once and written as a table; the landed
    # files, the ledger and the result are read from it.
    spark = posts.sparkSession
    kept_posts(posts, kept, searches).write.mode("overwrite").parquet(f"{out}/kept")
    stored = spark.read.parquet(f"{out}/kept")
    append_posts_json(stored.repartition("search_id", "page"), f"{out}/posts", rows_per_file)
    page_ledger(stored).write.mode("append").parquet(f"{out}/ledger")
    return stored.select("search_id", "id", "rank", "page")


def run_collect_search_quota(spark: SparkSession, base: str) -> DataFrame:
    """Per search, its newest matching current posts up to its quota, landed as JSON Lines with a page ledger."""
    t = open_tables(spark, base)
    return collect_search_quota(t.posts, t.fetch_pages, t.searches, scratch_path(spark, "quota"))


# --------------------------------------------------------------------------- dashboard series

def dashboard_series(current: DataFrame, lexicon: Lexicon) -> dict[str, DataFrame]:
    """The dashboard's series documents, one table per chart: ``label, labels, data``."""
    matrix = RP.account_tag_matrix(current, lexicon)
    engagement = RP.hashtag_engagement(current, lexicon)
    metrics = engagement.select("hashtag", F.inline(F.array(
        F.struct(F.lit("favorite").alias("metric"), F.col("favorite").alias("value")),
        F.struct(F.lit("retweet").alias("metric"), F.col("retweet").alias("value")),
        F.struct(F.lit("cited").alias("metric"), F.col("cited").alias("value")))))
    return {
        "stance_hourly": RP.stance_series_records(current, lexicon),
        "account_tags": RP.series_records(matrix, "hashtag", "account", "count"),
        "tag_engagement": RP.series_records(metrics, "hashtag", "metric", "value"),
    }


def publish_dashboard_series(current: DataFrame, lexicon: Lexicon, store: str) -> DataFrame:
    """Write each chart's series documents to its own collection; return all of them.

    The charts share the columns that they use of the current posts, which are
    persisted while the collections are written and released afterwards; the
    result is read back from the collections.
    """
    spark = current.sparkSession
    author = F.struct(*[F.col(f"user.{c}").alias(c) for c in ("id", "screenName", "followersCount")])
    shared = current.select(
        "id", "page_id", "createdAt", "text", "favoriteCount", "retweetCount",
        F.transform("hashtagEntities", lambda e: F.struct(e["text"].alias("text"))).alias("hashtagEntities"),
        F.struct(F.col("quotedStatus.hashtagEntities").alias("hashtagEntities")).alias("quotedStatus"),
        author.alias("user")).persist(StorageLevel.MEMORY_AND_DISK)
    out = None
    try:
        for name, docs in dashboard_series(shared, lexicon).items():
            write_collection(docs, store, name, mode="overwrite")
            back = read_collection(spark, store, name, schema="label string, labels array<string>, data array<bigint>")
            back = back.select(F.lit(name).alias("collection"), "label", "labels", "data")
            out = back if out is None else out.unionByName(back)
    finally:
        shared.unpersist()
    return out


def run_publish_dashboard_series(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard's series documents, written to result collections and read back."""
    t = open_tables(spark, base)
    return publish_dashboard_series(current_of(t), lexicon_of(t), scratch_path(spark, "dashboard"))


# --------------------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the jobs above return, over views named after the tables.


WORD_COUNTS_SQL = """
SELECT w AS word, count(*) AS count FROM (
  SELECT unnest(CASE WHEN regexp_full_match(value, ' +') THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS w
  FROM dump_lines)
GROUP BY w
"""

GAZETTEER_JOIN_SQL = TOWNS_WITH_PROVINCES_SQL

CUSTOMERS_PER_ZIP_ORACLE_SQL = "SELECT shippingAddress.zip AS zip, count(custid) AS customers FROM shopper_docs GROUP BY 1"

LANGUAGE_RECORDS_SQL = f"""
WITH counts AS (SELECT lang, count(id) AS count FROM posts GROUP BY lang)
SELECT lang, count, count::DOUBLE / (SELECT count(*) FROM posts)::DOUBLE * 100 AS percentage,
       count::DOUBLE / (SELECT count(*) FROM posts)::DOUBLE * 100 AS value, lang AS label,
       {color_sql('lang')} AS color
FROM counts
"""

TRACKED_TAG_RECORDS_SQL = f"""
WITH toks AS (SELECT unnest({SPACE_TOKENS_SQL}) AS tok FROM posts WHERE text IS NOT NULL),
counts AS (SELECT '#' || l.term AS label, count(t.tok) AS value
           FROM (SELECT term FROM lexicon WHERE kind = 'stance') l
           LEFT JOIN toks t ON contains(t.tok, '#' || l.term) GROUP BY l.term)
SELECT label, value, {color_sql('label')} AS color FROM counts
"""

SEARCH_QUOTAS_SQL = f"""
WITH {CURRENT_POSTS_SQL},
toks AS (SELECT id, lang, {WORD_TOKENS_SQL} AS tokens,
                CAST(try_strptime(createdAt, '%b %-d, %Y %-I:%M:%S %p') AS DATE) AS day
         FROM current_posts WHERE text IS NOT NULL),
m AS (SELECT s.search_id, t.id, s.quota, s.page_size FROM toks t JOIN searches s
      ON (len(s.any_of) = 0 OR list_has_any(t.tokens, s.any_of)) AND list_has_all(t.tokens, s.all_of)
         AND (s.lang IS NULL OR s.lang = '' OR t.lang = s.lang)
         AND (s.since IS NULL OR t.day >= s.since) AND (s.until IS NULL OR t.day < s.until)),
r AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY id DESC) AS rank FROM m)
SELECT search_id, id, rank, (rank - 1) // page_size + 1 AS page FROM r WHERE rank <= quota
"""
