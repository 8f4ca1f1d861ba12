"""Archive upkeep: the ingest ledger, topic searches and quotas per search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import word_tokens
from postlens.functions.time import parse_created_at
from postlens.operators.ranking import top_k_per_group


def batch_cursors(posts: DataFrame, pages: DataFrame) -> DataFrame:
    """Ledger per landed page: size, running total per (run, search), resume cursor, oldest day.

    ``n`` counts distinct post ids (a replayed page counts once); pages with
    no rows, such as rate-limited requests, appear with ``n = 0``.
    ``next_max_id`` is ``min(id) - 1`` and ``oldest_day`` the parsed creation
    day of the lowest id.
    """
    per_page = posts.groupBy("page_id").agg(
        F.count_distinct("id").alias("n"),
        (F.min("id") - 1).alias("next_max_id"),
        F.min_by("createdAt", "id").alias("__oldest_text"),
    )
    ledger = pages.select("page_id", "run_id", "search_id", "fetched_at").join(per_page, "page_id", "left")
    ledger = ledger.withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    running = Window.partitionBy("run_id", "search_id").orderBy("fetched_at", "page_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return ledger.select(
        "page_id", "run_id", "search_id", "n",
        F.sum("n").over(running).cast("bigint").alias("running_n"),
        "next_max_id",
        F.to_date(parse_created_at(F.col("__oldest_text"))).alias("oldest_day"),
    )


def _terms(column: str) -> Column:
    return F.transform(F.coalesce(column, F.array().cast("array<string>")), F.lower)


def search_conditions(searches: DataFrame) -> DataFrame:
    """``search_id, search``: each configured search's terms, in lower case, language and date bounds."""
    return searches.select("search_id", F.struct(
        _terms("any_of").alias("any_of"), _terms("all_of").alias("all_of"), "lang", "since", "until").alias("search"))


def has_terms(search: Column, tokens: Column) -> Column:
    """Whether the tokens hold one of the search's ``any_of`` terms, if it has any, and all its ``all_of`` terms."""
    any_, all_ = search["any_of"], search["all_of"]
    return ((F.size(any_) == 0) | F.arrays_overlap(tokens, any_)) & (F.size(F.array_except(all_, tokens)) == 0)


def within_bounds(search: Column, day: Column, lang: Column) -> Column:
    """Whether a post has the search's language and day range, as far as it sets them."""
    def unless_set(bound: Column, condition: Column) -> Column:
        return bound.isNull() | F.coalesce(condition, F.lit(False))

    return ((F.coalesce(search["lang"], F.lit("")) == "") | F.coalesce(lang == search["lang"], F.lit(False))) & \
        unless_set(search["since"], day >= search["since"]) & unless_set(search["until"], day < search["until"])


def search_index(searches: DataFrame) -> DataFrame:
    """``term, search_id, search``: the terms under which each search is looked up.

    A match holds one of the ``any_of`` terms; without such, the first of the
    ``all_of`` terms. A search without terms is found under the empty string.
    """
    any_, all_ = F.col("search.any_of"), F.col("search.all_of")
    keys = F.when(F.size(any_) > 0, F.array_distinct(any_)).when(F.size(all_) > 0, F.slice(all_, 1, 1)).otherwise(
        F.array(F.lit("")))
    return search_conditions(searches).select("search_id", "search", F.explode(keys).alias("term"))


def matching_searches(posts: DataFrame, searches: DataFrame, with_filters: bool = True) -> DataFrame:
    """One row per (search, post) that the search selects; adds ``search_id``.

    Posts meet the searches through an index from term to search, joined on
    their tokens, so the cost follows the matches rather than the number of
    searches. ``with_filters=False`` looks at terms alone. Null text never matches.
    """
    tokens, search = F.col("__words"), F.col("search")
    prepared = posts.where("text is not null").withColumn(
        "__words", F.array_union(word_tokens(F.col("text")), F.array(F.lit(""))))
    found = prepared.withColumn("term", F.explode("__words")).join(search_index(searches), "term")
    # A post with several of the terms counts at the first of them only.
    first = (F.size(search["any_of"]) == 0) | (F.col("term") == F.array_min(F.array_intersect(search["any_of"], tokens)))
    found = found.where(first & has_terms(search, tokens))
    if with_filters:
        found = found.where(within_bounds(search, F.to_date(parse_created_at(F.col("createdAt"))), F.col("lang")))
    return found.drop("__words", "term", "search")


# Largest number of kept posts that is broadcast when joining them back to the full rows.
MAX_BROADCAST_KEPT = 2_000_000


def quota_per_search(current: DataFrame, searches: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Per search, its newest matching posts up to its quota, numbered into pages.

    Exactly ``quota`` posts are kept, never rounded up to a page. Matching and
    ranking work on narrow rows; returns ``search_id, id, page_id, rank, page``,
    where ``page_id`` names the landed copy that is current.
    """
    needed = current.select("id", "page_id", "text", "lang", "createdAt")
    matched = matching_searches(needed, searches).select("search_id", "id", "page_id")
    max_quota = searches.agg(F.max("quota")).first()[0] or 0
    with_quota = matched.join(searches.select("search_id", "quota", "page_size"), "search_id")
    ranked = top_k_per_group(with_quota, "search_id", [F.col("id").desc()], F.col("quota"),
                             max_quota, salt_on=["id"], salt_buckets=salt_buckets)
    return ranked.select("search_id", "id", "page_id", "rank",
                         (F.floor((F.col("rank") - 1) / F.col("page_size")) + 1).cast("bigint").alias("page"))


def kept_posts(posts: DataFrame, kept: DataFrame, searches: DataFrame) -> DataFrame:
    """The full rows of the kept posts, with their ``search_id``, ``rank`` and ``page``.

    ``posts`` are the landed rows: the kept ones are picked by id and page
    before anything is shuffled, and a page that landed twice counts once.
    At most the sum of the quotas are kept; that bound decides whether the
    kept ids are broadcast or joined with a shuffle.
    """
    bound = searches.agg(F.sum("quota")).first()[0] or 0
    side = F.broadcast(kept) if bound <= MAX_BROADCAST_KEPT else kept
    return posts.join(side, ["id", "page_id"]).dropDuplicates(["search_id", "id"])


def page_ledger(kept: DataFrame) -> DataFrame:
    """One row per (search, page) of a quota run: its size and next cursor ``min(id) - 1``."""
    return kept.groupBy("search_id", "page").agg(
        F.count(F.lit(1)).alias("n"), (F.min("id") - 1).alias("next_max_id"))
