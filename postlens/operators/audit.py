"""Reconciliation of landed posts with the collector's request ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.ranking import with_global_position


def collection_audit(posts: DataFrame, pages: DataFrame) -> DataFrame:
    """What each run of each search brought, and whether it reached the posts known before.

    One row per (run_id, search_id) of the ledger: its requests and how many
    were rate-limited (status 429), landed rows, distinct posts, posts that no
    earlier run of the search had landed, the smallest id landed and the largest
    id known from earlier runs. ``gap`` marks a run that stopped paging above the
    known posts. Runs follow each other by their first request, then run_id.
    A run that landed nothing has zeros and null ids.
    """
    in_order = Window.partitionBy("search_id").orderBy("started", "run_id")
    runs = pages.groupBy("run_id", "search_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("http_status") == 429).alias("rate_limited"),
        F.min("fetched_at").alias("started")).withColumn("turn", F.row_number().over(in_order))
    # Copies are counted before anything else moves, so a much fetched post is one row per run.
    seen = posts.select("id", "page_id").join(pages.select("page_id", "run_id", "search_id"), "page_id").groupBy(
        "search_id", "run_id", "id").agg(F.count(F.lit(1)).alias("copies"))
    turns = seen.join(runs.select("run_id", "search_id", "turn"), ["run_id", "search_id"])
    first = F.min("turn").over(Window.partitionBy("search_id", "id"))
    brought = turns.withColumn("first", first).groupBy("run_id", "search_id").agg(
        F.sum("copies").alias("landed"), F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("turn") == F.col("first")).alias("new_posts"),
        F.min("id").alias("min_id"), F.max("id").alias("max_id"))
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    audit = runs.join(brought, ["run_id", "search_id"], "left").withColumn("known_id", F.max("max_id").over(before))
    return audit.select(
        "run_id", "search_id", "requests", "rate_limited",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("landed", "posts", "new_posts")],
        "min_id", "known_id", F.coalesce(F.col("min_id") > F.col("known_id"), F.lit(False)).alias("gap"))


def missed_ranges(audit: DataFrame) -> DataFrame:
    """Ids to fetch again: ``search_id, run_id, from_id, to_id``, both ends included."""
    ranges = audit.where("gap").select("search_id", "run_id", (F.col("known_id") + 1).alias("from_id"),
                                       (F.col("min_id") - 1).alias("to_id"))
    return ranges.where("from_id <= to_id")


def unlisted_posts(posts: DataFrame, pages: DataFrame) -> DataFrame:
    """Landed rows whose page is not in the ledger, a null page included."""
    return posts.join(pages.select("page_id"), "page_id", "left_anti").select(*posts.columns)


REQUEST_SIZE = 100  # posts that one lookup request may name
REFERENCES = ("retweetedStatus.id", "inReplyToStatusId", "quotedStatusId", "quotedStatus.id")


def missing_post_requests(current: DataFrame, landed: DataFrame, size: int = REQUEST_SIZE) -> DataFrame:
    """Posts that current ones refer to but that never landed: ``id, posts, users, rank, request``.

    The ids most referred to come first; ``request`` groups them by ``size``.
    A post that names an id in several fields counts once for it. References
    are reduced to one row per user and id before an id's users meet.
    """
    named = F.array_distinct(F.array(*REFERENCES))
    references = current.select(F.col("user.id").alias("user_id"), F.explode(named).alias("id")).where(
        "id is not null and id <> -1")
    missing = references.groupBy("id", "user_id").agg(F.count(F.lit(1)).alias("posts")).groupBy("id").agg(
        F.sum("posts").alias("posts"), F.count("user_id").alias("users")).join(landed.select("id"), "id", "left_anti")
    ranked = with_global_position(missing, [F.col("posts").desc(), F.col("id").asc()], "rank")
    return ranked.withColumn("request", F.floor((F.col("rank") - 1) / size) + 1)
