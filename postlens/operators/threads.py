"""Conversation structure: retweet cascades and reply chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.graph import IterationStore
from postlens.session import checkpointed


def retweet_cascade_sizes(posts: DataFrame) -> DataFrame:
    """Per original post in the archive: distinct retweets collected and distinct retweeting users."""
    rts = posts.where(F.col("retweetedStatus.id").isNotNull()).select(
        F.col("retweetedStatus.id").alias("original_id"), "id", F.col("user.id").alias("user_id"))
    sizes = rts.groupBy("original_id").agg(F.count_distinct("id").alias("retweets"),
                                            F.count_distinct("user_id").alias("users"))
    # A semi join needs no de-duplicated right side.
    return sizes.join(posts.select(F.col("id").alias("original_id")), "original_id", "left_semi")


def reply_parents(posts: DataFrame) -> DataFrame:
    """``id, parent``: one row per distinct id, the parent being an earlier post in the archive.

    When copies of a post disagree, the largest reply id other than -1 is
    used; links to ids not collected, or not smaller than the post's own,
    are dropped so every chain ends.
    """
    reply = F.when(F.col("inReplyToStatusId") != -1, F.col("inReplyToStatusId"))
    ids = posts.groupBy("id").agg(F.max(reply).alias("parent"))
    known = ids.select(F.col("id").alias("parent"))
    linked = ids.join(known, "parent", "left_semi").where(F.col("parent") < F.col("id"))
    return ids.select("id").join(linked.select("id", "parent"), "id", "left")


def reply_thread_depths(posts: DataFrame) -> DataFrame:
    """``id, root, depth`` of every post in its reply chain, by pointer jumping.

    Only replies to archived posts take part in the rounds. Each round a
    reply jumps to its current ancestor's ancestor and adds that ancestor's
    distance, so a chain of length d resolves in about log2(d) rounds; links
    lead to smaller ids only, so every chain ends.
    """
    parents = checkpointed(reply_parents(posts))
    store = IterationStore()
    state = store.keep(parents.where(F.col("parent").isNotNull()).select(
        "id", F.col("parent").alias("anc"), F.lit(1).alias("dist")))
    moved = state.count()
    while moved:
        hop = state.select(F.col("id").alias("anc"), F.col("anc").alias("anc2"), F.col("dist").alias("dist2"))
        nxt = store.keep(state.join(hop, "anc", "left").select(
            "id", F.coalesce("anc2", "anc").alias("anc"),
            (F.col("dist") + F.coalesce("dist2", F.lit(0))).alias("dist"),
            F.col("anc2").isNotNull().alias("moved")))
        moved = nxt.agg(F.count_if("moved")).first()[0]
        state = nxt.drop("moved")
    return parents.select("id").join(state, "id", "left").select(
        "id", F.coalesce("anc", "id").alias("root"), F.coalesce("dist", F.lit(0)).cast("int").alias("depth"))
