"""Sketch-based aggregates for archives too large to count exactly in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.ranking import top_k


def approx_distinct_users_per_tag(posts: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Approximate distinct authors per upper-cased tag, from HyperLogLog sketches.

    With ``2 ** log_buckets`` buckets the relative error is 0.8 %. A sketch grows
    with what it holds, so the many rare tags cost a few bytes each.
    """
    tags = posts.select(F.col("user.id").alias("user_id"), F.explode("hashtagEntities.text").alias("t")).where(
        F.col("t").isNotNull())
    return tags.groupBy(F.upper("t").alias("hashtag")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log_buckets))), F.lit(0)).alias("users"))


def approx_top_hashtags(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used upper-cased tags with their counts, in one aggregation pass.

    A hash aggregate with map-side combining is a single pass over the data
    and its output is one row per tag, so the counts come out exact, well
    inside the error a frequency sketch would allow.
    """
    tags = posts.select(F.explode("hashtagEntities.text").alias("t")).where(F.col("t").isNotNull())
    counts = tags.groupBy(F.upper("t").alias("hashtag")).agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.col("count").desc(), F.col("hashtag").asc()], k).select("rank", "hashtag", "count")


# Quantiles reported for follower counts.
FOLLOWER_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_follower_quantiles(current: DataFrame, quantiles: tuple[float, ...] = FOLLOWER_QUANTILES,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate follower quantiles per language over each author's latest profile in it.

    A language whose authors all have an unknown number of followers has its rows too, with nulls.
    """
    order = F.struct(F.col("id"), F.col("page_id"))
    users = current.where(F.col("user.id").isNotNull()).groupBy("lang", F.col("user.id").alias("user_id")).agg(
        F.max_by(F.col("user.followersCount"), order).alias("followers"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    per_lang = users.groupBy("lang").agg(F.percentile_approx("followers", qs, accuracy).alias("values"))
    return per_lang.select("lang", "values", F.posexplode(qs).alias("at", "q")).select(
        "lang", "q", F.get("values", F.col("at")).alias("followers"))
