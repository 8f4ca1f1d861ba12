"""The network of authors who retweet and answer each other, and what it tells about them.

Links are counted per pair of authors, so later steps never read posts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import has_any_term, word_tokens
from postlens.lexicon import Lexicon
from postlens.operators.accounts import CAMPS, author_camps
from postlens.operators.graph import IterationStore, both_ways
from postlens.operators.posts import among_ids
from postlens.session import checkpointed, scratch_path


def author_links(posts: DataFrame, *targets: Column | str) -> DataFrame:
    """``a, b, w``: posts of either author, ``a < b``, that name a post of the other in one of ``targets``.

    ``posts`` holds ``id, user_id`` and the columns of the targets. A post
    counts once for each author. One author's posts with equal targets are
    counted before they meet the posts they name.
    """
    named = F.filter(F.array_distinct(F.array(*targets)), among_ids(posts))
    linking = posts.where("user_id is not null").groupBy("user_id", named.alias("targets")).agg(
        F.count(F.lit(1)).alias("n")).where(F.size("targets") > 0)
    authors = posts.where("user_id is not null").select(F.col("id").alias("target"), F.col("user_id").alias("other"))
    linked = linking.select("*", F.explode("targets").alias("target")).join(authors, "target").where(
        F.col("user_id") != F.col("other")).select("user_id", "targets", "other", "n")
    if len(targets) > 1:
        linked = linked.distinct()
    return linked.groupBy(F.least("user_id", "other").alias("a"), F.greatest("user_id", "other").alias("b")).agg(
        F.sum("n").alias("w"))


# --------------------------------------------------------------------------- leanings

def author_leanings(current: DataFrame, lexicon: Lexicon, tol: float = 5e-4) -> DataFrame:
    """``user_id, known, leaning``: 1 for supporters, 0 for deniers, and an estimate between for everyone else.

    An author is known if their own posts carry one label more often. Any other
    author's leaning is the mean of those they share retweets with, weighted by
    their number, and of one neutral 0.5. ``tol`` bounds the relative error.
    """
    tokens = word_tokens(F.col("text"))
    posts = checkpointed(current.where("user.id is not null").select(
        "id", F.col("user.id").alias("user_id"), F.col("retweetedStatus.id").alias("original"),
        F.col("retweetedStatus.id").isNull().alias("own"),
        *[has_any_term(tokens, lexicon.terms_of(camp)).alias(camp) for camp in CAMPS]))
    known = checkpointed(author_camps(posts).select("user_id", (F.col("camp") == "Support").cast("double").alias("value")))
    estimated = spread_values(both_ways(author_links(posts, "original")), known, tol)
    return posts.select("user_id").distinct().join(known, "user_id", "left").join(estimated, "user_id", "left").select(
        "user_id", F.col("value").isNotNull().alias("known"), F.coalesce("value", "estimate", F.lit(0.5)).alias("leaning"))


def spread_values(links: DataFrame, known: DataFrame, tol: float, prior: float = 0.5,
                  max_rounds: int = 10_000) -> DataFrame:
    """``user_id, estimate`` of linked nodes without a known value: the weighted mean of ``prior`` and all neighbours.

    ``links`` has ``src, dst, w`` both ways, ``known`` has ``user_id, value``. The means
    form a symmetric linear system, solved by conjugate gradients with one job
    a round; heavy links between unknown nodes would hold up plain averaging.
    No row of the system's inverse is negative, so once each residual is within
    ``tol`` of its right-hand side, each estimate is within ``tol`` of the solution.
    """
    values = known.select(F.col("user_id").alias("src"), "value")
    open_links = checkpointed(links.join(known.select(F.col("user_id").alias("dst")), "dst", "left_anti").join(
        values, "src", "left"))
    inner = checkpointed(open_links.where("value is null").select("src", "dst", "w"))
    right = F.lit(prior) + F.coalesce(F.sum(F.col("w") * F.col("value")), F.lit(0.0))
    state = open_links.groupBy("dst").agg((F.sum("w") + 1.0).alias("scale"), right.alias("right")).select(
        "dst", "scale", "right", F.lit(0.0).alias("x"), F.col("right").alias("rest"),
        (F.col("right") / F.col("scale")).alias("step"))
    store = IterationStore()
    for _ in range(max_rounds):
        flow = inner.join(state.select(F.col("dst").alias("src"), "step"), "src").groupBy("dst").agg(
            F.sum(F.col("w") * F.col("step")).alias("flow"))
        state = store.keep(state.join(flow, "dst", "left").withColumn(
            "image", F.col("scale") * F.col("step") - F.coalesce("flow", F.lit(0.0))).drop("flow"))
        s = state.selectExpr("max(abs(rest) / right) as gap", "sum(rest * rest / scale) as rest",
                             "sum(step * image) as bend", "sum(rest * image / scale) as mixed",
                             "sum(image * image / scale) as image").first()
        if s["gap"] is None or s["gap"] <= tol:
            return state.select(F.col("dst").alias("user_id"), F.col("x").alias("estimate"))
        length = s["rest"] / s["bend"]
        left_over = max(0.0, s["rest"] - 2 * length * s["mixed"] + length ** 2 * s["image"])
        rest = F.col("rest") - length * F.col("image")
        state = state.select("dst", "scale", "right", (F.col("x") + length * F.col("step")).alias("x"), rest.alias("rest"),
                             (rest / F.col("scale") + left_over / s["rest"] * F.col("step")).alias("step"))
    raise RuntimeError(f"the estimates did not settle within {max_rounds} rounds")


# --------------------------------------------------------------------------- provinces

PLACED = "user_id long, abbr string, round int"


def infer_author_provinces(current: DataFrame, resolved: DataFrame) -> DataFrame:
    """``user_id, abbr, round``: each author's own province (round 0) or that of most of their links.

    ``resolved`` gives each current post's province (``id, user_id, abbr``); an
    author's own is that of their highest post id. In each round every author
    without a province who is linked to placed ones gets the province most of
    these links lead to, the smallest code at a tie. Such links can only lead to
    authors placed in the round before, so each round reads those alone.
    """
    spark, folder = current.sparkSession, scratch_path(current.sparkSession, "provinces")
    posts = checkpointed(current.where("user.id is not null").select(
        "id", F.col("user.id").alias("user_id"), F.col("retweetedStatus.id").alias("original"),
        F.col("inReplyToStatusId").alias("answered")))
    links = checkpointed(both_ways(author_links(posts, "original", "answered")))
    own = resolved.where("user_id is not null").groupBy("user_id").agg(F.max_by("abbr", "id").alias("abbr"))
    own.where("abbr is not null").write.parquet(f"{folder}/round=0")
    done = 0
    while not (latest := spark.read.schema("user_id long, abbr string").parquet(f"{folder}/round={done}")).isEmpty():
        placed = spark.read.schema(PLACED).parquet(folder).select(F.col("user_id").alias("dst"))
        votes = links.join(latest.withColumnRenamed("user_id", "src"), "src").join(placed, "dst", "left_anti").groupBy(
            F.col("dst").alias("user_id"), "abbr").agg(F.sum("w").alias("votes"))
        done += 1
        votes.groupBy("user_id").agg(F.min_by("abbr", F.struct(-F.col("votes"), "abbr")).alias("abbr")).write.parquet(
            f"{folder}/round={done}")
    return posts.select("user_id").distinct().join(spark.read.schema(PLACED).parquet(folder), "user_id", "left")
