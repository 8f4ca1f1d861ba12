"""Authors: influence through retweets, links between stance camps, profile history."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.text import has_any_term, word_tokens
from postlens.lexicon import Lexicon
from postlens.operators.graph import weighted_pagerank
from postlens.operators.posts import among_ids
from postlens.session import checkpointed
from postlens.sources.partitioned import read_partitioned, replace_partitions


# --------------------------------------------------------------------------- influence

def account_influence_rank(current: DataFrame, damping: float = 0.85, tol: float = 1e-5) -> DataFrame:
    """``user_id, account, followers, retweets, score``: authors ranked by who retweets them.

    The score is that of a random walk from retweeters to the authors they
    retweet, weighted by the number of retweets. Retweets of posts outside the
    archive, of one's own posts and by unknown authors don't count. Name and
    followers are those on the author's highest post id.
    """
    posts = checkpointed(current.where("user.id is not null").select(
        "id", F.col("user.id").alias("user_id"), F.col("user.screenName").alias("account"),
        F.col("user.followersCount").alias("followers"), F.col("retweetedStatus.id").alias("original")))
    authors = posts.groupBy("user_id").agg(F.max_by(F.struct("account", "followers"), "id").alias("profile"))
    # Counted per original first, so a viral post joins one row per retweeter.
    retweets = posts.where("original is not null").groupBy("user_id", "original").agg(F.count(F.lit(1)).alias("n"))
    originals = posts.select(F.col("id").alias("original"), F.col("user_id").alias("dst"))
    edges = checkpointed(retweets.join(originals, "original").where(F.col("user_id") != F.col("dst")).groupBy(
        F.col("user_id").alias("src"), "dst").agg(F.sum("n").alias("w")))
    scores = weighted_pagerank(authors.select(F.col("user_id").alias("node")), edges, damping=damping, tol=tol)
    received = edges.groupBy(F.col("dst").alias("user_id")).agg(F.sum("w").alias("retweets"))
    return (authors.join(scores.withColumnRenamed("node", "user_id"), "user_id").join(received, "user_id", "left")
            .select("user_id", "profile.account", "profile.followers",
                    F.coalesce("retweets", F.lit(0)).alias("retweets"), "score"))


# --------------------------------------------------------------------------- camps

CAMPS = ("Support", "Deny")
# Kind of link -> field naming the linked post.
LINK_FIELDS = {"retweet": "retweetedStatus.id", "reply": "inReplyToStatusId", "quote": "quotedStatusId"}


def author_camps(posts: DataFrame) -> DataFrame:
    """``user_id, camp``: the label that more of an author's ``own`` posts carry; none at equal numbers."""
    lead = F.count_if(F.col("Support")) - F.count_if(F.col("Deny"))
    return posts.where("own").groupBy("user_id").agg(lead.alias("lead")).where("lead <> 0").select(
        "user_id", F.when(F.col("lead") > 0, "Support").otherwise("Deny").alias("camp"))


def stance_camp_links(current: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Retweets, replies and quotes within and between the camps: ``kind, from_camp, to_camp, links, users``.

    An author's camp is the label that more of their own posts (no retweets)
    carry; authors with equal numbers have none. Links to oneself, to posts outside
    the archive and with authors without a camp don't count. All 12 rows appear.
    """
    tokens = word_tokens(F.col("text"))
    targets = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(field).alias("target"))
                        for kind, field in LINK_FIELDS.items()])
    posts = checkpointed(current.where("user.id is not null").select(
        "id", F.col("user.id").alias("user_id"), F.col("retweetedStatus.id").isNull().alias("own"),
        *[has_any_term(tokens, lexicon.terms_of(camp)).alias(camp) for camp in CAMPS],
        F.filter(targets, lambda t: t["target"].isNotNull()).alias("targets")))
    members = posts.select("id", "user_id", "targets").join(author_camps(posts), "user_id")
    linking = members.select(F.col("user_id").alias("author"), F.col("camp").alias("from_camp"), F.inline("targets")).where(
        among_ids(posts)(F.col("target")))
    linked = members.select(F.col("id").alias("target"), "user_id", F.col("camp").alias("to_camp"))
    keys = ["kind", "from_camp", "to_camp"]
    counts = linking.join(linked, "target").where(F.col("author") != F.col("user_id")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("links"), F.count_distinct("author").alias("users"))
    grid = current.sparkSession.createDataFrame(list(product(LINK_FIELDS, CAMPS, CAMPS)),
                                                "kind string, from_camp string, to_camp string")
    return grid.join(counts, keys, "left").select(*keys, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("links", "users")])


# --------------------------------------------------------------------------- profile history

# Fields whose change starts a new period of a profile.
PROFILE_FIELDS = ("name", "screenName", "location", "timeZone", "description")


def profile_stretches(posts: DataFrame, pages: DataFrame) -> DataFrame:
    """Consecutive sightings of one profile within a day of fetching, as one row each.

    A sighting is a landed row with an author, at its page's fetch time. Working
    day by day keeps a busy account's rows in many tasks.
    """
    seen = posts.where("user.id is not null").select("id", "page_id", "user").join(
        pages.select("page_id", "fetched_at"), "page_id").select(
        F.col("user.id").alias("user_id"), F.to_date("fetched_at").alias("day"),
        F.struct("fetched_at", "page_id", "id").alias("at"), F.col("user.followersCount").alias("followers"),
        F.struct(*[f"user.{name}" for name in PROFILE_FIELDS]).alias("profile"))
    inside = Window.partitionBy("user_id", "day").orderBy("at")
    changed = ~F.col("profile").eqNullSafe(F.lag("profile").over(inside))
    numbered = seen.withColumn("changed", changed.cast("int")).withColumn("stretch", F.sum("changed").over(inside))
    return numbered.groupBy("user_id", "day", "stretch").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min_by("profile", "at").alias("profile"),
        F.min_by("followers", "at").alias("followers_start"), F.max_by("followers", "at").alias("followers_end"),
    ).drop("day", "stretch")


def profile_periods(stretches: DataFrame) -> DataFrame:
    """Join stretches of an unchanged profile into numbered periods.

    A stretch may carry the ``version`` of a stored period, which must be the
    author's earliest; numbering goes on from there.
    """
    author = Window.partitionBy("user_id")
    in_order = author.orderBy("first")
    changed = ~F.col("profile").eqNullSafe(F.lag("profile").over(in_order))
    base = F.coalesce(F.max("version").over(author), F.lit(1)) - 1
    numbered = stretches.withColumn("changed", changed.cast("int")).withColumn("base", base).withColumn(
        "version", (F.col("base") + F.sum("changed").over(in_order)).cast("int"))
    periods = numbered.groupBy("user_id", "version").agg(
        F.min_by("followers_start", "first").alias("followers_start"),
        F.max_by("followers_end", "last").alias("followers_end"),
        F.min_by("profile", "first").alias("profile"), F.min("first").alias("first"), F.max("last").alias("last"))
    return periods.withColumn("valid_to", F.lead("first.fetched_at").over(author.orderBy("version")))


PERIOD_SCHEMA = """user_id long, version int, followers_start long, followers_end long,
profile struct<name: string, screenName: string, location: string, timeZone: string, description: string>,
first struct<fetched_at: timestamp, page_id: long, id: long>,
last struct<fetched_at: timestamp, page_id: long, id: long>, valid_to timestamp, ended_by long"""
OPEN = 0  # the folder of periods that still go on


def stored_periods(spark: SparkSession, store: str) -> DataFrame:
    """All stored periods; ``ended_by`` tells the extension that ended one, 0 if it goes on."""
    return read_partitioned(spark, store, PERIOD_SCHEMA, "ended_by")


def extend_profile_history(posts: DataFrame, pages: DataFrame, store: str) -> None:
    """Extend the stored history by newly landed posts, fetched after all that it holds of their authors.

    Periods that go on lie in a folder of their own, one row per author. Only
    that folder is read and replaced; periods that end now form a new folder and
    are never read again. Posts that are older than an author's stored ones
    could split an ended period, which no longer tells its single sightings, so
    they raise ``ValueError`` and change nothing.
    """
    new = checkpointed(profile_stretches(posts, pages))
    newest = new.agg(F.max("last.fetched_at").alias("at")).select(F.unix_micros("at")).first()[0]
    if newest is None:
        return
    going_on = stored_periods(posts.sparkSession, store).where(F.col("ended_by") == OPEN).drop("valid_to", "ended_by")
    begun = new.groupBy("user_id").agg(F.min("first").alias("begun"))
    if not going_on.join(begun, "user_id").where(F.col("begun") <= F.col("last")).isEmpty():
        raise ValueError("posts fetched before some that the profile history holds; apply runs in the order of fetching")
    periods = profile_periods(going_on.unionByName(new.withColumn("version", F.lit(None).cast("int"))))
    ended_by = F.when(F.col("valid_to").isNull(), OPEN).otherwise(newest)
    replace_partitions(checkpointed(periods.withColumn("ended_by", ended_by)), store, "ended_by")


def author_profile_history(spark: SparkSession, store: str) -> DataFrame:
    """Each period in which a profile stayed the same, with the followers at its start and end."""
    return stored_periods(spark, store).select(
        "user_id", "version", F.col("first.fetched_at").alias("valid_from"), "valid_to",
        F.col("profile.screenName").alias("account"), "profile.location", "followers_start", "followers_end")
