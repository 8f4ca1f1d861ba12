"""What authors do over time and together: who stays, and who posts the same words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import space_tokens
from postlens.functions.time import parse_created_at
from postlens.session import checkpointed


def copied_posts(current: DataFrame) -> DataFrame:
    """Wordings that at least two users posted as their own: ``wording, posts, users, first_id, last_id, account``.

    Case, spacing, links and mentions don't count; retweets are left out. A
    wording's posts are reduced to one row per user before its users meet.
    """
    own = current.where("text is not null and user.id is not null and retweetedStatus.id is null").where(
        ~F.col("text").startswith("RT @"))
    pieces = F.filter(space_tokens(F.col("text")), lambda p: ~p.startswith("http") & ~p.startswith("@"))
    per_user = own.select("id", "user", F.array_join(pieces, " ").alias("wording")).where("wording <> ''").groupBy(
        "wording", F.col("user.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("posts"), F.max("id").alias("last_id"),
        F.min(F.struct("id", F.col("user.screenName").alias("account"))).alias("first"))
    copied = per_user.groupBy("wording").agg(
        F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("users"), F.min("first").alias("first"),
        F.max("last_id").alias("last_id")).where("users > 1")
    return copied.select("wording", "posts", "users", F.col("first.id").alias("first_id"), "last_id", "first.account")


def author_retention(current: DataFrame) -> DataFrame:
    """``cohort, week, authors, active, percentage``: how many authors of a first week post again in each later one.

    Weeks start on Monday; every cohort has a row for each week up to the
    archive's last. Posts without a readable time or an author don't count.
    """
    posts = current.select(F.col("user.id").alias("user_id"),
                           F.date_trunc("week", parse_created_at(F.col("createdAt"))).cast("date").alias("monday"))
    authors = posts.where("user_id is not null and monday is not null").groupBy("user_id").agg(
        F.min("monday").alias("cohort"), F.collect_set("monday").alias("mondays"))
    active = checkpointed(authors.select("cohort", F.explode("mondays").alias("monday")).groupBy("cohort", "monday").agg(
        F.count(F.lit(1)).alias("active")))
    last = active.agg(F.max("monday")).first()[0]
    weeks = active.where("cohort = monday").select(
        "cohort", F.col("active").alias("authors"),
        F.explode(F.sequence("cohort", F.lit(last).cast("date"), F.expr("interval 7 days"))).alias("monday"))
    seen = F.coalesce("active", F.lit(0))
    return weeks.join(active, ["cohort", "monday"], "left").select(
        "cohort", F.floor(F.datediff("monday", "cohort") / 7).cast("int").alias("week"), "authors", seen.alias("active"),
        (seen / F.col("authors") * 100).alias("percentage"))
