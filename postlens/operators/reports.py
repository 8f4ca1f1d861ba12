"""Dashboard reports over posts.

A "tracked" tag is a hashtag entity equal to a stance term ignoring case,
counted once per post; stance is the whole-token rule of
:func:`postlens.operators.posts.stance_flags`, and a post is on-topic when it
has any stance. Per-term and per-label figures are conditional aggregates in
one pass; zero-filled grids are generated from the bounded label or term
lists, never by joining two tables without keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.color import label_color
from postlens.functions.time import hour_label, parse_created_at
from postlens.lexicon import Lexicon
from postlens.operators.aggregates import stance_post_counts, tracked_tag_counts
from postlens.operators.posts import (
    QUOTED_TAGS, has_tracked_tag, on_topic, stance_flags, with_lower_tags, with_words, words,
)
from postlens.operators.ranking import top_k


def stance_hourly_wide(posts: DataFrame, lexicon: Lexicon) -> tuple[DataFrame, list[str]]:
    """One row per hour with any stance post and one count column per label (``c0``, ``c1``, ...)."""
    flags = stance_flags(lexicon, words())
    labels = list(flags)
    hour = hour_label(parse_created_at(F.col("createdAt")))
    tagged = with_words(posts).select(hour.alias("hour_label"), *[c.alias(f"f{i}") for i, c in enumerate(flags.values())])
    any_label = reduce(lambda a, b: a | b, [F.col(f"f{i}") for i in range(len(labels))])
    tagged = tagged.where(F.col("hour_label").isNotNull() & any_label)
    wide = tagged.groupBy("hour_label").agg(*[F.count_if(F.col(f"f{i}")).alias(f"c{i}") for i in range(len(labels))])
    return wide, labels


def stance_hourly(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Posts per (hour, stance label) on the shared axis of hours with any match, zero-filled.

    One aggregation gives every axis hour with a count per label, so the
    zero-filled grid needs no join.
    """
    wide, labels = stance_hourly_wide(posts, lexicon)
    pairs = F.array(*[F.struct(F.lit(lab).alias("label"), F.col(f"c{i}").cast("bigint").alias("value"))
                      for i, lab in enumerate(labels)])
    return wide.select("hour_label", F.inline(pairs))


def stance_distribution(current: DataFrame, lexicon: Lexicon, labels: tuple[str, ...] = ("Support", "Deny")
                        ) -> DataFrame:
    """Posts of each given label as a share of their sum; null shares when the sum is 0."""
    counts = stance_post_counts(current, lexicon).where(F.col("label").isin(*labels))
    total = counts.select(F.sum("value")).scalar()
    share = F.when(total != 0, F.col("value").cast("double") / total.cast("double") * 100.0)
    return counts.withColumn("percentage", share)


# Default names of language codes shown on the dashboard.
LANGUAGE_NAMES = {"en": "English", "es": "Spanish", "fr": "French", "ja": "Japanese",
                  "de": "German", "pt": "Portuguese", "it": "Italian", "nl": "Dutch"}


def language_top_n(current: DataFrame, names: dict[str, str] | None = None, n: int = 4) -> DataFrame:
    """The ``n`` most used named languages; all other posts fold into ``Others`` (always present)."""
    names = LANGUAGE_NAMES if names is None else names
    spark = current.sparkSession
    counts = current.groupBy("lang").agg(F.count(F.lit(1)).alias("count"))
    lookup = spark.createDataFrame(list(names.items()), "lang string, name string")
    named = counts.join(F.broadcast(lookup), "lang", "left")
    # Ranked among the distinct language codes only: a handful of rows.
    named = named.withColumn("__rank", F.when(F.col("name").isNotNull(), F.row_number().over(
        Window.partitionBy(F.col("name").isNotNull()).orderBy(F.col("count").desc(), F.col("lang").asc()))))
    labelled = named.select(F.when(F.col("__rank") <= n, F.col("name")).otherwise(F.lit("Others")).alias("label"),
                            "count")
    others = spark.createDataFrame([("Others", 0)], "label string, count bigint")
    grouped = labelled.unionByName(others).groupBy("label").agg(F.sum("count").cast("bigint").alias("count"))
    # All posts fall in exactly one language group, so the groups sum to the total.
    total = counts.select(F.sum("count")).scalar()
    return grouped.withColumn("percentage", F.col("count").cast("double") / total.cast("double") * 100.0)


def account_tag_matrix(current: DataFrame, lexicon: Lexicon, k: int = 4) -> DataFrame:
    """Posts per tracked tag for the ``k`` most followed accounts, zero-filled.

    One aggregation per user gathers the latest profile and a count per
    tracked tag; the top ``k`` users by followers then give one row per tag.
    """
    terms = lexicon.stance_terms()
    order = F.struct(F.col("id"), F.col("page_id"))
    per_user = with_lower_tags(current).where(F.col("user.id").isNotNull()).groupBy(
        F.col("user.id").alias("user_id")).agg(
        F.max_by(F.struct(F.col("user.followersCount").alias("followers"),
                          F.col("user.screenName").alias("account")), order).alias("p"),
        *[F.count_if(has_tracked_tag(t)).alias(f"t{i}") for i, t in enumerate(terms)])
    users = per_user.select("user_id", F.col("p.account").alias("account"), F.col("p.followers").alias("followers"),
                            *[f"t{i}" for i in range(len(terms))])
    chosen = top_k(users, [F.col("followers").desc_nulls_last(), F.col("user_id").asc()], k)
    cells = F.array(*[F.struct(F.lit(t).alias("hashtag"), F.col(f"t{i}").cast("bigint").alias("count"))
                      for i, t in enumerate(terms)])
    return chosen.select("account", F.inline(cells))


def account_engagement(current: DataFrame, k: int = 6) -> DataFrame:
    """Followers, summed retweets and summed favourites of the ``k`` most followed accounts."""
    order = F.struct(F.col("id"), F.col("page_id"))
    per_user = current.where(F.col("user.id").isNotNull()).groupBy(F.col("user.id").alias("user_id")).agg(
        F.max_by(F.struct(F.col("user.followersCount").alias("followers"),
                          F.col("user.screenName").alias("account")), order).alias("p"),
        F.sum("retweetCount").cast("bigint").alias("retweets"),
        F.sum("favoriteCount").cast("bigint").alias("favs"))
    users = per_user.select("user_id", F.col("p.account").alias("account"),
                            F.col("p.followers").alias("followers"), "retweets", "favs")
    return top_k(users, [F.col("followers").desc_nulls_last(), F.col("user_id").asc()], k).select(
        "rank", "user_id", "account", "followers", "retweets", "favs")


def hashtag_engagement(current: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per tracked tag: summed favourites and retweets of posts with it, and posts quoting it."""
    aggs = []
    for t in lexicon.stance_terms():
        has = has_tracked_tag(t)
        cited = has_tracked_tag(t, QUOTED_TAGS)
        aggs.append(F.struct(
            F.lit(t.lower()).alias("hashtag"),
            F.coalesce(F.sum(F.when(has, F.col("favoriteCount"))), F.lit(0)).cast("bigint").alias("favorite"),
            F.coalesce(F.sum(F.when(has, F.col("retweetCount"))), F.lit(0)).cast("bigint").alias("retweet"),
            F.count_if(cited).cast("bigint").alias("cited")))
    return with_lower_tags(current, quoted=True).agg(F.array(*aggs).alias("rows")).select(F.inline("rows"))


def tag_language_distribution(current: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Language mix within each tracked tag: ``hashtag, lang, count, percentage``."""
    terms = lexicon.stance_terms()
    flags = F.array(*[F.when(has_tracked_tag(t), F.lit(t.lower())) for t in terms])
    tagged = with_lower_tags(current).select("lang", F.explode(flags).alias("hashtag")).where(
        F.col("hashtag").isNotNull())
    counts = tagged.groupBy("hashtag", "lang").agg(F.count(F.lit(1)).alias("count"))
    # One window partition per tag over its aggregated language rows.
    tag_total = F.sum("count").over(Window.partitionBy("hashtag"))
    return counts.select("hashtag", "lang", "count",
                         (F.col("count").cast("double") / tag_total.cast("double") * 100.0).alias("percentage"))


def stance_top_accounts(current: DataFrame, lexicon: Lexicon, k: int = 10) -> DataFrame:
    """Distinct users per stance label and its ``k`` most followed of them.

    One aggregation per user gathers the latest profile and whether the user
    has a post of each label; the per-label ranking then keeps only the top
    ``k`` of every map partition before its shuffle.
    """
    flags = stance_flags(lexicon, words())
    labels = list(flags)
    order = F.struct(F.col("id"), F.col("page_id"))
    per_user = with_words(current).where(F.col("user.id").isNotNull()).groupBy(
        F.col("user.id").alias("user_id")).agg(
        F.max_by(F.struct(F.col("user.followersCount").alias("followers"),
                          F.col("user.screenName").alias("account")), order).alias("p"),
        *[F.max(cond).alias(f"f{i}") for i, cond in enumerate(flags.values())])
    pairs = per_user.select(
        "user_id", F.col("p.account").alias("account"), F.col("p.followers").alias("followers"),
        F.explode(F.array(*[F.when(F.col(f"f{i}"), F.lit(lab)) for i, lab in enumerate(labels)])).alias("label"),
    ).where(F.col("label").isNotNull())
    n_users = pairs.groupBy("label").agg(F.count(F.lit(1)).alias("n_users"))
    ranked = pairs.withColumn("rank", F.row_number().over(
        Window.partitionBy("label").orderBy(F.col("followers").desc_nulls_last(), F.col("user_id").asc())))
    top = ranked.where(F.col("rank") <= k)
    return top.join(n_users, "label").select("label", "n_users", F.col("rank").cast("int"), "account", "followers")


def factor_effect_terms(current: DataFrame, lexicon: Lexicon, kinds: tuple[str, ...] = ("factor", "effect")
                        ) -> DataFrame:
    """On-topic posts containing each factor and effect word: ``kind, term, posts``."""
    tokens = words()
    topical = with_words(current).where(on_topic(lexicon, tokens))
    rows = []
    for kind in kinds:
        for t in lexicon.terms(kind):
            rows.append(F.struct(F.lit(kind).alias("kind"), F.lit(t).alias("term"),
                                 F.count_if(F.coalesce(F.array_contains(tokens, t.lower()), F.lit(False)))
                                 .cast("bigint").alias("posts")))
    if not rows:
        return current.sparkSession.createDataFrame([], "kind string, term string, posts bigint")
    return topical.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def label_value_records(counts: DataFrame, label: str = "label", value: str = "value",
                        palette: dict[str, str] | None = None) -> DataFrame:
    """The published ``label, value, color`` record of an aggregate.

    Colours come from ``palette`` (label -> colour) where it names the label,
    else from the label's digest.
    """
    color = label_color(F.col(label))
    if palette:
        chosen = F.create_map(*[F.lit(x) for pair in palette.items() for x in pair])[F.col(label)]
        color = F.coalesce(chosen, color)
    return counts.select(F.col(label).alias("label"), F.col(value).alias("value"), color.alias("color"))


def series_records(long: DataFrame, axis: str, series: str, value: str) -> DataFrame:
    """Nest a long table into one row per series aligned to one sorted, zero-filled axis.

    ``labels`` is the sorted axis (the same in every row) and ``data`` the
    values in that order, zero where a series has no value. Points are
    grouped per axis value into a small map of series values, then the whole
    axis is gathered into one sorted list: each series holds one entry per
    axis point, so the axis must be bounded (hours, tags, accounts), never
    raw rows.
    """
    per_point = long.groupBy(F.col(axis).alias("a")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(series).cast("string").alias("k"), F.col(value).alias("v"))))
        .alias("m"))
    gathered = per_point.agg(F.sort_array(F.collect_list(F.struct("a", "m"))).alias("points"),
                             F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.col("m.k"))))).alias("names"))
    return gathered.select(F.col("points.a").alias("labels"), "points", F.explode("names").alias("label")).select(
        "label", "labels",
        F.transform("points", lambda p: F.coalesce(F.map_from_entries(p["m"])[F.col("label")], F.lit(0))
                    .cast("bigint")).alias("data"))


def stance_series_records(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Hourly stance counts as one series per label on the sorted axis of hours with any match."""
    wide, labels = stance_hourly_wide(posts, lexicon)
    gathered = wide.agg(F.sort_array(F.collect_list(F.struct("hour_label", *[f"c{i}" for i in range(len(labels))])))
                        .alias("points"))
    rows = F.array(*[F.struct(F.lit(lab).alias("label"), F.col(f"points.c{i}").cast("array<bigint>").alias("data"))
                     for i, lab in enumerate(labels)])
    return gathered.select(F.col("points.hour_label").alias("labels"), F.inline(rows)).select("label", "labels", "data")


def language_report(posts: DataFrame) -> DataFrame:
    """Share of posts per language as the dashboard's records: count, percentage, value, label, color."""
    counts = posts.groupBy("lang").agg(F.count("id").alias("count"), F.count(F.lit(1)).alias("rows"))
    # Every row falls in one language group, so the group sizes sum to the row count.
    total = counts.select(F.sum("rows")).scalar()
    share = F.col("count").cast("double") / total.cast("double") * 100.0
    return counts.select("lang", "count", share.alias("percentage"), share.alias("value"),
                         F.col("lang").alias("label"), label_color(F.col("lang")).alias("color"))


def tracked_tag_records(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Tracked-tag mention counts as published ``label, value, color`` records."""
    return label_value_records(tracked_tag_counts(posts, lexicon))


def mention_network(current: DataFrame) -> DataFrame:
    """Accounts mentioned in posts: ``user_id, account, posts, users``.

    ``posts`` counts posts mentioning the account (once per post), ``users``
    the distinct authors of those posts; ``account`` is the screen name on
    the newest mentioning post. The distinct count is split by Spark into a
    (mentioned, author) de-duplication and a partial count, so a heavily
    mentioned account does not gather its posts in one task.
    """
    mentions = current.select("id", F.col("user.id").alias("author"),
                              F.explode("userMentionEntities").alias("m")).where(F.col("m.id").isNotNull())
    per_post = mentions.groupBy("id", F.col("m.id").alias("user_id")).agg(
        F.max("m.screenName").alias("screenName"), F.max("author").alias("author"))
    return per_post.groupBy("user_id").agg(
        F.max_by("screenName", "id").alias("account"),
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("author").alias("users"))


def daily_stance_shares(current: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per creation day with any on-topic post: posts per stance label and their share of that day's on-topic posts."""
    flags = stance_flags(lexicon, words())
    labels = list(flags)
    day = F.to_date(parse_created_at(F.col("createdAt")))
    tagged = with_words(current).select(day.alias("day"), *[c.alias(f"f{i}") for i, c in enumerate(flags.values())])
    topical = reduce(lambda a, b: a | b, [F.col(f"f{i}") for i in range(len(labels))])
    per_day = tagged.where(F.col("day").isNotNull() & topical).groupBy("day").agg(
        F.count(F.lit(1)).alias("on_topic"),
        *[F.count_if(F.col(f"f{i}")).alias(f"c{i}") for i in range(len(labels))])
    cells = F.array(*[F.struct(F.lit(lab).alias("label"), F.col(f"c{i}").alias("posts")) for i, lab in enumerate(labels)])
    rows = per_day.select("day", "on_topic", F.inline(cells))
    return rows.select("day", "label", "posts",
                       (F.col("posts").cast("double") / F.col("on_topic").cast("double") * 100.0).alias("percentage"))


# Display name of the posting client inside the source link.
CLIENT_NAME_PATTERN = r">([^<]+)</a>"


def client_source_counts(current: DataFrame) -> DataFrame:
    """Posts per posting client (the link text of ``source``; null when absent) and their share of all posts."""
    name = F.regexp_extract(F.col("source"), CLIENT_NAME_PATTERN, 1)
    counts = current.groupBy(F.when(name != "", name).alias("client")).agg(F.count(F.lit(1)).alias("posts"))
    total = counts.select(F.sum("posts")).scalar()
    return counts.withColumn("percentage", F.col("posts").cast("double") / total.cast("double") * 100.0)


def hashtag_first_seen(current: DataFrame) -> DataFrame:
    """When each hashtag first appeared: ``hashtag, first_id, first_day, account, posts``.

    Post ids rise with creation time, so the first post of a tag is its lowest
    id; ``first_day`` is that post's parsed creation day and ``account`` its
    author's screen name; ``posts`` counts the tag's posts. One grouped
    aggregation, combined on the map side, so a busy tag stays spread out.
    """
    tags = current.select("id", "createdAt", F.col("user.screenName").alias("account"),
                          F.explode(F.array_distinct(F.transform("hashtagEntities", lambda e: F.upper(e["text"]))))
                          .alias("hashtag")).where(F.col("hashtag").isNotNull())
    first = tags.groupBy("hashtag").agg(
        F.min_by(F.struct("id", "createdAt", "account"), F.col("id")).alias("f"),
        F.count(F.lit(1)).alias("posts"))
    return first.select("hashtag", F.col("f.id").alias("first_id"),
                        F.to_date(parse_created_at(F.col("f.createdAt"))).alias("first_day"),
                        F.col("f.account").alias("account"), "posts")


def stance_switchers(current: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``id, user_id, account, day, from_labels, to_labels``: posts whose stance differs from the author's one before.

    A post's stance is its sorted set of labels; posts without a label, time
    or author don't count. An author's posts are compared day by day, and each
    day's first post with the last one of the day before it, so a busy account
    never has all its posts in one task.
    """
    found = F.array(*[F.when(c, F.lit(label)) for label, c in sorted(stance_flags(lexicon, words()).items())])
    posts = with_words(current).select(
        "id", F.col("user.id").alias("user_id"), F.col("user.screenName").alias("account"),
        parse_created_at(F.col("createdAt")).alias("ts"), F.array_compact(found).alias("to_labels"))
    posts = posts.where((F.size("to_labels") > 0) & F.col("ts").isNotNull() & F.col("user_id").isNotNull()).withColumn(
        "day", F.to_date("ts"))
    days = posts.groupBy("user_id", "day").agg(F.max_by("to_labels", F.struct("ts", "id")).alias("last")).select(
        "user_id", "day", F.lag("last").over(Window.partitionBy("user_id").orderBy("day")).alias("eve"))
    inside = F.lag("to_labels").over(Window.partitionBy("user_id", "day").orderBy("ts", "id"))
    return posts.withColumn("inside", inside).join(days, ["user_id", "day"]).select(
        "id", "user_id", "account", "day", F.coalesce("inside", "eve").alias("from_labels"), "to_labels").where(
        F.col("from_labels") != F.col("to_labels"))
