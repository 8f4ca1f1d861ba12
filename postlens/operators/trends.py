"""Rising hashtags, and the words that tell supporters from deniers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import WORD_SEPARATOR, has_any_term, space_tokens, word_tokens
from postlens.functions.time import parse_created_at
from postlens.lexicon import Lexicon
from postlens.operators.posts import post_tags
from postlens.session import checkpointed

HISTORY_DAYS = 7


def trending_hashtags(current: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` hashtags that rose most: ``day, rank, hashtag, posts, previous, rise``.

    ``previous`` counts the tag's posts on the seven calendar days before, and
    ``rise`` is seven times the day's posts less those. Only rising tags are
    ranked, ties by name. The archive's first seven days are history only.
    """
    dated = current.select(F.to_date(parse_created_at(F.col("createdAt"))).alias("day"), post_tags(current).alias("tags"))
    # A post without tags keeps one row with a null tag: it still dates the archive's start.
    counts = checkpointed(dated.where("day is not null").select("day", F.explode_outer("tags").alias("hashtag"))
                          .groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("posts")))
    number = F.unix_date("day")
    week = Window.partitionBy("hashtag").orderBy(number).rangeBetween(-HISTORY_DAYS, -1)
    start = counts.select(F.min("day")).scalar()
    rises = (counts.where("hashtag is not null")
             .withColumn("previous", F.coalesce(F.sum("posts").over(week), F.lit(0)))
             .withColumn("rise", HISTORY_DAYS * F.col("posts") - F.col("previous"))
             .where((F.col("rise") > 0) & (F.col("day") >= F.date_add(start, HISTORY_DAYS))))
    best = Window.partitionBy("day").orderBy(F.col("rise").desc(), "hashtag")
    return rises.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "day", "rank", "hashtag", "posts", "previous", "rise")


def stance_word_contrast(current: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``word, support_posts, deny_posts, ratio`` for every word of posts on either side.

    ``ratio`` compares the shares of each side's posts that hold the word, with
    one added to every count: above 1 for supporters' words, below 1 for
    deniers'. Links, mentions and the stance terms themselves are not words.
    """
    tokens = word_tokens(F.col("text"))
    spoken = F.filter(space_tokens(F.col("text")), lambda p: ~(p.startswith("http") | p.startswith("@")))
    words = F.split(F.array_join(spoken, " "), WORD_SEPARATOR)
    sides = current.select(has_any_term(tokens, lexicon.terms_of("Support")).alias("support"),
                           has_any_term(tokens, lexicon.terms_of("Deny")).alias("deny"), words.alias("words"))
    # Every post also counts once for the empty word, which gives the size of both sides.
    each = sides.where("support or deny").select(
        "support", "deny", F.explode(F.array_union("words", F.array(F.lit("")))).alias("word"))
    counts = checkpointed(each.groupBy("word").agg(F.count_if("support").alias("support_posts"),
                                                   F.count_if("deny").alias("deny_posts")))
    sizes = counts.where("word = ''").select("support_posts", "deny_posts").first() or (0, 0)
    support = (F.col("support_posts") + 1) / F.lit(sizes[0] + 1)
    deny = (F.col("deny_posts") + 1) / F.lit(sizes[1] + 1)
    known = ["", *lexicon.stance_terms()]
    return counts.where(~F.col("word").isin(known)).select("word", "support_posts", "deny_posts",
                                                           (support / deny).alias("ratio"))
