"""Row-level operators on posts: current rows, projections, filters, tokens.

Everything here is narrow (no shuffle) except :func:`current_posts`, which
shuffles once by post id to keep the latest fetch of every post.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import (
    has_any_term, space_tokens, word_tokens, contains_any,
)
from postlens.functions.time import hour_label, parse_created_at, parse_created_at_without_commas
from postlens.lexicon import Lexicon


# --------------------------------------------------------------------------- current rows

def with_fetch_time(posts: DataFrame, pages: DataFrame) -> DataFrame:
    """Date each posts row by the fetch time of the page it landed in.

    ``fetch_pages`` holds one row per request, about one per hundred posts;
    adaptive execution broadcasts it when its runtime size is small and falls
    back to a sort-merge join when it is not.
    """
    return posts.join(pages.select("page_id", "fetched_at"), "page_id", "left")


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (a row_number of 1).

    Spark plans this as a partial group limit before the shuffle, so repeated
    copies of a key are cut down on the map side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def winning_pages(posts: DataFrame, pages: DataFrame) -> DataFrame:
    """``id, page_id, fetched_at``: the page of each post id's latest fetch (ties: larger page_id).

    Works on the narrow (id, page_id) pairs only, so the wide post rows are
    not moved to find the winner.
    """
    pairs = posts.select("id", "page_id").distinct()
    dated = with_fetch_time(pairs, pages)
    order = F.struct(F.coalesce(F.col("fetched_at").isNotNull(), F.lit(False)), F.col("fetched_at"), F.col("page_id"))
    return dated.groupBy("id").agg(F.max_by(F.struct("page_id", "fetched_at"), order).alias("w")).select(
        "id", F.col("w.page_id").alias("page_id"), F.col("w.fetched_at").alias("fetched_at"))


# Largest fetch ledger (in pages) that is broadcast to date the posts.
MAX_BROADCAST_PAGES = 2_000_000


def current_posts(posts: DataFrame, pages: DataFrame, broadcast_limit: int = MAX_BROADCAST_PAGES) -> DataFrame:
    """One row per post id: the copy from the latest fetch (ties: larger page_id).

    Later fetches carry newer counts and profiles; exact repeats collapse.
    Adds ``fetched_at``. The posts move through one shuffle either way:

    * a ledger of at most ``broadcast_limit`` pages (checked by reading at
      most one row more) is broadcast to date every row, and one shuffle by
      id keeps the latest copy, cut down on the map side first;
    * a larger ledger is joined only to the narrow (id, page_id) pairs to
      find each id's winning page; the posts are then joined to the winners
      in one shuffle on (id, page_id) and repeats collapse on those keys.
    """
    columns = posts.columns + ["fetched_at"]
    ledger = pages.select("page_id", "fetched_at")
    if ledger.limit(broadcast_limit + 1).count() <= broadcast_limit:
        dated = posts.join(F.broadcast(ledger), "page_id", "left")
        latest = latest_per_key(dated, ["id"], [F.col("fetched_at").desc_nulls_last(), F.col("page_id").desc()])
        return latest.select(*columns)
    winners = winning_pages(posts, pages)
    return posts.join(winners, ["id", "page_id"], "inner").dropDuplicates(["id", "page_id"]).select(*columns)


def among_ids(posts: DataFrame) -> Callable[[Column], Column]:
    """Tells whether a reference lies between the smallest and the largest ``id`` of ``posts``.

    The collector writes -1 where a post answers or quotes none. A join would
    gather all those rows in one task before it finds no such post.
    """
    ends = posts.agg(F.min("id"), F.max("id")).first()
    return lambda reference: reference.between(*ends)


# --------------------------------------------------------------------------- projections

def flatten_posts(posts: DataFrame) -> DataFrame:
    """The flat analysis table that the SQL reports query.

    ``retweetCount`` is the quoted post's count, as in the original flat
    table; reports that need the post's own count read the nested table.
    """
    return posts.select(
        "id", "createdAt", "text",
        F.col("user.followersCount").alias("followersCount"),
        F.col("user.id").alias("userid"),
        "favoriteCount", "lang",
        F.col("user.location").alias("location"),
        F.col("hashtagEntities.text").alias("hashtags"),
        F.col("quotedStatus.retweetCount").alias("retweetCount"),
        F.col("isRetweeted").alias("rt"),
    )


def project_optional_field(df: DataFrame, key: str, path: str, alias: str | None = None) -> DataFrame:
    """Read a field of a struct that may be absent; such rows stay, with null."""
    return df.select(key, F.col(path).alias(alias or path.split(".")[-1]))


def filter_present(df: DataFrame, column: str, min_length: int | None = None) -> DataFrame:
    """Keep rows whose ``column`` is not null (and, if given, at least ``min_length`` long)."""
    cond = F.col(column).isNotNull()
    if min_length is not None:
        cond = cond & (F.length(column) >= min_length)
    return df.where(cond)


# --------------------------------------------------------------------------- tokens

# Column holding the word tokens of a post once computed, so every condition
# that tests them reads one array instead of splitting the text again.
WORDS = "__words"


def with_words(posts: DataFrame) -> DataFrame:
    """Add the word tokens of ``text`` as column ``__words`` (null for null text)."""
    return posts.withColumn(WORDS, word_tokens(F.col("text")))


def words() -> Column:
    """The word-token column added by :func:`with_words`."""
    return F.col(WORDS)


def stance_flags(lexicon: Lexicon, tokens: Column) -> dict[str, Column]:
    """label -> boolean Column: some word token equals a term of the label."""
    return {label: has_any_term(tokens, terms) for label, terms in lexicon.by_label("stance").items()}


def on_topic(lexicon: Lexicon, tokens: Column) -> Column:
    """True when some word token equals a stance term."""
    return has_any_term(tokens, lexicon.stance_terms())


def filter_any_token(posts: DataFrame, terms: list[str]) -> DataFrame:
    """Posts with a word token equal to any of ``terms`` (case ignored, ``#`` a separator)."""
    return with_words(posts).where(has_any_term(words(), [t.lower() for t in terms])).drop(WORDS)


def filter_any_token_by_label(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """One row per (stance label, post) the label's terms select; labels overlap."""
    flags = stance_flags(lexicon, words())
    labels = F.array(*[F.when(cond, F.lit(label)) for label, cond in flags.items()])
    return (with_words(posts).withColumn("label", F.explode(labels)).where(F.col("label").isNotNull())
            .drop(WORDS))


def filter_tokens_containing(posts: DataFrame, needles: list[str]) -> DataFrame:
    """One row per lower-cased space token that contains any needle: ``id, pos, token``."""
    exploded = posts.select("id", F.posexplode(space_tokens(F.col("text"))).alias("pos0", "token"))
    return exploded.where(contains_any(F.col("token"), needles)).select(
        "id", (F.col("pos0") + 1).alias("pos"), "token")


def tokenize_posts(posts: DataFrame) -> DataFrame:
    """Token table: ``raw`` as written, ``bare`` without ``#``, ``lower`` lower-cased."""
    toks = posts.select("id", "page_id", F.posexplode(space_tokens(F.col("text"), lower=False)).alias("pos0", "raw"))
    return toks.select(
        "id", "page_id", (F.col("pos0") + 1).alias("pos"), "raw",
        F.regexp_replace("raw", "#", "").alias("bare"),
        F.lower("raw").alias("lower"),
    )


def extract_hashtags(posts: DataFrame) -> DataFrame:
    """One upper-cased row per hashtag entity: ``id, page_id, pos, hashtag``."""
    tags = posts.select("id", "page_id", F.posexplode("hashtagEntities").alias("pos0", "entity"))
    return (tags.where(F.col("entity.text").isNotNull())
            .select("id", "page_id", (F.col("pos0") + 1).alias("pos"),
                    F.upper("entity.text").alias("hashtag")))


def post_tags(posts: DataFrame) -> Column:
    """Distinct upper-cased entity texts of a post (nulls dropped), as an array."""
    return F.array_distinct(F.array_compact(F.transform("hashtagEntities", lambda e: F.upper(e["text"]))))


# Columns holding the lower-cased entity texts of a post and of its quoted post,
# computed once per row so each tracked-tag test is a plain array lookup.
TAGS = "__tags"
QUOTED_TAGS = "__quoted_tags"


def with_lower_tags(posts: DataFrame, quoted: bool = False) -> DataFrame:
    """Add the lower-cased hashtag entity texts (and, with ``quoted``, those of the quoted post)."""
    out = posts.withColumn(TAGS, F.transform("hashtagEntities", lambda e: F.lower(e["text"])))
    if quoted:
        out = out.withColumn(QUOTED_TAGS, F.transform("quotedStatus.hashtagEntities", lambda e: F.lower(e["text"])))
    return out


def has_tracked_tag(term: str, column: str = TAGS) -> Column:
    """True when a hashtag entity equals ``term`` ignoring case (reads a column of :func:`with_lower_tags`)."""
    return F.coalesce(F.array_contains(F.col(column), term.lower()), F.lit(False))


def normalize_timestamps(posts: DataFrame) -> DataFrame:
    """Add ``ts``, ``day`` and ``hour_label`` parsed from ``createdAt`` with commas removed; failures give null."""
    ts = parse_created_at_without_commas(F.col("createdAt"))
    return (posts.withColumn("ts", ts)
            .withColumn("day", F.to_date("ts"))
            .withColumn("hour_label", hour_label(F.col("ts"))))


# --------------------------------------------------------------------------- filters

# A retweet's text starts with the word RT: RT followed by a character that
# is not a Unicode letter, digit or underscore, or by the end of the text.
RETWEET_PATTERN = r"^RT([^\p{L}\p{N}_]|$)"


def exclude_retweets(posts: DataFrame) -> DataFrame:
    """Drop retweets (text starting with the word ``RT``) and posts without text."""
    return posts.where(F.col("text").isNotNull() & ~F.col("text").rlike(RETWEET_PATTERN))


def exclude_retweets_legacy(posts: DataFrame) -> DataFrame:
    """Drop posts whose text contains ``RT`` anywhere (``EARTH`` too), and null text."""
    return posts.where(F.col("text").isNotNull() & ~F.col("text").contains("RT"))


def clean_locations(posts: DataFrame) -> DataFrame:
    """Author locations as word lists: ``id, tokens``.

    Drops null, one-character and ``#`` values, strips square brackets,
    splits on single spaces and drops empty words; case is kept.
    """
    loc = F.col("user.location")
    kept = posts.where(loc.isNotNull() & (F.length(loc) >= 2) & ~loc.contains("#"))
    words = F.array_remove(F.split(F.translate(loc, "[]", ""), " "), "")
    return kept.select("id", words.alias("tokens")).where(F.size("tokens") > 0)


def search_condition(tokens: Column, any_of: list[str], all_of: list[str]) -> Column:
    """Topic selection on word tokens: any of ``any_of`` (if any) and all of ``all_of``."""
    cond = F.lit(True) if not any_of else has_any_term(tokens, [t.lower() for t in any_of])
    for term in all_of:
        cond = cond & F.coalesce(F.array_contains(tokens, term.lower()), F.lit(False))
    return cond


def search_posts(posts: DataFrame, any_of: list[str] = (), all_of: list[str] = ()) -> DataFrame:
    """Posts matching a topic search as whole, case-insensitive tokens; null text never matches."""
    return (with_words(posts).where(F.col("text").isNotNull() & search_condition(words(), list(any_of), list(all_of)))
            .drop(WORDS))


def day_in_range(day: Column, since: date | str | None, until: date | str | None) -> Column:
    """``since <= day < until`` for the bounds given; no bound keeps everything."""
    cond = F.lit(True)
    if since is not None:
        cond = cond & F.coalesce(day >= F.lit(since).cast("date"), F.lit(False))
    if until is not None:
        cond = cond & F.coalesce(day < F.lit(until).cast("date"), F.lit(False))
    return cond


def filter_date_range(posts: DataFrame, since: date | str | None = None,
                      until: date | str | None = None) -> DataFrame:
    """Posts whose parsed creation day lies in ``[since, until)``; adds ``day``.

    An archive that already carries ``day`` (the day-partitioned archive the
    ingest stream writes) is filtered on that column, so Spark prunes whole
    day folders instead of reading and parsing every row.
    """
    dated = posts if "day" in posts.columns else posts.withColumn(
        "day", F.to_date(parse_created_at(F.col("createdAt"))))
    return dated.where(day_in_range(F.col("day"), since, until))


