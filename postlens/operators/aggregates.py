"""Counting operators.

Each analytic is one aggregate over one scan: per-class conditions become
conditional counts inside a single ``agg`` (Spark computes them in one pass
with map-side partial aggregation), and the one-row result is turned into
``label, value`` rows at the end. Hot keys (a busy hashtag, the automated
account, the burst day) are absorbed by the partial aggregation before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import contains_any, legacy_tokens, space_tokens
from postlens.functions.time import hour_label, legacy_hour_label, legacy_parse_created_at, parse_created_at
from postlens.lexicon import Lexicon
from postlens.operators.posts import stance_flags, with_words, words


def labelled_counts(df: DataFrame, counts: dict[str, Column], label: str = "label",
                    value: str = "value") -> DataFrame:
    """Aggregate ``counts`` (label -> aggregate Column) in one pass and return one row per label."""
    if not counts:
        raise ValueError("no labels to count")
    keys = [f"c{i}" for i in range(len(counts))]
    one_row = df.agg(*[agg.alias(k) for k, agg in zip(keys, counts.values())])
    pairs = F.array(*[F.struct(F.lit(name).alias(label), F.col(k).cast("bigint").alias(value))
                      for name, k in zip(counts.keys(), keys)])
    return one_row.select(F.inline(pairs))


# --------------------------------------------------------------------------- generic

def count_rows(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its number of rows (repeats included)."""
    parts = [df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(name).alias("table_name"), "count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, null included."""
    return df.select(column).distinct()


def count_distinct_values(df: DataFrame, columns: dict[str, str | Column]) -> DataFrame:
    """Per named column: distinct values with null counted as one value, and the row count.

    ``count(distinct)`` skips nulls, so a null present adds one.
    """
    aggs = []
    for name, c in columns.items():
        col = F.col(c) if isinstance(c, str) else c
        aggs.append(F.struct(
            F.lit(name).alias("column_name"),
            (F.count_distinct(col) + F.coalesce(F.max(col.isNull().cast("int")), F.lit(0))).cast("bigint").alias("n_distinct"),
            F.count(F.lit(1)).alias("n_rows"),
        ))
    return df.agg(F.array(*aggs).alias("cols")).select(F.inline("cols"))


def count_by_column(df: DataFrame, column: str, counted: str = "id") -> DataFrame:
    """Rows per value of ``column`` (null group included), counting non-null ``counted``."""
    return df.groupBy(column).agg(F.count(counted).alias("count"))


def count_by_nested_field(df: DataFrame, path: str, counted: str, alias: str | None = None,
                          count_alias: str = "count") -> DataFrame:
    """Group on an optional nested field; a missing parent falls in the null group."""
    key = alias or path.split(".")[-1]
    return df.groupBy(F.col(path).alias(key)).agg(F.count(counted).alias(count_alias))


def line_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """Multiplicity of each distinct line, compared exactly."""
    return lines.groupBy(F.col(column).alias("line")).agg(F.count(F.lit(1)).alias("count"))


def word_count(lines: DataFrame, column: str = "value", drop_empty: bool = False) -> DataFrame:
    """Tokens of lines split on single spaces, with their counts.

    Trailing spaces are trimmed first, so a line of only spaces gives no
    token and an empty line one empty token; leading and inner empty tokens
    are kept unless ``drop_empty``. Case and punctuation are kept.
    """
    trimmed = F.regexp_replace(F.col(column), r" +\z", "")
    tokens = F.when(F.col(column).rlike(r"\A +\z"), F.array()).otherwise(F.split(trimmed, " "))
    words = lines.select(F.explode(tokens).alias("word"))
    if drop_empty:
        words = words.where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def nested_array_sizes(df: DataFrame, key: str, column: str, alias: str = "n") -> DataFrame:
    """Elements of an array per row; a missing array gives null, an empty one 0."""
    return df.select(key, F.array_size(column).alias(alias))


# --------------------------------------------------------------------------- hashtags

def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Occurrences of each upper-cased hashtag entity; repeats within a post all count."""
    tags = posts.select(F.explode("hashtagEntities.text").alias("t")).where(F.col("t").isNotNull())
    return tags.groupBy(F.upper("t").alias("hashtag")).agg(F.count(F.lit(1)).alias("count"))


def with_share(counts: DataFrame, count: str = "count", total: Column | None = None,
               alias: str = "percentage") -> DataFrame:
    """Add ``(count / total) * 100`` in double, ``total`` defaulting to the sum of ``count``.

    The total is a scalar subquery: computed once and folded into the plan as
    a value, with no join and no single-partition window.
    """
    if total is None:
        total = counts.select(F.sum(count)).scalar()
    share = F.try_divide(F.col(count).cast("double"), total.cast("double")) * 100.0
    return counts.withColumn(alias, share)


def hashtag_distribution(posts: DataFrame) -> DataFrame:
    """Hashtag counts as a percentage of all tag occurrences (not of posts)."""
    return with_share(hashtag_counts(posts))


def hashtag_counts_printed_legacy(posts: DataFrame) -> DataFrame:
    """Tag counts cut out of each post's printed tag list, as the original job did.

    The tag list is printed as ``[List([end,start,text], ...)]``; ``List`` is
    deleted everywhere (so ``BucketList`` becomes ``Bucket``), the string is
    split on commas, pieces holding ``]`` are kept, upper-cased and stripped
    of ``)`` and ``]``. An empty list yields the key ``[(`` and a null list
    ``[NULL``.
    """
    def field(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("null"))

    elements = F.transform("hashtagEntities", lambda e: F.concat(
        F.lit("["), field(e["end"]), F.lit(","), field(e["start"]), F.lit(","), field(e["text"]), F.lit("]")))
    printed = F.when(F.col("hashtagEntities").isNull(), F.lit("[null]")).otherwise(
        F.concat(F.lit("[List("), F.array_join(elements, ", "), F.lit(")]")))
    pieces = posts.select(F.explode(F.split(F.replace(printed, F.lit("List"), F.lit("")), ",")).alias("p"))
    keys = F.translate(F.upper("p"), ")]", "")
    return (pieces.where(F.col("p").contains("]"))
            .groupBy(keys.alias("hashtag")).agg(F.count(F.lit(1)).alias("count")))


# --------------------------------------------------------------------------- stance

def stance_post_counts(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Posts with a word token equal to a term of each stance label; zeros kept."""
    flags = stance_flags(lexicon, words())
    return labelled_counts(with_words(posts), {label: F.count_if(cond) for label, cond in flags.items()})


def stance_post_counts_legacy(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Stance post counts on the bracketed printed text, ``#`` removed, case kept."""
    tokens = legacy_tokens(F.col("text"))
    counts = {}
    for label, terms in lexicon.by_label("stance").items():
        cond = F.coalesce(F.arrays_overlap(tokens, F.array(*[F.lit(t) for t in terms])), F.lit(False))
        counts[label] = F.count_if(cond)
    return labelled_counts(posts, counts)


def _space_token_rows(posts: DataFrame) -> DataFrame:
    """Lower-cased space tokens that hold a ``#``: the only ones a tag test can match."""
    return posts.select(F.explode(space_tokens(F.col("text"))).alias("token")).where(F.col("token").contains("#"))


def stance_mention_counts(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Space tokens containing ``#term`` for any term of a label, once per label."""
    tokens = _space_token_rows(posts)
    counts = {label: F.count_if(contains_any(F.col("token"), ["#" + t for t in terms]))
              for label, terms in lexicon.by_label("stance").items()}
    return labelled_counts(tokens, counts)


def tracked_tag_counts(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per stance term: space tokens containing ``#term`` as a substring; zeros kept."""
    tokens = _space_token_rows(posts)
    counts = {"#" + t: F.count_if(F.col("token").contains("#" + t)) for t in lexicon.stance_terms()}
    return labelled_counts(tokens, counts)


# --------------------------------------------------------------------------- time

def hourly_counts(posts: DataFrame) -> DataFrame:
    """Posts per clock hour of creation; unparseable rows and empty hours are absent."""
    ts = parse_created_at(F.col("createdAt"))
    return (posts.select(hour_label(ts).alias("hour_label")).where(F.col("hour_label").isNotNull())
            .groupBy("hour_label").agg(F.count(F.lit(1)).alias("count")))


def hourly_counts_legacy(posts: DataFrame) -> DataFrame:
    """Hourly counts labelled with zero-based months, as originally printed."""
    ts = legacy_parse_created_at(F.col("createdAt"))
    return (posts.select(ts.alias("ts")).where(F.col("ts").isNotNull())
            .groupBy(legacy_hour_label(F.col("ts")).alias("hour_label"))
            .agg(F.count(F.lit(1)).alias("count")))


# --------------------------------------------------------------------------- places

# Separators of location words: space, dash, comma and '#'.
LOCATION_SEPARATOR = "[ ,#-]"


def location_tokens(posts: DataFrame) -> DataFrame:
    """Upper-cased location words with square brackets removed; empty words dropped."""
    loc = F.col("user.location")
    words = F.split(F.translate(F.upper(loc), "[]", ""), LOCATION_SEPARATOR)
    return (posts.where(loc.isNotNull() & (F.length(loc) >= 1))
            .select(F.explode(words).alias("token")).where(F.col("token") != ""))


def location_token_counts(posts: DataFrame) -> DataFrame:
    """Occurrences of each location word (see :func:`location_tokens`)."""
    return location_tokens(posts).groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def timezone_counts(posts: DataFrame) -> DataFrame:
    """Posts per author time zone, skipping null, empty and values containing ``null``."""
    tz = F.col("user.timeZone")
    return (posts.where(tz.isNotNull() & (tz != "") & ~tz.contains("null"))
            .groupBy(tz.alias("time_zone")).agg(F.count(F.lit(1)).alias("count")))
