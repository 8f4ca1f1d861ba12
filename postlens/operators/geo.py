"""Geography: the province and town gazetteer and author locations.

Gazetteers are small lookups, but nothing here assumes it: joins are equi-
joins that adaptive execution turns into broadcasts when the runtime size is
small. Locations are resolved once per distinct location string and joined
back, so the per-location work does not grow with the posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.lexicon import Lexicon
from postlens.operators.posts import on_topic, stance_flags, with_words, words
from postlens.operators.ranking import top_k
from postlens.sources.csv_io import clean_lookup
from postlens.operators.aggregates import with_share
from postlens.session import checkpointed

# Letters-only words of a location or a gazetteer name.
LETTER_RUN = r"\p{L}+"


def join_towns_provinces(towns: DataFrame, provinces: DataFrame) -> DataFrame:
    """Each town with its province name, on equal codes: ``abbr, town, province``.

    Repeated town lines and repeated codes multiply; unknown codes drop out.
    """
    t = clean_lookup(towns).select(F.col("name").alias("town"), "abbr")
    p = clean_lookup(provinces).select(F.col("name").alias("province"), "abbr")
    return t.join(p, "abbr", "inner").select("abbr", "town", "province")


def gazetteer_terms(joined: DataFrame) -> DataFrame:
    """Distinct union of codes, town names and province names: ``term``."""
    return joined.select(F.explode(F.array("abbr", "town", "province")).alias("term")).distinct()


INDEXED_CHARS = 3  # length of the character sequences under which terms are found


def term_sequences(terms: DataFrame) -> DataFrame:
    """``start, term``: every sequence of up to three characters in every term, once.

    A word can only be part of a term that holds the word's first characters,
    so "the term contains the word" becomes an equi-join and a check of its
    matches. The index has at most three rows per character of a term.
    """
    at = terms.select("term", F.explode(F.sequence(F.lit(1), F.length("term"))).alias("i"))
    return at.select(F.explode(F.array(*[F.substring("term", F.col("i"), F.lit(n + 1)) for n in range(INDEXED_CHARS)]))
                     .alias("start"), "term").distinct()


def location_words(posts: DataFrame) -> DataFrame:
    """Loose location words per post: ``id, token``.

    Locations that are null, shorter than two characters or hold ``#`` are
    skipped; brackets are removed and the value split on single spaces.
    """
    loc = F.col("user.location")
    kept = posts.where(loc.isNotNull() & (F.length(loc) >= 2) & ~loc.contains("#"))
    words = F.split(F.translate(loc, "[]", ""), " ")
    return kept.select("id", F.explode(words).alias("token")).where(F.col("token") != "")


def match_location_terms(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Pair each location word with every term containing it, case-sensitive: ``id, token, term``."""
    words_ = location_words(posts).withColumn("start", F.substring("token", 1, INDEXED_CHARS))
    return words_.join(term_sequences(terms), "start").where(F.col("term").contains(F.col("token"))).select("id", "token", "term")


# --------------------------------------------------------------------------- strict resolution

def _name_key(name: Column) -> Column:
    """Lower-cased letter words of a name joined by single spaces."""
    return F.lower(F.array_join(F.regexp_extract_all(name, F.lit(LETTER_RUN), 0), " "))


def _ngrams(words: Column, n: int) -> Column:
    """All runs of ``n`` consecutive words, joined by spaces."""
    grams = F.transform(F.sequence(F.lit(1), F.size(words) - n + 1),
                        lambda i: F.array_join(F.slice(words, i, n), " "))
    return F.when(F.size(words) >= n, grams).otherwise(F.array().cast("array<string>"))


def gazetteer_names(towns: DataFrame, provinces: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned provinces, plus name keys of provinces and of towns unique to one province."""
    prov = clean_lookup(provinces).select("name", "abbr")
    codes = prov.select("abbr").distinct()
    town = clean_lookup(towns).join(codes, "abbr", "left_semi")
    prov_keys = prov.select(_name_key(F.col("name")).alias("key"), "abbr",
                            F.length("name").alias("name_len")).where(F.col("key") != "")
    town_keys = (town.select(_name_key(F.col("name")).alias("key"), "abbr").where(F.col("key") != "")
                 .groupBy("key").agg(F.count_distinct("abbr").alias("n_abbr"), F.min("abbr").alias("abbr"))
                 .where(F.col("n_abbr") == 1).select("key", "abbr"))
    return prov, prov_keys, town_keys


def resolve_locations(locations: DataFrame, towns: DataFrame, provinces: DataFrame,
                      max_words: int | None = None) -> DataFrame:
    """Resolve distinct location strings (column ``location``) to at most one province code.

    Rules in order: (1) an upper-case word equal to a province code;
    (2) the longest province name whose words appear consecutively, case
    ignored; (3) a town name, likewise, that belongs to exactly one province.
    Ties within a rule go to the smallest code. Returns ``location, abbr``
    for resolved locations only.
    """
    prov, prov_keys, town_keys = gazetteer_names(towns, provinces)
    if max_words is None:
        # The longest gazetteer name, in letter words, bounds the n-grams worth forming.
        names = clean_lookup(provinces).select("name").unionByName(clean_lookup(towns).select("name"))
        max_words = names.agg(F.max(F.size(F.regexp_extract_all("name", F.lit(LETTER_RUN), 0)))).first()[0] or 1
    words = F.regexp_extract_all(F.col("location"), F.lit(LETTER_RUN), 0)
    locs = locations.where(F.col("location").isNotNull()).select("location", words.alias("words"))

    codes = prov.select("abbr").distinct()
    rule1 = (locs.select("location", F.explode("words").alias("word"))
             .where(F.col("word") == F.upper(F.col("word")))
             .join(codes, F.col("word") == F.col("abbr"))
             .select("location", "abbr", F.lit(1).alias("rule"), F.lit(0).alias("name_len")))

    lower_words = F.transform("words", lambda w: F.lower(w))
    grams = locs.select("location", F.explode(F.flatten(F.array(
        *[_ngrams(lower_words, n) for n in range(1, int(max_words) + 1)]))).alias("key")).distinct()
    rule2 = grams.join(prov_keys, "key").select("location", "abbr", F.lit(2).alias("rule"), "name_len")
    rule3 = grams.join(town_keys, "key").select("location", "abbr", F.lit(3).alias("rule"), F.lit(0).alias("name_len"))

    candidates = rule1.unionByName(rule2).unionByName(rule3)
    best = F.min_by("abbr", F.struct(F.col("rule"), -F.col("name_len"), F.col("abbr")))
    return candidates.groupBy("location").agg(best.alias("abbr"))


def resolve_user_province(current: DataFrame, towns: DataFrame, provinces: DataFrame,
                          landed: DataFrame | None = None) -> DataFrame:
    """At most one province per post from its author's location: ``id, user_id, abbr``.

    ``landed``, the posts that ``current`` was reduced from, lists the
    locations without reducing the posts a second time.
    """
    posts = current.select("id", F.col("user.id").alias("user_id"), F.col("user.location").alias("location"))
    # Null and empty locations resolve to nothing; keeping them out of the
    # join stops them from hashing into a single partition.
    has_text = F.coalesce(F.col("location") != "", F.lit(False))
    located = posts.where(has_text)
    seen = located if landed is None else landed.select(F.col("user.location").alias("location")).where(has_text)
    resolved = resolve_locations(seen.select("location").distinct(), towns, provinces)
    matched = located.join(resolved, "location", "left").select("id", "user_id", "abbr")
    unlocated = posts.where(~has_text).select("id", "user_id", F.lit(None).cast("string").alias("abbr"))
    return matched.unionByName(unlocated)


def province_activity_bands(resolved: DataFrame, provinces: DataFrame) -> DataFrame:
    """Mean posts per user in each province, banded ``0-4``, ``5-10``, ``>10``; every province appears."""
    per = resolved.where(F.col("abbr").isNotNull()).groupBy("abbr").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("users"))
    prov = clean_lookup(provinces).select("abbr").distinct()
    out = prov.join(per, "abbr", "left").select(
        "abbr", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))
    avg = F.when(F.col("users") == 0, F.lit(0.0)).otherwise(F.col("posts").cast("double") / F.col("users"))
    out = out.withColumn("avg_posts", avg)
    band = (F.when(F.col("avg_posts") < 5, "0-4").when(F.col("avg_posts") <= 10, "5-10").otherwise(">10"))
    return out.withColumn("band", band)


def stance_by_province(current: DataFrame, towns: DataFrame, provinces: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Posts per stance label in each province; all provinces and labels, zeros included.

    Posts are counted per location first, so only those counts meet the gazetteer.
    """
    flags = stance_flags(lexicon, words())
    labels = F.array(*[F.when(c, F.lit(label)) for label, c in flags.items()])
    tagged = (with_words(current).where(F.col("user.location") != "")
              .select(F.col("user.location").alias("location"), F.explode(labels).alias("label"))
              .where(F.col("label").isNotNull()))
    located = checkpointed(tagged.groupBy("location", "label").agg(F.count(F.lit(1)).alias("posts")))
    resolved = resolve_locations(located.select("location").distinct(), towns, provinces)
    counts = located.join(resolved, "location").groupBy("abbr", "label").agg(F.sum("posts").alias("posts"))
    grid = clean_lookup(provinces).select("abbr").distinct().select(
        "abbr", F.explode(F.array(*[F.lit(label) for label in flags])).alias("label"))
    return grid.join(counts, ["abbr", "label"], "left").select(
        "abbr", "label", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))


def top_towns(current: DataFrame, k: int = 15) -> DataFrame:
    """Places of type city by distinct users, then posts, with the newest geotag's coordinates."""
    cities = current.where(F.col("place.placeType") == "city")
    geo_id = F.when(F.col("geoLocation").isNotNull(), F.col("id"))
    grouped = cities.groupBy(F.col("place.name").alias("city"), F.col("place.country").alias("country")).agg(
        F.count_distinct("user.id").alias("users"), F.count(F.lit(1)).alias("posts"),
        F.max_by("geoLocation", geo_id).alias("geo"))
    order = [F.col("users").desc(), F.col("posts").desc(), F.col("city").asc(), F.col("country").asc()]
    return top_k(grouped, order, k).select(
        "rank", "city", "country", "users", "posts",
        F.col("geo.latitude").alias("lat"), F.col("geo.longitude").alias("lon"))


def country_awareness(current: DataFrame, lexicon: Lexicon) -> DataFrame:
    """On-topic posts per place country, as a share of on-topic posts that have a country."""
    topical = with_words(current).where(on_topic(lexicon, words()) & F.col("place.country").isNotNull())
    per = topical.groupBy(F.col("place.country").alias("country")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user.id").alias("users"))
    return with_share(per, "posts")
