"""Queries over the post archive as landed: counts, filters, tokens, orderings.

Every query reads all rows of the archive (repeated fetches included) unless
it says it works on current posts, one row per post id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import aggregates as agg
from postlens.operators import posts as P
from postlens.operators import ranking as R
from postlens.operators.archive import batch_cursors, matching_searches
from postlens.operators.sets import skeptic_or_denial_posts, stored_posts, upsert_run
from postlens.plans.common import current_of, lexicon_of, newest_run_start, open_tables
from postlens.session import scratch_path
from postlens.sources.json_io import to_json_rows


def run_count_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the post archive and of the document collection."""
    t = open_tables(spark, base)
    return agg.count_rows(spark, {"posts": t.posts, "shopper_docs": t.shopper_docs})


def run_distinct_values(spark: SparkSession, base: str) -> DataFrame:
    """Distinct post languages, null included."""
    return agg.distinct_values(open_tables(spark, base).posts, "lang")


def run_count_distinct_values(spark: SparkSession, base: str) -> DataFrame:
    """Distinct values (null as one) and rows, for the language and the author time zone."""
    t = open_tables(spark, base)
    return agg.count_distinct_values(t.posts, {"lang": "lang", "timeZone": "user.timeZone"})


def run_count_by_column(spark: SparkSession, base: str) -> DataFrame:
    """Posts per language."""
    return agg.count_by_column(open_tables(spark, base).posts, "lang")


def run_hashtag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each upper-cased hashtag entity."""
    return agg.hashtag_counts(open_tables(spark, base).posts)


def run_hashtag_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Hashtag counts as percentages of all tag occurrences."""
    return agg.hashtag_distribution(open_tables(spark, base).posts)


def run_hashtag_counts_printed_legacy(spark: SparkSession, base: str) -> DataFrame:
    """Tag counts cut out of each post's printed tag list, mangled keys included."""
    return agg.hashtag_counts_printed_legacy(open_tables(spark, base).posts)


def run_stance_post_counts(spark: SparkSession, base: str) -> DataFrame:
    """Posts per stance label by whole lower-cased tokens; labels overlap, zeros kept."""
    t = open_tables(spark, base)
    return agg.stance_post_counts(t.posts, lexicon_of(t))


def run_stance_post_counts_legacy(spark: SparkSession, base: str) -> DataFrame:
    """Stance post counts on the bracketed printed text with case kept."""
    t = open_tables(spark, base)
    return agg.stance_post_counts_legacy(t.posts, lexicon_of(t))


def run_stance_mention_counts(spark: SparkSession, base: str) -> DataFrame:
    """White-space tokens containing a stance label's #tag, once per label."""
    t = open_tables(spark, base)
    return agg.stance_mention_counts(t.posts, lexicon_of(t))


def run_hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Posts per clock hour of creation."""
    return agg.hourly_counts(open_tables(spark, base).posts)


def run_hourly_counts_legacy(spark: SparkSession, base: str) -> DataFrame:
    """Posts per clock hour labelled with zero-based months."""
    return agg.hourly_counts_legacy(open_tables(spark, base).posts)


def run_line_counts(spark: SparkSession, base: str) -> DataFrame:
    """Multiplicity of each distinct line of the raw dump."""
    return agg.line_counts(open_tables(spark, base).dump_lines)


def run_location_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Word counts of upper-cased author locations."""
    return agg.location_token_counts(open_tables(spark, base).posts)


def run_timezone_counts(spark: SparkSession, base: str) -> DataFrame:
    """Posts per author time zone, skipping empty and 'null' values."""
    return agg.timezone_counts(open_tables(spark, base).posts)


def run_export_json_rows(spark: SparkSession, base: str) -> DataFrame:
    """Hashtag counts rendered as one JSON object string per row."""
    counts = agg.hashtag_counts(open_tables(spark, base).posts)
    return to_json_rows(counts.select("hashtag", "count"))


def run_merge_archives(spark: SparkSession, base: str) -> DataFrame:
    """One current row per post id: a stored table of older runs, upserted with the newest one."""
    t = open_tables(spark, base)
    store = scratch_path(spark, "current")
    rows = P.with_fetch_time(t.posts, t.fetch_pages).select(
        "id", "page_id", "fetched_at", "retweetCount", "favoriteCount",
        F.col("user.id").alias("user_id"), F.col("user.followersCount").alias("followersCount"))
    newest = F.coalesce(F.col("fetched_at") >= F.lit(newest_run_start(t.fetch_pages)), F.lit(False))
    for run in (rows.where(~newest), rows.where(newest)):
        upsert_run(run, store)
    return stored_posts(spark, store, rows.schema).drop("id_range")


def run_batch_cursors(spark: SparkSession, base: str) -> DataFrame:
    """Ingest ledger per landed page: size, running total, resume cursor and oldest day."""
    t = open_tables(spark, base)
    return batch_cursors(t.posts, t.fetch_pages)


def run_keyset_page(spark: SparkSession, base: str, max_id: int = -1, size: int = 100) -> DataFrame:
    """The newest distinct ids at or below a cursor, ranked."""
    return R.keyset_page(open_tables(spark, base).posts, max_id, size)


def run_take_quota(spark: SparkSession, base: str, amount: int = 1000, page_size: int = 100,
                   max_id: int = -1) -> DataFrame:
    """The newest distinct ids up to an exact quota, numbered into pages."""
    return R.take_quota(open_tables(spark, base).posts, amount, page_size, max_id)


def run_search_posts(spark: SparkSession, base: str) -> DataFrame:
    """Posts selected by each configured search's terms: ``search_id, id, page_id``."""
    t = open_tables(spark, base)
    return matching_searches(t.posts.select("id", "page_id", "text"), t.searches, with_filters=False).select(
        "search_id", "id", "page_id")


def run_filter_date_range(spark: SparkSession, base: str, since: str | None = "2016-04-01",
                          until: str | None = "2016-04-15") -> DataFrame:
    """Posts whose parsed creation day lies in a half-open range."""
    return P.filter_date_range(open_tables(spark, base).posts, since, until).select("id", "page_id", "day")


def run_exclude_retweets(spark: SparkSession, base: str) -> DataFrame:
    """Posts that are not retweets (text not starting with the word RT), text present."""
    return P.exclude_retweets(open_tables(spark, base).posts).select("id", "page_id")


def run_exclude_retweets_legacy(spark: SparkSession, base: str) -> DataFrame:
    """Posts whose text does not contain 'RT' anywhere."""
    return P.exclude_retweets_legacy(open_tables(spark, base).posts).select("id", "page_id")


def run_top_users_by_followers(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """Authors ranked by followers of their latest profile."""
    return R.top_users_by_followers(open_tables(spark, base).posts, k)


def run_top_users_by_followers_legacy(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """Top follower rows with one row per post, so authors repeat."""
    return R.top_users_by_followers_legacy(open_tables(spark, base).posts, k)


def run_flatten_posts(spark: SparkSession, base: str) -> DataFrame:
    """The flat analysis table of the posts."""
    return P.flatten_posts(open_tables(spark, base).posts)


def run_project_optional_field(spark: SparkSession, base: str) -> DataFrame:
    """Shipping zip of every customer document, null when the address is absent."""
    return P.project_optional_field(open_tables(spark, base).shopper_docs, "custid", "shippingAddress.zip", "zip")


def run_filter_present(spark: SparkSession, base: str) -> DataFrame:
    """Documents with a discount code and posts with a usable creation text, in one result."""
    t = open_tables(spark, base)
    docs = P.filter_present(t.shopper_docs, "discountCode").select(
        F.lit("docs").alias("source"), F.col("custid").alias("key"))
    posts = P.filter_present(t.posts, "createdAt", min_length=2).select(
        F.lit("posts").alias("source"), F.col("id").cast("string").alias("key"))
    return docs.unionByName(posts)


def run_filter_any_token(spark: SparkSession, base: str) -> DataFrame:
    """Posts selected by each stance label's terms, one row per (label, post)."""
    t = open_tables(spark, base)
    return P.filter_any_token_by_label(t.posts, lexicon_of(t)).select("label", "id", "page_id")


def run_filter_tokens_containing(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased tokens containing a tracked #term, with positions."""
    t = open_tables(spark, base)
    return P.filter_tokens_containing(t.posts, ["#" + term for term in lexicon_of(t).stance_terms()])


def run_clean_locations(spark: SparkSession, base: str) -> DataFrame:
    """Author locations cleaned into word lists."""
    return P.clean_locations(open_tables(spark, base).posts)


def run_tokenize_posts(spark: SparkSession, base: str) -> DataFrame:
    """Token table of post text: raw, without '#', lower-cased."""
    return P.tokenize_posts(open_tables(spark, base).posts)


def run_extract_hashtags(spark: SparkSession, base: str) -> DataFrame:
    """One upper-cased row per hashtag entity, with its position."""
    return P.extract_hashtags(open_tables(spark, base).posts)


def run_normalize_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Parsed creation time, day and hour label of every post row."""
    return P.normalize_timestamps(open_tables(spark, base).posts).select("id", "page_id", "ts", "day", "hour_label")


def run_sort_by_count(spark: SparkSession, base: str) -> DataFrame:
    """Hashtag counts in a total order, rarest first, with positions."""
    counts = agg.hashtag_counts(open_tables(spark, base).posts)
    return R.sort_by_count(counts, "hashtag").select("ord", "hashtag", "count")


def run_sort_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Hours in descending order and location tokens in ascending order, globally numbered."""
    posts = open_tables(spark, base).posts
    hours = R.with_global_position(agg.hourly_counts(posts).select(F.col("hour_label").alias("k"), "count"),
                                   [F.col("k").desc()], "ord")
    tokens = R.with_global_position(agg.location_token_counts(posts).select(F.col("token").alias("k"), "count"),
                                    [F.col("k").asc()], "ord")
    return (hours.select(F.lit("hour").alias("kind"), "ord", "k", "count")
            .unionByName(tokens.select(F.lit("location").alias("kind"), "ord", "k", "count")))


def run_union_distinct_posts(spark: SparkSession, base: str) -> DataFrame:
    """Non-retweets mentioning #climateskeptic or #climatedenial, as a set of values."""
    return skeptic_or_denial_posts(open_tables(spark, base).posts)


def run_nested_array_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Orders per customer document; null when the array is absent."""
    return agg.nested_array_sizes(open_tables(spark, base).shopper_docs, "custid", "orders")


# --------------------------------------------------------------------------- reference SQL
# DuckDB SQL stating what each query above returns, over views named after the
# tables. Tests compare the Spark result with it.

# Word tokens, white-space tokens and parsed creation time of a posts row.
WORD_TOKENS_SQL = r"regexp_split_to_array(lower(text), '[^\p{L}\p{N}_]+')"
SPACE_TOKENS_SQL = r"list_filter(regexp_split_to_array(lower(text), '\s+'), lambda t: t <> '')"
CREATED_TS_SQL = "try_strptime(createdAt, '%b %-d, %Y %-I:%M:%S %p')"
# Posts numbered so repeated rows stay distinct.
NUMBERED_POSTS_SQL = "numbered AS (SELECT row_number() OVER () AS rn, * FROM posts)"
# Stance labels with their terms.
STANCE_TERMS_SQL = "stance AS (SELECT label, list(term) AS terms FROM lexicon WHERE kind = 'stance' GROUP BY label)"

COUNT_ROWS_SQL = """
SELECT 'posts' AS table_name, count(*) AS count FROM posts
UNION ALL SELECT 'shopper_docs', count(*) FROM shopper_docs
"""

DISTINCT_LANGUAGES_SQL = "SELECT DISTINCT lang FROM posts"

DISTINCT_VALUE_COUNTS_SQL = """
SELECT 'lang' AS column_name,
       count(DISTINCT lang) + max(CASE WHEN lang IS NULL THEN 1 ELSE 0 END) AS n_distinct,
       count(*) AS n_rows
FROM posts
UNION ALL
SELECT 'timeZone', count(DISTINCT "user".timeZone) + max(CASE WHEN "user".timeZone IS NULL THEN 1 ELSE 0 END), count(*)
FROM posts
"""

POSTS_PER_LANGUAGE_SQL = "SELECT lang, count(id) AS count FROM posts GROUP BY lang"

HASHTAG_COUNTS_SQL = """
SELECT upper(e.text) AS hashtag, count(*) AS count
FROM (SELECT unnest(hashtagEntities) AS e FROM posts)
WHERE e.text IS NOT NULL
GROUP BY 1
"""

HASHTAG_DISTRIBUTION_SQL = f"""
WITH c AS ({HASHTAG_COUNTS_SQL})
SELECT hashtag, count, (count::DOUBLE / (SELECT sum(count) FROM c)::DOUBLE) * 100 AS percentage FROM c
"""

STANCE_POST_COUNTS_SQL = f"""
WITH {NUMBERED_POSTS_SQL}, {STANCE_TERMS_SQL},
toks AS (SELECT rn, {WORD_TOKENS_SQL} AS tokens FROM numbered WHERE text IS NOT NULL)
SELECT s.label, count(t.rn) AS value
FROM stance s LEFT JOIN toks t ON list_has_any(t.tokens, s.terms)
GROUP BY s.label
"""

LEGACY_STANCE_POST_COUNTS_SQL = f"""
WITH {NUMBERED_POSTS_SQL}, {STANCE_TERMS_SQL},
toks AS (SELECT rn, string_split(replace('[' || coalesce(text, 'null') || ']', '#', ''), ' ') AS tokens FROM numbered)
SELECT s.label, count(t.rn) AS value
FROM stance s LEFT JOIN toks t ON list_has_any(t.tokens, s.terms)
GROUP BY s.label
"""

STANCE_MENTION_COUNTS_SQL = f"""
WITH {NUMBERED_POSTS_SQL},
toks AS (SELECT rn, unnest({SPACE_TOKENS_SQL}) AS tok, generate_subscripts({SPACE_TOKENS_SQL}, 1) AS pos
         FROM numbered WHERE text IS NOT NULL),
hits AS (SELECT DISTINCT t.rn, t.pos, l.label FROM toks t JOIN lexicon l
         ON l.kind = 'stance' AND contains(t.tok, '#' || l.term))
SELECT s.label, count(h.rn) AS value
FROM (SELECT DISTINCT label FROM lexicon WHERE kind = 'stance') s LEFT JOIN hits h USING (label)
GROUP BY s.label
"""

HOURLY_COUNTS_SQL = f"""
SELECT strftime(ts, '%Y-%m-%d-%H') AS hour_label, count(*) AS count
FROM (SELECT {CREATED_TS_SQL} AS ts FROM posts) WHERE ts IS NOT NULL GROUP BY 1
"""

LEGACY_HOURLY_COUNTS_SQL = """
SELECT printf('%d-%02d-%02d-%02d', year(ts), month(ts) - 1, day(ts), hour(ts)) AS hour_label, count(*) AS count
FROM (SELECT try_strptime(replace(createdAt, ',', ''), '%b %-d %Y %-I:%M:%S %p') AS ts FROM posts
      WHERE createdAt IS NOT NULL AND length(createdAt) >= 2)
WHERE ts IS NOT NULL GROUP BY 1
"""

LINE_COUNTS_SQL = "SELECT value AS line, count(*) AS count FROM dump_lines GROUP BY value"

LOCATION_TOKEN_COUNTS_SQL = """
SELECT tok AS token, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(replace(replace(upper("user".location), '[', ''), ']', ''), '[ ,#-]')) AS tok
      FROM posts WHERE "user".location IS NOT NULL AND length("user".location) >= 1)
WHERE tok <> '' GROUP BY tok
"""

TIMEZONE_COUNTS_SQL = """
SELECT "user".timeZone AS time_zone, count(*) AS count FROM posts
WHERE "user".timeZone IS NOT NULL AND "user".timeZone <> '' AND NOT contains("user".timeZone, 'null')
GROUP BY 1
"""

HASHTAG_JSON_ROWS_SQL = f"""
SELECT to_json({{'hashtag': hashtag, 'count': count}})::VARCHAR AS json FROM ({HASHTAG_COUNTS_SQL})
"""

# Current posts: one row per id from the latest fetch, ties to the larger page_id.
CURRENT_POSTS_SQL = """
current_posts AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT p.*, f.fetched_at,
           row_number() OVER (PARTITION BY p.id ORDER BY f.fetched_at DESC NULLS LAST, p.page_id DESC) AS rn_
    FROM posts p LEFT JOIN fetch_pages f USING (page_id))
  WHERE rn_ = 1)
"""

MERGED_ARCHIVE_SQL = f"""
WITH {CURRENT_POSTS_SQL}
SELECT id, page_id, fetched_at, retweetCount, favoriteCount, "user".id AS user_id,
       "user".followersCount AS followersCount
FROM current_posts
"""

BATCH_CURSORS_SQL = f"""
WITH per_page AS (
  SELECT page_id, count(DISTINCT id) AS n, min(id) - 1 AS next_max_id, arg_min_null(createdAt, id) AS oldest_text
  FROM posts GROUP BY page_id),
ledger AS (
  SELECT f.page_id, f.run_id, f.search_id, f.fetched_at, coalesce(p.n, 0) AS n, p.next_max_id, p.oldest_text
  FROM fetch_pages f LEFT JOIN per_page p USING (page_id))
SELECT page_id, run_id, search_id, n,
       sum(n) OVER (PARTITION BY run_id, search_id ORDER BY fetched_at, page_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_n,
       next_max_id,
       CAST(try_strptime(oldest_text, '%b %-d, %Y %-I:%M:%S %p') AS DATE) AS oldest_day
FROM ledger
"""

NEWEST_PAGE_SQL = """
SELECT id, row_number() OVER (ORDER BY id DESC) AS rank
FROM (SELECT DISTINCT id FROM posts) ORDER BY id DESC LIMIT 100
"""

NEWEST_QUOTA_SQL = """
SELECT id, rank, (rank - 1) // 100 + 1 AS page FROM (
  SELECT id, row_number() OVER (ORDER BY id DESC) AS rank FROM (SELECT DISTINCT id FROM posts))
WHERE rank <= 1000
"""

SEARCH_MATCHES_SQL = f"""
WITH toks AS (SELECT id, page_id, {WORD_TOKENS_SQL} AS tokens FROM posts WHERE text IS NOT NULL)
SELECT s.search_id, t.id, t.page_id
FROM toks t JOIN searches s
  ON (len(s.any_of) = 0 OR list_has_any(t.tokens, s.any_of)) AND list_has_all(t.tokens, s.all_of)
"""

DATE_RANGE_SQL = f"""
SELECT id, page_id, day FROM (SELECT id, page_id, CAST({CREATED_TS_SQL} AS DATE) AS day FROM posts)
WHERE day >= DATE '2016-04-01' AND day < DATE '2016-04-15'
"""

NON_RETWEETS_SQL = r"""
SELECT id, page_id FROM posts WHERE text IS NOT NULL AND NOT regexp_matches(text, '^RT([^\p{L}\p{N}_]|$)')
"""

LEGACY_NON_RETWEETS_SQL = "SELECT id, page_id FROM posts WHERE text IS NOT NULL AND NOT contains(text, 'RT')"

TOP_USERS_SQL = """
WITH profiles AS (
  SELECT "user".id AS id, arg_max("user", {'id': id, 'page_id': page_id}) AS profile
  FROM posts WHERE "user".id IS NOT NULL GROUP BY "user".id)
SELECT row_number() OVER (ORDER BY profile.followersCount DESC NULLS LAST, id)::INT AS rank,
       id, profile.name AS name, profile.followersCount AS followersCount
FROM profiles ORDER BY rank LIMIT 100
"""

LEGACY_TOP_USERS_SQL = """
SELECT row_number() OVER (ORDER BY "user".followersCount DESC NULLS LAST, id, page_id)::INT AS rank,
       "user".name AS name, "user".id AS id, "user".followersCount AS followersCount
FROM posts ORDER BY rank LIMIT 100
"""

FLAT_POSTS_SQL = """
SELECT id, createdAt, text, "user".followersCount AS followersCount, "user".id AS userid, favoriteCount, lang,
       "user".location AS location, [e.text FOR e IN hashtagEntities] AS hashtags,
       quotedStatus.retweetCount AS retweetCount, isRetweeted AS rt
FROM posts
"""

SHIPPING_ZIPS_SQL = "SELECT custid, shippingAddress.zip AS zip FROM shopper_docs"

PRESENT_VALUES_SQL = """
SELECT 'docs' AS source, custid AS key FROM shopper_docs WHERE discountCode IS NOT NULL
UNION ALL
SELECT 'posts', CAST(id AS VARCHAR) FROM posts WHERE createdAt IS NOT NULL AND length(createdAt) >= 2
"""

STANCE_SELECTIONS_SQL = f"""
WITH {STANCE_TERMS_SQL}, toks AS (SELECT id, page_id, {WORD_TOKENS_SQL} AS tokens FROM posts WHERE text IS NOT NULL)
SELECT s.label, t.id, t.page_id FROM toks t JOIN stance s ON list_has_any(t.tokens, s.terms)
"""

TOKENS_WITH_TRACKED_TAGS_SQL = f"""
WITH toks AS (SELECT id, unnest({SPACE_TOKENS_SQL}) AS token,
                     generate_subscripts({SPACE_TOKENS_SQL}, 1)::INT AS pos
              FROM posts WHERE text IS NOT NULL)
SELECT id, pos, token FROM toks
WHERE EXISTS (SELECT 1 FROM lexicon l WHERE l.kind = 'stance' AND contains(toks.token, '#' || l.term))
"""

CLEAN_LOCATIONS_SQL = """
SELECT id, tokens FROM (
  SELECT id, list_filter(string_split(replace(replace("user".location, '[', ''), ']', ''), ' '), lambda w: w <> '') AS tokens
  FROM posts
  WHERE "user".location IS NOT NULL AND length("user".location) >= 2 AND NOT contains("user".location, '#'))
WHERE len(tokens) > 0
"""

TOKEN_TABLE_SQL = r"""
WITH toks AS (
  SELECT id, page_id, unnest(list_filter(regexp_split_to_array(text, '\s+'), lambda t: t <> '')) AS raw,
         generate_subscripts(list_filter(regexp_split_to_array(text, '\s+'), lambda t: t <> ''), 1)::INT AS pos
  FROM posts WHERE text IS NOT NULL)
SELECT id, page_id, pos, raw, replace(raw, '#', '') AS bare, lower(raw) AS lower FROM toks
"""

HASHTAG_ROWS_SQL = """
SELECT id, page_id, pos, upper(e.text) AS hashtag FROM (
  SELECT id, page_id, unnest(hashtagEntities) AS e, generate_subscripts(hashtagEntities, 1)::INT AS pos FROM posts)
WHERE e.text IS NOT NULL
"""

PARSED_TIMES_SQL = """
SELECT id, page_id, ts, CAST(ts AS DATE) AS day, strftime(ts, '%Y-%m-%d-%H') AS hour_label
FROM (SELECT id, page_id, try_strptime(replace(createdAt, ',', ''), '%b %-d %Y %-I:%M:%S %p') AS ts FROM posts)
"""

HASHTAGS_RAREST_FIRST_SQL = f"""
SELECT row_number() OVER (ORDER BY count, hashtag) AS ord, hashtag, count FROM ({HASHTAG_COUNTS_SQL})
"""

SORTED_HOURS_AND_TOKENS_SQL = f"""
SELECT 'hour' AS kind, row_number() OVER (ORDER BY hour_label DESC) AS ord, hour_label AS k, count
FROM ({HOURLY_COUNTS_SQL})
UNION ALL
SELECT 'location', row_number() OVER (ORDER BY token), token, count FROM ({LOCATION_TOKEN_COUNTS_SQL})
"""

SKEPTIC_OR_DENIAL_SQL = f"""
SELECT DISTINCT id, text, tags FROM (
  SELECT id, text, [e.text FOR e IN hashtagEntities] AS tags, {SPACE_TOKENS_SQL} AS toks FROM posts
  WHERE text IS NOT NULL AND NOT regexp_matches(text, '^RT([^\\p{{L}}\\p{{N}}_]|$)'))
WHERE len(list_filter(toks, lambda t: contains(t, '#climateskeptic') OR contains(t, '#climatedenial'))) > 0
"""

ORDERS_PER_DOCUMENT_SQL = "SELECT custid, len(orders)::INT AS n FROM shopper_docs"
