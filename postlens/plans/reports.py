"""Report queries: stance over time and place, accounts, tag engagement, graphs.

Reports work on current posts (one row per post id, latest fetch winning)
unless noted, so re-fetched copies are not counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import approx as AP
from postlens.operators import geo as G
from postlens.operators import graph as GR
from postlens.operators import reports as RP
from postlens.operators import threads as TH
from postlens.operators.aggregates import stance_post_counts
from postlens.plans.common import current_of, lexicon_of, open_tables
from postlens.plans.posts import (
    CREATED_TS_SQL, CURRENT_POSTS_SQL, HASHTAG_COUNTS_SQL, NUMBERED_POSTS_SQL, STANCE_TERMS_SQL, WORD_TOKENS_SQL,
)


def run_stance_time_series(spark: SparkSession, base: str) -> DataFrame:
    """Hourly current posts per stance label on one zero-filled axis."""
    t = open_tables(spark, base)
    return RP.stance_hourly(current_of(t), lexicon_of(t))


def run_series_records(spark: SparkSession, base: str) -> DataFrame:
    """The hourly stance table of all archive rows, nested into one series per label."""
    t = open_tables(spark, base)
    return RP.stance_series_records(t.posts, lexicon_of(t))


def run_stance_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Support against Deny as shares of their sum."""
    t = open_tables(spark, base)
    return RP.stance_distribution(current_of(t), lexicon_of(t))


def run_language_top_n(spark: SparkSession, base: str, n: int = 4) -> DataFrame:
    """The top named languages and Others, with shares of current posts."""
    return RP.language_top_n(current_of(open_tables(spark, base)), n=n)


def run_account_tag_matrix(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """Tracked-tag posts of the most followed accounts, zero-filled."""
    t = open_tables(spark, base)
    return RP.account_tag_matrix(current_of(t), lexicon_of(t), k)


def run_account_engagement(spark: SparkSession, base: str, k: int = 6) -> DataFrame:
    """Followers, retweets and favourites of the most followed accounts."""
    return RP.account_engagement(current_of(open_tables(spark, base)), k)


def run_hashtag_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Favourites, retweets and citing posts per tracked tag."""
    t = open_tables(spark, base)
    return RP.hashtag_engagement(current_of(t), lexicon_of(t))


def run_tag_language_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Language mix within each tracked tag."""
    t = open_tables(spark, base)
    return RP.tag_language_distribution(current_of(t), lexicon_of(t))


def run_stance_top_accounts(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Distinct users per stance and the most followed of them."""
    t = open_tables(spark, base)
    return RP.stance_top_accounts(current_of(t), lexicon_of(t), k)


def run_factor_effect_terms(spark: SparkSession, base: str) -> DataFrame:
    """On-topic posts mentioning each factor and effect word."""
    t = open_tables(spark, base)
    return RP.factor_effect_terms(current_of(t), lexicon_of(t))


def run_label_value_records(spark: SparkSession, base: str) -> DataFrame:
    """Stance post counts over all archive rows as ``label, value, color`` records."""
    t = open_tables(spark, base)
    return RP.label_value_records(stance_post_counts(t.posts, lexicon_of(t)))


def run_hashtag_cooccurrence(spark: SparkSession, base: str, min_count: int = 1) -> DataFrame:
    """Hashtag graph of current posts: size and sorted partners of every tag."""
    return GR.hashtag_cooccurrence(current_of(open_tables(spark, base)), min_count)


def run_adjacency_to_edges(spark: SparkSession, base: str, node: str | None = None) -> DataFrame:
    """Edges of the hashtag graph with both ends' sizes."""
    return GR.hashtag_edges(current_of(open_tables(spark, base)), node)


def run_hashtag_graph_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected groups of hashtags sharing posts."""
    return GR.hashtag_graph_components(open_tables(spark, base).posts)


def run_hashtag_rank(spark: SparkSession, base: str) -> DataFrame:
    """Weighted random-walk centrality of every hashtag."""
    return GR.hashtag_rank(current_of(open_tables(spark, base)))


def run_retweet_cascade_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct retweets and retweeting users per original post in the archive."""
    return TH.retweet_cascade_sizes(open_tables(spark, base).posts)


def run_reply_thread_depths(spark: SparkSession, base: str) -> DataFrame:
    """Root and depth of every post's reply chain."""
    return TH.reply_thread_depths(open_tables(spark, base).posts)


def run_approx_distinct_users_per_tag(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct authors per hashtag."""
    return AP.approx_distinct_users_per_tag(open_tables(spark, base).posts)


def run_approx_top_hashtags(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The most used hashtags in one aggregation pass."""
    return AP.approx_top_hashtags(open_tables(spark, base).posts, k)


def run_approx_follower_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate follower quantiles per language."""
    return AP.approx_follower_quantiles(current_of(open_tables(spark, base)))


# --------------------------------------------------------------------------- geography

def run_gazetteer_terms(spark: SparkSession, base: str) -> DataFrame:
    """Distinct codes, town names and province names of the joined gazetteer."""
    t = open_tables(spark, base)
    return G.gazetteer_terms(G.join_towns_provinces(t.towns, t.provinces))


def run_match_location_terms(spark: SparkSession, base: str) -> DataFrame:
    """Location words paired with every gazetteer term containing them."""
    t = open_tables(spark, base)
    terms = G.gazetteer_terms(G.join_towns_provinces(t.towns, t.provinces))
    return G.match_location_terms(t.posts, terms)


def run_resolve_user_province(spark: SparkSession, base: str) -> DataFrame:
    """At most one province per current post from its author's location."""
    t = open_tables(spark, base)
    return G.resolve_user_province(current_of(t), t.towns, t.provinces, t.posts)


def run_province_activity_bands(spark: SparkSession, base: str) -> DataFrame:
    """Mean posts per user per province, banded; every province present."""
    t = open_tables(spark, base)
    resolved = G.resolve_user_province(current_of(t), t.towns, t.provinces, t.posts)
    return G.province_activity_bands(resolved, t.provinces)


def run_stance_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Current posts per stance label in each province, zeros included."""
    t = open_tables(spark, base)
    return G.stance_by_province(current_of(t), t.towns, t.provinces, lexicon_of(t))


def run_top_towns(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    """Cities ranked by distinct users and posts, with the newest geotag."""
    return G.top_towns(current_of(open_tables(spark, base)), k)


def run_country_awareness(spark: SparkSession, base: str) -> DataFrame:
    """On-topic posts per place country as shares."""
    t = open_tables(spark, base)
    return G.country_awareness(current_of(t), lexicon_of(t))


def run_stance_text_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Stance predicted for current posts with no lexicon term, by a model trained on tagged posts."""
    from postlens.operators.classifier import classify_untagged_posts
    t = open_tables(spark, base)
    return classify_untagged_posts(current_of(t), lexicon_of(t))


# --------------------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the queries above return, over views named after the tables.


def color_sql(label: str) -> str:
    """DuckDB expression of the record colour of ``label``."""
    byte = "(('0x' || substr(md5({l}), {i}, 2))::INT % 128 + 128)"
    parts = ", ".join(byte.format(l=label, i=1 + 2 * k) for k in range(3))
    return f"CASE WHEN {label} IS NOT NULL THEN printf('#%02X%02X%02X', {parts}) END"


# Current posts with their stance labels (a list, possibly empty).
LABELLED_CURRENT_SQL = f"""
{CURRENT_POSTS_SQL},
{STANCE_TERMS_SQL},
labelled AS (
  SELECT c.*, coalesce((SELECT list(s.label) FROM stance s
                        WHERE c.text IS NOT NULL AND list_has_any({WORD_TOKENS_SQL.replace('text', 'c.text')}, s.terms)),
                       []) AS labels
  FROM current_posts c)
"""

# Latest profile of every author among current posts.
PROFILES_SQL = """
profiles AS (
  SELECT "user".id AS user_id, arg_max("user", {'id': id, 'page_id': page_id}) AS profile
  FROM current_posts WHERE "user".id IS NOT NULL GROUP BY "user".id)
"""

STANCE_HOURLY_SQL = f"""
WITH {LABELLED_CURRENT_SQL},
hourly AS (SELECT strftime({CREATED_TS_SQL}, '%Y-%m-%d-%H') AS hour_label, unnest(labels) AS label FROM labelled),
counts AS (SELECT hour_label, label, count(*) AS value FROM hourly WHERE hour_label IS NOT NULL GROUP BY 1, 2),
axis AS (SELECT DISTINCT hour_label FROM counts)
SELECT a.hour_label, s.label, coalesce(c.value, 0) AS value
FROM axis a CROSS JOIN stance s LEFT JOIN counts c ON c.hour_label = a.hour_label AND c.label = s.label
"""

STANCE_SERIES_SQL = f"""
WITH {NUMBERED_POSTS_SQL}, {STANCE_TERMS_SQL},
hourly AS (SELECT strftime({CREATED_TS_SQL}, '%Y-%m-%d-%H') AS hour_label, s.label
           FROM numbered n JOIN stance s ON n.text IS NOT NULL AND list_has_any({WORD_TOKENS_SQL}, s.terms)),
counts AS (SELECT hour_label, label, count(*) AS value FROM hourly WHERE hour_label IS NOT NULL GROUP BY 1, 2),
axis AS (SELECT DISTINCT hour_label FROM counts),
grid AS (SELECT a.hour_label, s.label, coalesce(c.value, 0) AS value
         FROM axis a CROSS JOIN stance s LEFT JOIN counts c ON c.hour_label = a.hour_label AND c.label = s.label)
SELECT label, list(hour_label ORDER BY hour_label) AS labels, list(value ORDER BY hour_label) AS data
FROM grid GROUP BY label
"""

SUPPORT_DENY_SHARES_SQL = f"""
WITH {LABELLED_CURRENT_SQL},
counts AS (SELECT s.label, (SELECT count(*) FROM labelled WHERE list_contains(labels, s.label)) AS value
           FROM stance s WHERE s.label IN ('Support', 'Deny'))
SELECT label, value, CASE WHEN (SELECT sum(value) FROM counts) <> 0
                          THEN value::DOUBLE / (SELECT sum(value) FROM counts)::DOUBLE * 100 END AS percentage
FROM counts
"""

TOP_LANGUAGES_SQL = f"""
WITH {CURRENT_POSTS_SQL},
names(lang, name) AS (VALUES ('en', 'English'), ('es', 'Spanish'), ('fr', 'French'), ('ja', 'Japanese'),
                             ('de', 'German'), ('pt', 'Portuguese'), ('it', 'Italian'), ('nl', 'Dutch')),
counts AS (SELECT lang, count(*) AS c FROM current_posts GROUP BY lang),
ranked AS (SELECT c.lang, c.c, n.name,
                  row_number() OVER (PARTITION BY n.name IS NOT NULL ORDER BY c.c DESC, c.lang) AS r
           FROM counts c LEFT JOIN names n ON c.lang = n.lang),
lab AS (SELECT CASE WHEN name IS NOT NULL AND r <= 4 THEN name ELSE 'Others' END AS label, c FROM ranked
        UNION ALL SELECT 'Others', 0)
SELECT label, sum(c)::BIGINT AS count,
       sum(c)::DOUBLE / (SELECT count(*) FROM current_posts)::DOUBLE * 100 AS percentage
FROM lab GROUP BY label
"""

# Whether a current post carries tracked tag ``term`` among its entities.
HAS_TAG_SQL = "coalesce(list_contains([lower(e.text) FOR e IN c.hashtagEntities], t.term), false)"

ACCOUNT_TAG_MATRIX_SQL = f"""
WITH {CURRENT_POSTS_SQL}, {PROFILES_SQL},
chosen AS (SELECT user_id, profile.screenName AS account FROM profiles
           ORDER BY profile.followersCount DESC NULLS LAST, user_id LIMIT 4),
terms AS (SELECT term FROM lexicon WHERE kind = 'stance')
SELECT ch.account, t.term AS hashtag,
       (SELECT count(*) FROM current_posts c WHERE c."user".id = ch.user_id AND {HAS_TAG_SQL}) AS count
FROM chosen ch CROSS JOIN terms t
"""

ACCOUNT_ENGAGEMENT_SQL = f"""
WITH {CURRENT_POSTS_SQL},
per_user AS (
  SELECT "user".id AS user_id, arg_max("user", {{'id': id, 'page_id': page_id}}) AS profile,
         sum(retweetCount)::BIGINT AS retweets, sum(favoriteCount)::BIGINT AS favs
  FROM current_posts WHERE "user".id IS NOT NULL GROUP BY "user".id)
SELECT row_number() OVER (ORDER BY profile.followersCount DESC NULLS LAST, user_id)::INT AS rank, user_id,
       profile.screenName AS account, profile.followersCount AS followers, retweets, favs
FROM per_user ORDER BY rank LIMIT 6
"""

HASHTAG_ENGAGEMENT_SQL = f"""
WITH {CURRENT_POSTS_SQL}
SELECT t.term AS hashtag,
       coalesce(sum(c.favoriteCount) FILTER (WHERE {HAS_TAG_SQL}), 0)::BIGINT AS favorite,
       coalesce(sum(c.retweetCount) FILTER (WHERE {HAS_TAG_SQL}), 0)::BIGINT AS retweet,
       count(*) FILTER (WHERE coalesce(list_contains([lower(e.text) FOR e IN c.quotedStatus.hashtagEntities],
                                                     t.term), false)) AS cited
FROM (SELECT term FROM lexicon WHERE kind = 'stance') t CROSS JOIN current_posts c
GROUP BY t.term
"""

TAG_LANGUAGE_MIX_SQL = f"""
WITH {CURRENT_POSTS_SQL},
rows_ AS (SELECT t.term AS hashtag, c.lang FROM (SELECT term FROM lexicon WHERE kind = 'stance') t
          JOIN current_posts c ON {HAS_TAG_SQL}),
counts AS (SELECT hashtag, lang, count(*) AS count FROM rows_ GROUP BY hashtag, lang)
SELECT hashtag, lang, count,
       count::DOUBLE / (sum(count) OVER (PARTITION BY hashtag))::DOUBLE * 100 AS percentage
FROM counts
"""

STANCE_TOP_ACCOUNTS_SQL = f"""
WITH {LABELLED_CURRENT_SQL}, {PROFILES_SQL},
pairs AS (SELECT DISTINCT "user".id AS user_id, unnest(labels) AS label FROM labelled WHERE "user".id IS NOT NULL),
n_users AS (SELECT label, count(*) AS n_users FROM pairs GROUP BY label),
ranked AS (SELECT p.label, pr.profile.screenName AS account, pr.profile.followersCount AS followers,
                  row_number() OVER (PARTITION BY p.label
                                     ORDER BY pr.profile.followersCount DESC NULLS LAST, p.user_id) AS rank
           FROM pairs p JOIN profiles pr USING (user_id))
SELECT r.label, n.n_users, r.rank::INT AS rank, r.account, r.followers
FROM ranked r JOIN n_users n USING (label) WHERE r.rank <= 10
"""

FACTOR_EFFECT_POSTS_SQL = f"""
WITH {LABELLED_CURRENT_SQL},
topical AS (SELECT {WORD_TOKENS_SQL} AS tokens FROM labelled WHERE len(labels) > 0)
SELECT l.kind, l.term, (SELECT count(*) FROM topical WHERE list_contains(tokens, l.term)) AS posts
FROM lexicon l WHERE l.kind IN ('factor', 'effect')
"""

STANCE_RECORDS_SQL = f"""
WITH {NUMBERED_POSTS_SQL}, {STANCE_TERMS_SQL},
toks AS (SELECT rn, {WORD_TOKENS_SQL} AS tokens FROM numbered WHERE text IS NOT NULL),
counts AS (SELECT s.label, count(t.rn) AS value FROM stance s
           LEFT JOIN toks t ON list_has_any(t.tokens, s.terms) GROUP BY s.label)
SELECT label, value, {color_sql('label')} AS color FROM counts
"""

# Distinct upper-cased entity tags of every current post.
CURRENT_TAGS_SQL = f"""
{CURRENT_POSTS_SQL},
tag_rows AS (SELECT DISTINCT id, upper(e.text) AS tag
             FROM (SELECT id, unnest(hashtagEntities) AS e FROM current_posts) WHERE e.text IS NOT NULL),
sizes AS (SELECT tag AS name, count(*) AS size FROM tag_rows GROUP BY tag),
pairs AS (SELECT a.tag AS a, b.tag AS b, count(*) AS w FROM tag_rows a JOIN tag_rows b
          ON a.id = b.id AND a.tag <> b.tag GROUP BY 1, 2),
graph AS (SELECT s.name, s.size, coalesce(g.imports, []::VARCHAR[]) AS imports FROM sizes s
          LEFT JOIN (SELECT a AS name, list_sort(list(b)) AS imports FROM pairs GROUP BY a) g USING (name))
"""

HASHTAG_GRAPH_SQL = f"WITH {CURRENT_TAGS_SQL} SELECT name, size, imports FROM graph"

HASHTAG_EDGES_SQL = f"""
WITH {CURRENT_TAGS_SQL}
SELECT e.source, e.target, e.source_size, g.size AS target_size
FROM (SELECT name AS source, size AS source_size, unnest(imports) AS target FROM graph) e
JOIN graph g ON g.name = e.target
"""

RETWEET_CASCADES_SQL = """
SELECT retweetedStatus.id AS original_id, count(DISTINCT id) AS retweets, count(DISTINCT "user".id) AS users
FROM posts WHERE retweetedStatus.id IS NOT NULL AND retweetedStatus.id IN (SELECT id FROM posts)
GROUP BY 1
"""

REPLY_DEPTHS_SQL = """
WITH RECURSIVE ids AS (
  SELECT id, max(CASE WHEN inReplyToStatusId <> -1 THEN inReplyToStatusId END) AS parent FROM posts GROUP BY id),
links AS (SELECT i.id, CASE WHEN i.parent < i.id AND i.parent IN (SELECT id FROM ids) THEN i.parent END AS parent
          FROM ids i),
walk AS (SELECT id, id AS cur, 0 AS depth FROM links
         UNION ALL
         SELECT w.id, l.parent, w.depth + 1 FROM walk w JOIN links l ON l.id = w.cur WHERE l.parent IS NOT NULL)
SELECT id, arg_max(cur, depth) AS root, max(depth)::INT AS depth FROM walk GROUP BY id
"""

TOP_HASHTAGS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, hashtag)::INT AS rank, hashtag, count
FROM ({HASHTAG_COUNTS_SQL}) ORDER BY rank LIMIT 20
"""

# Cleaned gazetteer: header rows and rows without a code dropped.
GAZETTEER_SQL = """
prov AS (SELECT name, abbr FROM provinces WHERE NOT starts_with(name, '#') AND abbr IS NOT NULL AND abbr <> ''),
town AS (SELECT name, abbr FROM towns WHERE NOT starts_with(name, '#') AND abbr IS NOT NULL AND abbr <> ''),
joined AS (SELECT t.abbr, t.name AS town, p.name AS province FROM town t JOIN prov p ON t.abbr = p.abbr)
"""

TOWNS_WITH_PROVINCES_SQL = f"WITH {GAZETTEER_SQL} SELECT abbr, town, province FROM joined"

GAZETTEER_TERMS_SQL = f"""
WITH {GAZETTEER_SQL}
SELECT DISTINCT term FROM (SELECT abbr AS term FROM joined UNION ALL SELECT town FROM joined
                           UNION ALL SELECT province FROM joined)
"""

LOCATION_TERM_MATCHES_SQL = f"""
WITH {GAZETTEER_SQL},
terms AS (SELECT DISTINCT term FROM (SELECT abbr AS term FROM joined UNION ALL SELECT town FROM joined
                                     UNION ALL SELECT province FROM joined)),
words AS (SELECT id, unnest(string_split(replace(replace("user".location, '[', ''), ']', ''), ' ')) AS token
          FROM posts
          WHERE "user".location IS NOT NULL AND length("user".location) >= 2 AND NOT contains("user".location, '#'))
SELECT w.id, w.token, t.term FROM words w JOIN terms t ON w.token <> '' AND contains(t.term, w.token)
"""

# Province per current post: upper-case code word, else the longest province name as consecutive words
# (case ignored), else a town name unique to one province; ties to the smallest code. Names have at most
# nine words.
RESOLVED_PROVINCES_SQL = f"""
{CURRENT_POSTS_SQL},
{GAZETTEER_SQL},
codes AS (SELECT DISTINCT abbr FROM prov),
prov_keys AS (SELECT array_to_string(regexp_extract_all(lower(name), '\\p{{L}}+'), ' ') AS key, abbr,
                     length(name) AS name_len FROM prov),
town_keys AS (SELECT key, min(abbr) AS abbr FROM (
                SELECT array_to_string(regexp_extract_all(lower(name), '\\p{{L}}+'), ' ') AS key, abbr
                FROM town WHERE abbr IN (SELECT abbr FROM codes))
              GROUP BY key HAVING count(DISTINCT abbr) = 1),
locs AS (SELECT DISTINCT "user".location AS location FROM current_posts WHERE "user".location IS NOT NULL),
words AS (SELECT location, regexp_extract_all(location, '\\p{{L}}+') AS w FROM locs),
r1 AS (SELECT location, abbr, 1 AS rule, 0 AS name_len
       FROM (SELECT location, unnest(w) AS word FROM words) JOIN codes ON word = abbr WHERE word = upper(word)),
grams AS (SELECT DISTINCT location, array_to_string([lower(x) FOR x IN list_slice(w, i, i + n - 1)], ' ') AS key
          FROM (SELECT location, w, n, unnest(generate_series(1, len(w) - n + 1)) AS i
                FROM words, range(1, 10) AS r(n) WHERE len(w) >= n)),
r2 AS (SELECT g.location, k.abbr, 2 AS rule, k.name_len FROM grams g JOIN prov_keys k USING (key)),
r3 AS (SELECT g.location, k.abbr, 3 AS rule, 0 AS name_len FROM grams g JOIN town_keys k USING (key)),
best AS (SELECT location, abbr FROM (
           SELECT *, row_number() OVER (PARTITION BY location ORDER BY rule, name_len DESC, abbr) AS rn
           FROM (SELECT * FROM r1 UNION ALL SELECT * FROM r2 UNION ALL SELECT * FROM r3)) WHERE rn = 1),
resolved AS (SELECT c.id, c."user".id AS user_id, b.abbr FROM current_posts c
             LEFT JOIN best b ON b.location = c."user".location)
"""

RESOLVE_PROVINCE_SQL = f"WITH {RESOLVED_PROVINCES_SQL} SELECT id, user_id, abbr FROM resolved"

PROVINCE_BANDS_SQL = f"""
WITH {RESOLVED_PROVINCES_SQL},
per AS (SELECT abbr, count(*) AS posts, count(DISTINCT user_id) AS users FROM resolved
        WHERE abbr IS NOT NULL GROUP BY abbr),
out_ AS (SELECT c.abbr, coalesce(p.posts, 0) AS posts, coalesce(p.users, 0) AS users FROM codes c
         LEFT JOIN per p USING (abbr)),
avg_ AS (SELECT *, CASE WHEN users = 0 THEN 0.0 ELSE posts::DOUBLE / users END AS avg_posts FROM out_)
SELECT abbr, posts, users, avg_posts,
       CASE WHEN avg_posts < 5 THEN '0-4' WHEN avg_posts <= 10 THEN '5-10' ELSE '>10' END AS band
FROM avg_
"""

STANCE_BY_PROVINCE_SQL = f"""
WITH {RESOLVED_PROVINCES_SQL},
{STANCE_TERMS_SQL},
hits AS (SELECT r.abbr, s.label FROM current_posts c JOIN resolved r ON r.id = c.id
         JOIN stance s ON c.text IS NOT NULL AND list_has_any({WORD_TOKENS_SQL.replace('text', 'c.text')}, s.terms)
         WHERE r.abbr IS NOT NULL),
counts AS (SELECT abbr, label, count(*) AS posts FROM hits GROUP BY 1, 2)
SELECT c.abbr, s.label, coalesce(n.posts, 0) AS posts FROM codes c CROSS JOIN stance s
LEFT JOIN counts n ON n.abbr = c.abbr AND n.label = s.label
"""

TOP_TOWNS_SQL = f"""
WITH {CURRENT_POSTS_SQL},
g AS (SELECT place.name AS city, place.country AS country, count(DISTINCT "user".id) AS users, count(*) AS posts,
             arg_max(geoLocation, id) FILTER (WHERE geoLocation IS NOT NULL) AS geo
      FROM current_posts WHERE place.placeType = 'city' GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY users DESC, posts DESC, city, country)::INT AS rank, city, country, users, posts,
       geo.latitude AS lat, geo.longitude AS lon
FROM g ORDER BY rank LIMIT 15
"""

COUNTRY_AWARENESS_SQL = f"""
WITH {LABELLED_CURRENT_SQL},
per AS (SELECT place.country AS country, count(*) AS posts, count(DISTINCT "user".id) AS users
        FROM labelled WHERE len(labels) > 0 AND place.country IS NOT NULL GROUP BY 1)
SELECT country, posts, users, posts::DOUBLE / (SELECT sum(posts) FROM per)::DOUBLE * 100 AS percentage FROM per
"""


def run_mention_network(spark: SparkSession, base: str) -> DataFrame:
    """Accounts mentioned in current posts, with mentioning posts and distinct mentioning authors."""
    return RP.mention_network(current_of(open_tables(spark, base)))


def run_daily_stance_shares(spark: SparkSession, base: str) -> DataFrame:
    """Stance posts per day as shares of the day's on-topic posts."""
    t = open_tables(spark, base)
    return RP.daily_stance_shares(current_of(t), lexicon_of(t))


def run_client_source_counts(spark: SparkSession, base: str) -> DataFrame:
    """Current posts per posting client."""
    return RP.client_source_counts(current_of(open_tables(spark, base)))


MENTION_NETWORK_SQL = f"""
WITH {CURRENT_POSTS_SQL},
m AS (SELECT DISTINCT id, "user".id AS author, e.id AS user_id, e.screenName AS screenName
      FROM (SELECT id, "user", unnest(userMentionEntities) AS e FROM current_posts) WHERE e.id IS NOT NULL),
per_post AS (SELECT id, user_id, arg_max(screenName, screenName) AS screenName, any_value(author) AS author
             FROM m GROUP BY id, user_id)
SELECT user_id, arg_max(screenName, id) AS account, count(*) AS posts, count(DISTINCT author) AS users
FROM per_post GROUP BY user_id
"""

DAILY_STANCE_SHARES_SQL = f"""
WITH {LABELLED_CURRENT_SQL},
days AS (SELECT CAST({CREATED_TS_SQL} AS DATE) AS day, labels FROM labelled WHERE len(labels) > 0),
totals AS (SELECT day, count(*) AS on_topic FROM days WHERE day IS NOT NULL GROUP BY day),
counts AS (SELECT day, label, count(*) AS posts FROM (SELECT day, unnest(labels) AS label FROM days)
           WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT t.day, s.label, coalesce(c.posts, 0) AS posts,
       coalesce(c.posts, 0)::DOUBLE / t.on_topic::DOUBLE * 100 AS percentage
FROM totals t CROSS JOIN stance s LEFT JOIN counts c ON c.day = t.day AND c.label = s.label
"""

CLIENT_SOURCE_COUNTS_SQL = f"""
WITH {CURRENT_POSTS_SQL},
counts AS (SELECT nullif(regexp_extract(source, '>([^<]+)</a>', 1), '') AS client, count(*) AS posts
           FROM current_posts GROUP BY 1)
SELECT client, posts, posts::DOUBLE / (SELECT sum(posts) FROM counts)::DOUBLE * 100 AS percentage FROM counts
"""


def run_hashtag_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """First post, day and account of every hashtag among current posts."""
    return RP.hashtag_first_seen(current_of(open_tables(spark, base)))


HASHTAG_FIRST_SEEN_SQL = f"""
WITH {CURRENT_POSTS_SQL},
tags AS (SELECT DISTINCT id, createdAt, "user".screenName AS account, upper(e.text) AS hashtag
         FROM (SELECT id, createdAt, "user", unnest(hashtagEntities) AS e FROM current_posts)
         WHERE e.text IS NOT NULL)
SELECT hashtag, min(id) AS first_id,
       CAST(try_strptime(arg_min_null(createdAt, id), '%b %-d, %Y %-I:%M:%S %p') AS DATE) AS first_day,
       arg_min_null(account, id) AS account, count(*) AS posts
FROM tags GROUP BY hashtag
"""


def run_stance_switchers(spark: SparkSession, base: str) -> DataFrame:
    """Posts with which authors changed their stance."""
    t = open_tables(spark, base)
    return RP.stance_switchers(current_of(t), lexicon_of(t))


STANCE_SWITCHERS_SQL = f"""
WITH {LABELLED_CURRENT_SQL},
p AS (SELECT id, "user".id AS user_id, "user".screenName AS account, {CREATED_TS_SQL} AS ts, list_sort(labels) AS labels
      FROM labelled WHERE len(labels) > 0),
c AS (SELECT *, lag(labels) OVER (PARTITION BY user_id ORDER BY ts, id) AS before
      FROM p WHERE ts IS NOT NULL AND user_id IS NOT NULL)
SELECT id, user_id, account, CAST(ts AS DATE) AS day, before AS from_labels, labels AS to_labels
FROM c WHERE before <> labels
"""
