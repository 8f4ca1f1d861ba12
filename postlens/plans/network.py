"""Runnable queries about the network of authors, the posts it lacks and the text dump, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import activity, audit, communities, dump, network
from postlens.operators.geo import resolve_user_province
from postlens.plans.accounts import DENIES_SQL, SUPPORTS_SQL
from postlens.plans.common import current_of, lexicon_of, open_tables
from postlens.plans.posts import CREATED_TS_SQL, CURRENT_POSTS_SQL, SPACE_TOKENS_SQL
from postlens.plans.reports import RESOLVED_PROVINCES_SQL
from postlens.session import scratch_path


def run_recover_dump_posts(spark: SparkSession, base: str) -> DataFrame:
    """Posts recovered from the text dump; lines that gave none are written to a folder of their own."""
    return dump.recover_dump_posts(open_tables(spark, base).dump_lines, scratch_path(spark, "dump-lines-set-aside"))


def run_author_leanings(spark: SparkSession, base: str) -> DataFrame:
    """Supporters, deniers, and where all others lean by whom they retweet and who retweets them."""
    t = open_tables(spark, base)
    return network.author_leanings(current_of(t), lexicon_of(t))


def run_retweet_communities(spark: SparkSession, base: str) -> DataFrame:
    """Circles of authors who mostly retweet each other."""
    return communities.retweet_communities(current_of(open_tables(spark, base)))


def run_infer_author_provinces(spark: SparkSession, base: str) -> DataFrame:
    """Authors' provinces, from their location or else from the people they retweet and answer."""
    t = open_tables(spark, base)
    current = current_of(t)
    return network.infer_author_provinces(current, resolve_user_province(current, t.towns, t.provinces, landed=t.posts))


def run_copied_posts(spark: SparkSession, base: str) -> DataFrame:
    """Texts that several accounts posted as their own."""
    return activity.copied_posts(current_of(open_tables(spark, base)))


def run_missing_post_requests(spark: SparkSession, base: str) -> DataFrame:
    """Posts that the archive refers to but lacks, grouped into requests."""
    t = open_tables(spark, base)
    return audit.missing_post_requests(current_of(t), t.posts)


def run_author_retention(spark: SparkSession, base: str) -> DataFrame:
    """Authors by the week of their first post, and how many post again in each later week."""
    return activity.author_retention(current_of(open_tables(spark, base)))


# --------------------------------------------------------------------------- reference SQL

DUMP_POSTS_SQL = r"""
WITH marks AS (SELECT line_no, value, starts_with(value, 'StatusJSONImpl{') AS starts, ends_with(value, '}}') AS ends
               FROM dump_lines),
parts AS (SELECT *, max(CASE WHEN starts THEN line_no END) OVER (ORDER BY line_no) AS record FROM marks),
ends AS (SELECT record, min(line_no) AS last_line FROM parts WHERE ends AND record IS NOT NULL GROUP BY record),
printed AS (SELECT record, string_agg(value, chr(10) ORDER BY line_no) AS p FROM parts JOIN ends USING (record)
            WHERE line_no <= last_line GROUP BY record),
cut AS (SELECT record, split_part(p, 'text=''', 1) AS head, p[length(split_part(p, 'text=''', 1)) + 7:] AS rest FROM printed),
ended AS (SELECT *, string_split(rest, ''', isTruncated=')[-1] AS tail FROM cut WHERE contains(rest, ''', isTruncated=')),
fields AS (SELECT record, try_cast(regexp_extract(head, '[{ ]id=(-?\d+)[,}]', 1) AS BIGINT) AS id, contains(head, 'createdAt=') AS dated,
                  try_strptime(regexp_extract(head, 'createdAt=([^,}]*)', 1), '%b %d %Y')::DATE AS day,
                  rest[:length(rest) - length(tail) - 15] AS text,
                  try_cast(regexp_extract(tail, 'UserJSONImpl\{id=(-?\d+)[,}]', 1) AS BIGINT) AS user_id,
                  try_cast(regexp_extract(tail, ' favoriteCount=(-?\d+)[,}]', 1) AS BIGINT) AS favoriteCount,
                  try_cast(regexp_extract(tail, ' retweetCount=(-?\d+)[,}]', 1) AS BIGINT) AS retweetCount FROM ended)
SELECT id, day, text, user_id, favoriteCount, retweetCount, count(*) OVER (PARTITION BY id) AS copies FROM fields
WHERE dated AND id + user_id + favoriteCount + retweetCount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record DESC) = 1
"""

COPIED_POSTS_SQL = f"""
WITH {CURRENT_POSTS_SQL},
own AS (SELECT id, "user".id AS user_id, "user".screenName AS account,
               array_to_string(list_filter({SPACE_TOKENS_SQL}, lambda t: NOT starts_with(t, 'http') AND NOT starts_with(t, '@')),
                               ' ') AS wording
        FROM current_posts WHERE text IS NOT NULL AND "user".id IS NOT NULL AND retweetedStatus.id IS NULL
          AND NOT starts_with(text, 'RT @'))
SELECT wording, count(*) AS posts, count(DISTINCT user_id) AS users, min(id) AS first_id, max(id) AS last_id,
       arg_min_null(account, id) AS account
FROM own WHERE wording <> '' GROUP BY wording HAVING count(DISTINCT user_id) > 1
"""

MISSING_POSTS_SQL = f"""
WITH {CURRENT_POSTS_SQL},
refs AS (SELECT DISTINCT id AS post, "user".id AS user_id,
                unnest([retweetedStatus.id, inReplyToStatusId, quotedStatusId, quotedStatus.id]) AS id FROM current_posts),
missing AS (SELECT id, count(*) AS posts, count(DISTINCT user_id) AS users FROM refs
            WHERE id <> -1 AND id NOT IN (SELECT id FROM posts) GROUP BY id)
SELECT *, row_number() OVER (ORDER BY posts DESC, id) AS rank,
       (row_number() OVER (ORDER BY posts DESC, id) - 1) // 100 + 1 AS request FROM missing
"""

AUTHOR_RETENTION_SQL = f"""
WITH {CURRENT_POSTS_SQL},
seen AS (SELECT DISTINCT "user".id AS user_id, date_trunc('week', {CREATED_TS_SQL})::DATE AS monday FROM current_posts
         WHERE "user".id IS NOT NULL AND {CREATED_TS_SQL} IS NOT NULL),
cohorts AS (SELECT user_id, min(monday) AS cohort FROM seen GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS authors FROM cohorts GROUP BY cohort),
weeks AS (SELECT cohort, authors, unnest(range(0, (SELECT max(monday) FROM seen) - cohort + 1, 7)) AS days FROM sizes),
counts AS (SELECT cohort, monday - cohort AS days, count(*) AS active FROM seen JOIN cohorts USING (user_id) GROUP BY 1, 2)
SELECT cohort, (days // 7)::INT AS week, authors, coalesce(active, 0) AS active, coalesce(active, 0) / authors * 100 AS percentage
FROM weeks LEFT JOIN counts USING (cohort, days)
"""

# Posts of one author that name a post of another, once for each pair of post and author.
_LINKS_SQL = """
pairs AS (SELECT DISTINCT c.id, c."user".id AS one, t."user".id AS other
          FROM (SELECT *, unnest([{targets}]) AS target FROM current_posts) c JOIN current_posts t ON t.id = c.target
          WHERE c."user".id <> t."user".id),
links AS (SELECT one AS src, other AS dst FROM pairs UNION ALL SELECT other, one FROM pairs)
"""

AUTHOR_LEANINGS_SQL = f"""
WITH RECURSIVE {CURRENT_POSTS_SQL}, {_LINKS_SQL.format(targets='retweetedStatus.id')},
weights AS MATERIALIZED (SELECT src, dst, count(*) AS w FROM links GROUP BY 1, 2),
authors AS (SELECT "user".id AS user_id, coalesce(sum(CASE WHEN retweetedStatus.id IS NULL THEN {SUPPORTS_SQL}::INT - {DENIES_SQL}::INT END), 0) AS lead
            FROM current_posts WHERE "user".id IS NOT NULL GROUP BY 1),
start AS MATERIALIZED (SELECT user_id, lead <> 0 AS known, CASE WHEN lead > 0 THEN 1.0 WHEN lead < 0 THEN 0.0 ELSE 0.5 END::DOUBLE AS leaning
                       FROM authors),
steps AS (SELECT 0 AS n, * FROM start UNION ALL
          SELECT s.n + 1, s.user_id, s.known, CASE WHEN s.known THEN any_value(s.leaning)
                 ELSE (0.5 + coalesce(sum(w.w * o.leaning), 0)) / (1 + coalesce(sum(w.w), 0)) END
          FROM steps s LEFT JOIN weights w ON w.dst = s.user_id LEFT JOIN steps o ON o.user_id = w.src
          WHERE s.n < 300 GROUP BY s.n, s.user_id, s.known)
SELECT user_id, known, leaning FROM steps WHERE n = 300
"""

AUTHOR_PROVINCES_SQL = f"""
WITH RECURSIVE {RESOLVED_PROVINCES_SQL}, {_LINKS_SQL.format(targets='retweetedStatus.id, inReplyToStatusId')},
own AS (SELECT user_id, arg_max_null(abbr, id) AS abbr FROM resolved WHERE user_id IS NOT NULL GROUP BY user_id),
steps AS (SELECT 0 AS n, user_id, abbr, CASE WHEN abbr IS NOT NULL THEN 0 END AS round FROM own UNION ALL
          SELECT n + 1, user_id, coalesce(abbr, vote), coalesce(round, CASE WHEN vote IS NOT NULL THEN n + 1 END)
          FROM (SELECT s.n, s.user_id, s.abbr, s.round, v.vote FROM steps s LEFT JOIN (
                  SELECT dst, arg_min(abbr, {{'votes': -votes, 'abbr': abbr}}) AS vote
                  FROM (SELECT l.dst, o.abbr, count(*) AS votes FROM links l JOIN steps o ON o.user_id = l.src
                        WHERE o.abbr IS NOT NULL GROUP BY 1, 2) GROUP BY dst) v ON v.dst = s.user_id) WHERE n < 30)
SELECT user_id, abbr, round FROM steps WHERE n = 30
"""
