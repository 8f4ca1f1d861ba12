"""Runnable queries about the collection itself, its authors and what moves them, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import accounts, audit, trends
from postlens.plans.common import current_of, lexicon_of, newest_run_start, open_tables
from postlens.plans.posts import CREATED_TS_SQL, CURRENT_POSTS_SQL, SPACE_TOKENS_SQL, WORD_TOKENS_SQL
from postlens.session import scratch_path


def audit_collection(posts: DataFrame, pages: DataFrame, out: str) -> DataFrame:
    """Audit the landed posts; write the audit, the id ranges to fetch again and the unlisted rows under ``out``."""
    audit.collection_audit(posts, pages).write.parquet(f"{out}/audit")
    done = posts.sparkSession.read.parquet(f"{out}/audit")
    audit.missed_ranges(done).write.json(f"{out}/fetch_again")
    audit.unlisted_posts(posts, pages).write.parquet(f"{out}/unlisted")
    return done


def run_collection_audit(spark: SparkSession, base: str) -> DataFrame:
    """What each run of each search brought, and whether it missed posts."""
    t = open_tables(spark, base)
    return audit_collection(t.posts, t.fetch_pages, scratch_path(spark, "audit"))


def run_author_profile_history(spark: SparkSession, base: str) -> DataFrame:
    """Periods of unchanged author profiles: a stored history of older runs, extended by the newest one."""
    t = open_tables(spark, base)
    store = scratch_path(spark, "profiles")
    newest = F.col("fetched_at") >= F.lit(newest_run_start(t.fetch_pages))
    for pages in (t.fetch_pages.where(~newest), t.fetch_pages.where(newest)):
        accounts.extend_profile_history(t.posts, pages, store)
    return accounts.author_profile_history(spark, store)


def run_account_influence_rank(spark: SparkSession, base: str) -> DataFrame:
    """Authors scored by who retweets them."""
    return accounts.account_influence_rank(current_of(open_tables(spark, base)))


def run_stance_camp_links(spark: SparkSession, base: str) -> DataFrame:
    """Retweets, replies and quotes within and between supporters and deniers."""
    t = open_tables(spark, base)
    return accounts.stance_camp_links(current_of(t), lexicon_of(t))


def run_trending_hashtags(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Hashtags that rose most on each day against the week before."""
    return trends.trending_hashtags(current_of(open_tables(spark, base)), k)


def run_stance_word_contrast(spark: SparkSession, base: str) -> DataFrame:
    """Words of supporters' and deniers' posts with the ratio of their shares."""
    t = open_tables(spark, base)
    return trends.stance_word_contrast(current_of(t), lexicon_of(t))


# --------------------------------------------------------------------------- reference SQL

COLLECTION_AUDIT_SQL = """
WITH runs AS (SELECT run_id, search_id, count(*) AS requests, count(*) FILTER (WHERE http_status = 429) AS rate_limited,
                     row_number() OVER (PARTITION BY search_id ORDER BY min(fetched_at), run_id) AS turn
              FROM fetch_pages GROUP BY run_id, search_id),
seen AS (SELECT r.search_id, r.turn, p.id FROM posts p JOIN fetch_pages f USING (page_id)
         JOIN runs r ON r.run_id = f.run_id AND r.search_id = f.search_id),
a AS (SELECT r.*, (SELECT count(*) FROM seen s WHERE s.search_id = r.search_id AND s.turn = r.turn) AS landed,
             (SELECT count(DISTINCT id) FROM seen s WHERE s.search_id = r.search_id AND s.turn = r.turn) AS posts,
             (SELECT count(*) FROM (SELECT search_id, id, min(turn) AS turn FROM seen GROUP BY 1, 2) s
              WHERE s.search_id = r.search_id AND s.turn = r.turn) AS new_posts,
             (SELECT min(id) FROM seen s WHERE s.search_id = r.search_id AND s.turn = r.turn) AS min_id,
             (SELECT max(id) FROM seen s WHERE s.search_id = r.search_id AND s.turn < r.turn) AS known_id
      FROM runs r)
SELECT * EXCLUDE (turn), coalesce(min_id > known_id, false) AS gap FROM a
"""

PROFILE_HISTORY_SQL = """
WITH seen AS (
  SELECT p."user".id AS user_id, {'t': f.fetched_at, 'page': f.page_id, 'id': p.id} AS moment, f.fetched_at,
         p."user".followersCount AS followers, p."user".screenName AS account, p."user".location AS location,
         {'a': p."user".name, 'b': p."user".screenName, 'c': p."user".location, 'd': p."user".timeZone,
          'e': p."user".description} AS profile
  FROM posts p JOIN fetch_pages f USING (page_id) WHERE p."user".id IS NOT NULL),
steps AS (SELECT *, CASE WHEN profile IS NOT DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY moment)
                    THEN 0 ELSE 1 END AS changed FROM seen),
numbered AS (SELECT *, sum(changed) OVER (PARTITION BY user_id ORDER BY moment ROWS UNBOUNDED PRECEDING)::INT AS version
             FROM steps),
periods AS (SELECT user_id, version, min(fetched_at) AS valid_from, arg_min_null(account, moment) AS account,
                   arg_min_null(location, moment) AS location, arg_min_null(followers, moment) AS followers_start,
                   arg_max_null(followers, moment) AS followers_end FROM numbered GROUP BY 1, 2)
SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY version) AS valid_to FROM periods
"""

_HAS_LABEL = "list_has_any(coalesce({tokens}, []), (SELECT list(term) FROM lexicon WHERE kind = 'stance' AND label = '{label}'))"
SUPPORTS_SQL = _HAS_LABEL.format(tokens=WORD_TOKENS_SQL, label="Support")
DENIES_SQL = _HAS_LABEL.format(tokens=WORD_TOKENS_SQL, label="Deny")

CAMP_LINKS_SQL = f"""
WITH {CURRENT_POSTS_SQL},
p AS (SELECT id, "user".id AS user_id, {SUPPORTS_SQL} AS s, {DENIES_SQL} AS d, retweetedStatus.id AS retweet,
             inReplyToStatusId AS reply, quotedStatusId AS quote FROM current_posts),
camps AS (SELECT user_id, CASE WHEN sum(s::INT) > sum(d::INT) THEN 'Support' ELSE 'Deny' END AS camp FROM p
          WHERE retweet IS NULL AND user_id IS NOT NULL GROUP BY 1 HAVING sum(s::INT) <> sum(d::INT)),
links AS (SELECT user_id, 'retweet' AS kind, retweet AS target FROM p UNION ALL
          SELECT user_id, 'reply', reply FROM p UNION ALL SELECT user_id, 'quote', quote FROM p),
found AS (SELECT l.kind, a.camp AS from_camp, b.camp AS to_camp, count(*) AS links, count(DISTINCT l.user_id) AS users
          FROM links l JOIN p t ON t.id = l.target AND t.user_id <> l.user_id
          JOIN camps a ON a.user_id = l.user_id JOIN camps b ON b.user_id = t.user_id GROUP BY 1, 2, 3)
SELECT k.kind, f.camp AS from_camp, t.camp AS to_camp, coalesce(n.links, 0) AS links, coalesce(n.users, 0) AS users
FROM (VALUES ('retweet'), ('reply'), ('quote')) k(kind), (VALUES ('Support'), ('Deny')) f(camp),
     (VALUES ('Support'), ('Deny')) t(camp)
LEFT JOIN found n ON n.kind = k.kind AND n.from_camp = f.camp AND n.to_camp = t.camp
"""

TRENDING_HASHTAGS_SQL = f"""
WITH {CURRENT_POSTS_SQL},
days AS (SELECT id, CAST({CREATED_TS_SQL} AS DATE) AS day, hashtagEntities AS tags FROM current_posts),
counts AS (SELECT day, hashtag, count(*) AS posts
           FROM (SELECT DISTINCT id, day, upper(e.text) AS hashtag FROM (SELECT id, day, unnest(tags) AS e FROM days))
           WHERE day IS NOT NULL AND hashtag IS NOT NULL GROUP BY 1, 2),
rises AS (SELECT c.day, c.hashtag, c.posts, coalesce(sum(b.posts), 0)::BIGINT AS previous FROM counts c
          LEFT JOIN counts b ON b.hashtag = c.hashtag AND b.day BETWEEN c.day - 7 AND c.day - 1 GROUP BY 1, 2, 3)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY 7 * posts - previous DESC, hashtag)::INT AS rank, hashtag,
       posts, previous, 7 * posts - previous AS rise
FROM rises WHERE 7 * posts > previous AND day >= (SELECT min(day) FROM days) + 7 QUALIFY rank <= 10
"""

WORD_CONTRAST_SQL = f"""
WITH {CURRENT_POSTS_SQL},
p AS (SELECT id, {SUPPORTS_SQL} AS s, {DENIES_SQL} AS d,
             list_distinct(regexp_split_to_array(array_to_string(list_filter({SPACE_TOKENS_SQL},
               lambda t: NOT starts_with(t, 'http') AND NOT starts_with(t, '@')), ' '), '[^\\p{{L}}\\p{{N}}_]+')) AS words
      FROM current_posts),
sides AS (SELECT * FROM p WHERE s OR d),
counts AS (SELECT word, sum(s::INT)::BIGINT AS support_posts, sum(d::INT)::BIGINT AS deny_posts
           FROM (SELECT s, d, unnest(words) AS word FROM sides) WHERE word <> '' GROUP BY 1)
SELECT word, support_posts, deny_posts,
       ((support_posts + 1) / (SELECT sum(s::INT) + 1 FROM sides)) / ((deny_posts + 1) / (SELECT sum(d::INT) + 1 FROM sides)) AS ratio
FROM counts WHERE word NOT IN (SELECT term FROM lexicon WHERE kind = 'stance')
"""
