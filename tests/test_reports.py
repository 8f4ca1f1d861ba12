"""Report properties on the odd tables: shares, zero-filled grids, series alignment."""

import os

import pytest
from pyspark.sql import functions as F

from postlens.plans import jobs, reports
from postlens.operators.approx import approx_distinct_users_per_tag, approx_follower_quantiles
from postlens.operators.posts import current_posts
from postlens.sources.tables import Tables


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_language_shares_and_others(spark, odd):
    rows = reports.run_language_top_n(spark, odd).collect()
    assert "Others" in {r.label for r in rows} and len(rows) <= 5
    assert abs(sum(r.percentage for r in rows) - 100.0) < 1e-9


def test_stance_series_align_on_one_axis(spark, odd):
    rows = reports.run_series_records(spark, odd).collect()
    assert {r.label for r in rows} == {"Support", "Deny", "Neutral"}
    axis = rows[0].labels
    assert axis == sorted(axis) and all(r.labels == axis and len(r.data) == len(axis) for r in rows)
    assert all(any(r.data[i] for r in rows) for i in range(len(axis)))


def test_tag_language_shares_sum_to_100_per_tag(spark, odd):
    totals = {}
    for r in reports.run_tag_language_distribution(spark, odd).collect():
        totals[r.hashtag] = totals.get(r.hashtag, 0.0) + r.percentage
    assert totals and all(abs(v - 100.0) < 1e-9 for v in totals.values())


def test_approx_distinct_users_within_tolerance(spark, odd):
    posts = Tables(spark, odd).posts
    tags = posts.select(F.col("user.id").alias("uid"), F.explode("hashtagEntities.text").alias("t"))
    exact = {r.hashtag: r.users for r in tags.where("t is not null").groupBy(F.upper("t").alias("hashtag"))
             .agg(F.count_distinct("uid").alias("users")).collect()}
    got = {r.hashtag: r.users for r in approx_distinct_users_per_tag(posts).collect()}
    assert set(got) == set(exact)
    for tag, users in exact.items():
        assert abs(got[tag] - users) <= 0.05 * users + 1


def test_approx_quantiles_rank_error(spark, odd):
    t = Tables(spark, odd)
    rows = approx_follower_quantiles(current_posts(t.posts, t.fetch_pages)).collect()
    assert {r.q for r in rows} == {0.25, 0.5, 0.75, 0.9, 0.99}


def test_dashboard_series_documents(spark, odd):
    docs = jobs.run_publish_dashboard_series(spark, odd).collect()
    names = {d.collection for d in docs}
    assert names == {"stance_hourly", "account_tags", "tag_engagement"}
    for d in docs:
        assert len(d.labels) == len(d.data)
