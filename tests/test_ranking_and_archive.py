"""Top-k, paging, global order and the archive merge."""

import glob
import random
from datetime import date, datetime

from pyspark.sql import functions as F

from postlens.operators import ranking as R
from postlens.operators.sets import IDS_PER_RANGE, merge_archives, stored_posts, upsert_run


def test_global_position_holds_across_partitions(spark):
    random.seed(3)
    values = [random.randint(0, 50) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v long").repartition(7)
    out = R.with_global_position(df, [F.col("v").desc(), F.col("k")], "ord").collect()
    ordered = sorted(((-v, k) for k, v in enumerate(values)))
    assert [(r.ord, -r.v, r.k) for r in sorted(out, key=lambda r: r.ord)] == \
        [(i + 1, a, b) for i, (a, b) in enumerate(ordered)]


def test_top_k_per_group_matches_brute_force(spark):
    random.seed(5)
    rows = [(g, random.randint(0, 10_000)) for g in (1, 1, 1, 2) for _ in range(300)]
    df = spark.createDataFrame(rows, "g long, id long").withColumn("lim", F.when(F.col("g") == 1, 50).otherwise(7))
    got = R.top_k_per_group(df, "g", [F.col("id").desc()], F.col("lim"), 50, salt_on=["id"], salt_buckets=8)
    got_rows = sorted((r.g, r.rank, r.id) for r in got.collect())
    want = []
    for g, lim in ((1, 50), (2, 7)):
        ids = sorted((i for gg, i in rows if gg == g), reverse=True)[:lim]
        want.extend((g, rank + 1, i) for rank, i in enumerate(ids))
    assert got_rows == sorted(want)


def test_merge_keeps_latest_fetch_and_is_idempotent(spark):
    schema = "id long, page_id long, fetched_at timestamp, retweetCount long"
    day1, day2 = datetime(2016, 4, 1), datetime(2016, 4, 2)
    run1 = spark.createDataFrame([(1, 10, day1, 1), (2, 10, day1, 1)], schema)
    run2 = spark.createDataFrame([(1, 20, day2, 5), (1, 21, day2, 6), (3, 20, day2, 0)], schema)
    merged = merge_archives(run1, run2)
    got = sorted((r.id, r.page_id, r.retweetCount) for r in merged.collect())
    assert got == [(1, 21, 6), (2, 10, 1), (3, 20, 0)]
    again = sorted((r.id, r.page_id, r.retweetCount) for r in merge_archives(merged, merged).collect())
    assert again == got


def test_runs_applied_one_by_one_equal_one_merge(spark, data_root, tmp_folder):
    import os
    from postlens.operators.posts import current_posts
    from postlens.sources.tables import Tables
    t = Tables(spark, os.path.join(data_root, "odd"))
    rows = t.posts.select("id", "page_id", "retweetCount").join(
        t.fetch_pages.select("page_id", "run_id", "fetched_at"), "page_id", "left")
    runs = [r.run_id for r in rows.select("run_id").distinct().orderBy("run_id").collect()]
    columns = ["id", "page_id", "fetched_at", "retweetCount"]
    for run in runs:
        upsert_run(rows.where(F.col("run_id").eqNullSafe(F.lit(run))).select(*columns), tmp_folder)
    stored = stored_posts(spark, tmp_folder, rows.select(*columns).schema).select("id", "page_id", "retweetCount")
    once = current_posts(t.posts, t.fetch_pages).select("id", "page_id", "retweetCount")
    assert stored.count() == once.count()
    assert stored.exceptAll(once).count() == 0


def test_an_upsert_replaces_the_id_ranges_it_touches_and_no_others(spark, tmp_folder):
    def files(id_range):
        return set(glob.glob(f"{tmp_folder}/id_range={id_range}/*.parquet"))

    schema = "id long, page_id long, fetched_at timestamp, retweetCount long"
    far = 3 * IDS_PER_RANGE
    first = spark.createDataFrame([(1, 10, datetime(2016, 4, 1), 1), (far, 10, datetime(2016, 4, 1), 1)], schema)
    newer = spark.createDataFrame([(far, 11, datetime(2016, 4, 2), 7)], schema)
    upsert_run(first, tmp_folder)
    old, touched = files(0), files(3)
    for run in (newer, newer, first.where(F.col("id") == far)):
        upsert_run(run, tmp_folder)
    assert sorted((r.id, r.retweetCount) for r in stored_posts(spark, tmp_folder, first.schema).collect()) == [
        (1, 1), (far, 7)]
    assert files(0) == old and len(old) == 1
    assert len(files(3)) == 1 and files(3).isdisjoint(touched)


def test_sort_by_key_range_partitions_hold_global_order(spark):
    df = spark.createDataFrame([(i % 37, i) for i in range(300)], "k long, v long")
    parts = R.sort_by_key(df, "k", ascending=False, partitions=3)
    rows = parts.rdd.glom().collect()
    flat = [r.k for part in rows for r in part]
    assert flat == sorted(flat, reverse=True) and len(rows) == 3


def test_current_posts_same_with_broadcast_or_shuffled_ledger(spark, data_root):
    import os
    from postlens.operators.posts import current_posts
    from postlens.sources.tables import Tables
    t = Tables(spark, os.path.join(data_root, "odd"))
    small = current_posts(t.posts, t.fetch_pages)
    large = current_posts(t.posts, t.fetch_pages, broadcast_limit=10)
    assert small.count() == large.count() == t.posts.select("id").distinct().count()
    assert small.exceptAll(large).count() == 0
