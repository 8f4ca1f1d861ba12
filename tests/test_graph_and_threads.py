"""Graph algorithms and reply chains against brute-force Python on the odd tables."""

import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from postlens.operators import graph as GR
from postlens.operators.posts import current_posts
from postlens.sources.tables import Tables


def post_tag_sets(df):
    rows = df.select(F.array_distinct(F.transform("hashtagEntities", lambda e: F.upper(e["text"]))).alias("t")).collect()
    return [sorted({t for t in (r.t or []) if t is not None}) for r in rows]


def test_cooccurrence_is_symmetric_without_self_loops(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    nodes = {r.name: (r.size, r.imports) for r in GR.hashtag_cooccurrence(current_posts(t.posts, t.fetch_pages)).collect()}
    for name, (_, imports) in nodes.items():
        assert name not in imports and imports == sorted(imports)
        for other in imports:
            assert name in nodes[other][1]


def test_components_match_union_find(spark, data_root):
    posts = Tables(spark, os.path.join(data_root, "odd")).posts
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for tags in post_tag_sets(posts):
        for tag in tags:
            find(tag)
        for a, b in zip(tags, tags[1:]):
            parent[find(a)] = find(b)
    members = defaultdict(list)
    for tag in parent:
        members[find(tag)].append(tag)
    want = {tag: (min(group), len(group)) for group in members.values() for tag in group}
    got = {r.hashtag: (r.component, r.size) for r in GR.hashtag_graph_components(posts).collect()}
    assert got == want


def test_rank_matches_dense_power_iteration(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    current = current_posts(t.posts, t.fetch_pages)
    tag_sets = post_tag_sets(current)
    names = sorted({tag for tags in tag_sets for tag in tags})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for tags in tag_sets:
        for a in tags:
            for b in tags:
                if a != b:
                    w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    score = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = (score[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        new = 0.15 / n + 0.85 * (flow + score[out == 0].sum() / n)
        if np.abs(new - score).max() < 1e-15:
            score = new
            break
        score = new
    got = {r.hashtag: r.score for r in GR.hashtag_rank(current).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for name in names:
        assert abs(got[name] - score[idx[name]]) <= 1e-6 * score[idx[name]]
