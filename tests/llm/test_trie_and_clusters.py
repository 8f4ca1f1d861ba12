"""The conversation trie and the centroid clusters against plain versions."""

import hashlib
import random

import numpy as np
import pytest

from postlens.llm import centroid_clusters
from postlens.llm.prefix_trie import ordered_turns, prefix_trie


def plain_trie(conversations):
    """Nodes of {conv_id: [(role, text), ...]} by listing every prefix."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = sum(not any(m[:len(n)] == n and len(m) == len(n) + 1 for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                 sum(len(n) == len(node) + 1 for n in below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_conversations(seed):
    """Made-up chats of few different turns, so that many share their beginnings; some are long."""
    rng = random.Random(seed)
    said = [(role, text) for role in ("user", "assistant") for text in ("", "Hi", "né", "a b")]
    chats = {k: [rng.choice(said[:3] if rng.random() < 0.8 else said) for _ in range(rng.choice((1, 2, 3, 5)))]
             for k in range(5, 90)}
    chats |= {k: chats[5] for k in range(100, 140)}
    return chats | {200: [said[0]] * 30, 201: [said[0]] * 9 + [said[1]] * 30, -3: chats[7][:1]}


SCHEMA = "conv_id long, turn int, role string, text string, depth string"


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_has_every_prefix_with_its_counts(spark, seed):
    chats = made_up_conversations(seed)
    rows = [(c, k, role, text or None, "x") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    got = prefix_trie(ordered_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_trie(chats)


def test_ids_of_a_large_group_are_listed_in_order(spark):
    ids = random.Random(3).sample(range(10_000), 2_600)
    rows = spark.createDataFrame([(c, 0, "user", "Hello", None) for c in ids], SCHEMA).repartition(7)
    leaf, = prefix_trie(ordered_turns(rows)).where("depth = 1").collect()
    assert leaf["ends_sha256"] == hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    assert (leaf["n_convs"], leaf["saved_tokens"]) == (2_600, 2_599 * 5)


def test_null_turns_come_first_and_repeated_rows_stay(spark):
    rows = [(1, 1, "b", "2", None), (1, None, None, None, None), (1, 1, "b", "2", None), (1, 1, "a", "3", None),
            (None, 1, "a", "lost", None)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in prefix_trie(ordered_turns(table)).collect()} == plain_trie(
        {1: [("", ""), ("a", "3"), ("b", "2"), ("b", "2")]})
    empty = spark.createDataFrame([(4, []), (3, [])], "conv_id long, turns array<struct<digest: binary, size: long>>")
    assert {tuple(r) for r in prefix_trie(empty).collect()} == plain_trie({4: [], 3: []})
    assert prefix_trie(ordered_turns(table.where("false"))).count() == 0


def plain_clusters(ids, points, count, rounds):
    """Cluster, distance and final centroids by comparing every vector with every centroid."""
    picked = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"2:{ids[k]}".encode()).hexdigest())[:count]
    centroids = [points[k].tolist() for k in picked]
    for turn in range(rounds + 1):
        apart = np.array([[int(((p - np.array(c)) ** 2).sum()) for c in centroids] for p in points])
        nearest = apart.argmin(axis=1)
        if turn < rounds:
            for k in set(nearest.tolist()):
                part = points[nearest == k]
                centroids[k] = [int(total) // len(part) for total in part.sum(axis=0)]
    return nearest, apart.min(axis=1), centroids


def test_clusters_equal_a_comparison_with_every_centroid(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(400, 6)) * rng.choice((0.02, 1, 30), (400, 1))).round(2).astype(np.float32)
    vectors[300:340] = vectors[:40]
    odd = [None, [], [1.0] * 5, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("inf")]]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + [(900 + k, v, "y") for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string").repartition(5)
    got = centroid_clusters.clustered(table, count=12, rounds=3, size=6).orderBy("vec_id").collect()
    points = np.floor(vectors.astype(float) * 256).astype(np.int64)
    cluster, distance, centroids = plain_clusters(range(400), points, 12, 3)
    assert [(r["vec_id"], r["cluster"], r["distance"]) for r in got] == list(
        zip(range(400), cluster.tolist(), distance.tolist(), strict=True))
    assert {r["inertia"] for r in got} == {int(distance.sum())}
    for r in got:
        assert r["cluster_inertia"] == distance[cluster == r["cluster"]].sum()
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_huge_components_few_vectors_and_none(spark):
    schema = "vec_id long, embedding array<double>"
    table = spark.createDataFrame([(1, [1e300, -1e300]), (1, [0.5, 0.5]), (None, [0.0, 0.0])], schema)
    got = centroid_clusters.clustered(table, size=2).collect()
    assert sorted(r["distance"] for r in got) == [0, 0, 0]
    assert centroid_clusters.clustered(table.where("false"), size=2).count() == 0


def test_equal_distances_go_to_the_smaller_number():
    centroids = np.array([[4, 0], [0, 4], [0, 0], [4, 0], [-4, 8]])
    points = np.array([[2, 2], [4, 0], [2, 0], [-2, 6]])
    assert centroid_clusters.nearest(points, centroids)[0].tolist() == [0, 0, 0, 1]
