"""Communities of authors on made-up retweets and links."""

import random
from collections import Counter

from postlens.operators.communities import _Mover, communities, retweet_communities
from postlens.operators.graph import both_ways


def test_communities_are_connected_and_score_as_well_as_planted_ones(spark):
    rng = random.Random(4)
    links = Counter()
    for _ in range(1500):
        a = rng.randrange(120)
        b = a // 12 * 12 + rng.randrange(12) if rng.random() < 0.8 else rng.randrange(120)
        if a != b:
            links[min(a, b), max(a, b)] += 1
    table = both_ways(spark.createDataFrame([(*ends, w) for ends, w in links.items()], "a long, b long, w long"))
    found = dict(map(tuple, communities(table).collect()))

    def modularity(group):
        total, ends, inside = sum(links.values()), Counter(), 0
        for (a, b), w in links.items():
            ends[group[a]] += w
            ends[group[b]] += w
            inside += w * (group[a] == group[b])
        return inside / total - sum((n / (2 * total)) ** 2 for n in ends.values())

    assert modularity(found) >= 0.95 * modularity({node: node // 12 for node in found})
    for name in set(found.values()):
        members = {node for node, group in found.items() if group == name}
        assert name == min(members)
        reached, new = set(), {name}
        while new:
            reached |= new
            new = {y for a, b in links for x, y in ((a, b), (b, a)) if x in new and y in members} - reached
        assert reached == members


def test_no_links_give_no_communities(spark):
    assert communities(spark.createDataFrame([], "src long, dst long, w long")).collect() == []


def test_rounds_send_no_nodes_through_the_driver(spark):
    mover = _Mover(spark.createDataFrame([(1, 2, 1), (2, 1, 1)], "src long, dst long, w long"))
    nodes = mover.written(spark.createDataFrame([(1, 1, 1, 0), (2, 2, 1, 0)], "node long, community long, degree long, within long"),
                          "nodes")
    moved = mover._moved(mover.links, nodes)
    assert moved.count() == 2
    plan = moved._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
