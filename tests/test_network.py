"""The network of authors, copied texts, missing posts, retention and the text dump on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from postlens.operators import  dump, network
from postlens.operators.posts import among_ids


def printed(id, text="hello", user="5", favorites=1):
    """A record as the dump prints it."""
    return (f"StatusJSONImpl{{createdAt=Mar 01 2016, id={id}, text='{text}', isTruncated=false, favoriteCount={favorites}, "
            f"retweetCount=2, lang='en', user=UserJSONImpl{{id={user}, name='Ka'}}}}")


def test_spread_values_equal_the_exact_solution_with_heavy_links(spark):
    rng = np.random.default_rng(3)
    weights = np.triu(rng.integers(0, 2, (12, 12)) * 10 ** rng.integers(0, 5, (12, 12)), 1).astype(float)
    weights[:, 11] = 0  # without links
    weights += weights.T
    links = spark.createDataFrame([(int(a), int(b), int(weights[a, b])) for a, b in np.argwhere(weights)], "src long, dst long, w long")
    known = spark.createDataFrame([(0, 1.0), (1, 0.0)], "user_id long, value double")
    inner = weights[2:, 2:]
    want = np.linalg.solve(np.diag(1 + weights[2:].sum(axis=1)) - inner, 0.5 + weights[2:, 0])
    got = {r.user_id: r.estimate for r in network.spread_values(links, known, 5e-4).collect()}
    assert sorted(got) == list(range(2, 11))
    assert np.allclose([got[k] for k in range(2, 11)], want[:9], rtol=5e-4)


def test_references_to_no_post_are_left_out_before_the_join(spark):
    """Made-up ids: -1 stands for no post, unless a post has that id."""
    ids, references = [(5,), (9,)], spark.createDataFrame([(-1,), (5,), (7,), (None,)], "target long")

    def kept(rows):
        among = among_ids(spark.createDataFrame(rows, "id long"))
        return sorted(r.target for r in references.where(among(F.col("target"))).collect())

    assert kept(ids) == [5, 7]
    assert kept([*ids, (-1,)]) == [-1, 5, 7]
    assert kept([]) == []
