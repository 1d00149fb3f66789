"""Connected components on long chains, hubs and odd links."""

import random

from cirrus.operators.graph import connected_components


def _components(spark, nodes, edges):
    found = connected_components(spark.createDataFrame([(n,) for n in nodes], "id long"),
                                 spark.createDataFrame(edges, "src long, dst long"))
    return {r["id"]: r["component"] for r in found.collect()}


def test_long_chain_in_random_order(spark):
    ids = list(range(1000))
    random.Random(4).shuffle(ids)
    edges = list(zip(ids[:-1], ids[1:]))
    assert _components(spark, ids, edges) == {i: 0 for i in ids}


def test_components_match_a_union_find(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(5, None), (None, 6), (9, 9)]
    root = list(range(300))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    assert _components(spark, range(300), edges) == {i: find(i) for i in range(300)}


def test_no_links(spark):
    assert _components(spark, [3, 3, 4], []) == {3: 3, 4: 4}
