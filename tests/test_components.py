import random

import pytest

from rosterflow.operators import components


def _roots(spark, pairs):
    rows = components.star_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    return {r.node: r.root for r in rows}


def test_long_shuffled_chain_is_one_component(spark, monkeypatch):
    steps = []
    step = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda e: steps.append(1) or step(e))
    ids = list(range(1200))
    random.Random(5).shuffle(ids)
    assert _roots(spark, list(zip(ids, ids[1:]))) == dict.fromkeys(range(1200), 0)
    assert len(steps) < 20


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graph_matches_union_find(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a != b:
            x, y = sorted((find(a), find(b)))
            parent[y] = x
    assert _roots(spark, pairs) == {x: find(x) for x in parent}


def test_nulls_loops_and_no_edges(spark):
    assert _roots(spark, [(1, None), (None, 2), (3, 3)]) == {}
