import math

import pandas as pd
import pytest

from rosterflow.plans import catalog_reports as C
from rosterflow.plans import estimates as E


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_characters_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    e = pd.read_parquet(f"{data_dir}/catalog_entries.parquet")
    exact = e[e.pantheon_EN.notna()].groupby("pantheon_EN").god_name_EN.nunique()
    got = {r.pantheon_EN: r.distinct_names for r in E.approx_distinct_characters_per_pantheon(spark, data_dir).collect()}
    for p, n in exact.items():
        if n == 0:
            continue
        assert abs(got[p] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_client_addrs_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    a = pd.read_parquet(f"{data_dir}/fetch_attempts.parquet")
    a["day"] = a.requested_at.dt.date
    exact = a.groupby("day").agg(addrs=("client_addr", "nunique"), attempts=("attempt_id", "size"))
    got = {r.day: r for r in E.approx_distinct_client_addrs_daily(spark, data_dir).collect()}
    assert set(got) == set(exact.index)
    for d, row in exact.iterrows():
        assert got[d].attempts == row.attempts
        assert abs(got[d].addrs - row.addrs) <= 0.05 * row.addrs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_duration_quantiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    a = pd.read_parquet(f"{data_dir}/fetch_attempts.parquet").drop_duplicates()
    got = {r.source_id: r for r in E.approx_fetch_duration_quantiles(spark, data_dir).collect()}
    for sid, grp in a.groupby("source_id"):
        values = sorted(grp.duration_ms)
        n = len(values)
        assert got[sid].attempts == n
        slack = max(1, 0.01 * n)
        for p in (50, 95, 99):
            v = getattr(got[sid], f"p{p}")
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(p * n / 100)
            assert lo - slack <= target <= hi + slack


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heavy_hitters_meet_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    e = pd.read_parquet(f"{data_dir}/catalog_entries.parquet")
    counts = e.pantheon_EN.dropna().value_counts()
    n = counts.sum()
    got = {r.pantheon_EN: r.est_count for r in E.approx_top_pantheons(spark, data_dir).collect()}
    for v, c in counts.items():
        if c >= 0.02 * n:
            assert v in got
        if c < 0.01 * n:
            assert v not in got
    for v, est in got.items():
        assert abs(est - counts[v]) <= 0.005 * n


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for node, key in edges:
        a, b = find(("n",) + node), find(("k", key))
        if a != b:
            parent[a] = b
    groups = {}
    for node, _ in edges:
        groups.setdefault(find(("n",) + node), set()).add(node)
    return {node: (min(g), len(g)) for g in groups.values() for node in g}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_identity_clusters_match_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    e = pd.read_parquet(f"{data_dir}/catalog_entries.parquet")
    e = e[e.id.notna() & e.god_name_EN.notna()]
    keys = e.god_name_EN.str.strip().str.lower()
    edges = set(zip(zip(e.source_id.astype(int), e.id.astype(int)), keys))
    want = _components(edges)
    got = {(r.source_id, r.id): ((r.rep_source_id, r.rep_id), r.size)
           for r in C.character_identity_clusters(spark, data_dir).collect()}
    assert got == want
