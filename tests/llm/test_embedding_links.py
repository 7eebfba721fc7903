import numpy as np
import pytest

from rosterflow.llm import embedding_links as E


def _vectors(rng, families, size=64):
    """Made-up vectors: families around a random direction, some with cosines just over and under 0.9."""
    out = []
    for _ in range(families):
        base = rng.normal(size=size)
        base /= np.linalg.norm(base)
        for _ in range(int(rng.integers(1, 6))):
            noise = rng.normal(size=size)
            out.append((base + noise / np.linalg.norm(noise) * rng.uniform(0, 0.4)) * rng.uniform(0.1, 9))
    return np.array(out, np.float32)


def _brute(x):
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    root, old = np.arange(len(x)), None
    while old is None or (old != root).any():
        old = root
        root = np.array([min(root[i], root[r].min(initial=len(x))) for i, r in enumerate(linked)])
    return linked, root


@pytest.mark.parametrize("block", [2000, 3])
def test_recall_against_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(E, "BLOCK_ROWS", block)
    x = _vectors(np.random.default_rng(4), 500)
    df = spark.createDataFrame([(i, v.tolist(), 7, 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, node int, root int")
    got = {r.vec_id: r for r in E.link_embeddings(df.repartition(3)).collect()}
    linked, root = _brute(x)
    links = np.array([got[i].n_links for i in range(len(x))])
    assert (links <= linked.sum(1)).all() and links.sum() >= 0.95 * linked.sum()
    assert np.mean([got[i].component_id == root[i] for i in range(len(x))]) > 0.95
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_odd_vectors_and_copies(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=8).tolist(), rng.normal(size=8).tolist()
    rows = [(5, a), (3, a), (9, [2 * x for x in a]), (3, a), (6, b), (1, None), (2, [0.0] * 8), (4, [float("nan")] + a[1:]),
            (7, [None] + a[1:]), (8, [float("inf")] + a[1:]), (10, a[:5]), (11, []), (None, a),
            (12, b[:3]), (14, b[:3]), (13, [3 * x for x in b[:3]])]  # copies of another length are linked, too
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(str, map(tuple, E.link_embeddings(df).collect())))
    alone = [(i, 0, i, True) for i in (1, 2, 4, 6, 7, 8, 10, 11)] + [(None, 0, None, True)]
    assert got == sorted(map(str, [(5, 3, 3, False), (9, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (12, 2, 12, True), (13, 2, 12, False), (14, 2, 12, False)] + alone))
    assert E.link_embeddings(df.limit(0)).collect() == []


def test_leaders_leave_no_close_codes_apart():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 5, np.uint64)
    codes = np.array([b ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, 7).astype(np.uint64)) for b in base for _ in range(60)])
    a, b = E.close_codes(codes, 12)
    groups = {i: {i} for i in range(len(codes))}
    for i, j in zip(a.tolist(), b.tolist()):
        if groups[i] is not groups[j]:
            groups[i] |= groups[j]
            for k in groups[j]:
                groups[k] = groups[i]
    for i in range(len(codes)):
        assert all(j in groups[i] for j in np.flatnonzero(np.bitwise_count(codes ^ codes[i]) <= 12).tolist())


def test_one_dense_group_and_many_strangers(spark):
    """Made-up vectors: 300 around one direction, far enough apart that only some are linked, and 2,000 others."""
    rng = np.random.default_rng(6)
    base = rng.normal(size=64) / 8
    x = np.concatenate([base + rng.normal(size=(300, 64)) * 0.045, rng.normal(size=(2000, 64))])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in E.link_embeddings(df).collect()}
    linked, root = _brute(x)
    links = np.array([got[i].n_links for i in range(len(x))])
    assert (links <= linked.sum(1)).all() and links.sum() >= 0.95 * linked.sum() > 1000
    assert np.mean([got[i].component_id == root[i] for i in range(len(x))]) > 0.99
