import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterflow.llm import ngram_join


def _brute(rows, n, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    root = {i: i for i in range(len(rows))}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows))


def _rows(seed):
    """Made-up texts: families of copies with a few words changed, short texts and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t", "One", "one", "one two", "ONE two", "a b c d", "a b c  d", "É é", "É É"]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([5, 9, 14, 40, 120, 400]))
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 20)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n"]).join(copy))
    rng.shuffle(texts)
    return [(i + 5, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("n, percent, capacity", [(4, 85, 10**6), (5, 80, 10**6), (4, 85, 900)])
def test_matches_comparison_of_all_pairs(spark, monkeypatch, n, percent, capacity):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", capacity)
    rows = _rows(n + percent)
    df = (spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
          .withColumn("root", F.lit("x")).withColumn("sign", F.lit(None)))
    got = ngram_join.jaccard_components(df, n, percent)
    assert sorted(map(tuple, got.collect())) == _brute(rows, n, percent)


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(3)
    for percent in (70, 80, 85):
        steps = ngram_join.size_steps(percent, 1 << 40)
        for _ in range(150):
            size = int(rng.integers(2, 600))
            base = np.unique(rng.integers(0, 2**64, 2 * size, np.uint64))
            a = base[:size]
            drop = int(rng.integers(0, size * (100 - percent) // 100 + 1))
            add = (100 * (size - drop) - percent * size) // percent
            b = np.concatenate([rng.permutation(a)[drop:], base[size:size + int(rng.integers(0, add + 1))]])
            both = len(np.intersect1d(a, b))
            assert 100 * both >= percent * (len(a) + len(b) - both)
            assert len(np.intersect1d(*(ngram_join.signatures(np.sort(x), steps, percent) for x in (a, b))))


def test_odd_rows(spark):
    rows = [(1, "x y z v"), (1, "x y z v"), (None, "x y z v"), (3, "x y z v"), (None, None), (2, None)]
    got = ngram_join.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(1, 1, 1), (1, 1, 1), (None, 1, None), (3, 1, 1),
                                                                 (None, 0, None), (2, 0, 2)]))
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.jaccard_components(empty).collect() == []
