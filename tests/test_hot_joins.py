from collections import Counter

from rosterflow.operators import skew


def test_hot_keys_are_joined_apart_with_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(skew, "LEAST_HOT_ROWS", 50)
    rows = [("hot" if i % 3 else f"k{i % 50}", i) for i in range(600)] + [(None, 1), ("unknown", 2)]
    lookup = [("hot", 1), *((f"k{i}", -i) for i in range(50))]
    df = spark.createDataFrame(rows, "key string, row long")
    got = skew.join_unique(df, spark.createDataFrame(lookup, "key string, value long"), ["key"])
    assert "LeftAnti" in got._jdf.queryExecution().toString()
    found = dict(lookup)
    assert Counter(map(tuple, got.collect())) == Counter((k, i, found[k]) for k, i in rows if k in found)
