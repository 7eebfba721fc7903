import random
import re
from collections import defaultdict

import pytest

from rosterflow.llm import bloom
from rosterflow.llm import line_dedup as L

WHITE = " \t\n\x0b\x0c\r"


def _key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(WHITE))


def _brute(rows, min_chars, min_docs):
    holders = defaultdict(set)
    for doc, text in rows:
        if doc is not None:
            for line in (text or "").split("\n"):
                holders[_key(line)].add(doc)
    gone = {k: max(d) for k, d in holders.items() if len(k) >= min_chars and len(d) >= min_docs}
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or gone.get(_key(x), doc) == doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def _rows(seed):
    """Made-up texts from a stock of short and long lines, some with other case and white space; one is very common."""
    rng = random.Random(seed)
    stock = ["".join(rng.choices("abcÄé ", k=rng.choice([3, 9, 10, 11, 60]))) for _ in range(120)]
    rows = []
    for doc in range(300):
        lines = [rng.choice([str, str.title, lambda x: f" {x}\t"])(rng.choice(stock)) for _ in range(rng.randrange(6))]
        rows.append((doc, "\n".join(lines + ["the notice on a third of all pages"] * (doc % 3 == 0))))
    return rows


def _got(spark, rows, *rules):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, line string, lines int").repartition(4)
    return sorted(map(tuple, L.drop_repeated_lines(df, *rules).collect()), key=str)


@pytest.mark.parametrize("share, filter_bytes", [(1_000_000, 64 << 20), (30, 64 << 20), (1_000_000, 1)])
def test_matches_plain_counting(spark, monkeypatch, share, filter_bytes):
    monkeypatch.setattr(bloom, "HASHES_PER_SLICE", share)
    monkeypatch.setattr(bloom, "MAX_BYTES", filter_bytes)
    monkeypatch.setattr(L, "OUT_LINES", 100)
    rows = _rows(share)
    assert _got(spark, rows, 10, 5) == _brute(rows, 10, 5)


def test_odd_rows(spark):
    long = "x" * 50
    rows = [(1, None), (2, ""), (3, f"{long}\n{long}"), (3, f"{long}\n{long}"), (4, long.upper()), (5, f"\n {long} \n"),
            (None, long), (None, None), (6, "word " * 40_000 + "\n" + long), (7, "\n\n")]
    assert _got(spark, rows, 40, 4) == _brute(rows, 40, 4)
    assert _got(spark, rows, 40, 5) == _brute(rows, 40, 5)
    assert _got(spark, [], 40, 5) == []


def test_single_lines_are_mostly_not_shuffled(spark, tmp_path):
    rows = [(i, f"line number {i} that no other document has at all\n{'shared ' * 9}") for i in range(5000)]
    L.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 40, 5, str(tmp_path)).collect()
    assert 5000 <= spark.read.parquet(f"{tmp_path}/suspects").count() < 5250
