import random
import re
from collections import Counter, defaultdict

import pytest

from rosterflow.llm import collocations as C


def _brute(rows, max_words=3, min_count=10, most=2000):
    counts, out = defaultdict(Counter), []
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        around = Counter()
        for p, a in found.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    around[p[i:i + n]] = max(around[p[i:i + n]], a)
        kept = []
        for p, a in found.items():
            score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * around[p] < 50 * a:
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(kept)[:most])]
    return sorted(out)


def _rows(seed):
    """Made-up texts of few words in two languages, with fixed expressions and one very common pair."""
    rng = random.Random(seed)
    rows = []
    for i in range(240):
        words = rng.choices(["the", "of", "A", "b\x1c", "Éa", "éa", "x1", "(c)", "dog", "\x00"], k=rng.randrange(40))
        words += rng.choice([["New", "york", "city"], ["hot", "dog"], ["per", "se", "per", "se", "per"], []])
        text = "".join(w + rng.choice([" ", " ", "\t", "  ", ", ", ".", "\n", "!\r"]) for w in words)
        rows.append((rng.choice(["en", "fr", None]), text + " very common" * (i % 3)))
    return rows


def _got(spark, rows, **rules):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, size int, phrase string").repartition(5)
    return sorted(map(tuple, C.collocations(df, **rules).collect()))


@pytest.mark.parametrize("max_words, most, shard", [(3, 2000, 10**6), (3, 7, 50), (4, 2000, 300), (2, 2000, 300)])
def test_matches_plain_counting(spark, monkeypatch, max_words, most, shard):
    monkeypatch.setattr(C, "SHARD_WORDS", shard)
    monkeypatch.setattr(C, "SLICE_BYTES", shard)
    monkeypatch.setattr(C, "SLICE_PHRASES", shard)
    rows = _rows(shard + max_words)
    want = _brute(rows, max_words, most=most)
    assert len(want) > 10
    assert _got(spark, rows, max_words=max_words, most=most) == want


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 3_000_000_037, 3_000_000_077
    df = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    up = "cast(1000000 as decimal(7,0)) * (cast(a as decimal(16,0)) * cast(a as decimal(16,0)))"
    got = df.selectExpr(f"({up}) div (cast(l as decimal(16,0)) * cast(r as decimal(16,0)))").first()[0]
    assert got == 1_000_000 * a * a // (left * right)


def test_odd_rows(spark):
    rows = [("en", None), (None, ""), ("en", " \n\t"), *[("en", "a b")] * 10, ("en", "a " * 300_000)]
    assert _got(spark, rows) == _brute(rows)
    assert _got(spark, []) == [] and _got(spark, [("en", None)]) == []
