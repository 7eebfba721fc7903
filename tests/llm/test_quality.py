import random
import re
from collections import Counter

import numpy as np

from rosterflow.llm import quality, quality_rules


def _text(rng, words, kind):
    """Made-up prose, or one of four sorts of made-up junk."""
    text = rng.choices(words, k=rng.randrange(60, 200))
    if kind == 1:
        return " | ".join(text)
    if kind == 2:
        return " ".join(w + rng.choice(["%%%", "&&&", "***"]) for w in text)
    if kind == 3:
        return "\n".join([" ".join(text[:12]).upper() + "!!"] * 12)
    if kind == 4:
        return " ".join(w for w in text[:9] for _ in range(20))
    return " ".join(w + rng.choice(["", "", "", ",", ".", ".\n"]) for w in text)


def _corpus(seed, n=700):
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeiourstn", k=rng.randrange(2, 8))) for _ in range(1500)]
    kinds = [rng.choice([1, 2, 3, 4]) if rng.random() < 0.2 else 0 for _ in range(n)]
    return [(i, _text(rng, words, k)) for i, k in enumerate(kinds)], kinds


def test_positive_unlabelled_scores_tell_junk_apart(spark):
    rows, kinds = _corpus(3)
    docs = spark.createDataFrame(rows + [(None, rows[0][1]), (7, rows[7][1]), (5000, None), (5001, " \n")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(not k), 0) for i, k in enumerate(kinds) if i % 2], "doc_id long, quality int, toxic int")
    got = quality.score_quality(docs.repartition(4), labels, ["doc_id"]).collect()
    assert len(got) == len(rows) + 4
    held = [(r.score >= 0.3, kinds[r.doc_id] == 0) for r in got if r.doc_id is not None and r.doc_id < 700 and not r.doc_id % 2]
    assert np.mean([a for a, good in held if good]) > 0.97 and np.mean([a for a, good in held if not good]) < 0.06
    assert all(r.score == 0 for r in got if r.doc_id in (5000, 5001))
    nothing = labels.limit(0)
    assert {r.score for r in quality.score_quality(docs, nothing, ["doc_id"]).collect()} == {0.0, 1.0}
    assert quality.score_quality(docs.limit(0), nothing, ["doc_id"]).collect() == []


def test_prior_estimate():
    rng = np.random.default_rng(2)
    for share in (0.3, 0.6, 0.9):
        good = rng.normal(3, 1, 5000)
        web = np.where(rng.random(5000) < share, rng.normal(3, 1, 5000), rng.normal(-2, 1, 5000))
        assert abs(quality.estimate_prior(good, web) - share) < 0.08


def _base(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_plain_rules_match_python(spark):
    rng = random.Random(9)
    texts = [None, "", " ", "a", "a b", "a b c", "a a a", "a a a a", "é\x0b日本 #$ x\n\n \n", "x\ny\nx\n x\nx", "\nq \r\nq \r\n"]
    texts += ["".join(rng.choices(["a", "b", "c ", " ", "\n", "\t", "|", "é ", "d d d "], k=rng.randrange(150))) for _ in range(200)]
    rows = list(enumerate(texts)) + [(None, "a b"), (4, "a b")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, target string")
    trusted = spark.createDataFrame([(1,), (12,), (None,)], "doc_id long")
    got = [tuple(r)[:7] for r in quality_rules.quality_rules(df, trusted).collect()]
    assert sorted(map(str, got)) == sorted(str((doc, *_base(text))) for doc, text in rows)
    assert quality_rules.quality_rules(df.limit(0), trusted).collect() == []


def test_log_ratio_keeps_prose_and_drops_junk(spark):
    rows, kinds = _corpus(5, 2500)  # large enough for junk to come again, which is what the ratio sees
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    trusted = spark.createDataFrame([(i,) for i, k in enumerate(kinds) if not k and i % 3 == 0], "doc_id long")
    got = quality_rules.quality_rules(docs, trusted)
    assert not [x for x in ("Python", "Arrow", "Pandas") if x in got._jdf.queryExecution().executedPlan().toString()]
    kept = {r.doc_id: r.kept for r in got.collect()}
    assert np.mean([kept[i] for i, k in enumerate(kinds) if not k]) > 0.99
    assert np.mean([kept[i] for i, k in enumerate(kinds) if k]) < 0.1


def test_target_is_counted_over_all_trusted_documents(spark):
    docs = spark.range(24_000).selectExpr("id as doc_id", "concat('w', id % 6000) as text")
    assert not any(quality_rules.log_ratios(docs, docs))  # the target is the corpus
