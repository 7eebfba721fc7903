import random

import numpy as np
import pytest

from rosterflow.llm import toxicity
from rosterflow.llm.text_hash import WordHasher


def _corpus(n, seed):
    """Made-up words; toxic texts have one of a few invented stems with any ending somewhere."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeiourstn", k=rng.randrange(2, 7))) for _ in range(3000)]
    rows, labels = [], []
    for i in range(n):
        text, toxic = rng.choices(words, k=rng.randrange(5, 150)), int(rng.random() < 0.25)
        for _ in range(2 * toxic):
            text[rng.randrange(len(text))] = rng.choice(["zork", "blarg", "qwix"]) + rng.choice(["", "el", "ing", "o"])
        rows.append((i, " ".join(text), rng.choice(["en", "fr", None])))
        labels.append((i, 1, toxic))
    return rows, labels


@pytest.fixture(scope="module")
def scored(spark):
    rows, labels = _corpus(900, 1)
    odd = [(None, rows[0][1], None), (5, rows[5][1], rows[5][2]), (2000, None, "en"), (2001, "", None),
           (2002, "word " * 300_000 + "zorkel blarg", "en")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "doc_id long, text string, lang string, score double")
    learned = spark.createDataFrame([x for x in labels if x[0] % 3] + [(9999, 1, None)], "doc_id long, quality int, toxic int")
    return docs, dict((x[0], x[2]) for x in labels), toxicity.score_toxicity(docs.repartition(4), learned, ["doc_id"]).collect()


def test_held_out_texts(scored):
    _, truth, rows = scored
    held = [(r.score >= 0.7, truth[r.doc_id]) for r in rows if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3 == 0]
    hits = sum(a and b for a, b in held)
    assert hits >= 0.9 * sum(b for _, b in held) and hits >= 0.9 * sum(a for a, _ in held)


def test_every_row_has_a_score(scored):
    docs, _, rows = scored
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    by_id = {}
    for r in rows:
        by_id.setdefault(r.doc_id, []).append(r)
    assert len({r.score for r in by_id[5]}) == 1 and len(by_id[5]) == 2
    assert not by_id[2000][0].toxic and not by_id[2001][0].toxic
    assert by_id[2002][0].toxic, "the end of a long text counts"


def test_long_texts_in_pieces_score_the_same(monkeypatch):
    import pyarrow as pa

    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(["a", "b", "cc", "dd", "e"], n)) for n in (0, 1, 2, 300, 7, 0, 90)]
    ids, at = toxicity.word_buckets(pa.array(texts), WordHasher(stems=toxicity.STEMS))
    net = toxicity.TextFilters(3)
    want = []
    for a, b in zip(at, at[1:]):  # plainly, one text and one place at a time
        x = net.embedding[ids[:, a:b]].sum(0)
        peaks = [[max([0] + [sum(x[i + j] @ f[j][:, c] for j in range(w) if i + j < b - a) + bias[c]
                             for i in range(b - a)]) for c in range(toxicity.FILTERS)]
                 for w, f, bias in zip(toxicity.WIDTHS, net.filters, net.bias)]
        want.append(np.concatenate(peaks) @ net.out + net.shift[0])
    for size in (100_000, 11, 3):
        monkeypatch.setattr(toxicity, "PIECE_WORDS", size)
        assert np.allclose(net.logits(ids, at), want, atol=1e-4)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b", "en"), (2, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [(r.score, r.toxic) for r in toxicity.score_toxicity(docs, labels, ["doc_id"]).collect()] == [(0.0, False)] * 2
    assert toxicity.score_toxicity(docs.limit(0), labels, ["doc_id"]).collect() == []


def test_every_labelled_text_is_learned_from(spark, monkeypatch):
    """Copies of the network are trained on all shards, and each text counts once."""
    rows, labels = _corpus(700, 2)
    seen, learn = [], toxicity._summed
    monkeypatch.setattr(toxicity, "SHARD_TEXTS", 100)
    monkeypatch.setattr(toxicity, "_summed", lambda *args: seen.append(learn(*args)) or seen[-1])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    scored = toxicity.score_toxicity(docs, known, ["doc_id"]).collect()
    held = docs.where("pmod(xxhash64(doc_id, 1), 5) = 0").count()
    assert seen[0][-1].sum() == 700 - held and seen[0][-1][1] > 0
    truth = {x[0]: x[2] for x in labels}
    assert sum((r.score >= 0.7) == truth[r.doc_id] for r in scored) >= 0.95 * 700


def test_labelled_texts_meet_their_labels_in_whole_shards(spark):
    from pyspark.sql import functions as F

    from rosterflow.llm.training_rows import labelled_texts

    rows = [(i, f"text {i}", "en") for i in range(300)] + [(4, "text 4", "en"), (5, None, None), (None, "x", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    labels = [(i, i % 2) for i in range(200)] + [(7, 0), (8, None), (9, 1), (999, 1), (None, 1)]
    got = labelled_texts(docs, spark.createDataFrame(labels, "doc_id long, toxic int"), "toxic", 20)
    got = got.withColumn("partition", F.spark_partition_id()).collect()
    known = {x for x in labels if None not in x}
    want = [(i, text, lang, y) for i, text, lang in rows for j, y in known if i == j]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.text, r.lang, r.label)) for r in got)
    places = {(r.shard, r.partition) for r in got}
    assert len(places) == len({shard for shard, _ in places}) == 11
