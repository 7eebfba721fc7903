"""Quality scores by positive-unlabelled learning.

Only trusted good texts and unlabelled web text are learned from. A small network is trained on the
non-negative unbiased risk: the risk of calling unlabelled text good, less the part of it that the good
texts among it cause, and never below zero. That needs the share of good texts in web text, which is
estimated first: no kind of text can be more frequent among the good ones than their share allows.

A text is described by what its bytes and words look like as a whole: the shares of letters, digits,
capitals, symbols and breaks, word lengths, and how often words and word pairs come again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.text_hash import BASE, PIECE, U64, WordHasher, mix, utf8
from rosterflow.llm.training_rows import fold

SLICE_ROWS = 500
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\v\f", "\n", ".,;:'\"()-", "!?"]
HIDDEN = 16


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, len(KINDS), np.uint8)       # other ASCII symbols
    kinds[128:] = 0                                  # letters beyond ASCII, for the most part
    for i, letters in enumerate(KINDS):
        kinds[list(letters.encode())] = i
    return kinds


def describe(column: pa.Array, hasher: WordHasher) -> np.ndarray:
    """One row of features for each text; null and empty texts have zeros."""
    data, offsets = utf8(column)
    words, _, at = hasher.words(column)
    kinds, n = _byte_kinds(), len(KINDS) + 1
    out = np.zeros((len(column), n + 6))
    for i in range(len(column)):
        a, b = offsets[i], offsets[i + 1]
        own = words[at[i]:at[i + 1]]
        if not len(own):
            continue
        for start in range(a, b, PIECE):
            out[i, :n] += np.bincount(kinds[data[start:min(start + PIECE, b)]], minlength=n)
        out[i, :n] = np.sqrt(out[i, :n] / (b - a))
        pairs = mix(own[:-1] * U64(BASE) + own[1:])
        counts = np.unique(own, return_counts=True)[1]
        out[i, n:] = (np.log1p(len(own)) / 10, min((b - a) / len(own), 40) / 10, len(counts) / len(own),
                      counts.max() / len(own), (own[1:] == own[:-1]).mean() if len(own) > 1 else 0,
                      len(np.unique(pairs)) / len(pairs) if len(pairs) else 1)
    return out


class RiskNet:
    """One hidden layer on standardised features, trained with Adam on the non-negative PU risk."""

    def __init__(self, prior: float | None = None):
        self.prior = prior

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self._forward((x - self.mean) / self.scale)[1]

    def _forward(self, x):
        hidden = np.tanh(x @ self.params[0] + self.params[1])
        return hidden, hidden @ self.params[2] + self.params[3][0]

    def fit(self, good: np.ndarray, web: np.ndarray, steps: int = 3000, batch: int = 256, rate: float = 0.005) -> RiskNet:
        """Without a prior, good texts are just told from web text."""
        rng = np.random.default_rng(0)
        self.mean, self.scale = web.mean(0), web.std(0) + 0.02
        good, web = (good - self.mean) / self.scale, (web - self.mean) / self.scale
        self.params = [rng.normal(0, 0.3, (good.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
        means, squares = [np.zeros_like(p) for p in self.params], [np.zeros_like(p) for p in self.params]
        for step in range(1, steps + 1):
            x = np.concatenate([good[rng.integers(0, len(good), batch)], web[rng.integers(0, len(web), batch)]])
            hidden, z = self._forward(x)
            back = self._pull(1 / (1 + np.exp(-np.clip(z, -30, 30))), z, batch)
            inner = np.outer(back, self.params[2]) * (1 - hidden * hidden)
            grads = [x.T @ inner, inner.sum(0), hidden.T @ back, np.array([back.sum()])]
            for p, g, m, v in zip(self.params, grads, means, squares):
                g = g + 1e-4 * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def _pull(self, p: np.ndarray, z: np.ndarray, batch: int) -> np.ndarray:
        """The risk's derivative by each output, for the good rows and then the web rows."""
        if self.prior is None:
            return np.concatenate([p[:batch] - 1, p[batch:]]) / batch
        cost = np.logaddexp(0, z)  # of calling a row bad that is good to the network
        bad_risk = cost[batch:].mean() - self.prior * cost[:batch].mean()
        unlabelled = np.concatenate([-self.prior * p[:batch], p[batch:]]) / batch
        if bad_risk < 0:  # it can't be: undo the overfit instead of going on
            return -unlabelled
        return unlabelled + np.concatenate([self.prior * (p[:batch] - 1), np.zeros(batch)]) / batch


def estimate_prior(good: np.ndarray, web: np.ndarray) -> float:
    """The share of good texts in web text: the smallest ratio of web to good texts above any score.

    ``good`` and ``web`` are scores that tell the two apart. Both counts get a margin for chance.
    """
    cuts = np.quantile(good, np.linspace(0, 0.9, 91))
    above_good = np.array([(good >= c).mean() for c in cuts])
    above_web = np.array([(web >= c).mean() for c in cuts])
    margin = np.sqrt(above_web * (1 - above_web) / len(web)) + np.sqrt(above_good * (1 - above_good) / len(good))
    return float(np.clip(((above_web + margin) / above_good).min(), 0.05, 0.98))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(lower=False)
    for batch in batches:
        for i in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(i, SLICE_ROWS)
            yield pa.RecordBatch.from_arrays([pa.array(list(describe(part.column("text"), hasher)), pa.list_(pa.float64())),
                                              part.column("good")], ["features", "good"])


def learn(docs: DataFrame, labels: DataFrame, per_kind: int) -> RiskNet | None:
    """Fit on at most ``per_kind`` trusted texts and as many of all texts, both in hash order."""
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    trusted = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    chosen = None
    for kind, rows in ((True, trusted), (False, ids)):
        some = rows.orderBy(F.xxhash64("doc_id", F.lit(kind)), "doc_id").limit(per_kind).withColumn("good", F.lit(kind))
        chosen = some if chosen is None else chosen.union(some)
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
            .select("text", "good").mapInArrow(_features, "features array<double>, good boolean").toArrow())
    if not rows.num_rows:
        return None
    x, good = np.array(rows.column("features").to_pylist()), rows.column("good").to_numpy()
    order = np.lexsort([*x.T, good])  # the same whatever order the rows came in
    x, good = x[order], good[order]
    if good.all() or not good.any():
        return None
    first = RiskNet().fit(x[good], x[~good], steps=1000)
    return RiskNet(estimate_prior(first.logits(x[good]), first.logits(x[~good]))).fit(x[good], x[~good])


def _scores(net: RiskNet | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=False)
        for batch in batches:
            kept = [c for c in batch.schema.names if c != "_text"]
            score = [np.zeros(0)]
            for i in range(0, batch.num_rows, SLICE_ROWS):
                x = describe(batch.column("_text").slice(i, SLICE_ROWS), hasher)
                own = 1 / (1 + np.exp(-np.clip(net.logits(x), -30, 30))) if net else np.ones(len(x))
                score.append(np.where(x.any(1), own, 0.0))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(np.concatenate(score))],
                                             [*kept, "score"])
    return run


def score_quality(docs: DataFrame, labels: DataFrame, keep: list[str], per_kind: int = 5000) -> DataFrame:
    """Add a quality ``score`` (0 to 1) to the columns ``keep`` of ``docs`` (doc_id, text).

    Learns from ``labels`` (doc_id, quality) with quality 1 and from unlabelled rows of ``docs``. Texts
    without a word score 0. Without trusted texts all others score 1. Repeated rows are kept.
    """
    net = learn(docs, labels, per_kind)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(_scores(net), f"{kinds}, score double")


def trusted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled rows to learn quality from; a fifth of all ids is kept for tests."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where(fold("doc_id", 5) != 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with those whose labels are never learned from marked ``held_out``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (score_quality(docs, trusted_labels(spark, data_dir), ["doc_id"])
            .select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))
