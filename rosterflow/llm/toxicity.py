"""Toxicity scores by a convolutional text classifier, trained in numpy on all labelled texts.

A word's vector is the sum of the hashed embeddings of the word and of its first bytes, so inflected
and compound forms share what is learned. Filters of several widths run over the words of the whole
text, and the strongest answer of each filter decides. Scores come from the text alone.

The labelled texts are dealt into shards. In each round every shard trains a copy of the network for some epochs, and the
copies are averaged; only the network passes through the driver. Thresholds are then chosen for each
language on the labelled texts kept out of training, a fifth of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.text_hash import U64, WordHasher
from rosterflow.llm.training_rows import fold, labelled_texts
from rosterflow.session import new_work_dir

STEMS = (4, 6)
BUCKET_BITS = 15
WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 12
PIECE_WORDS = 100_000
SLICE_ROWS = 500
LEAST_TEXTS = 3
LEAST_HELD = 10
ROUNDS = 4
EPOCHS = 3
SHARD_TEXTS = 10_000
BLOCK_ROWS = 512
LOGIT_STEPS = 256


def word_buckets(column: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word (one line for the word, one for each stem) and the words' ranges."""
    words, stems, at = hasher.words(column)
    return (np.concatenate([words[None], stems]) >> U64(64 - BUCKET_BITS)).astype(np.int32), at


class TextFilters:
    """The network: embeddings, filters of each width and a logistic output.

    All of them are views of ``values``, whose rows are the embeddings and then the other parameters.
    """

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = [*((w, SIZE, FILTERS) for w in WIDTHS), (len(WIDTHS), FILTERS), (len(WIDTHS) * FILTERS,), (1,)]
        sizes = [int(np.prod(x)) for x in shapes]
        self.values = np.zeros(((1 << BUCKET_BITS) - -sum(sizes) // SIZE, SIZE), np.float32)
        self.embedding = self.values[:1 << BUCKET_BITS]
        rest = np.split(self.values[1 << BUCKET_BITS:].reshape(-1), np.cumsum(sizes))
        *self.filters, self.bias, self.out, self.shift = (x.reshape(shape) for x, shape in zip(rest, shapes))
        self.embedding[:] = rng.normal(0, 0.1, self.embedding.shape)
        for f in self.filters:
            f[:] = rng.normal(0, 0.5, f.shape)
        self.out[:] = rng.normal(0, 0.5, self.out.shape)

    def __reduce__(self):
        return _network, (self.values,)

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, seen: np.ndarray, squares: TextFilters,
              rng: np.random.Generator, batch: int = 32, rate: float = 0.05) -> np.ndarray:
        """One pass of Adagrad on the logistic loss; only the place where a filter answers most gets its
        gradient. ``squares`` has the sums of squared gradients. Returns how often each row of ``values`` was learned."""
        uses = np.zeros(len(self.values), np.float32)
        params = [*self.filters, self.bias, self.out, self.shift]
        sums = [*squares.filters, squares.bias, squares.out, squares.shift]
        texts = [(t, y) for t, y in zip(texts, labels) if t.shape[1]]
        for rows in np.split(order := rng.permutation(len(texts)), range(batch, len(order), batch)):
            if not len(rows):
                continue
            grads, touched, pulls = self._gradients([texts[r][0] for r in rows], np.array([texts[r][1] for r in rows]))
            order = np.argsort(touched, kind="stable")
            used, first = np.unique(touched[order], return_index=True)
            own = np.add.reduceat(pulls[order], first, axis=0)
            own[~seen[used]] = 0
            squares.embedding[used] += own * own
            self.embedding[used] -= rate * own / np.sqrt(squares.embedding[used])
            uses[used] += 1
            for p, g, s in zip(params, grads, sums):
                s += g * g
                p -= rate * g / np.sqrt(s)
            uses[1 << BUCKET_BITS:] += 1
        return uses

    def _gradients(self, texts: list[np.ndarray], labels: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Gradients of the filters, bias, output and shift, then embedding rows with a gradient for each (some repeat)."""
        gap = max(WIDTHS) - 1  # zeros after each text, so that no filter sees the next one
        sizes = np.array([t.shape[1] for t in texts])
        opens = np.cumsum(sizes + gap) - sizes - gap
        ends, words = opens + sizes, sizes.sum()
        owner = np.repeat(np.arange(len(texts)), sizes)
        spots = np.arange(words) + owner * gap
        ids = np.zeros((len(texts[0]), words + gap * (len(texts) + 1)), np.int32)
        ids[:, spots] = np.concatenate(texts, 1)
        x = np.zeros((ids.shape[1], SIZE), np.float32)
        x[spots] = self.embedding[ids[:, spots]].sum(0)
        z = np.concatenate([sum(x[j:j + len(x) - gap] @ f[j] for j in range(w)) + b
                            for w, f, b in zip(WIDTHS, self.filters, self.bias)], 1)[spots]
        peak = np.maximum.reduceat(z, np.cumsum(sizes) - sizes)
        row, column = np.nonzero(z == peak[owner])
        _, first = np.unique(owner[row] * z.shape[1] + column, return_index=True)
        places = spots[row[first]].reshape(len(texts), len(WIDTHS), FILTERS)
        pooled = np.maximum(peak, 0)
        wrong = (1 / (1 + np.exp(-np.clip(pooled @ self.out + self.shift[0], -30, 30))) - labels).astype(np.float32)
        back = (wrong[:, None] * self.out * (peak > 0)).reshape(len(texts), len(WIDTHS), FILTERS)
        grads, touched, pulls = [np.zeros_like(f) for f in self.filters], [], []
        for k, w in enumerate(WIDTHS):
            for j in range(w):
                at = places[:, k] + j
                grads[k][j] = np.einsum("tfs,tf->sf", x[at], back[:, k])
                inside = at < ends[:, None]
                pull = (self.filters[k][j].T * back[:, k, :, None])[inside]
                for line in ids:
                    touched.append(line[at[inside]])
                    pulls.append(pull)
        return [*grads, back.sum(0), wrong @ pooled, wrong.sum(keepdims=True)], np.concatenate(touched), np.concatenate(pulls)

    def start_from_counts(self, counts: np.ndarray, all_texts: np.ndarray) -> np.ndarray:
        """Words of fewer than ``LEAST_TEXTS`` texts get no vector, so single texts aren't learned by
        heart. For the others one component starts as the log-ratio of toxic to other texts with the
        word, and the first filter looks at it. Returns which words are learned."""
        rate = np.log(counts + 0.5) - np.log(np.maximum(all_texts, 1) + 1)
        seen = counts.sum(1) >= LEAST_TEXTS
        self.embedding[:, 0] = np.clip(rate[:, 1] - rate[:, 0], -1, 6) / 4
        self.embedding[~seen] = 0
        self.filters[0][0, 0, 0], self.out[0] = 1, 2
        return seen

    def logits(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """One value for each text; ``at`` has the texts' word ranges. Long texts go piece by piece."""
        pooled = np.zeros((len(at) - 1, len(self.out)), np.float32)
        table = np.concatenate([f[j] for f in self.filters for j in range(len(f))], 1)
        table = self.embedding @ table
        more = max(WIDTHS) - 1
        for start in range(int(at[0]), int(at[-1]), PIECE_WORDS):
            stop = min(start + PIECE_WORDS, int(at[-1]))
            own = ids[:, start:min(stop + more, ids.shape[1])]
            x = table[own[0]]
            for line in own[1:]:
                x += table[line]
            x = np.concatenate([x, np.zeros((more, x.shape[1]), np.float32)])
            texts = np.arange(np.searchsorted(at, start, "right") - 1, np.searchsorted(at, stop, "left"))
            texts = texts[at[texts + 1] > np.maximum(at[texts], start)]
            opens = np.maximum(at[texts], start) - start
            left = np.repeat(at[texts + 1], np.diff(np.append(opens, stop - start))) - np.arange(start, stop)
            column = 0
            for k, w in enumerate(WIDTHS):
                z = np.repeat(self.bias[k][None], stop - start, 0)
                for j in range(w):
                    part = x[j:j + stop - start, column:column + FILTERS]
                    z += part if j == 0 else part * (left > j)[:, None]
                    column += FILTERS
                peak = np.maximum.reduceat(z, opens)
                into = slice(k * FILTERS, (k + 1) * FILTERS)
                pooled[texts, into] = np.maximum(pooled[texts, into], peak)
        return pooled @ self.out + self.shift[0]


def _network(values: np.ndarray) -> TextFilters:
    net = TextFilters()
    net.values[:] = values
    return net


def best_cut(values: np.ndarray, toxic: np.ndarray, others: np.ndarray) -> float:
    """Where F1 is best, halfway between two of the ``values``, which have so many toxic and other texts."""
    order = np.argsort(-values, kind="stable")
    own, hits = values[order], np.cumsum(toxic[order])
    i = int((2 * hits / (hits + np.cumsum(others[order]) + toxic.sum())).argmax())
    return float(own[i] + own[min(i + 1, len(own) - 1)]) / 2


def _bucket_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(stems=STEMS)
    for batch in batches:
        for i in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(i, SLICE_ROWS)
            ids, at = word_buckets(part.column("text"), hasher)
            own = [ids[:, a:b].astype(np.uint16).tobytes() for a, b in pairwise(at)]
            kept = ["shard", "lang", "label", "held"]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(own, pa.binary())], [*kept, "ids"])


def _texts(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint16).reshape(1 + len(STEMS), -1) for x in column]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple[list[np.ndarray], np.ndarray]]]]:
    """Each shard's number with its (texts, labels), a batch at a time."""
    def pieces():
        for batch in batches:
            shard, labels = batch.column("shard").to_numpy(), batch.column("label").to_numpy()
            for a, b in pairwise([0, *(np.flatnonzero(np.diff(shard)) + 1), len(shard)]):
                if b > a:
                    yield int(shard[a]), _texts(batch.column("ids").slice(a, b - a)), labels[a:b]
    for shard, own in groupby(pieces(), key=lambda piece: piece[0]):
        yield shard, (piece[1:] for piece in own)


def _summed(rows: DataFrame, of_shard: Callable) -> np.ndarray:
    """The sum over all shards of the matrix that ``of_shard`` makes of one, added up block by block."""
    def run(batches):
        for shard, pieces in _shards(batches):
            matrix = of_shard(shard, pieces)
            blocks = [matrix[i:i + BLOCK_ROWS].astype(np.float32).tobytes() for i in range(0, len(matrix), BLOCK_ROWS)]
            yield pa.RecordBatch.from_pydict({"block": pa.array(range(len(blocks)), pa.int32()),
                                              "shard": pa.array([shard] * len(blocks), pa.int32()),
                                              "width": pa.array([matrix.shape[1]] * len(blocks), pa.int32()), "part": blocks})

    def add(table: pa.Table) -> pa.Table:
        total = 0
        for part in table.sort_by("shard").column("part"):  # in one order, so that a rerun gives the same sums
            total = total + np.frombuffer(part.as_buffer(), np.float32).astype(float)
        return table.select(["block", "width"]).slice(0, 1).append_column("total", pa.array([total.tobytes()], pa.binary()))

    parts = rows.select("shard", "ids", "label").mapInArrow(run, "block int, shard int, width int, part binary")
    sums = parts.groupBy("block").applyInArrow(add, "block int, width int, total binary").toArrow().sort_by("block")
    if not sums.num_rows:
        return np.zeros((0, 1))
    return np.concatenate([np.frombuffer(x.as_buffer()) for x in sums.column("total")]).reshape(-1, sums.column("width")[0].as_py())


def _word_counts(shard: int, pieces) -> np.ndarray:
    """Other and toxic texts with each word; the last row counts all texts."""
    counts = np.zeros(((1 << BUCKET_BITS) + 1, 2))
    for texts, labels in pieces:
        for ids, y in zip(texts, labels):
            counts[np.unique(ids), y] += 1
            counts[-1, y] += 1
    return counts


def _round(net: TextFilters, squares: TextFilters, seen: np.ndarray, number: int):
    """Train a copy on one shard; its values and squares come weighted by how often they were learned."""
    def run(shard: int, pieces) -> np.ndarray:
        own, sums, rng = _network(net.values), _network(squares.values), np.random.default_rng((number, shard))
        uses = sum(own.learn(texts, labels, seen, sums, rng) for texts, labels in pieces for _ in range(EPOCHS))[:, None]
        return np.concatenate([own.values * uses, sums.values * uses, uses], 1)
    return run


def _logit_counts(rows: DataFrame, net: TextFilters) -> DataFrame:
    """Toxic and other texts of each language at each logit, in steps of 1 / ``LOGIT_STEPS``."""
    def run(batches):
        for batch in batches:
            texts = _texts(batch.column("ids"))
            steps = [np.zeros(0)]
            for i in range(0, len(texts), SLICE_ROWS):
                own = texts[i:i + SLICE_ROWS]
                at = np.concatenate([[0], np.cumsum([t.shape[1] for t in own])])
                steps.append(np.round(np.clip(net.logits(np.concatenate(own, 1), at).astype(float), -30, 30) * LOGIT_STEPS))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(np.concatenate(steps).astype(np.int32)),
                                              batch.column("label")], ["lang", "step", "label"])
    return (rows.select("ids", "lang", "label").mapInArrow(run, "lang string, step int, label int").groupBy("lang", "step")
            .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("others")))


def train(rows: DataFrame, least_positives: int = 20) -> tuple[TextFilters | None, dict[str | None, float]]:
    """Fit on all ``rows`` (shard, doc_id, text, lang, label), whose shards are each whole in one partition. A fifth of the rows
    is kept to move the scores so that 0.7 is the best cut over all languages, and to set the threshold of each language with enough toxic rows; under None
    is the one for all others. Without rows of both labels there is no network, and nothing counts as toxic."""
    spark, work = rows.sparkSession, new_work_dir(rows.sparkSession, "toxicity")
    place = F.xxhash64("doc_id")
    dealt = rows.select("shard", "lang", "label", "text", place.alias("place"),
                        (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0).alias("held"))
    (dealt.sortWithinPartitions("shard", "place", F.xxhash64("text"), "label")
     .mapInArrow(_bucket_rows, "shard int, lang string, label int, held boolean, ids binary").write.parquet(f"{work}/shards"))
    known = spark.read.parquet(f"{work}/shards")
    learned, held = known.where(~F.col("held")), known.where("held")
    counts = _summed(learned, _word_counts)
    if not len(counts) or not counts[-1].all():
        return None, {None: 0.7}
    net, squares = TextFilters(), _network(np.float32(0.01))
    seen = net.start_from_counts(counts[:-1], counts[-1])
    for number in range(ROUNDS):
        sums = _summed(learned, _round(net, squares, seen, number))
        used = sums[:, -1] > 0
        means = sums[used, :-1] / sums[used, -1:]
        net.values[used], squares.values[used] = means[:, :SIZE], means[:, SIZE:]
    if held.where("label = 1").count() < LEAST_HELD:  # too few to go by: take the cut halfway between all known rows
        held = known
    _logit_counts(held, net).write.parquet(f"{work}/logits")
    found = spark.read.parquet(f"{work}/logits")

    def columns(df: DataFrame) -> list[np.ndarray]:
        got = df.select("step", "toxic", "others").toArrow()
        return [got.column(c).to_numpy().astype(float) for c in got.column_names]

    steps, toxic, others = columns(found.groupBy("step").agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others")))
    move = np.log(0.7 / 0.3) - best_cut(steps / LOGIT_STEPS, toxic, others)
    net.shift += np.float32(move)
    thresholds = {None: 0.7}
    for row in found.where("lang != ''").groupBy("lang").agg(F.sum("toxic").alias("n")).where(F.col("n") >= least_positives).collect():
        steps, toxic, others = columns(found.where(F.col("lang") == row["lang"]))
        scores = 1 / (1 + np.exp(-np.clip(steps / LOGIT_STEPS + move, -30, 30)))
        thresholds[row["lang"]] = float(np.clip(best_cut(scores, toxic, others), 0.3, 0.9))
    return net, thresholds


def _scores(net: TextFilters | None, thresholds: dict[str | None, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(stems=STEMS)
        for batch in batches:
            out = [np.zeros(0)]
            for i in range(0, batch.num_rows, SLICE_ROWS):
                ids, at = word_buckets(batch.column("_text").slice(i, SLICE_ROWS), hasher)
                out.append(1 / (1 + np.exp(-np.clip(net.logits(ids, at).astype(float), -30, 30))) if net
                           else np.zeros(len(at) - 1))
            score = np.concatenate(out)
            limit = np.array([thresholds.get(x, thresholds[None]) for x in batch.column("_lang").to_pylist()], float)
            kept = [c for c in batch.schema.names if c not in ("_text", "_lang")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(score), pa.array(limit), pa.array(score >= limit)],
                [*kept, "score", "threshold", "toxic"])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, lang), learning from ``labels`` (doc_id, toxic).

    Returns the columns ``keep`` of ``docs``, score (0 to 1), threshold (of the row's language) and toxic
    (score at least the threshold). All labelled rows are learned from.
    Null and empty texts get the score of a text in which no filter answers. Repeated rows are kept.
    """
    net, thresholds = train(labelled_texts(docs, labels, "toxic", SHARD_TEXTS))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return (docs.select(*keep, F.col("text").alias("_text"), F.col("lang").alias("_lang"))
            .mapInArrow(_scores(net, thresholds), f"{kinds}, score double, threshold double, toxic boolean"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled rows to learn toxicity from; a third of all ids is kept for tests."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where(fold("doc_id", 3) != 1)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with those never learned from marked ``held_out``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_toxicity(docs, training_labels(spark, data_dir), ["doc_id"])
    return scored.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "threshold", "toxic")
