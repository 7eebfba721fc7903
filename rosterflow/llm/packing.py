"""Best-fit packing of tokenized documents into training sequences.

How many sequences are needed depends only on how many pieces there are of each length, so the plan is
made from that histogram, which is no larger than a sequence is long. The configuration linear
program asks how often to use each way of filling a sequence. It is solved by multiplicative weights:
every length has a weight, a knapsack dynamic program finds the filling of greatest weight, and
lengths that the fillings cover well lose weight. The fractional solution is rounded down, and what
is left over is packed best-fit, longest first. Plans are made of runs of equal sequences, so the
work doesn't grow with the number of documents.

Pieces then find their place by their rank among pieces of the same length, which is counted per
task and added up, so no length is gathered in one task.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.word_tokens import spaceless_words, worker_tokens
from rosterflow.session import new_work_dir

ROUNDS = 60
Filling = tuple[tuple[int, int], ...]  # (length, how often), longest first


def heaviest_filling(lengths: np.ndarray, weights: np.ndarray, counts: np.ndarray, capacity: int) -> Counter:
    """Knapsack by dynamic programming over the room used; no length is used more often than it occurs."""
    best = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    ends = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := ends[room]:
            values = best[room - lengths[:n]] + weights[:n]
            i = int(values.argmax())
            if values[i] > best[room]:
                best[room], last[room] = values[i], i
    out, room = Counter(), capacity
    while room > 0:
        i = last[room]
        if i < 0:
            room -= 1
        elif out[int(lengths[i])] < counts[i]:
            out[int(lengths[i])] += 1
            room -= int(lengths[i])
        else:  # used up: fill the room with the longest that fits and is left
            fits = [j for j in range(ends[room]) if out[int(lengths[j])] < counts[j]]
            if not fits:
                break
            out[int(lengths[fits[-1]])] += 1
            room -= int(lengths[fits[-1]])
    return +out


def fractional_plan(left: dict[int, int], capacity: int, rounds: int) -> dict[Filling, float]:
    """How often to use each filling so that every length is covered about as often as it occurs."""
    lengths = np.array(sorted(left))
    counts = np.array([left[x] for x in lengths.tolist()], float)
    place = {x: i for i, x in enumerate(lengths.tolist())}
    covered, used = np.zeros(len(lengths)), defaultdict(float)
    need = max(1.0, float((lengths * counts).sum()) / capacity)
    for turn in range(rounds):
        # A length's weight is its share of a sequence, times a factor that falls as it gets covered.
        ahead = covered / counts - turn / rounds
        weights = lengths / capacity * np.exp(-np.clip(ahead * rounds / 10, -8, 8))
        filling = heaviest_filling(lengths, weights, counts, capacity)
        step = need / rounds
        used[tuple(sorted(filling.items(), reverse=True))] += step
        for length, times in filling.items():
            covered[place[length]] += step * times
    return used


def best_fit(left: dict[int, int], capacity: int) -> Counter:
    """Best-fit decreasing, for runs of equal pieces and equal sequences at a time."""
    open_by_room: dict[int, Counter] = defaultdict(Counter)
    for length in sorted(left, reverse=True):
        todo = left[length]
        while todo:
            room = min((r for r, x in open_by_room.items() if r >= length and x), default=None)
            if room is None:
                filling, many = (), -(-todo // (capacity // length))
                room = capacity
            else:
                filling, many = next(iter(open_by_room[room].items()))
            times = min(room // length, todo)
            many = min(many, todo // times)
            if room != capacity or filling:
                open_by_room[room][filling] -= many
                open_by_room[room] += Counter()
            open_by_room[room - length * times][(*filling, (length, times))] += many
            todo -= many * times
    return sum(open_by_room.values(), Counter())


def packing_plan(histogram: dict[int, int], capacity: int, rounds: int = ROUNDS) -> list[tuple[Filling, int]]:
    """Fillings and how many sequences use each, so that all pieces of the histogram have a place."""
    left = Counter({k: v for k, v in histogram.items() if v})
    plan: Counter = Counter()
    if len(left) > 1:
        solution = fractional_plan(left, capacity, rounds)
        for filling, times in sorted(solution.items(), key=lambda x: (-sum(a * b for a, b in x[0]), -x[1], x[0])):
            if whole := min([int(times)] + [left[a] // b for a, b in filling]):
                plan[filling] += whole
                left.subtract({a: b * whole for a, b in filling})
    return sorted((plan + best_fit(+left, capacity)).items())


def _pieces(tokenizer: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, nth, encoder = TaskContext.get().partitionId(), Counter(), worker_tokens(tokenizer, spaceless_words, lower=True)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc, piece, at // 4, length, zlib.crc32(own), part, nth[length]))
                    nth[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                zip(*rows) if rows else [()] * 7, [pa.int64(), pa.int32()] + [pa.int64()] * 5)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])
    return run


def _places(plan: list[tuple[Filling, int]]):
    """Adds (sequence_id, offset) to rows with a length and a rank among the pieces of that length."""
    slots, first = defaultdict(list), 0
    for filling, many in plan:
        at = 0
        for length, times in filling:
            slots[length].append((many * times, first, times, at))
            at += length * times
        first += many
    tables = {k: np.array(v, np.int64) for k, v in slots.items()}
    ends = {k: np.cumsum(v[:, 0]) for k, v in tables.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for x in np.unique(length).tolist():
                rows = np.flatnonzero(length == x)
                i = np.searchsorted(ends[x], rank[rows], "right")
                size, first_id, times, at = tables[x][i].T
                own = rank[rows] - (ends[x][i] - size)
                sequence[rows], offset[rows] = first_id + own // times, at + own % times * x
            kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)],
                                             [*kept, "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack every document, with an end id, into as few sequences of ``capacity`` tokens as can be found.

    Only longer documents are cut, into pieces of ``capacity`` tokens and a rest. Returns per piece:
    doc_id, piece, start (its document's tokens before it), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers), sequence_id and offset. The places in a sequence have no
    gaps. Null and empty texts have only the end id. Repeated rows and null ids are packed like others.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "packing")
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .mapInArrow(_pieces(tokenizer, end_id, capacity), "doc_id long, piece int, start long, length long, "
                 "ids_crc32 long, part long, nth long").write.parquet(f"{work}/pieces"))
    pieces = spark.read.parquet(f"{work}/pieces")
    by_task = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    # At most ``capacity`` rows come to the driver.
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    ahead = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    return (pieces.join(by_task.select("length", "part", ahead.alias("ahead")), ["length", "part"])
            .withColumn("rank", F.col("nth") + F.col("ahead"))
            .mapInArrow(_places(packing_plan(histogram, capacity)), "doc_id long, piece int, start long, length long, "
                        "ids_crc32 long, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every piece of ``documents`` in training sequences of 4096 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
