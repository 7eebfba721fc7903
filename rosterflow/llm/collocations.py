"""Phrases whose words stand together more often than by chance, mined with FM-indexes.

Each task cuts its texts into shards and writes an FM-index of every shard: the Burrows-Wheeler transform of its word
ids, with suffixes sorted by as many words as a phrase may have. A phrase is an interval of rows. Extending all
intervals by the word before them gives the phrases that are one word longer, with their counts. The words before and after
a phrase lead to two shorter ones, so each longer phrase also knows the two that it extends, one in either direction.

Phrases grow word by word. Before each step the shards' counts are summed by 64-bit hashes, sent as blocks of numbers, and
a Bloom filter of the phrases that are frequent enough over all shards is broadcast; only these are extended. In the end the
phrases left are counted by their texts, so the filter's false members and equal hashes cost time and change no result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.bloom import SharedFilter, filter_of
from rosterflow.llm.text_hash import BASE, U64, WordHasher, mix
from rosterflow.operators.skew import join_unique
from rosterflow.session import new_work_dir

SHARD_WORDS = 500_000      # held by a task at once, in all its languages
SLICE_PHRASES = 1_000_000  # summed by a task at once
SLICE_BYTES = 1 << 20
END = b"\xff"  # between pieces; in no UTF-8 text
CLEAN = bytes(0xFF if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
INDEX_SCHEMA = "lang string, n_words long, vocabulary string, bwt binary"
DECIMAL = "decimal(16,0)"


class ShardText:
    """The word ids of a shard's texts; 0 stands between pieces."""

    def __init__(self):
        self.ids: defaultdict[bytes, int] = defaultdict(count(1).__next__)
        self.ids[END] = 0
        self.parts, self.size = [np.zeros(1, np.int32)], 1

    def add(self, text: bytes) -> None:
        tokens = text.translate(CLEAN).replace(END, b" \xff ").split() + [END]
        self.parts.append(np.fromiter(map(self.ids.__getitem__, tokens), np.int32, len(tokens)))
        self.size += len(tokens)

    def row(self, lang: str, depth: int) -> tuple:
        """The shard's FM-index for phrases of up to ``depth`` words."""
        text = np.concatenate(self.parts).astype(np.int64)
        rank = text
        for step in range(1, depth):
            _, rank = np.unique(rank << 32 | np.roll(text, -step), return_inverse=True)
        bwt = np.roll(text, 1)[np.argsort(rank, kind="stable")]
        words = sorted((i, word) for word, i in self.ids.items() if i)
        return lang, int((text > 0).sum()), b" ".join(w for _, w in words).decode("utf-8", "replace"), bwt.astype(np.int32).tobytes()


def _slices(text: bytes) -> Iterator[bytes]:
    """Long texts are cut at the ends of lines, so that their words needn't all be held."""
    at = 0
    while at < len(text):
        end = text.find(b"\n", at + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def _index(depth: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, shards = [x.split()[0] for x in INDEX_SCHEMA.split(", ")], defaultdict(ShardText)

        def out(lang: str) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in shards.pop(lang).row(lang, depth)], names)

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
                for part in _slices(text.as_py() or b""):
                    shards[lang].add(part)
                    if sum(x.size for x in shards.values()) >= SHARD_WORDS:
                        yield out(max(shards, key=lambda x: shards[x].size))
        for lang in list(shards):
            yield out(lang)
    return run


def extend_hash(before: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """The hash of phrases with one more word before them."""
    return mix(phrase * U64(BASE) + before)


class PhraseIndex:
    """An FM-index. ``number`` has the phrase of every row, or -1; phrases are numbered in row order."""

    def __init__(self, vocabulary: str, bwt: bytes):
        bwt = np.frombuffer(bwt, np.int32)
        self.before = np.argsort(bwt, kind="stable")  # the row of each suffix without its first word
        self.first = bwt[self.before]
        self.words = pa.array(["", *vocabulary.split(" ")] if vocabulary else [""], pa.large_string())
        self.word_hash = np.append(U64(0), WordHasher().words(self.words)[0])
        word = self._number(self.first > 0, np.zeros(len(bwt), np.int64))
        self.columns, self.hash = [word], self.word_hash[word]

    def _number(self, kept: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Number the runs of rows with the same first word and the same shorter phrase after it; returns the first words."""
        opens = kept.copy()
        opens[1:] &= (self.first[1:] != self.first[:-1]) | (shorter[1:] != shorter[:-1]) | ~kept[:-1]
        self.number = np.where(kept, np.cumsum(opens) - 1, -1)
        self.starts = np.flatnonzero(opens)
        self.counts = np.bincount(self.number[kept], minlength=len(self.starts))
        return self.first[self.starts]

    def keep(self, frequent: np.ndarray) -> None:
        """Only these phrases are extended from now on."""
        self.number = np.where((self.number >= 0) & frequent[self.number], self.number, -1) if len(frequent) else self.number

    def extend(self) -> None:
        """Go on to phrases of one more word whose two shorter ones, without the first or the last word, are kept."""
        left, right = self.number, self.number[self.before]
        word = self._number((self.first > 0) & (left >= 0) & (right >= 0), right)
        right = right[self.starts]
        self.columns = [word, *(c[right] for c in self.columns)]
        self.hash = extend_hash(self.word_hash[word], self.hash[right])

    def texts(self, chosen: np.ndarray) -> pa.Array:
        columns = [self.words.take(pa.array(c[chosen])) for c in self.columns]
        return pc.binary_join_element_wise(*columns, pa.scalar(" ", pa.large_string())).cast(pa.string())


def summed(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, with the sums of their counts."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else order
    return hashes[starts], np.add.reduceat(counts[order], starts) if len(hashes) else counts


class _Sums:
    """Counts by hash, merged whenever many have come together."""

    def __init__(self):
        self.parts, self.size = [(np.zeros(0, U64), np.zeros(0, np.int64))], 0

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((hashes, counts))
        self.size += len(hashes)
        if self.size >= 2 * SLICE_PHRASES and len(self.parts) > 2:
            self.parts = [self.take()]
            self.size = len(self.parts[0][0]) // 2  # merge again when enough new ones have come

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        return summed(*(np.concatenate(x) for x in zip(*self.parts)))


def _indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, PhraseIndex]]:
    for batch in batches:
        for lang, vocabulary, bwt in zip(*(batch.column(c) for c in ("lang", "vocabulary", "bwt"))):
            yield lang.as_py(), PhraseIndex(vocabulary.as_py(), bwt.as_py())


def _hash_counts(filters: list[SharedFilter], slice_bits: int, enough: int):
    """Blocks (slice, hashes, counts) of phrases with one word more than the last of ``filters`` knows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            hashes, counts = sums.take()
            cuts = np.searchsorted(hashes, np.arange(1 << slice_bits, dtype=U64) << U64(64 - slice_bits)) if slice_bits else [0]
            cuts = [*cuts, len(hashes)]
            counts = np.minimum(counts, enough).astype(np.int32)
            rows = [(i, hashes[a:b].tobytes(), counts[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.int32(), pa.binary(), pa.binary()))], ["slice", "hashes", "counts"])

        sums = _Sums()
        for _, index in _indexes(batches):
            for frequent in filters:
                index.keep(frequent.has(index.hash))
                index.extend()
            sums.add(index.hash, index.counts)
            if sums.size >= SLICE_PHRASES:
                yield out()
                sums = _Sums()
        yield out()
    return run


def _frequent_hashes(enough: int):
    """The hashes counted often enough in all blocks of their slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            hashes, counts = sums.take()
            return pa.RecordBatch.from_arrays([pa.array(hashes[counts >= enough].view(np.int64))], ["hash"])

        number, sums = None, _Sums()
        for batch in batches:
            for i, hashes, counts in zip(*(batch.column(c) for c in ("slice", "hashes", "counts"))):
                if i.as_py() != number:
                    yield out()
                    number, sums = i.as_py(), _Sums()
                sums.add(np.frombuffer(hashes.as_py(), U64), np.frombuffer(counts.as_py(), np.int32).astype(np.int64))
        yield out()
    return run


def _phrases(filters: list[SharedFilter]):
    """(lang, size, phrase, f) of each shard's phrases that the filters know."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, index in _indexes(batches):
            for frequent in filters:
                if frequent is not filters[0]:
                    index.extend()
                known = frequent.has(index.hash)
                index.keep(known)
                chosen = np.flatnonzero(known)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(chosen), pa.string()), pa.array(np.full(len(chosen), len(index.columns), np.int32)),
                     index.texts(chosen), pa.array(index.counts[chosen], pa.int64())], ["lang", "size", "phrase", "f"])
    return run


def frequent_phrases(docs: DataFrame, max_words: int, min_count: int, work: str) -> tuple[DataFrame, DataFrame]:
    """((lang, n_words) of all texts, (lang, size, phrase, f) of phrases found at least ``min_count`` times)."""
    spark = docs.sparkSession
    docs.mapInArrow(_index(max_words), INDEX_SCHEMA).write.parquet(f"{work}/index")
    index = spark.read.parquet(f"{work}/index")
    totals, shards = index.groupBy("lang").agg(F.sum("n_words").alias("n")), index.select("lang", "vocabulary", "bwt")
    slice_bits = ((index.agg(F.sum("n_words")).first()[0] or 0) // SLICE_PHRASES).bit_length()
    filters: list[SharedFilter] = []
    for size in range(1, max_words + 1):
        (shards.mapInArrow(_hash_counts(filters, slice_bits, min_count), "slice int, hashes binary, counts binary")
         .repartition("slice").sortWithinPartitions("slice").mapInArrow(_frequent_hashes(min_count), "hash long")
         .write.parquet(f"{work}/frequent/{size}"))
        hashes = spark.read.parquet(f"{work}/frequent/{size}")
        filters.append(filter_of(hashes, hashes.count()))
    (shards.mapInArrow(_phrases(filters), "lang string, size int, phrase string, f long")
     .groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count)
     .write.parquet(f"{work}/phrases"))
    return totals, spark.read.parquet(f"{work}/phrases")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, most: int = 2000, absorbed_percent: int = 50,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``most`` best phrases of 2 to ``max_words`` words for every language.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces and tabs.
    Phrases stand within pieces. A phrase found a times scores floor(1000000 * a * a / (l * r)), where l and r are the
    counts of its two parts at the cut with the lowest score, the first of equal ones. Phrases that stand in a longer one with at
    least ``absorbed_percent`` of their count are left out. Equal scores are ranked by count, then by the phrase's bytes.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and score. Null texts are empty and
    null languages are ``und``. Repeated rows count as often as they occur, and other columns are ignored.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "collocations")
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    totals, phrases = frequent_phrases(docs, max_words, min_count, work)
    words = F.split("phrase", " ")
    longer = phrases.where("size > 1").withColumn("words", words)
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    part = F.explode(F.array(*(F.struct(F.lit(i).alias("side"), F.array_join(x, " ").alias("part")) for i, x in enumerate(
        (F.slice("words", F.lit(1), F.col("k")), F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")))))))
    (longer.select("lang", "size", "phrase", F.col("f").alias("a"), "words", cut)
     .select("lang", "size", "phrase", "a", "k", part.alias("p")).select("lang", "size", "phrase", "a", "k", "p.*")
     .write.parquet(f"{work}/parts"))
    parts = join_unique(spark.read.parquet(f"{work}/parts"), phrases.select("lang", F.col("phrase").alias("part"), "f"), ["lang", "part"])
    a, left, right = (F.col(c).cast(DECIMAL) for c in ("a", "l", "r"))
    scored = (parts.groupBy("lang", "size", "phrase", "a", "k")
              .agg(F.max(F.when(F.col("side") == 0, F.col("f"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("f"))).alias("r"))
              .withColumn("up", F.lit(1_000_000).cast("decimal(7,0)") * (a * a)).withColumn("down", left * right)
              .withColumn("score", F.expr("up div down"))
              .groupBy("lang", "size", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best")))
    inside = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1),
        lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: F.array_join(F.slice("words", i, n), " ")))))
    around = (longer.where("size > 2").select("lang", "f", inside.alias("phrase")).groupBy("lang", "phrase").agg(F.max("f").alias("longest")))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.col("longest").isNull() | (100 * F.col("longest") < absorbed_percent * F.col("a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.select("lang", "phrase", "a", "best.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of every language in ``documents``."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
