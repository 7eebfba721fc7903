"""Drop lines that many documents repeat, such as banners and notices, and keep each once.

Texts are read once to hash their long lines. The hashes are dealt out by value, and each share passes through two
Bloom filters: a hash that the first has seen before enters the second. Only the second, small one is broadcast.
Texts are then read again, and lines it doesn't know stay where they are. What is left, 128-bit digests with
document ids, is shuffled, counted exactly and tells which document keeps the line.

The broadcast filter has at most ``bloom.MAX_BYTES``. With very many repeated lines it lets more single
lines through to the exact count, which costs time and changes no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import bloom
from rosterflow.llm.text_hash import U64
from rosterflow.operators.skew import join_unique
from rosterflow.session import new_work_dir

WHITE = b" \t\n\x0b\x0c\r"
ONCE_BITS = 16          # per line; this filter stays in its task
TWICE_BITS = 4          # per line; few lines are repeated
OUT_LINES = 200_000


def line_digest(line: bytes, min_chars: int) -> bytes | None:
    """A digest of a line's key: the line without white space around it, A-Z in lower case. Null if it is short."""
    key = line.strip(WHITE).lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return hashlib.md5(key, usedforsecurity=False).digest()


def text_digests(text: bytes | None, min_chars: int) -> set[bytes]:
    """The digests of a text's distinct long lines."""
    return {line_digest(line, min_chars) for line in (text or b"").split(b"\n")} - {None}


def _line_hashes(min_chars: int):
    """The first 8 bytes of every digest, twice at most for each run of texts: more say nothing new."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[bytes] = []

        def out() -> pa.RecordBatch:
            found = np.sort(np.frombuffer(b"".join(kept), np.int64)[::2])
            kept.clear()
            third = np.zeros(len(found), bool)
            third[2:] = found[2:] == found[:-2]
            return pa.RecordBatch.from_arrays([pa.array(found[~third])], ["line"])

        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                kept.extend(text_digests(text.as_py(), min_chars))
                if len(kept) >= OUT_LINES:
                    yield out()
        if kept:
            yield out()
    return run


def _twice_seen(once_size: int, twice_size: int):
    """One filter slice of the hashes met twice, from hashes sorted by slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = once = twice = None
        for slice_number, hashes in bloom.by_slice(batches):
            if slice_number != number:
                if number is not None:
                    yield bloom.slice_row(number, twice)
                number, once, twice = slice_number, np.zeros(once_size, bool), np.zeros(twice_size, bool)
            found, times = np.unique(hashes, return_counts=True)
            places = bloom.places(found, once_size)
            again = found[(times > 1) | once[places].all(0)]
            once[places] = True
            twice[bloom.places(again, twice_size)] = True
        if number is not None:
            yield bloom.slice_row(number, twice)
    return run


def _suspects(min_chars: int, twice: bloom.SharedFilter):
    """(doc_id, line) of every distinct long line of a text that the filter has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, lines = [], [], []

        def out() -> pa.RecordBatch:
            found = b"".join(lines)
            known = np.flatnonzero(twice.has(np.frombuffer(found, U64)[::2]))
            result = pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(ids, np.int64), sizes)[known]), pa.array([lines[i] for i in known.tolist()], pa.binary())],
                ["doc_id", "line"])
            ids.clear(), sizes.clear(), lines.clear()
            return result

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                own = text_digests(text.as_py(), min_chars)
                ids.append(doc_id), sizes.append(len(own)), lines.extend(own)
                if len(lines) >= OUT_LINES:
                    yield out()
        if lines:
            yield out()
    return run


def _without_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, gone in zip(batch.column("text").cast(pa.binary()), batch.column("lines")):
                text = text.as_py() or b""
                n = text.count(b"\n") + 1
                if gone.is_valid:
                    gone = set(gone.as_py())
                    kept = [x for x in text.split(b"\n") if line_digest(x, min_chars) not in gone]
                    text = b"\n".join(kept)
                    dropped.append(n - len(kept))
                else:
                    dropped.append(0)
                texts.append(text), counts.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                 pa.array(dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])
    return run


def repeated_lines(docs: DataFrame, min_chars: int, min_docs: int, work: str) -> DataFrame:
    """(doc_id, lines): the digests of the lines that a document loses."""
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null")
    docs.select("text").mapInArrow(_line_hashes(min_chars), "line long").write.parquet(f"{work}/hashes")
    hashes = spark.read.parquet(f"{work}/hashes")
    n = hashes.count()
    layout = bloom.plan_layout(n, TWICE_BITS)
    once_size = ONCE_BITS * max(n >> layout.slice_bits, 64)
    slices = (hashes.select(layout.slice_column("line").alias("slice"), "line").repartition("slice")
              .sortWithinPartitions("slice").mapInArrow(_twice_seen(once_size, layout.size), bloom.SLICE_SCHEMA))
    twice = bloom.SharedFilter(layout, slices)
    (docs.mapInArrow(_suspects(min_chars, twice), "doc_id long, line binary")
     .write.parquet(f"{work}/suspects"))
    suspects = spark.read.parquet(f"{work}/suspects")
    repeated = (suspects.groupBy("line").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
                .where(F.col("docs") >= min_docs))
    return (join_unique(suspects, repeated, ["line"]).where("doc_id <> keeper")
            .groupBy("doc_id").agg(F.collect_set("line").alias("lines")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Remove lines of at least ``min_chars`` characters that at least ``min_docs`` documents hold.

    Lines are compared without white space around them and with A-Z in lower case. The document with the largest id
    keeps all its copies of the line. Returns doc_id, text (the lines left, joined by ``\\n``), n_lines (before) and
    n_dropped. A null or empty text is one empty line. Rows that share an id are one document. Rows without an id are kept
    as they are and don't count. Other columns are ignored.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "line_dedup")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    repeated_lines(docs, min_chars, min_docs, work).write.parquet(f"{work}/dropped")
    dropped = spark.read.parquet(f"{work}/dropped").hint("shuffle_hash")  # no sort of texts, and the same plan at every size
    return (docs.join(dropped, "doc_id", "left").select("doc_id", "text", "lines")
            .mapInArrow(_without_lines(min_chars), "doc_id long, text string, n_lines long, n_dropped long"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents`` its lines, those dropped as repeated, and a digest of the text left."""
    kept = drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
