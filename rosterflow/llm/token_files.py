"""Token files with directly addressable codes: any token can be read without decoding a block.

An id is cut into chunks of eight bits. Level 0 holds the lowest chunk of every token with a
bitmap that says where the id goes on. Level 1 holds the next chunk of just those tokens, and so on.
A directory counts the set bits before every 512th one, so a token's place in the next level is one
count and a look at a few bytes. Small ids, which are the frequent ones, take one byte and one bit.

File layout, little-endian: the magic ``DACTOK1\\n``; unsigned 64-bit numbers for the part that wrote the
file, the part's tokens before it, its documents, its tokens and its levels; the documents' ids
(signed 64-bit, with a bitmap of those present) and their ends in the file; then per level the number
of chunks (64-bit), the chunks, the bitmap and the directory (64-bit counts).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.word_tokens import spaced_words, worker_tokens
from rosterflow.session import new_work_dir
from rosterflow.sources.shared_files import qualified, write_whole

MAGIC = b"DACTOK1\n"
STEP = 512
FILE_TOKENS = 4_000_000
BIT_COUNTS = np.array([bin(x).count("1") for x in range(256)], np.uint8)


def pack_levels(ids: np.ndarray) -> bytes:
    """The levels of an array of unsigned 32-bit ids."""
    out, rest = [], ids
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % (STEP // 8)))
        counts = BIT_COUNTS[bits].reshape(-1, STEP // 8).sum(1, dtype="<u8")
        before = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype("<u8") if len(counts) else counts
        out += [np.array([len(rest)], "<u8").tobytes(), (rest & 255).astype(np.uint8).tobytes(),
                bits.tobytes(), before.tobytes()]
        if not more.any():
            return np.array([len(out) // 4], "<u8").tobytes() + b"".join(out)
        rest = rest[more] >> 8


class TokenFile:
    """Random access to the tokens of one file's content."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a token file")
        self.part, self.before, docs, self.n_tokens = (int(x) for x in np.frombuffer(content, "<u8", 4, 8))
        at = 40
        self.doc_ids = np.frombuffer(content, "<i8", docs, at)
        present = np.frombuffer(content, np.uint8, -(-docs // 8), at + 8 * docs)
        self.present = np.unpackbits(present, count=docs, bitorder="little").astype(bool)
        at += 8 * docs + len(present)
        self.ends = np.frombuffer(content, "<u8", docs, at).astype(np.int64)
        at += 8 * docs
        self.levels = []
        levels = int(np.frombuffer(content, "<u8", 1, at)[0])
        at += 8
        for _ in range(levels):
            n = int(np.frombuffer(content, "<u8", 1, at)[0])
            chunks = np.frombuffer(content, np.uint8, n, at + 8)
            at += 8 + n
            size = -(-n // STEP)
            bits = np.frombuffer(content, np.uint8, size * STEP // 8, at)
            at += len(bits)
            self.levels.append((chunks, bits, np.frombuffer(content, "<u8", size, at).astype(np.int64)))
            at += 8 * size

    def tokens(self, places: np.ndarray) -> np.ndarray:
        """The ids at any places of the file, in the order asked for."""
        out = np.zeros(len(places), "<u4")
        rows, places = np.arange(len(places)), np.asarray(places, np.int64)
        for level, (chunks, bits, before) in enumerate(self.levels):
            out[rows] |= chunks[places].astype("<u4") << np.uint32(8 * level)
            on = (bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 > 0
            rows, places = rows[on], places[on]
            if not len(rows):
                break
            places = self._rank(bits, before, places)
        return out

    @staticmethod
    def _rank(bits, before, places):
        """Set bits before each place: the directory's count and those of the bytes up to the place."""
        block = places // STEP
        low, high = int(block.min()), int(block.max()) + 1
        width = STEP // 8
        if high - low <= 2 * len(places):  # close together: running counts of the blocks in between
            near = bits[low * width:high * width]
            running = np.cumsum(BIT_COUNTS[near], dtype=np.int64) - BIT_COUNTS[near]
            inside = before[low] + running[(places >> 3) - low * width]
        else:
            row = bits.reshape(-1, width)[block]
            inside = before[block] + np.where(np.arange(width) < ((places >> 3) % width)[:, None],
                                              BIT_COUNTS[row], 0).sum(1)
        own = bits[places >> 3] & ((np.uint8(1) << (places & 7).astype(np.uint8)) - np.uint8(1))
        return inside + BIT_COUNTS[own]

    def document(self, i: int) -> np.ndarray:
        return self.tokens(np.arange(self.ends[i - 1] if i else 0, self.ends[i]))

    def checksums(self, tokens_at_once: int = 500_000) -> list[int]:
        """CRC-32 of every document's ids, for many documents at a time."""
        out, i = [], 0
        while i < len(self.ends):
            start = int(self.ends[i - 1]) if i else 0
            stop = max(i + 1, int(np.searchsorted(self.ends, start + tokens_at_once)))
            run = memoryview(self.tokens(np.arange(start, self.ends[stop - 1])).tobytes())
            at = np.concatenate([[0], self.ends[i:stop] - start]) * 4
            out += [zlib.crc32(run[a:b]) for a, b in zip(at, at[1:])]
            i = stop
        return out


def file_content(part: int, before: int, doc_ids: list[int | None], texts: list[bytes]) -> bytes:
    ends = np.cumsum([len(x) // 4 for x in texts])
    return b"".join([
        MAGIC, np.array([part, before, len(texts), ends[-1] if len(ends) else 0], "<u8").tobytes(),
        np.array([x or 0 for x in doc_ids], "<i8").tobytes(),
        np.packbits(np.array([x is not None for x in doc_ids], bool), bitorder="little").tobytes(),
        ends.astype("<u8").tobytes(), pack_levels(np.frombuffer(b"".join(texts), "<u4"))])


def _write(tokenizer: str, end_id: int, folder: str, file_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = worker_tokens(tokenizer, spaced_words)
        part, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        docs, texts, size, before = [], [], 0, 0

        def flush():
            name = f"{part:06d}-{uuid.uuid4().hex}.dac"
            write_whole(f"{folder}/{name}", file_content(part, before, docs, texts))
            return pa.RecordBatch.from_pydict({"name": [name], "part": [part], "n_tokens": [size]})

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py())
                docs.append(doc), texts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= file_tokens:
                    yield flush()
                    docs, texts, size, before = [], [], 0, before + size
        if docs:
            yield flush()
    return run


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str,
                      file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode (doc_id, text) and write token files in ascending ``doc_id`` order.

    Returns the list of files: name, part (in order) and n_tokens. Files that a lost or repeated task
    left behind are not in the list. Null texts are empty; rows with a null id come first; rows that
    share an id are ordered by their text.
    """
    spark = docs.sparkSession
    folder = qualified(spark, folder)
    (docs.repartitionByRange(F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
     .mapInArrow(_write(tokenizer, end_id, f"{folder}/tokens", file_tokens), "name string, part long, n_tokens long")
     .write.parquet(f"{folder}/files"))
    return spark.read.parquet(f"{folder}/files")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch.column("name").to_pylist(), batch.column("content")):
            file = TokenFile(content.as_buffer())
            starts = np.concatenate([[0], file.ends[:-1]]) if len(file.ends) else file.ends
            yield pa.RecordBatch.from_pydict({
                "name": [name] * len(starts), "part": [file.part] * len(starts),
                "doc_id": pa.array(file.doc_ids, pa.int64(), mask=~file.present),
                "start": starts + file.before, "n_tokens": file.ends - starts,
                "ids_crc32": pa.array(file.checksums(), pa.int64())})


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the listed files: doc_id, start (tokens of all documents before it), n_tokens
    and ids_crc32 (of the ids as little-endian unsigned 32-bit integers)."""
    folder = qualified(spark, folder)
    files = spark.read.parquet(f"{folder}/files")
    if files.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("all"))
    # One row for each writing task, so ordering them in one task stays small.
    parts = parts.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("ahead"))
    return (spark.read.format("binaryFile").load(f"{folder}/tokens")
            .select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")
            .mapInArrow(_read, "name string, part long, doc_id long, start long, n_tokens long, ids_crc32 long")
            .join(files.select("name"), "name", "left_semi").join(parts, "part")
            .select("doc_id", (F.col("start") + F.col("ahead")).alias("start"), "n_tokens", "ids_crc32"))


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all ``documents`` to token files and list where each document's tokens are."""
    import os

    folder = new_work_dir(spark, "token_files")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(docs, path, 2, folder)
    return read_token_files(spark, folder)
