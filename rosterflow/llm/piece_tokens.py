"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text starts as single characters. Of all pairs of neighbours whose joined text is in the vocabulary,
the one with the best score is joined, the leftmost on a tie, until none is left. Characters outside
the vocabulary become byte pieces. Where two characters stand together in no piece, nothing can ever
be joined across them: texts are cut between words, and long words wherever possible. Each distinct
part of the texts handled together is encoded once. Many short parts are encoded side by side in
arrays, one join of each at a time; few or long ones singly, by an agenda of their pairs.

The ``sentencepiece`` library reads the model file and checks the ids of every text.
"""

from __future__ import annotations

import hashlib
import os
import sys
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
MAX_PARTS = 250_000  # are encoded side by side
FEW_PARTS = 200  # are faster encoded singly
LONG_PART = 48  # symbols; longer parts are encoded singly
TOGETHER = 8_000_000  # characters of text are handled at a time, or one longer text


class PieceTokens:
    """The vocabulary of a model file, and ids and texts by it."""

    def __init__(self, path: str, max_parts: int = MAX_PARTS):
        from sentencepiece import SentencePieceProcessor

        self.library, self.max_parts = SentencePieceProcessor(model_file=path), max_parts
        own, self.scores, self.ids, self.bytes = self.library, {}, {}, {}
        texts = []
        for i in range(own.vocab_size()):
            piece = own.id_to_piece(i)
            if own.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                texts.append(bytes.fromhex(piece[3:5]))
            elif own.is_control(i) or own.is_unknown(i):
                texts.append(b"")
            else:
                self.scores[piece], self.ids[piece] = own.get_score(i), i
                texts.append(piece.replace(SPACE, " ").encode())
        self.none = own.vocab_size()
        neighbours = {x + y for piece in self.ids for x, y in pairwise(piece.replace(SPACE, " "))}
        if any(x[1] == " " != x[0] or "\n" in x for x in neighbours) or len(self.bytes) != 256:
            raise ValueError("only vocabularies with byte pieces and without pieces across words are supported")
        self.neighbours = np.array(sorted(ord(x) << 32 | ord(y) for x, y in neighbours) + [np.iinfo(np.int64).max])
        self.has_all_chars = self.ids.keys() >= set("".join(self.ids))
        # the same as arrays: every pair of pieces that can be joined, in the order of pair_key, and what it becomes
        pairs = sorted((self.pair_key(self.ids[piece[:k]], self.ids[piece[k:]]), i) for piece, i in self.ids.items()
                       for k in range(1, len(piece)) if piece[:k] in self.ids and piece[k:] in self.ids)
        self.pairs, self.becomes = np.array([*pairs, (np.iinfo(np.int64).max, self.none)], np.int64).T.copy()
        self.order = np.full(self.none + 1, np.inf)  # best first; last what is no piece
        self.order[list(self.ids.values())] = [-self.scores[piece] for piece in self.ids]
        self.char_ids = np.full(sys.maxunicode + 1, -1, np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.char_ids[ord(" " if piece == SPACE else piece)] = i
        self.of_byte = np.array([self.bytes[i] for i in range(256)], np.int32)
        self.decimals = pa.array([f"{i} ".encode() for i in range(self.none)], pa.large_binary())
        self.texts = pa.array(texts, pa.large_binary())

    def pair_key(self, left, right):
        return left * self.none + right

    def merge(self, text: str) -> list[int]:
        """The ids of one part, by the agenda."""
        symbols, scores = list(text), self.scores
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        agenda = [(-scores[x + y], i, i + 1, x + y) for i, (x, y) in enumerate(pairwise(symbols)) if x + y in scores]
        heapify(agenda)
        while agenda:
            _, i, j, piece = heappop(agenda)
            if not symbols[i] or not symbols[j] or len(symbols[i]) + len(symbols[j]) != len(piece):
                continue  # one of the two has been joined with another meanwhile
            symbols[i], symbols[j] = piece, ""
            after[i] = k = after[j]
            if k < len(symbols):
                before[k] = i
                if (new := piece + symbols[k]) in scores:
                    heappush(agenda, (-scores[new], i, k, new))
            if (k := before[i]) >= 0 and (new := symbols[k] + piece) in scores:
                heappush(agenda, (-scores[new], k, i, new))
        out = []
        for piece in symbols:
            if piece:
                i = self.ids.get(piece)
                out += [i] if i is not None else [self.bytes[b] for b in piece.encode()]
        return out

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What each pair of ids becomes when joined, or ``none``."""
        key = self.pair_key(left.astype(np.int64), right)
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.becomes[at], self.none).astype(np.int32)

    def merge_parts(self, parts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, one part after the other, and how many each part has."""
        if len(parts) < FEW_PARTS or not self.has_all_chars:
            own = [self.merge(part.replace(" ", SPACE)) for part in parts.to_pylist()]
            return np.array([i for ids in own for i in ids], np.int32), np.array([len(ids) for ids in own], np.int64)
        _, offsets, data = parts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[parts.offset:parts.offset + len(parts) + 1]
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
        # symbols: a character's id, or the ids of its bytes
        begins = (data & 0xC0) != 0x80
        chars = self.char_ids[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
        symbols = chars[np.cumsum(begins) - 1]
        kept = begins | (symbols < 0)
        symbols = np.where(symbols < 0, self.of_byte[data], symbols)[kept]
        start = np.concatenate([[0], np.cumsum(kept)])[offsets - offsets[0]]
        sizes = np.diff(start)
        counts = sizes.copy()

        def finish(which: np.ndarray, rows: np.ndarray) -> None:
            symbols[start[which][:, None] + np.arange(rows.shape[1])] = rows
            counts[which] = rows.shape[1]

        for i in np.flatnonzero(sizes > LONG_PART):
            finish(np.array([i]), np.array([self.merge(parts[int(i)].as_py().replace(" ", SPACE))], np.int32))
        # Each join makes a part shorter by one symbol, so parts of n symbols are met by the longer ones that now have n.
        by_size = np.argsort(sizes, kind="stable")
        ends = np.searchsorted(sizes[by_size], np.arange(LONG_PART + 2))
        which, rows = np.empty(0, np.int64), np.empty((0, LONG_PART), np.int32)
        pairs = np.empty((0, LONG_PART - 1), np.int32)
        for n in range(LONG_PART, 1, -1):
            new = by_size[ends[n]:ends[n + 1]]
            new_rows = symbols[start[new][:, None] + np.arange(n)]
            which, rows = np.concatenate([which, new]), np.concatenate([rows, new_rows])
            pairs = np.concatenate([pairs, self.joined(new_rows[:, :-1], new_rows[:, 1:])])
            best = self.order[pairs].argmin(axis=1)
            piece = pairs[np.arange(len(which)), best]
            more = piece != self.none
            finish(which[~more], rows[~more])
            which, rows, pairs, best, piece = which[more], rows[more], pairs[more], best[more], piece[more]
            row = np.arange(len(which))
            rows[row, best] = piece
            stays = np.ones(rows.shape, bool)
            stays[row, best + 1] = False
            rows, pairs = rows[stays].reshape(len(row), n - 1), pairs[stays[:, 1:]].reshape(len(row), n - 2)
            x = np.flatnonzero(best > 0)
            pairs[x, best[x] - 1] = self.joined(rows[x, best[x] - 1], piece[x])
            x = np.flatnonzero(best < n - 2)
            pairs[x, best[x]] = self.joined(piece[x], rows[x, best[x] + 1])
        finish(which, rows)
        return symbols[np.arange(len(symbols)) - np.repeat(start[:-1], sizes) < np.repeat(counts, sizes)], counts

    def encode_texts(self, texts: list[str]) -> Iterator[tuple[np.ndarray, bytes, bytes]]:
        """For each text its ids without an end id, the same as decimals joined by one space, and the decoded text."""
        marked = [f" {text.replace(SPACE, ' ')}".encode() if text else b"" for text in texts]
        starts = np.cumsum([0, *map(len, marked)])
        joined = b"".join([*marked, b"\n"])  # the line break after the last text is a part of its own
        chars = np.frombuffer(joined, np.uint8)
        space, cut = chars == ord(" "), chars == ord("\n")
        cut[1:] |= cut[:-1] | (space[1:] & ~space[:-1])
        cut[starts] = True
        sizes = np.diff(np.flatnonzero(cut), append=len(chars))
        long = np.repeat(sizes > LONG_PART, sizes)
        if long.any():
            points = np.frombuffer(chars[long].tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
            pairs = points[:-1] << 32 | points[1:]
            places = np.flatnonzero(long & ((chars & 0xC0) != 0x80))
            cut[places[1:]] |= self.neighbours[np.searchsorted(self.neighbours, pairs)] != pairs
        bounds = np.append(np.flatnonzero(cut), len(chars)).astype(np.int64)
        parts = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1,
                                      [None, pa.py_buffer(bounds), pa.py_buffer(joined)]).dictionary_encode()
        distinct = parts.dictionary
        merged = [self.merge_parts(distinct[i:i + self.max_parts]) for i in range(0, len(distinct), self.max_parts)]
        own, counts = map(np.concatenate, zip(*merged))
        ends, first = np.concatenate([[0], np.cumsum(counts)]), np.searchsorted(bounds, starts)

        def as_in_texts(ends: np.ndarray, data: pa.Buffer) -> tuple[memoryview, list[int]]:
            """The parts' values in the order of the texts, and where each text begins."""
            values = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), data])
            _, ends, data = values.take(parts.indices).buffers()
            return memoryview(data), np.frombuffer(ends, np.int64)[first].tolist()

        ids, at = as_in_texts(ends * own.itemsize, pa.py_buffer(own))
        (decimals, decimals_at), (decoded, decoded_at) = (
            as_in_texts(np.frombuffer(places, np.int64)[ends], data)
            for _, places, data in (table.take(pa.array(own)).buffers() for table in (self.decimals, self.texts)))
        for i, text in enumerate(texts):
            if text:
                yield (np.frombuffer(ids[at[i]:at[i + 1]], np.int32), bytes(decimals[decimals_at[i]:decimals_at[i + 1] - 1]),
                       bytes(decoded[decoded_at[i] + 1:decoded_at[i + 1]]))
            else:
                yield np.array([], np.int32), b"", b""

    def encode_text(self, text: str) -> tuple[str, str]:
        """(ids as decimals joined by one space, without an end id; the decoded text)."""
        [(_, decimals, decoded)] = self.encode_texts([text])
        return decimals.decode(), decoded.decode()


def worker_pieces(model: str) -> PieceTokens:
    """The vocabulary as read by this Python worker, which runs many tasks one after the other."""
    kept = sys.modules.setdefault("rosterflow_worker_pieces", ModuleType("rosterflow_worker_pieces")).__dict__
    if model not in kept:
        kept[model] = PieceTokens(model)
    return kept[model]


def _together(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of a batch's documents, so many at a time that memory stays small."""
    texts = [text or "" for text in batch.column("text").to_pylist()]
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > TOGETHER:
            yield batch.column("doc_id")[start:i], texts[start:i]
            start, size = i, 0
        size += len(text)
    yield batch.column("doc_id")[start:], texts[start:]


def _digests(model: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = worker_pieces(model)
        for batch in batches:
            for docs, texts in _together(batch):
                want = coder.library.encode(texts, num_threads=1, return_type="numpy")
                want_texts = coder.library.decode(want, num_threads=1, return_type=bytes)
                rows = []
                for doc, want_ids, want_text, (ids, decimals, decoded) in zip(docs, want, want_texts, coder.encode_texts(texts)):
                    if not np.array_equal(ids, want_ids) or decoded != want_text:
                        raise RuntimeError(f"document {doc}: ids differ from the library's")
                    digest = hashlib.sha256(decimals)
                    digest.update(f" {end_id}".encode() if decimals else str(end_id).encode())
                    rows.append((len(ids) + 1, digest.hexdigest(), hashlib.sha256(decoded).hexdigest()))
                n, digests, text_digests = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [docs, pa.array(n, pa.int64()), pa.array(digests, pa.string()), pa.array(text_digests, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def _encoded(model: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = worker_pieces(model)
        for batch in batches:
            for docs, texts in _together(batch):
                ids = [np.append(own, np.int32(end_id)) for own, _, _ in coder.encode_texts(texts)]
                yield pa.RecordBatch.from_arrays([docs, pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])
    return run


def encode_pieces(docs: DataFrame, model: str, end_id: int = 2, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, ids) of every text, with an end id. Null texts are empty; every row is kept."""
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(_encoded(model, end_id), "doc_id long, ids array<int>"))


def piece_digests(docs: DataFrame, model: str, end_id: int = 2, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document n_tokens, and SHA-256 digests of its ids and of the text decoded from them.

    The ids are those of ``encode_pieces``, as decimals joined by one space. Every document
    is compared with the library, and a difference ends the job. Null texts are empty; repeated rows and null ids are kept.
    """
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(_digests(model, end_id),
                        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the SentencePiece ids of all ``documents``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
