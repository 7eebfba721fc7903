"""Bloom filters over 64-bit hashes, cut into slices by the hashes' first bits, so that slices can be built apart."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.text_hash import BASE, U64, mix

PROBES = 4
HASHES_PER_SLICE = 1_000_000
MAX_BYTES = 64 << 20
SLICE_SCHEMA = "slice int, bits binary"


@dataclass(frozen=True)
class Layout:
    """2 ** ``slice_bits`` slices of ``size`` bits."""

    slice_bits: int
    size: int

    def slice_column(self, column: str) -> F.Column:
        return F.shiftrightunsigned(column, 64 - self.slice_bits).cast("int") if self.slice_bits else F.lit(0)

    def slices(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> U64(64 - self.slice_bits)).astype(np.int64) if self.slice_bits else np.zeros(len(hashes), np.int64)


def plan_layout(hashes: int, bits_each: int) -> Layout:
    """Room for ``hashes`` hashes, in ``MAX_BYTES`` at most. A filter that is too full knows hashes it never got."""
    slice_bits = max(0, (hashes // HASHES_PER_SLICE).bit_length())
    size = min(bits_each * max(hashes >> slice_bits, 64), MAX_BYTES * 8 >> slice_bits)
    return Layout(slice_bits, max(size // 8, 8) * 8)


def places(hashes: np.ndarray, size: int) -> np.ndarray:
    """The bits of each hash in a slice, one row per probe."""
    return np.stack([mix(hashes * U64(BASE) + U64(i)) % U64(size) for i in range(PROBES)]).astype(np.int64)


def slice_row(number: int, bits: np.ndarray) -> pa.RecordBatch:
    packed = np.packbits(bits, bitorder="little").tobytes()
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([packed], pa.binary())], ["slice", "bits"])


def by_slice(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """(slice, hashes) for every run of equal slices in batches of (slice, hash)."""
    for batch in batches:
        slices, hashes = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(U64)
        starts = np.flatnonzero(np.append(True, slices[1:] != slices[:-1])) if len(slices) else []
        for start, end in zip(starts, [*starts[1:], len(slices)]):
            yield int(slices[start]), hashes[start:end]


def _slices(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, bits = None, np.zeros(0, bool)
        for slice_number, hashes in by_slice(batches):
            if slice_number != number:
                if number is not None:
                    yield slice_row(number, bits)
                number, bits = slice_number, np.zeros(size, bool)
            bits[places(hashes, size)] = True
        if number is not None:
            yield slice_row(number, bits)
    return run


class SharedFilter:
    """A filter that was built in slices on the executors and is broadcast to them."""

    def __init__(self, layout: Layout, slices: DataFrame):
        """``slices`` has rows (slice, bits); they are fetched one by one and hold ``MAX_BYTES`` together at most."""
        step = layout.size // 8
        whole = bytearray(step << layout.slice_bits)
        for number, bits in slices.toLocalIterator():
            whole[number * step:(number + 1) * step] = bits
        self.layout, self.bits = layout, slices.sparkSession.sparkContext.broadcast(bytes(whole))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        bits = np.frombuffer(self.bits.value, np.uint8)
        at = places(hashes, self.layout.size) + self.layout.slices(hashes) * self.layout.size
        return (bits[at >> 3] >> (at & 7) & 1).astype(bool).all(0)


def filter_of(hashes: DataFrame, count: int, bits_each: int = 12) -> SharedFilter:
    """A filter of the hashes in the only column of ``hashes``, which has ``count`` rows."""
    column, layout = hashes.columns[0], plan_layout(count, bits_each)
    dealt = hashes.select(layout.slice_column(column).alias("slice"), column).repartition("slice").sortWithinPartitions("slice")
    return SharedFilter(layout, dealt.mapInArrow(_slices(layout.size), SLICE_SCHEMA))
