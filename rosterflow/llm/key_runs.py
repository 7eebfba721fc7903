"""Reads partitions that are sorted by a key as runs of whole keys, so that rows of one key can be compared."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

PLAIN_ROWS = 16  # keys with up to so many rows are compared in full, many keys at a time


def whole_keys(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold all rows of their keys, from batches sorted by an integer ``key``."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
        if kept and (cut or kept[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches(kept + [batch.slice(0, cut)]).combine_chunks()
            kept = []
        elif cut:
            yield pa.table(batch.slice(0, cut))
        kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept).combine_chunks()


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and number of rows of every key in a sorted array."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return starts, np.diff(np.append(starts, len(keys)))


def pairs_of_small_keys(keys: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows under each key with up to ``PLAIN_ROWS`` rows, a few pairs a row at a time."""
    small = np.repeat(sizes <= PLAIN_ROWS, sizes)
    for step in range(1, PLAIN_ROWS):
        i = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        if not len(i):
            break
        yield i, i + step


def distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, smaller one first, without loops."""
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1)[a != b], axis=0)
    return pairs[:, 0], pairs[:, 1]
