"""Embedding near-duplicates by iterative quantisation and multi-index Hamming tables.

A rotation is learned that brings centred vectors close to the corners of a cube, so that the signs of
the rotated components make balanced codes in which similar vectors differ in few bits. Codes are cut into
substrings, each with a table of its own. A row enters a table once for each way to leave out one bit
of the substring, so two rows meet if theirs differ in one bit at most. Substrings grow with the number of
vectors, and there are as many tables (with more rotations) as the wanted recall needs.

Rows that meet and whose whole codes are close are candidates. Each candidate pair is compared by cosine with
the original vectors in double precision, and only true links make groups. Where many rows meet, a few leaders
take in the rows near them; rows around one leader that true links leave apart are then compared with each
other. At last all pairs within a true group are compared, in blocks of bounded size, to count each row's links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.key_runs import PLAIN_ROWS, distinct_pairs, pairs_of_small_keys, runs, whole_keys
from rosterflow.llm.ngram_join import deal_blocks
from rosterflow.llm.text_hash import BASE, U64, mix
from rosterflow.operators.components import star_components
from rosterflow.session import new_work_dir

SAMPLE_ROWS = 10_000
BITS = 64
RECALL = 0.95
BLOCK_ROWS = 2_000
LEADER_BITS = 6


def learn_rotations(sample: np.ndarray, many: int, rounds: int = 30) -> list[tuple[np.ndarray, np.ndarray]]:
    """(projection, shift) pairs. Each starts from another random rotation and alternates between the
    nearest corners and the rotation that fits them best; the shift puts half of the sample on each side."""
    centre = sample.mean(0)
    _, _, axes = np.linalg.svd(sample - centre, full_matrices=False)
    axes = axes[:BITS].T
    low, out = (sample - centre) @ axes, []
    for seed in range(many):
        turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(low.shape[1],) * 2))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.sign(low @ turn).T @ low)
            turn = (u @ v).T
        projection = axes @ turn
        out.append((projection, np.median(sample @ projection, axis=0)))
    return out


def plan_tables(rows: int, least_cosine: float, bits: int) -> list[tuple[int, int, int]]:
    """(rotation, first bit, width) of every table."""
    width = min(bits, max(8, math.ceil(math.log2(max(rows, 2)))))
    differ = math.acos(least_cosine) / math.pi  # chance that one bit differs at the threshold
    meet = (1 - differ) ** width + width * differ * (1 - differ) ** (width - 1)
    tables = math.ceil(math.log(1 - RECALL) / math.log(1 - min(meet, 0.999)))
    each = max(1, bits // width)
    return [(i // each, i % each * width, width) for i in range(tables)]


def unit_rows(column: pa.Array, size: int | None) -> np.ndarray:
    """Rows of length 1 in double precision; NaN for vectors that can't be compared."""
    out = np.full((len(column), size or 0), np.nan)
    for i, x in enumerate(column):
        if x.is_valid and len(x) == size and not x.values.null_count:
            own = x.values.to_numpy(zero_copy_only=False).astype(float)
            top = np.abs(own).max() if len(own) else 0
            if 0 < top < np.inf:
                own = own / top
                out[i] = own / np.sqrt(own @ own)
    return out


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(vec_id, node, unit): exact copies share a node, and vectors that can't be compared have none."""
    for batch in batches:
        ids, vectors = batch.column("vec_id"), batch.column("embedding")
        sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
        node, units = np.zeros(len(ids), np.int64), np.full(len(ids), None)
        for size in np.unique(sizes[sizes > 0]).tolist():
            rows = np.flatnonzero(sizes == size)
            x = unit_rows(vectors.take(pa.array(rows)), size)
            weights = mix(np.arange(1, size + 1, dtype=U64) * U64(BASE))
            node[rows] = mix((mix((x + 0.0).view(U64)) * weights).sum(1, dtype=U64) + U64(size)).view(np.int64)
            for i, unit in zip(rows, x):
                if not np.isnan(unit[0]) and ids[int(i)].is_valid:
                    units[i] = unit.tobytes()
        yield pa.RecordBatch.from_arrays([ids, pa.array(node, mask=np.equal(units, None)), pa.array(units, pa.binary())],
                                         ["vec_id", "node", "unit"])


def by_length(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[pa.Table | pa.RecordBatch, np.ndarray]]:
    """The rows of each vector length, with their unit vectors as a matrix."""
    sizes = pc.binary_length(table.column("unit")).to_numpy()
    for size in np.unique(sizes):
        some = table.filter(pa.array(sizes == size))
        yield some, np.frombuffer(b"".join(some.column("unit").to_pylist())).reshape(some.num_rows, -1)


def _keys(plans: dict[int, tuple[list, list]]):
    """Rows (key, node, code) of the tables. ``plans`` has rotations and tables for each vector length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, x in by_length(batch):
                if x.shape[1] not in plans:
                    continue
                node = some.column("node").to_numpy()
                rotations, tables = plans[x.shape[1]]
                signs = [x @ p > shift for p, shift in rotations]
                codes = [np.pad(s, ((0, 0), (0, BITS - s.shape[1]))) for s in signs]
                codes = [np.packbits(s, axis=1, bitorder="little").view(U64)[:, 0] for s in codes]
                for t, (turn, start, width) in enumerate(tables):
                    part = (codes[turn] >> U64(start)) & U64((1 << width) - 1)
                    for bit in range(width):
                        place = mix(np.array([x.shape[1] << 32 | t * BITS + bit + 1], U64))
                        key = mix((part & ~(U64(1) << U64(bit))) * U64(BASE) + place)
                        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(node),
                                                          pa.array(codes[turn].view(np.int64))], ["key", "node", "code"])
    return run


def close_codes(codes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that leave no two rows apart whose codes differ in up to ``most`` bits. Leaders take in the rows
    near them; a row is linked to every leader that a row close to it may have."""
    free, a, b = np.ones(len(codes), bool), [], []
    while free.any():
        leader = int(free.argmax())
        apart = np.bitwise_count(codes ^ codes[leader])
        near = np.flatnonzero(apart <= LEADER_BITS + most)
        a.append(np.full(len(near), leader)), b.append(near)
        free &= apart > LEADER_BITS
    return np.concatenate(a), np.concatenate(b)


def _candidates(most: int):
    """Pairs of rows under one key with close codes. Of a key with many rows, links from leaders, each with
    a number for the rows around that leader."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "key"):
            key, node = table.column("key").to_numpy(), table.column("node").to_numpy()
            code = table.column("code").to_numpy().view(U64)
            starts, sizes = runs(key)
            a, b = [node[:0]], [node[:0]]
            for i, j in pairs_of_small_keys(key, sizes):
                near = np.bitwise_count(code[i] ^ code[j]) <= most
                a.append(node[i[near]]), b.append(node[j[near]])
            a, b = distinct_pairs(np.concatenate(a), np.concatenate(b))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64())], ["a", "b", "around"])
            for start, size in zip(starts[sizes > PLAIN_ROWS], sizes[sizes > PLAIN_ROWS]):
                i, j = close_codes(code[start:start + size], most)
                a, b = node[start + i], node[start + j]
                around = mix(a.view(U64) + mix(key[start:start + 1].view(U64))).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(around)], ["a", "b", "around"])
    return run


def _true_links(least_cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, x in by_length(batch):
                y = np.frombuffer(b"".join(some.column("other").to_pylist())).reshape(x.shape)
                yield some.select(["a", "b"]).filter(pa.array(np.einsum("ij,ij->i", x, y) >= least_cosine))
    return run


def _linked_rows(least_cosine: float, batches: Iterator[pa.RecordBatch]):
    """(rows, i, j): linked rows i < j of one block or pair of blocks, from rows sorted by key. Of a pair of
    blocks, only links between the two."""
    for table in whole_keys(batches, "key"):
        for some, x in by_length(table):
            key = some.column("key").to_numpy()
            cross, own = (some.column(c).to_numpy() for c in ("cross", "own"))
            starts, sizes = runs(key)
            for i, j in pairs_of_small_keys(key, sizes):
                hit = (np.einsum("ij,ij->i", x[i], x[j]) >= least_cosine) & (~cross[i] | (own[i] != own[j]))
                yield some, i[hit], j[hit]
            for start, size in zip(starts[sizes > PLAIN_ROWS], sizes[sizes > PLAIN_ROWS]):
                for first in range(start, start + size, 500):
                    some_rows, rest = slice(first, min(first + 500, start + size)), slice(first, start + size)
                    hit = np.triu(x[some_rows] @ x[rest].T >= least_cosine, 1)
                    if cross[start]:
                        hit &= own[some_rows, None] != own[None, rest]
                    i, j = np.nonzero(hit)
                    yield some, first + i, first + j


def _bridges(least_cosine: float):
    """One link for each two groups (``label``) that have any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, i, j in _linked_rows(least_cosine, batches):
            label = some.column("label").to_numpy()
            a, b = distinct_pairs(label[i], label[j])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def _link_counts(least_cosine: float):
    """For each node its links to others, counted with their copies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, i, j in _linked_rows(least_cosine, batches):
            copies, node = some.column("copies").to_numpy(), some.column("node").to_numpy()
            links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
            got = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(node[got]), pa.array(links[got].astype(np.int64))], ["node", "links"])
    return run


def _in_blocks(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of every group ``root`` with their vectors, dealt out as pairs of blocks and sorted by pair."""
    dealt = deal_blocks(members.withColumn("one", F.lit(1)), "one", BLOCK_ROWS, "node", with_own=True)
    return (dealt.join(nodes, "node")
            .withColumn("key", F.xxhash64("root", "left", "right")).withColumn("cross", F.expr("left <> right"))
            .drop("root", "left", "right", "one", "blocks").repartition("key").sortWithinPartitions("key"))


def _plan(nodes: DataFrame, size: int, rows: int, least_cosine: float) -> tuple[list, list]:
    """Rotations and tables for the vectors of one length, learned from at most ``SAMPLE_ROWS`` of them."""
    own = nodes.where(F.octet_length("unit") == 8 * size)
    sample = [np.frombuffer(r["unit"]) for r in own.orderBy(F.xxhash64("node"), "node").select("unit").limit(SAMPLE_ROWS).collect()]
    tables = plan_tables(rows, least_cosine, min(BITS, size, len(sample)))
    return learn_rotations(np.stack(sample), tables[-1][0] + 1), tables


def link_embeddings(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding) with a cosine of at least ``least_cosine``.

    Returns per row vec_id, n_links (other rows linked directly), component_id (the smallest vec_id that
    links reach, itself included) and kept (vec_id is component_id). Exact copies and repeated rows are linked.
    Null and zero vectors, those with null or non-finite components and rows without an id are linked with
    nothing. Vectors are compared with those of the same length; each length has rotations of its own. No pair below the threshold is linked; a pair above it may be
    missed with a probability of about ``1 - RECALL`` at the threshold, and less the closer it is.
    """
    spark = vectors.sparkSession
    work = new_work_dir(spark, "embedding_links")
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    vectors.mapInArrow(_nodes, "vec_id long, node long, unit binary").write.parquet(f"{work}/units")
    rows = spark.read.parquet(f"{work}/units")
    nodes = (rows.where("node is not null").groupBy("node")
             .agg(F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit")))
    nodes.write.parquet(f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")
    lengths = nodes.groupBy((F.octet_length("unit") / 8).cast("int").alias("size")).count().where("count > 1").collect()
    plans = {r["size"]: _plan(nodes, r["size"], r["count"], least_cosine) for r in lengths}
    differ = math.acos(least_cosine) / math.pi
    most = math.ceil(BITS * differ + 3 * math.sqrt(BITS * differ * (1 - differ)))
    (nodes.select("node", "unit").mapInArrow(_keys(plans), "key long, node long, code long")
     .repartition("key").sortWithinPartitions("key")
     .mapInArrow(_candidates(most), "a long, b long, around long").write.parquet(f"{work}/met"))
    met = spark.read.parquet(f"{work}/met")
    (met.select("a", "b").where("a <> b").distinct()
     .join(nodes.select(F.col("node").alias("a"), "unit"), "a")
     .join(nodes.select(F.col("node").alias("b"), F.col("unit").alias("other")), "b")
     .mapInArrow(_true_links(least_cosine), "a long, b long").write.parquet(f"{work}/links"))
    links = spark.read.parquet(f"{work}/links")
    labels = star_components(links).toDF("node", "label")
    around = (met.where("around is not null").select(F.col("around").alias("root"), F.col("b").alias("node"))
              .join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    apart = around.groupBy("root").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    (_in_blocks(around.join(apart.select("root"), "root", "left_semi"), nodes.select("node", "unit"))
     .mapInArrow(_bridges(least_cosine), "a long, b long").distinct().write.parquet(f"{work}/bridges"))
    groups = star_components(links.union(spark.read.parquet(f"{work}/bridges"))).toDF("node", "root")
    counts = (_in_blocks(groups, nodes).mapInArrow(_link_counts(least_cosine), "node long, links long")
              .groupBy("node").agg(F.sum("links").alias("links")))
    own = (nodes.select("node", "copies").join(counts, "node", "left").join(groups, "node", "left")
           .select("node", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "node").alias("root")))
    found = rows.select("vec_id", "node").join(own, "node", "left")
    least = found.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("least"))
    component = F.coalesce("least", "vec_id")
    return (found.join(least, "root", "left")
            .select("vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates in ``embeddings``."""
    return link_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
