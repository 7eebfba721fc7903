"""Prefix trie of conversations: which openings are shared, by how many, and what caching them saves.

A conversation is a path of turns, each known by a 128-bit digest of its role and text. Paths are range-partitioned
by splitters taken from a sample. The trie of the splitter paths, the skeleton, is broadcast: a node that two
shards share is a prefix of the splitter between them, so it is in the skeleton. Each shard is sorted and read
once, and finishes all its other nodes. For skeleton nodes the shards emit partial aggregates, which are summed, and
then rolled up over the skeleton. Its size is bounded by the number of shards times the turns of a path.

Equal paths are split between shards by their conversation id, so one conversation that is repeated very often
is no large task either.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.session import new_work_dir

DIGEST = 16
SAMPLED_PER_SHARD = 20
IDS_PER_CHUNK = 10_000
OUT_ROWS = 10_000
NODE_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends_sha256 string, skeleton int, parent_skeleton int, size long, shard int, "
               "chunk int, ids binary")
NODE_COLUMNS = [x.split()[0] for x in NODE_SCHEMA.split(", ")]
RESULT_COLUMNS = NODE_COLUMNS[:8]


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) with the turns in order as (digest, size): size is the text's length in bytes.

    Turns are ordered by ``turn``, null first. Equal ones are ordered by role, by the first 32 characters of their texts
    and then by digest, so that no text is moved. Null roles and texts are empty. Rows without a conv_id are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws("", F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    row = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"), F.left(text, F.lit(32)).alias("start"),
                   digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    return (conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.array_sort(F.collect_list(row)).alias("rows"))
            .select("conv_id", F.transform("rows", lambda r: F.struct(r["digest"].alias("digest"), r["size"].alias("size")))
                    .alias("turns")))


def with_shared_openings(turns: DataFrame, family: int = 5, most: int = 9) -> DataFrame:
    """Rebuild every conversation c on the opening of its family's first one, c - c % ``family``.

    It takes that conversation's first h turns (all if it has fewer, none if there is no such conversation), followed
    by its own turns after its first h. h is the CRC-32 of c in decimal, modulo ``most``.
    """
    first = F.col("conv_id") - F.pmod("conv_id", F.lit(family))
    openings = (turns.where(F.pmod("conv_id", F.lit(family)) == 0)
                .select(F.col("conv_id").alias("first_id"), F.slice("turns", 1, most - 1).alias("opening")))
    h = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most).cast("int")
    own = F.slice("turns", h + 1, F.greatest(F.size("turns") - h, F.lit(0)))
    return (turns.withColumn("first_id", first).join(openings, "first_id", "left")
            .select("conv_id", F.when(F.col("opening").isNull(), own)
                    .otherwise(F.concat(F.slice("opening", F.lit(1), h), own)).alias("turns")))


def skeleton_of(splitters: list[tuple[bytes, int]]) -> dict[tuple[int, bytes], int]:
    """The trie of the splitters' paths: (node, digest of the next turn) -> child. The root is 0; parents come first."""
    trie: dict[tuple[int, bytes], int] = {}
    for path, _ in splitters:
        node = 0
        for at in range(0, len(path), DIGEST):
            node = trie.setdefault((node, path[at:at + DIGEST]), len(trie) + 1)
    return trie


def _with_shard(splitters):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            shard = pa.array([bisect_right(splitters.value, key) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([shard, *batch.columns], ["shard", *batch.schema.names])
    return run


class _Node:
    """A node whose members are still being read."""

    def __init__(self, digest: bytes, size: int, skeleton: int | None):
        self.digest, self.size, self.skeleton = digest, size, skeleton
        self.least, self.members, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.waiting = [], []
        self.hash, self.hashed, self.chunk = None, False, 0

    def add(self, least: int, members: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.members += members


class _Shard:
    """Builds the nodes of one sorted shard; finished rows are added to ``out``."""

    def __init__(self, number: int, trie: dict, out: list):
        self.number, self.trie, self.out, self.path = number, trie, out, b""
        self.open = [_Node(b"", 0, 0)]

    def add(self, conv_id: int, path: bytes, sizes: list[int]) -> None:
        same, most = 0, min(len(path), len(self.path))
        while same < most and path[same:same + DIGEST] == self.path[same:same + DIGEST]:
            same += DIGEST
        while len(self.open) > same // DIGEST + 1:
            self.close()
        for depth in range(same // DIGEST, len(sizes)):
            digest, above = path[depth * DIGEST:(depth + 1) * DIGEST], self.open[-1].skeleton
            skeleton = None if above is None else self.trie.get((above, digest))
            self.open.append(_Node(digest, sizes[depth], skeleton))
        self.path, node = path, self.open[-1]
        node.add(conv_id, 1)
        node.ends.append(conv_id)
        if len(node.ends) == IDS_PER_CHUNK:
            self.flush(node)

    def flush(self, node: _Node) -> None:
        """Hash the ids of conversations that end here, or send them on if other shards may have more."""
        ids = ",".join(map(str, node.ends)).encode()
        node.ends = []
        if node.skeleton is not None:
            self.out.append((None,) * 8 + (node.skeleton, None, None, self.number, node.chunk, ids))
            node.chunk += 1
        else:
            node.hash = node.hash or hashlib.sha256()
            node.hash.update(b"," + ids if node.hashed else ids)
            node.hashed = True

    def close(self) -> None:
        node, depth = self.open.pop(), len(self.open)
        above = self.open[-1] if self.open else None
        if node.ends:
            self.flush(node)
        if above:
            above.add(node.least, node.members)
        if node.skeleton is not None:
            self.out.append((node.least, depth, None, node.members, node.children, node.leaves, node.saved, None,
                             node.skeleton, None, node.size, None, None, None))
            return
        leaves = node.leaves or 1
        saved = node.saved + (node.members - 1) * node.size
        above.children, above.leaves, above.saved = above.children + 1, above.leaves + leaves, above.saved + saved
        digest = (node.hash or hashlib.sha256()).hexdigest()
        row = (node.least, depth, None, node.members, node.children, leaves, saved, digest, None, above.skeleton) + (None,) * 4
        if above.skeleton is None:
            above.waiting.append(row)  # its parent's smallest member isn't known yet
        else:
            self.out.append(row)
        self.out.extend((*x[:2], node.least, *x[3:]) for x in node.waiting)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [x.split() for x in NODE_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, types[t]) for x, (_, t) in zip(zip(*rows), fields)], NODE_COLUMNS)


def _nodes(trie):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        shard = None
        for batch in batches:
            for number, conv_id, path, sizes in zip(*(batch.column(c).to_pylist() for c in ("shard", "conv_id", "path", "sizes"))):
                if shard is None or shard.number != number:
                    while shard and shard.open:
                        shard.close()
                    shard = _Shard(number, trie.value, out)
                shard.add(conv_id, path, sizes)
                if len(out) >= OUT_ROWS:
                    yield _batch(out)
                    out.clear()
        while shard and shard.open:
            shard.close()
        if out:
            yield _batch(out)
    return run


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per skeleton node, from its chunks of ids in order."""
    node, state = None, hashlib.sha256()
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("skeleton").to_pylist(), batch.column("ids").to_pylist()):
            if key != node:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids)
            else:
                state.update(b"," + ids)
        if done:
            yield pa.RecordBatch.from_pylist([{"skeleton": k, "digest": d} for k, d in done], END_SCHEMA)
    if node is not None:
        yield pa.RecordBatch.from_pylist([{"skeleton": node, "digest": state.hexdigest()}], END_SCHEMA)


END_SCHEMA = pa.schema([("skeleton", pa.int32()), ("digest", pa.string())])


def roll_up(trie: dict[tuple[int, bytes], int], partial: dict[int, tuple], ends: dict[int, str]) -> list[tuple]:
    """The skeleton's nodes, from their summed partial aggregates."""
    above = {child: parent for (parent, _), child in trie.items()}
    none = hashlib.sha256().hexdigest()
    totals = {k: list(v) for k, v in partial.items()}
    rows = []
    for node in sorted(totals, reverse=True):  # children before their parents
        least, depth, members, children, leaves, saved, size = totals[node]
        leaves, saved, parent = leaves or 1, saved + (members - 1) * size, above.get(node)
        if parent is not None:
            own = totals[parent]
            own[3], own[4], own[5] = own[3] + 1, own[4] + leaves, own[5] + saved
        rows.append((least, depth, None if parent is None else totals[parent][0], members, children, leaves, saved,
                     ends.get(node, none), node))
    return rows


def prefix_trie(paths: DataFrame, shards: int | None = None) -> DataFrame:
    """The nodes of the trie of ``paths`` (conv_id, turns), where turns are (digest, size) as ``conversation_turns`` has them.

    A node at depth d stands for a distinct sequence of d first turns; the root, at depth 0, for all conversations.
    Returns per node: conv_id, the smallest of the conversations that start with it (its members); depth;
    parent_conv_id, the parent's conv_id (null for the root); n_convs, members; n_children; n_leaves, childless nodes in its
    subtree, itself included; saved_tokens, over its subtree, (n_convs - 1) times the bytes of the node's last text;
    ends_sha256, the SHA-256 of the ids of members that end at the node, ascending and joined by commas.

    A table without conversations has no nodes.
    """
    spark = paths.sparkSession
    work = new_work_dir(spark, "prefix_trie")
    (paths.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"))
     .write.parquet(f"{work}/paths"))
    paths = spark.read.parquet(f"{work}/paths")
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted((bytes(r["path"]), r["conv_id"]) for r in paths.select("conv_id", "path")
                    .orderBy(F.xxhash64("conv_id"), "conv_id").limit(shards * SAMPLED_PER_SHARD).collect())
    splitters = sorted({sample[i * len(sample) // shards] for i in range(1, shards)}) if sample else []
    trie = skeleton_of(splitters)
    context = spark.sparkContext
    (paths.mapInArrow(_with_shard(context.broadcast(splitters)), "shard int, conv_id long, path binary, sizes array<long>")
     .repartition(shards, "shard").sortWithinPartitions("shard", "path", "conv_id")
     .mapInArrow(_nodes(context.broadcast(trie)), NODE_SCHEMA).write.parquet(f"{work}/nodes"))
    nodes = spark.read.parquet(f"{work}/nodes")
    shared = nodes.where("skeleton is not null")
    partial = {r[0]: tuple(r)[1:] for r in shared.where("ids is null").groupBy("skeleton").agg(
        F.min("conv_id"), F.max("depth"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens"),
        F.max("size")).collect()}
    ends = {r[0]: r[1] for r in shared.where("ids is not null").select("skeleton", "shard", "chunk", "ids")
            .repartition("skeleton").sortWithinPartitions("skeleton", "shard", "chunk")
            .mapInArrow(_end_digests, "skeleton int, digest string").collect()}
    (spark.createDataFrame(roll_up(trie, partial, ends), ", ".join(NODE_SCHEMA.split(", ")[:9]))
     .write.parquet(f"{work}/skeleton"))
    skeleton = spark.read.parquet(f"{work}/skeleton")
    parents = skeleton.select(F.col("skeleton").alias("parent_skeleton"), F.col("conv_id").alias("above"))
    local = nodes.where("skeleton is null").join(parents, "parent_skeleton", "left")
    return (local.withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")).select(*RESULT_COLUMNS)
            .unionByName(skeleton.select(*RESULT_COLUMNS)))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all ``conversations``, each rebuilt on its family's opening."""
    turns = conversation_turns(spark.read.parquet(f"{data_dir}/conversations.parquet"))
    work = new_work_dir(spark, "conversation_turns")
    turns.write.parquet(work)
    return prefix_trie(with_shared_openings(spark.read.parquet(work)))
