"""N-gram Jaccard join: groups of documents whose word-shingle sets are almost the same.

Candidates come from PartEnum signatures. Sets of similar size share a size band. In a band, two
sets over the threshold differ in at most ``k`` shingles. The shingle domain is cut into groups of
three parts, with enough groups that the two sets differ by at most one shingle in one of them, and
so agree on two of its three parts. Each set therefore has one signature for every choice of two
parts in every group, and two similar sets are sure to share one. Signatures of empty choices say
nothing, so groups to spare make up for them; a set with too many of them adds signatures over
other cuts of the domain.

Documents that only share a passage also share signatures now and then. So sets that meet under a
signature are compared there by sketches: each shingle flips one bit, and two sketches can't differ
in more bits than their sets differ in shingles. Only sets that pass are linked into candidate groups,
which therefore stay close to the true ones. Every candidate group is then searched exactly, with true
intersection sizes. No link is lost, and no pairs are listed.

Large groups of copies cost little: where many sets of one Arrow batch are almost the same, one of them
stands for the others under their signatures, and the limit for sketches allows for the difference.
Signatures and groups with very many sets are dealt out as pairs of blocks of bounded size.

Defined results: null and empty texts have no shingles and are linked with nothing. Rows with a
null id keep their counts, have a null component and link nothing. Repeated rows are returned as
often as they occur. Other columns of the input are ignored. Sets are told apart by 64-bit hashes, and
sketches of sets with several thousand shingles cover a fixed part of the domain, with a limit six
standard deviations above what similar sets differ by.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.key_runs import PLAIN_ROWS, distinct_pairs, pairs_of_small_keys, runs, whole_keys
from rosterflow.llm.text_hash import BASE, U64, WordHasher, mix, shingles
from rosterflow.operators.components import star_components
from rosterflow.session import new_work_dir

CUTS = 4             # ways to cut the domain, for sets with many empty choices
SKETCH_BITS = 4096   # of the largest sketches
NEAR_SHARE = 16      # a set stands for those that differ from it by a sixteenth of its shingles
BATCH_SIGNATURES = 500_000  # about so many are held at a time
KEY_ROWS = 20_000    # sets under one signature that are compared in one piece
BLOCK_SHINGLES = 1_000_000


def size_steps(percent: int, most: int) -> np.ndarray:
    """Starts of size steps: two sets over the threshold are in the same or in neighbouring steps."""
    steps = [1]
    while steps[-1] <= most:
        steps.append(steps[-1] * 100 // percent + 1)
    return np.array(steps)


def size_unit(size: int, steps: np.ndarray) -> int:
    """The size step of a set. It takes part in the band of this number and in the next one."""
    return int(np.searchsorted(steps, size, "right")) - 1


def signatures(found: np.ndarray, steps: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a sorted set of shingle hashes. The lowest bit tells whether the band is odd."""
    unit = size_unit(len(found), steps)
    out = []
    for band in (unit, unit + 1):
        largest = int(steps[band + 1]) - 1
        k = 2 * largest * (100 - percent) // (100 + percent)
        groups = k // 2 + 1
        spare = groups // 8 + (groups > 3)
        groups += spare
        edges = ((np.arange(1, 3 * groups, dtype=U64) << U64(32)) // U64(3 * groups)) << U64(32)
        for cut in range(CUTS):
            h = found if cut == 0 else np.sort(mix(found + U64(cut)))
            sums = np.zeros(len(h) + 1, U64)
            np.cumsum(mix(h ^ U64(0x5851F42D4C957F2D)), out=sums[1:])
            at = np.concatenate([[0], np.searchsorted(h, edges), [len(h)]])
            part = (sums[at[1:]] - sums[at[:-1]]).reshape(-1, 3)
            filled = (np.diff(at) > 0).reshape(-1, 3)
            place = np.arange(groups, dtype=U64) * U64(3) + U64(band << 40) + U64(cut << 60)
            empty = np.zeros(groups, bool)
            new = []
            for i, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
                full = filled[:, a] | filled[:, b]
                empty |= ~full
                new.append(np.where(full, mix(mix(part[:, a] + U64(1)) + part[:, b] + mix(place + U64(i))), U64(0)))
            enough = empty.sum() <= spare
            sign = np.concatenate(new)
            if not enough and cut == CUTS - 1:  # empty choices count in the last cut
                sign = np.where(sign == 0, mix(np.tile(place, 3) + U64(7)), sign)
            out.append(sign[sign != 0] & ~U64(1) | U64(band & 1))
            if enough:
                break
    return np.concatenate(out)


def sketch(found: np.ndarray, largest: int) -> bytes:
    """One bit per remainder of the hashes: whether an odd number of shingles has it. The first eight bytes
    tell how often the domain was halved, so that sets of up to ``largest`` shingles fit."""
    level = max(0, math.ceil(math.log2(largest * 1.25 / SKETCH_BITS)))
    bits = max(64, 1 << math.ceil(math.log2((largest >> level) * 1.25)))
    if level:
        found = found[(found >> U64(32)) & U64((1 << level) - 1) == 0]
    odd = np.bincount((found & U64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.array([level], U64).tobytes() + np.packbits(odd.astype(bool)).tobytes()


def _sets(batch: pa.RecordBatch, hasher: WordHasher, n: int) -> Iterator[tuple[int, np.ndarray, int]]:
    words, _, at = hasher.words(batch.column("text"))
    for i in range(batch.num_rows):
        found = shingles(words[at[i]:at[i + 1]], n)
        total = mix(found).sum(keepdims=True) + U64(len(found))
        yield i, found, int(mix(total).view(np.int64)[0])


def _profiles(n: int, percent: int):
    """Per document its set and the set's sketches for its even and its odd band."""
    def run(batches):
        hasher, steps = WordHasher(), size_steps(percent, 1 << 40)
        for batch in batches:
            sizes, keys, sketches = [], [], ([], [])
            for _, found, key in _sets(batch, hasher, n):
                sizes.append(len(found))
                keys.append(key if len(found) else None)
                unit = size_unit(len(found), steps) if len(found) else 0
                for band in (unit, unit + 1):
                    sketches[band & 1].append(sketch(found, int(steps[band + 1]) - 1) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 *(pa.array(x, pa.binary()) for x in sketches)], ["doc_id", "n_shingles", "set_id", "even", "odd"])
    return run


def _leaders(sets: list[np.ndarray], units: np.ndarray, sign: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each set itself, or an earlier one that is almost the same and stands for it. ``owner`` has the
    sets of the sorted signatures ``sign``."""
    starts, sizes = runs(sign)
    first = np.repeat(owner[starts], sizes)
    pair, shared = np.unique((owner * len(sets) + first)[owner != first], return_counts=True)
    later, earlier = pair // len(sets), pair % len(sets)
    likely = (units[later] == units[earlier]) & (4 * shared >= np.bincount(owner, minlength=len(sets))[later])
    leader = np.arange(len(sets))
    for x, y in zip(later[likely].tolist(), earlier[likely].tolist()):
        if leader[x] == x and leader[y] == y:
            a, b = sets[x], sets[y]
            differ = len(a) + len(b) - 2 * len(np.intersect1d(a, b, assume_unique=True))
            if differ <= len(b) // NEAR_SHARE:
                leader[x] = y
    return leader


def _represented(docs: np.ndarray, sets: list[np.ndarray], signs: list[np.ndarray], steps: np.ndarray) -> pa.RecordBatch:
    """Rows (signature, document) of some documents with different sets. One document stands for all that
    have almost the same set; a link to each of these is a signature of its own that only the two have."""
    sign = np.concatenate(signs)
    order = np.argsort(sign, kind="stable")
    sign, owner = sign[order], np.repeat(np.arange(len(sets)), [len(x) for x in signs])[order]
    units = np.array([size_unit(len(x), steps) for x in sets], np.int64)
    leader = _leaders(sets, units, sign, owner)
    led = np.flatnonzero(leader != np.arange(len(sets)))
    if len(led):
        owner = leader[owner]
        _, once = np.unique(mix(sign) + owner.astype(U64) * U64(BASE), return_index=True)
        ids = docs.view(U64)
        link = mix(ids[led] * U64(3) + mix(ids[leader[led]])) & ~U64(1) | (units[led] & 1).astype(U64)
        sign = np.concatenate([sign[once], link, link])
        owner = np.concatenate([owner[once], led, leader[led]])
    return pa.RecordBatch.from_arrays([pa.array(sign.view(np.int64)), pa.array(docs[owner])], ["sign", "doc_id"])


def _signature_rows(n: int, percent: int):
    def run(batches):
        hasher, steps = WordHasher(), size_steps(percent, 1 << 40)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            seen, rows, sets, signs, many = set(), [], [], [], 0
            for i, found, key in _sets(batch, hasher, n):
                if not len(found) or key in seen:
                    continue
                seen.add(key)
                rows.append(i), sets.append(found), signs.append(signatures(found, steps, percent))
                many += len(signs[-1])
                if many > BATCH_SIGNATURES:
                    yield _represented(ids[rows], sets, signs, steps)
                    rows, sets, signs, many = [], [], [], 0
            if rows:
                yield _represented(ids[rows], sets, signs, steps)
    return run


def _shared_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps signatures that several documents have; ``few`` tells whether they can be compared in one piece."""
    for table in whole_keys(batches, "sign"):
        _, sizes = runs(table.column("sign").to_numpy())
        sizes = np.repeat(sizes, sizes)
        table = table.append_column("few", pa.array(sizes <= KEY_ROWS)).filter(pa.array(sizes > 1))
        yield from table.to_batches()


class _Sketches:
    """The sketches of sorted rows, as one array."""

    def __init__(self, table: pa.Table, percent: int):
        self.flat = np.frombuffer(b"".join(table.column("sketch").to_pylist()), U64)
        self.size, self.percent = table.column("n_shingles").to_numpy(), percent
        self.width = np.array([len(x.as_buffer()) // 8 for x in table.column("sketch")], np.int64)
        self.at = np.cumsum(self.width) - self.width

    def near(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether the sets of rows i and j, or sets that they stand for, can be similar."""
        out = np.zeros(len(i), bool)
        for width in np.unique(self.width[i]):
            rows = np.flatnonzero((self.width[i] == width) & (self.width[j] == width))
            for some in np.array_split(rows, len(rows) * width // 4_000_000 + 1):
                a, b = self.at[i[some]], self.at[j[some]]
                differ = np.zeros(len(some), np.int64)
                for word in range(1, width):
                    differ += np.bitwise_count(self.flat[a + word] ^ self.flat[b + word])
                both = self.size[i[some]] + self.size[j[some]]
                most = both / NEAR_SHARE
                most += (both + most) * (100 - self.percent) / (100 + self.percent)
                level = self.flat[a].astype(float)
                most = np.where(level > 0, most / 2 ** level + 6 * np.sqrt(most / 2 ** level), most)
                out[some] = (differ <= most) & (self.flat[a] == self.flat[b])
        return out


def _near_sets(percent: int):
    """Links between the sets under each key whose sketches are near. Under a key with many sets, links
    reach every set that a chain of near ones reaches."""
    def run(batches):
        for table in whole_keys(batches, "key"):
            key, sets, sketches = table.column("key").to_numpy(), table.column("set_id").to_numpy(), _Sketches(table, percent)
            starts, sizes = runs(key)
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i, j in pairs_of_small_keys(key, sizes):
                near = sketches.near(i, j)
                left.append(i[near]), right.append(j[near])
            for start, size in zip(starts[sizes > PLAIN_ROWS], sizes[sizes > PLAIN_ROWS]):
                unseen = np.arange(start, start + size)
                while len(unseen):
                    queue, unseen = [unseen[0]], unseen[1:]
                    while queue and len(unseen):
                        i = np.full(len(unseen), queue.pop())
                        near = sketches.near(i, unseen)
                        left.append(i[near]), right.append(unseen[near])
                        queue += list(unseen[near])
                        unseen = unseen[~near]
            a, b = distinct_pairs(sets[np.concatenate(left)], sets[np.concatenate(right)])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def deal_blocks(members: DataFrame, weight: str, capacity: int, item: str, with_own: bool) -> DataFrame:
    """Adds the block pair (``left``, ``right``) of each row's group ``root`` that the row takes part
    in. Blocks hold about ``capacity`` of ``weight``; a group that fits in one has the pair (0, 0).
    ``with_own`` also deals every block of a larger group with itself."""
    blocks = (members.groupBy("root").agg(F.sum(weight).alias("all"))
              .select("root", F.ceil(F.col("all") / capacity).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64(item), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    if not with_own:
        others = F.filter(others, lambda x: (x != F.col("own")) | (F.col("blocks") == 1))
    return (members.join(blocks, "root").withColumn("own", own).withColumn("other", F.explode(others))
            .withColumn("left", F.least("own", "other")).withColumn("right", F.greatest("own", "other"))
            .drop("other"))


def _search(percent: int):
    """Links the sets of one pair of blocks: from every set reached, look at all not reached yet."""
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        ids, pick = np.unique(ids, return_index=True)
        rows = table.column("shingles").take(pa.array(pick))
        sizes = np.array([len(x.as_buffer()) // 8 for x in rows], np.int64)
        flat = np.concatenate([np.frombuffer(x.as_buffer(), U64) for x in rows])
        _, flat = np.unique(flat, return_inverse=True)
        at = np.concatenate([[0], np.cumsum(sizes)])
        own = [flat[a:b] for a, b in zip(at, at[1:])]
        mark = np.zeros(len(flat), bool)
        left, a, b, queue = np.arange(len(ids)), [], [], []
        view, view_at = flat, at[:-1]
        stale = 0
        gone = np.zeros(len(ids), bool)
        for start in range(len(ids)):
            if gone[start]:
                continue
            gone[start] = True
            stale += 1
            queue = [start]
            while queue:
                i = queue.pop()
                if stale * 4 >= len(left):
                    left = left[~gone[left]]
                    stale = 0
                    if not len(left):
                        break
                    view = np.concatenate([own[j] for j in left])
                    view_at = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
                mark[own[i]] = True
                both = np.add.reduceat(mark[view], view_at, dtype=np.int64)
                mark[own[i]] = False
                hit = left[(100 * both >= percent * (sizes[left] + sizes[i] - both)) & ~gone[left]]
                gone[hit] = True
                stale += len(hit)
                a += [ids[i]] * len(hit)
                b += list(ids[hit])
                queue += list(hit)
            if not len(left):
                break
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _shingle_rows(n: int):
    def run(batches):
        hasher = WordHasher()
        names = ["set_id", "root", "n_shingles", "shingles"]
        for batch in batches:
            found = [x.tobytes() if key == want else None for (_, x, key), want
                     in zip(_sets(batch, hasher, n), batch.column("set_id").to_pylist())]
            out = pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:3]), pa.array(found, pa.binary())], names)
            yield out.filter(out.column("shingles").is_valid())
    return run


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per document its number of distinct shingles and the smallest id that links reach.

    ``words`` is the shingle length; texts with fewer words are one shingle. Two documents are linked
    when 100 * common shingles >= ``percent`` * shingles in either. Returns doc_id, n_shingles and
    component_id.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "jaccard_components")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    (docs.mapInArrow(_profiles(words, percent),
                     "doc_id long, n_shingles long, set_id long, even binary, odd binary")
     .write.parquet(f"{work}/profiles"))
    profiles = spark.read.parquet(f"{work}/profiles")
    known = docs.where("doc_id is not null")
    (known.mapInArrow(_signature_rows(words, percent), "sign long, doc_id long")
     .repartition("sign").sortWithinPartitions("sign")
     .mapInArrow(_shared_signatures, "sign long, doc_id long, few boolean").write.parquet(f"{work}/shared"))
    shared = spark.read.parquet(f"{work}/shared")
    many = deal_blocks(shared.where("not few").select(F.col("sign").alias("root"), "doc_id", F.lit(1).alias("one")),
                       "one", KEY_ROWS, "doc_id", with_own=False)
    (shared.where("few").select("sign", "doc_id", F.lit(0).alias("left"), F.lit(0).alias("right"))
     .union(many.select("root", "doc_id", "left", "right"))
     .join(profiles, "doc_id")
     .select(F.xxhash64("sign", "left", "right").alias("key"), "set_id", "n_shingles",
             F.when(F.col("sign").bitwiseAND(1) == 1, F.col("odd")).otherwise(F.col("even")).alias("sketch"))
     .repartition("key").sortWithinPartitions("key")
     .mapInArrow(_near_sets(percent), "a long, b long").distinct().write.parquet(f"{work}/candidates"))
    groups = star_components(spark.read.parquet(f"{work}/candidates")).toDF("set_id", "root")
    sets = (profiles.where("doc_id is not null and set_id is not null")
            .groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles")))
    found = (known.join(groups.join(sets, "set_id"), "doc_id")
             .mapInArrow(_shingle_rows(words), "set_id long, root long, n_shingles long, shingles binary"))
    dealt = deal_blocks(groups.join(sets, "set_id"), "n_shingles", BLOCK_SHINGLES, "set_id", with_own=False)
    links = (found.select("set_id", "shingles").join(dealt.select("set_id", "root", "left", "right"), "set_id")
             .groupBy("root", "left", "right").applyInArrow(_search(percent), "a long, b long"))
    linked = star_components(links).toDF("set_id", "root")
    rows = profiles.join(linked, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = (rows.where("doc_id is not null and root is not null")
             .groupBy("root").agg(F.min("doc_id").alias("component_id")))
    return (rows.join(least, "root", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies in ``documents``: four-word shingles, Jaccard similarity of 0.85 or more."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
