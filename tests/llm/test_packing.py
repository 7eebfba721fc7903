import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from rosterflow.llm import packing


def _check_plan(histogram, capacity, plan):
    placed = Counter()
    for filling, many in plan:
        assert many > 0 and sum(a * b for a, b in filling) <= capacity
        placed.update({a: b * many for a, b in filling})
    assert placed == Counter(histogram)


@pytest.mark.parametrize("seed", range(6))
def test_plans_are_close_to_the_lower_bound(seed):
    rng = random.Random(seed)
    histogram = Counter(min(500, int(rng.lognormvariate(4.5, 1)) + 1) for _ in range(rng.choice([3, 60, 3000])))
    plan = packing.packing_plan(histogram, 500)
    _check_plan(histogram, 500, plan)
    least = -(-sum(a * b for a, b in histogram.items()) // 500)
    assert sum(m for _, m in plan) <= least + 1 + least // 100 or len(histogram) < 5


def test_linear_program_finds_what_longest_first_misses():
    # 46 + 54 and 30 + 30 + 40 fill sequences; longest first puts the pieces otherwise.
    histogram = {54: 100, 46: 100, 40: 100, 30: 200}
    plan = packing.packing_plan(histogram, 100)
    _check_plan(histogram, 100, plan)
    assert sum(m for _, m in plan) <= 205


def test_plan_size_does_not_grow_with_the_documents():
    small = {700: 90, 350: 110, 33: 500, 1: 40}
    plan = packing.packing_plan({k: v * 10**9 for k, v in small.items()}, 1000)
    _check_plan({k: v * 10**9 for k, v in small.items()}, 1000, plan)
    assert len(plan) < 100
    assert packing.packing_plan({}, 1000) == []


@pytest.mark.parametrize("capacity", [16, 64])
def test_pieces_have_their_own_places(spark, capacity):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["the", "Cat,", "é", "xyzzy"], k=rng.randrange(0, 90)))) for i in range(150)]
    rows += [(200, None), (None, "no id"), (3, rows[3][1])]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, part int, length int").repartition(5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = packing.pack_documents(df, path, 1, capacity).collect()
    library, want = Tokenizer.from_file(path), Counter()
    for doc, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), capacity)):
            own = np.array(ids[at:at + capacity], "<u4")
            want[(doc, piece, at, len(own), zlib.crc32(own.tobytes()))] += 1
    assert Counter(tuple(r)[:5] for r in got) == want
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= capacity
    assert packing.pack_documents(df.limit(0), path).collect() == []
