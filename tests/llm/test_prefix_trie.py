import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from rosterflow.llm import prefix_trie as P

SCHEMA = "conv_id long, turn int, role string, text string"


def _brute(rows):
    """The nodes' rows, by listing every prefix of every rebuilt conversation."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [x[2:] for x in sorted(t)] for c, t in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 9
        path = tuple(turns.get(c - c % 5, [])[:h] + own[h:])
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)

    def below(p):
        return [p] + [y for x in children[p] for y in below(x)]

    out = []
    for p, m in members.items():
        subtree = below(p)
        out.append((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]),
                    sum(not children[x] for x in subtree),
                    sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in subtree if x),
                    hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()))
    return sorted(out, key=str)


def _nodes(spark, rows, shards=None):
    turns = P.conversation_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))
    return sorted(map(tuple, P.prefix_trie(P.with_shared_openings(turns), shards).collect()), key=str)


def _rows(seed):
    """Made-up chats over few texts, so that openings repeat; one chat is repeated very often."""
    rng = random.Random(seed)
    rows = []
    for conv in rng.sample(range(900), 300):
        often = conv % 3 == 0
        for turn in range(4 if often else rng.randrange(1, 12)):
            rows.append((conv, turn, "user" if turn % 2 else "system", "é" * turn if often else rng.choice(["a", "bb", "", "ü"])))
    return rows


@pytest.mark.parametrize("shards", [1, 2, 7, 40])
def test_matches_listing_of_all_prefixes(spark, monkeypatch, shards):
    monkeypatch.setattr(P, "IDS_PER_CHUNK", 3)
    monkeypatch.setattr(P, "OUT_ROWS", 50)
    rows = _rows(shards)
    assert _nodes(spark, rows, shards) == _brute(rows)


def test_odd_rows(spark):
    rows = [(1, None, "user", "x"), (1, None, "user", "x"), (1, 0, None, "y"), (1, 0, "user", None), (2, 5, None, None),
            (None, 1, "user", "lost"), (7, 1, "user", "only"), (11, 2, "b", "t"), (11, 2, "a", "t"), (10, 0, "s", "long " * 9000)]
    assert _nodes(spark, rows) == _brute(rows)
    assert _nodes(spark, []) == []


def test_conversations_left_without_turns_end_at_the_root(spark):
    lone = [c for c in range(1, 200) if c % 5 and zlib.crc32(str(c).encode()) % 9]
    rows = [(c, 0, "user", "hello") for c in lone]
    got = _nodes(spark, rows)
    assert len(got) == 1 and got[0][:7] == (lone[0], 0, None, len(lone), 0, 1, 0)
    assert got == _brute(rows)


def test_clashing_columns_are_ignored(spark):
    df = spark.createDataFrame([(1, 0, "user", "x", 3, b"p")], SCHEMA + ", skeleton int, path binary")
    assert P.prefix_trie(P.conversation_turns(df)).count() == 2
