"""The conversation trie against a walk over all prefixes. All turns are made up for the tests."""

import collections
import hashlib
import random

import pytest

from scentlab.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def brute(rows, ids=()):
    talks = collections.defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            talks[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    talks = {c: [t[1:] for t in sorted(talks.get(c, []), key=lambda t: t[0])] for c in {*talks, *ids}}
    members = collections.defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = sorted(c for c in convs if len(talks[c]) == len(path))
        out.append((
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[: len(p)] == p and q != p for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return out


def made_up_rows():
    rng = random.Random(5)
    rows = []
    for c in list(range(60)) + [-7, 5000, 1 << 40]:
        for turn in range(rng.randint(1, 6)):
            rows.append((c, None if turn == 0 and c % 9 == 0 else turn, "user" if turn % 2 == 0 else "assistant", rng.choice(["hé", "yes", "", None])))
    for c in range(100, 400):  # many copies
        rows += [(c, 0, "user", "hello"), (c, 1, None, "good morning")]
    rows += [(77, n, "user", "again" if n % 3 else "and") for n in range(300)]  # one long conversation
    rows += [(78, n, "user", "again" if n % 3 else "and") for n in range(280)]
    return rows + [(None, 0, "user", "lost")]


@pytest.mark.parametrize("partitions", [1, 40])
def test_equals_a_walk_over_all_prefixes(spark, partitions):
    rows = made_up_rows()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)  # with 40, long conversations span several tasks
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = spark.createDataFrame([(*r, "an extra column") for r in rows], SCHEMA)
        ids = spark.createDataFrame([(1,), (900,), (901,), (None,), (900,)], "conv_id long")
        found = conversation_trie.trie_report(turns, ids).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(tuple, found), key=repr) == sorted(brute(rows, {900, 901}), key=repr)


def test_empty_and_turnless(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.trie_report(nothing).count() == 0
    found = conversation_trie.trie_report(nothing, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in found] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]


def test_ends_name_every_conversation_once(spark):
    rows = [(1, 0, "u", "a"), (1, 1, "u", "b"), (2, 0, "u", "a"), (3, 0, "ua", ""), (4, 0, "u", "a")]
    trie = conversation_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    ends = {r.conv_id: bytes(r.node) for r in trie.ends.collect()}
    assert len(ends) == 4 and ends[2] == ends[4] and len(set(ends.values())) == 3
