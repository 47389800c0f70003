"""All conversations here are made up for the tests."""

import hashlib
import random

import pytest

from cuspide.llm.prefix_trie import ordered_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, k1 int"


def brute_force(rows, ids=()):
    convs = {c: [] for c in ids}
    for conv, turn, role, text in rows:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    members = {}
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    result = set()
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in inside if len(convs[c]) == len(node))))
        result.add((
            min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below), saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return result


def found(spark, rows, ids=()):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    trie = prefix_trie(ordered_turns(turns), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    rows = [tuple(r) for r in trie.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("band", [2, 3, 16])
def test_equals_brute_force(spark, monkeypatch, band):
    monkeypatch.setattr("cuspide.llm.prefix_trie.BAND", band)
    draw = random.Random(band)
    rows = []
    for conv in range(40):
        longest = draw.choice([1, 3, 9, 20])
        rows += [(conv, t, "user", "é" if draw.random() < 0.8 else draw.choice("ab")) for t in range(longest)]
    ids = range(36, 45)
    assert found(spark, rows, ids) == brute_force(rows, ids)


def test_nulls_repeated_turns_and_order(spark):
    rows = [
        (1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "a"), (1, 1, "user", "z"),
        (2, 5, "", ""), (2, 6, "user", "z"), (2, 7, "user", "a"), (None, 1, "user", "z"), (3, 1, "user", "z"), (3, 1, "user", "z"),
    ]
    assert found(spark, rows) == brute_force(rows)


def test_without_turns_or_conversations(spark):
    assert found(spark, [], [7, 3, 10]) == {(3, 0, None, 3, 0, 1, 0, hashlib.sha256(b"3,7,10").hexdigest())}
    assert found(spark, []) == set()
