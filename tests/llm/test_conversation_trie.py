"""The trie of conversation prefixes, and the sorted scans and list ranking below it, against plain Python."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import accumulate
from operator import xor

import pytest

from tracksynth.llm import conversation_trie, scans

TURN = "conv_id long, turn long, role string, text string, id string, depth string"


def expected(turns, everyone):
    said = defaultdict(list)
    for c, turn, role, text in turns:
        if c is not None:
            said[c].append((-1 if turn is None else turn, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted({*said, *everyone} - {None}):
        path = tuple(t[1:] for t in sorted(said[c]))
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    out = []
    for node, convs in members.items():
        below = [p for p in members if p[: len(node)] == node]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        leaf = [p for p in below if not any(q[:-1] == p for q in members if q)]
        children = sum(1 for p in below if len(p) == len(node) + 1)
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        out.append((convs[0], len(node), parent, len(convs), children, len(leaf), saved, digest))
    return sorted(out, key=lambda r: r[:2])


def found(spark, turns, everyone=()):
    rows = spark.createDataFrame([(*t, "own", "own") for t in turns], TURN)
    names = spark.createDataFrame([(c,) for c in everyone], "conv_id long") if everyone else None
    return sorted(map(tuple, conversation_trie.trie(rows, names).collect()), key=lambda r: r[:2])


def test_equals_plain_python(spark):
    rng = random.Random(5)
    # Made-up chat turns of few different texts, so that many conversations share their beginnings.
    turns = [(c, t, rng.choice("ab"), rng.choice(["yes", "no no", "é  ü\tx"])) for c in range(60) for t in range(rng.randint(0, 6))]
    turns += [(100, t, "a", "long") for t in range(300)] + [(101, t, "a", "long") for t in range(280)]
    rng.shuffle(turns)
    assert found(spark, turns, range(62)) == expected(turns, range(62))


def test_odd_turns(spark):
    turns = [(1, None, None, None), (1, 0, "a", "x"), (2, None, "", ""), (2, 5, "a", "x"), (None, 0, "a", "x"), (3, 0, "a", "x"), (3, 1, "a", "x"), (4, 7, "a", "x"), (4, 7, "a", "x")]
    assert found(spark, turns, [9, None]) == expected(turns, [9])
    assert found(spark, []) == []
    assert found(spark, [], [5, 7]) == expected([], [5, 7])


def test_running_totals_continue_across_partitions(spark):
    rng = random.Random(1)
    # Two thirds of the rows have one key.
    rows = [(rng.choice([7, 7, 1, 9]), n, rng.randint(-9, 9), rng.getrandbits(63)) for n in range(500)]
    df = spark.createDataFrame(rows, "k long, n long, v long, x long").repartition(5)
    for key in ("k", None):
        got = {r.n: (r.place, r.v, r.x) for r in scans.running(df, key, ["n"], adds=["v"], xors=["x"]).collect()}
        groups = defaultdict(list)
        for r in rows:
            groups[r[0] if key else 0].append(r)
        for group in groups.values():
            sums, xors = accumulate(r[2] for r in group), accumulate((r[3] for r in group), xor)
            assert [got[r[1]] for r in group] == [(i + 1, s, x) for i, (s, x) in enumerate(zip(sums, xors))]


@pytest.mark.parametrize("n", [0, 1, 2, 200])
def test_list_positions(spark, n):
    order = random.Random(n).sample(range(1000), n)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "arc long, next long")
    for most in (10, 1000):
        assert {r.arc: r.position for r in scans.positions(links, most).collect()} == {a: i for i, a in enumerate(order)}
