"""Top-k search by inner product against brute force."""

import math
import random

import pytest

from tracksynth.llm import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string, part string"


def expected(rows, queries, k):
    """Every query against every row, in plain Python."""

    def whole(v):
        usable = v and all(x is not None and math.isfinite(x) for x in v)
        return [math.floor(256 * x) for x in v] if usable else None

    kept = [(i, whole(v)) for i, v in rows if i is not None and whole(v)]
    out = []
    for q in queries:
        for i, v in kept:
            if i == q:
                scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in kept if j != q and len(w) == len(v))
                out += [(q, n + 1, j, -s) for n, (s, j) in enumerate(scores[:k])]
    return sorted(out)


def found(spark, rows, queries, k):
    vectors = spark.createDataFrame([(i, v, "own", "own") for i, v in rows], SCHEMA)
    asked = vectors.where(vectors.vec_id.isin(queries)) if queries else vectors.limit(0)
    return sorted(map(tuple, nearest_vectors.search(asked, vectors, k).collect()))


@pytest.mark.parametrize("near", [False, True])
def test_equals_brute_force(spark, monkeypatch, near):
    monkeypatch.setattr(nearest_vectors, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(nearest_vectors, "PART_QUERIES", 5)
    rng = random.Random(3)
    # Multiples of 1/4 make many ties; with ``near`` most vectors lie around two centres.
    rows = [(i, [rng.randint(-4, 4) / 4 + near * 4 * (-1) ** (i * d) for d in range(6)]) for i in range(300)]
    queries = list(range(0, 300, 20))
    assert found(spark, rows, queries, 5) == expected(rows, queries, 5)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [-1.0, 0.5]), (2, None), (3, []), (4, [None, 1.0]), (5, [math.nan, 1.0]), (6, [math.inf, 1.0]),
            (None, [9.0, 9.0]), (7, [0.0, 0.0]), (8, [1.0, 2.0]), (9, [5.0]), (10, [7.0]), (11, [-0.001, 0.001]), (12, [3e4, -3e4])]
    ids = [i for i, _ in rows if i is not None]
    assert found(spark, rows, ids, 3) == expected(rows, ids, 3)
    assert found(spark, rows, ids, 50) == expected(rows, ids, 50)
    assert found(spark, rows, [], 3) == found(spark, [], [], 3) == []


def test_repeated_rows_are_all_found(spark):
    rows = [(0, [1.0]), (1, [2.0]), (1, [2.0]), (2, [3.0])]
    assert found(spark, rows, [0], 3) == [(0, 1, 2, 3 * 256**2), (0, 2, 1, 2 * 256**2), (0, 3, 1, 2 * 256**2)]
