"""Ranked search against scores computed one by one."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import ODD_TEXTS, prose, word
from tests.llm.test_documents import lower
from tracksynth.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def expected(docs, items, k):
    corpus = [(i, terms) for i, t in docs if (terms := Counter(TERM.findall(lower(t))))]
    n_docs, n_terms = len(corpus), sum(c.total() for _, c in corpus)
    df = Counter(t for _, c in corpus for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, terms in corpus:
            length = 75 + 25 * terms.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 12 * length))
                for t in TERM.findall(lower(text))
            )
            if score:
                scores.append((-score, i))
        out += [(item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def found(spark, make_docs, texts, items, k):
    asked = spark.createDataFrame([(*i, "own") for i in items], "item_id long, text string, score string")
    return sorted(map(tuple, ranked_search.search(make_docs(texts), asked, k).collect()))


@pytest.mark.parametrize("groups", [1, 3])
def test_equals_scoring_every_document(spark, make_docs, monkeypatch, groups):
    for name, value in (("TREE_DOCS", 30), ("LEAF_DOCS", 4), ("PIVOTS", 3)):
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(11)
    vocabularies = [[word(rng) for _ in range(60)] for _ in range(3)]
    texts = [prose(rng, rng.randint(1, 80), rng.choice(vocabularies)) for _ in range(250)]
    texts += [texts[0]] * 60 + ODD_TEXTS + [" ".join(vocabularies[0] * 40)]
    items = [(i, prose(rng, 12, rng.choice(vocabularies))) for i in range(12)] + [(20, texts[0]), (21, "a a 7"), (22, None), (23, "unheard-of"), (24, "日本語の文章です")]
    if groups > 1:
        monkeypatch.setattr(ranked_search, "QUERY_BYTES", sum(len((t or "").encode()) for _, t in items) // 2)
    assert found(spark, make_docs, texts, items, 7) == expected(list(enumerate(texts)), items, 7)


def test_no_documents_or_items(spark, make_docs):
    assert found(spark, make_docs, [], [(1, "a")], 5) == found(spark, make_docs, ["a"], [], 5) == []
    assert found(spark, make_docs, [None, "", "."], [(1, "a")], 5) == []
    assert found(spark, make_docs, ["b"], [(1, "a")], 5) == []


def test_a_tree_holds_its_rows_within_its_balls():
    rng = random.Random(2)
    rows = [sorted(rng.sample(range(50), rng.randint(1, 9))) for _ in range(200)] + [[3]] * 50
    values = [np.array([rng.randint(1, 10**6) for _ in r]) if r != [3] else np.array([5]) for r in rows]
    offsets = np.cumsum([0, *map(len, rows)])
    points = ranked_search.Vectors(np.concatenate(rows), np.concatenate(values), offsets)
    tree = ranked_search.BallTree(points, 50, leaf=5)
    assert sorted(tree.order) == list(range(250))

    def below(node):
        if tree.leaves[node]:
            start, n = tree.leaves[node]
            return tree.order[start : start + n].tolist()
        return [r for child in tree.children[node] for r in below(child)]

    for node in range(len(tree.radii)):
        for r in below(node):
            assert np.linalg.norm(points.dense(r, 50) - tree.centroids[node]) <= tree.radii[node]
    assert len(below(0)) == 250
