"""Groups of similar texts, against a comparison of all pairs on small made-up rows."""

import random
import re

import pytest

from tests.llm.conftest import ODD_TEXTS, prose, word
from tracksynth.llm import similar_texts
from tracksynth.llm.components import components


def ngrams(text, n):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    if len(found) < n:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + n]) for i in range(len(found) - n + 1)}


def smallest_reachable(count, links):
    home = list(range(count))

    def root(i):
        while home[i] != i:
            i = home[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        home[b] = a
    return [root(i) for i in range(count)]


def edited(rng, text, edits):
    parts = text.split(" ")
    for _ in range(edits):
        parts[rng.randrange(len(parts))] = word(rng)
    return " ".join(parts)


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_groups_are_those_of_all_pairs(spark, make_docs, n, percent):
    rng = random.Random(n)
    texts = [*ODD_TEXTS, *ODD_TEXTS]
    for size in (8, 30, 90, 200, 1200):
        for _ in range(4):
            base = prose(rng, size)
            texts += [edited(rng, base, rng.randint(0, max(1, size // 25))) for _ in range(8)]
    hot = prose(rng, 120)
    texts += [edited(rng, hot, rng.randint(0, 4)) for _ in range(60)] + [hot] * 30 + [hot + " " + prose(rng, 14) for _ in range(20)]
    rng.shuffle(texts)
    sets = [ngrams(t, n) for t in texts]
    links = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    want = smallest_reachable(len(texts), links)
    got = {r.doc_id: r for r in similar_texts.group(make_docs(texts), n, percent).collect()}
    assert {i: r.component_id for i, r in got.items()} == dict(enumerate(want))
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}


def test_repeated_rows_and_missing_ids(spark, make_docs):
    docs = make_docs(["one two three four five six", "", None])
    missing = spark.createDataFrame([(None, "one two three four five six"), (None, "alone")], "doc_id long, text string")
    rows = similar_texts.group(docs.union(docs).select("doc_id", "text").union(missing)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.component_id) for r in rows if r.doc_id is not None or r.component_id is not None) == [
        (False, 0, 0), (False, 0, 0), (False, 1, 1), (False, 1, 1), (False, 2, 2), (False, 2, 2), (True, 0, 0)]
    assert similar_texts.group(make_docs([])).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (-3, 9), (9, -3)]
    links += [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(120)]
    rng.shuffle(links)
    nodes = sorted({x for a, b in links if a != b for x in (a, b)})
    at = {x: i for i, x in enumerate(nodes)}
    want = smallest_reachable(len(nodes), [(at[a], at[b]) for a, b in links if a != b])
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(x, nodes[want[i]]) for i, x in enumerate(nodes)]


@pytest.mark.parametrize("text", ["one", "two words", "now three words", "these are four words"])
def test_a_short_text_alone_in_its_partition(spark, make_docs, text):
    assert [r.text for r in similar_texts.one_of_each(make_docs([text]).coalesce(1)).collect()] == [text]


def test_missing_and_repeated_ids_cost_no_text(spark):
    rng = random.Random(4)
    one, two, three = (prose(rng, 60) for _ in range(3))
    near = one.replace(one.split()[30], "other", 1)
    rows = [(None, one), (None, two), (5, three), (5, near), (5, None), (7, three + " end"), (None, None)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, row string")
    left = similar_texts.one_of_each(docs)
    assert left.columns == docs.columns
    got = sorted((r.doc_id or 0, r.text or "") for r in left.collect())
    assert got == sorted([(0, one), (0, two), (5, three), (5, ""), (0, "")])
