"""The language model, against exact counts of small made-up texts and on texts it has not seen."""

import collections
import math
import random
import re

import numpy as np
import pytest

from tests.llm.conftest import ODD_TEXTS, prose, word
from tracksynth.llm import language_model as lm


def tokens(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), None]


def floor_of_level(n):
    return max(int(x) for x in lm.LEVELS if x <= n) if n else 0


@pytest.mark.parametrize("frequent", [1 << 20, 40])
def test_scores_follow_the_counts(spark, make_docs, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(lm, "segments_for", lambda docs: 8)
    rng = random.Random(2)
    vocabulary = [word(rng) for _ in range(200)]
    texts = [*ODD_TEXTS, *(prose(rng, rng.randint(1, 300), vocabulary) for _ in range(60))]
    known, new = texts[:60], [*texts[50:], *ODD_TEXTS, "never Seen words"]
    words = collections.Counter(t for text in known for t in tokens(text))
    pairs = collections.Counter(p for text in known for p in zip([None, *tokens(text)], tokens(text)))
    total, distinct = sum(words.values()), len(words)
    model = lm.learn(make_docs(known))
    assert (model.total, model.distinct) == (total, distinct)
    got = {r.doc_id: r for r in lm.score(make_docs(new), model).collect()}
    assert len(got) == len(new)

    made_up = []

    def own(n):
        return (n + 0.5) / (total + 0.5 * (distinct + 1))

    for i, text in enumerate(new):
        found = tokens(text)
        assert (got[i].n_tokens, got[i].n_known) == (len(found), sum(words[t] > 0 for t in found))
        assert got[i].base_score == pytest.approx(sum(math.log10(own(words[t])) for t in found))
        if frequent > 200:  # all counts of words are exact, those of pairs by level
            want = 0
            for a, b in zip([None, *found], found):
                w = lm.PAIR_WEIGHT if words[a] else 0
                want += math.log10(w * floor_of_level(pairs[a, b]) / max(1, words[a]) + (1 - w) * own(words[b]))
            # The filter never loses a count. It seldom makes one up.
            assert got[i].score > want - 1e-6
            made_up.append((got[i].score - want) / len(found))
        assert got[i].score < 0
    assert sum(made_up) <= 0.02 * len(made_up)


def test_a_filter_too_large_for_a_file_gives_the_same_scores(spark, make_docs, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 40)
    monkeypatch.setattr(lm, "segments_for", lambda docs: 8)
    rng = random.Random(6)
    vocabulary = [word(rng) for _ in range(200)]
    texts = [*ODD_TEXTS, *(prose(rng, rng.randint(1, 300), vocabulary) for _ in range(40))]
    known, new = make_docs(texts[:40]), make_docs([*texts, "never Seen words"])
    want = {r.doc_id: r for r in lm.score(new, lm.learn(known)).collect()}
    monkeypatch.setattr(lm, "MAPPED_SEGMENTS", 4)
    monkeypatch.setattr(lm, "CHUNK_BITS", 12)
    model = lm.learn(known)
    assert model.table is not None
    got = lm.score(new, model).collect()
    assert len(got) == len(want)
    for r in got:
        assert tuple(r) == pytest.approx(tuple(want[r.doc_id]))


def test_levels_are_read_back():
    rng = np.random.default_rng(1)
    grams, counts = np.unique(rng.integers(0, 2**64, 50_000, np.uint64)), rng.geometric(0.2, 50_000)
    bits = lm.LevelFilter.segment(grams, counts[: len(grams)], 1 << 30)
    held = lm.LevelFilter(bits, np.array([0]), np.array([len(bits)]))
    level = np.searchsorted(lm.LEVELS, counts[: len(grams)], "right")
    found = held.level(grams)
    assert (found >= level).all() and (found > level).mean() < 0.002
    assert (held.level(rng.integers(0, 2**64, 50_000, np.uint64)) > 0).mean() < 0.002
    # Without room for all, the most frequent stay.
    small = lm.LevelFilter.segment(grams, counts[: len(grams)], 100_000)
    found = lm.LevelFilter(small, np.array([0]), np.array([len(small)])).level(grams)
    assert small.nbytes <= 100_008 and (found[level == level.max()] == level.max()).all()


def test_new_text_of_a_known_kind_is_more_probable(spark, make_docs):
    rng = random.Random(4)
    following = {w: [word(rng) for _ in range(3)] for w in (word(rng) for _ in range(50))}

    def text():
        return " ".join(f"{w} {rng.choice(following[w])}" for w in rng.choices(list(following), k=100))

    model = lm.learn(make_docs([text() for _ in range(100)]))
    rows = lm.score(make_docs([text() for _ in range(10)]), model).collect()
    assert all(r.score > 0.9 * r.base_score for r in rows)


def test_without_texts(spark, make_docs):
    model = lm.learn(make_docs([]))
    assert lm.score(make_docs([]), model).count() == 0
    row = lm.score(make_docs(["some text"]), model).first()
    assert (row.n_tokens, row.n_known) == (3, 0) and math.isfinite(row.score)
