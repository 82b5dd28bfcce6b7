"""Removed passages, against all strings of small made-up texts."""

import random

import numpy as np
import pytest

from tests.llm.conftest import ODD_TEXTS, prose
from tracksynth.llm import repeated_passages as rp


def expected(texts, length):
    """For each text the bytes covered by a string that starts earlier."""
    seen, out = set(), []
    for text in texts:
        text = (text or "").encode()
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if text[i : i + length] in seen:
                gone[i : i + length] = True
            seen.add(text[i : i + length])
        out.append((text, gone))
    return out


@pytest.mark.parametrize("segments", [1, 8])
def test_every_repeated_string_goes(spark, make_docs, monkeypatch, segments):
    monkeypatch.setattr(rp, "segments_for", lambda docs: segments)
    rng = random.Random(segments)
    shared = [prose(rng, n) for n in (14, 18, 20, 25, 40, 150)]
    texts = [*ODD_TEXTS, "onhe. Is " * 60, "x" * 99, "x" * 100, "x" * 101]
    for _ in range(60):
        texts.append("".join(rng.choice([prose(rng, rng.randint(0, 12)), " ", rng.choice(shared), rng.choice(shared)[rng.randint(0, 20) :]]) for _ in range(5)))
    texts += [texts[30], texts[40][:-3] + "abc", "q" + texts[41]]
    rng.shuffle(texts)
    docs = make_docs(texts).repartition(3)
    rows = {r.doc_id: r for r in rp.without_repeats(docs).collect()}
    assert len(rows) == len(texts)
    for i, (text, gone) in enumerate(expected(texts, 100)):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]).astype(int)))
        assert [(s.start, s.stop) for s in rows[i].spans] == list(zip(edges[::2].tolist(), edges[1::2].tolist())), i
        assert rows[i].n_bytes == len(text) and bytes(rows[i].kept) == bytes(np.frombuffer(text, np.uint8)[~gone])


def test_repeated_rows_and_missing_ids(spark, make_docs):
    text = prose(random.Random(1), 60)
    docs = make_docs([text, text, None]).select("doc_id", "text")
    first = spark.createDataFrame([(None, "new " + text)], "doc_id long, text string")
    rows = rp.without_repeats(docs.union(docs)).collect()
    size = len(text.encode())
    assert sorted((r.doc_id, len(r.kept)) for r in rows) == [(0, size), (0, size), (1, 0), (1, 0), (2, 0), (2, 0)]
    assert {r.doc_id: len(r.kept) for r in rp.without_repeats(docs.union(first)).collect()} == {None: size + 4, 0: 0, 1: 0, 2: 0}
    assert rp.without_repeats(make_docs([])).count() == 0
