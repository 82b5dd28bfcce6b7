"""Test items in texts, against an edit-distance table, on small made-up rows."""

import random

from tests.llm.conftest import ODD_TEXTS, prose
from tracksynth.llm import decontamination as dc


def edit_table(item, text):
    """Least edit distance of the item to any passage of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def changed(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text))
        text[at] = rng.choice(["", "x", text[at] + "y"])
    return "".join(text)


def test_distance_and_place():
    rng = random.Random(1)
    for _ in range(150):
        item = "".join(rng.choice("abc ") for _ in range(rng.randint(1, 90)))
        text = "".join(rng.choice("abc ") for _ in range(rng.randint(0, 60))) + changed(rng, item, rng.randint(0, 6))
        distance, end = dc.closest(dc.character_bits(item), len(item), text)
        assert distance == edit_table(item, text) == edit_table(item, text[:end])
        again, size = dc.closest(dc.character_bits(item[::-1]), len(item), text[:end][::-1], from_start=True)
        assert again == distance and edit_table(item, text[end - size : end]) == distance


def test_items_are_found_within_the_budget(spark, make_docs, monkeypatch):
    rng = random.Random(2)
    items = [prose(rng, rng.randint(12, 40)) for _ in range(12)]
    texts = [*ODD_TEXTS]
    for item in items:
        budget = len(dc.plain(item)) * dc.PERCENT // 100
        for edits in (0, budget // 2, budget, budget + 1, 3 * budget):
            texts.append(prose(rng, 30) + " " + changed(rng, item, edits) + "\n" + prose(rng, 20))
    texts += [items[0].upper().replace(" ", "  \n"), f"{items[1]} {prose(rng, 50)} {items[1]} {items[2]}", *(prose(rng, 80) for _ in range(10))]
    listed = spark.createDataFrame([*enumerate(items), (0, items[0]), (90, None), (91, ""), (92, "too short"), (None, items[5])], "item_id long, text string")
    want = set()
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            distance = edit_table(dc.plain(item), dc.plain(text)) if len(text or "") < 4000 else 10**6
            if distance <= len(dc.plain(item)) * dc.PERCENT // 100:
                want |= {(i, k, distance)} | ({(i, None, distance)} if k == 5 else set())
    monkeypatch.setattr(dc, "BLOCK_BYTES", 500)  # several blocks of items
    docs = make_docs(texts)
    rows = dc.find(docs, listed).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in rows} == want
    for r in rows:
        passage = dc.plain(texts[r.doc_id])[r.start : r.stop]
        assert edit_table(dc.plain(items[5 if r.item_id is None else r.item_id]), passage) == r.distance
    assert len([r for r in rows if r.doc_id == len(ODD_TEXTS) + 61 and r.item_id == 1]) == 2
    clean = dc.without_items(docs.union(docs), listed)
    assert clean.columns == docs.columns
    left = [r.doc_id for r in clean.collect()]
    assert sorted(left) == sorted(2 * [i for i in range(len(texts)) if i not in {w[0] for w in want}])
    assert dc.find(make_docs([]), listed).count() == dc.find(docs, listed.limit(0)).count() == 0
