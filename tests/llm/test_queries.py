"""The ready-made jobs over folders of tables: their columns, worked out in plain Python."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from tests.llm.conftest import ODD_TEXTS, prose, word
from tests.llm.test_documents import lower
from tracksynth.llm import exact_dedup, language_id, language_model, packing, repeated_passages, sharding, similar_texts, tables

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in two invented languages, with copies, near copies and a passage that repeats."""
    rng = random.Random(21)
    words = {"aa": [word(rng) for _ in range(80)], "bb": [word(rng).upper() + "q" for _ in range(80)]}
    made = [(prose(rng, rng.randint(5, 90), words[lang]), lang) for lang in ("aa", "bb") for _ in range(40)]
    passage = prose(rng, 40)
    made += [(f"{made[i][0]} {passage} {made[i + 1][0]}", "aa") for i in (0, 5)] + [made[3]] * 4 + [(made[7][0].upper(), None)]
    return [*made, *((t, None) for t in ODD_TEXTS)]


@pytest.fixture
def folder(spark, texts):
    path = tables.fresh_path(spark, "query-input")
    spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, lang string").write.parquet(f"{path}/documents.parquet")
    return path


def held_out(i, parts, which):
    return zlib.crc32(str(i).encode()) % parts == which


def test_equal_documents(spark, folder, texts):
    groups = collections.defaultdict(list)
    for i, (t, _) in enumerate(texts):
        groups[lower(t)].append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    got = exact_dedup.equal_documents(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(got) == len(texts) and set(map(tuple, got)) == want


def test_sharded_documents(spark, folder, texts):
    got = sharding.sharded_documents(spark, folder).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    slots = collections.defaultdict(list)
    for r in got:
        text = (texts[r.doc_id][0] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_documents_without_repeats(spark, folder, texts):
    seen, want = set(), {}
    for i, (t, _) in enumerate(texts):
        data = (t or "").encode()
        covered = bytearray(len(data))
        for a in range(len(data) - 99):
            if data[a : a + 100] in seen:
                covered[a : a + 100] = b"\1" * 100
            seen.add(data[a : a + 100])
        kept = bytes(b for b, c in zip(data, covered) if not c)
        want[i] = (len(data), sum(covered), len(re.findall(b"\1+", covered)), hashlib.sha256(kept).hexdigest())
    got = repeated_passages.documents_without_repeats(spark, folder).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


def test_alike_documents(spark, folder, texts):
    sets = []
    for t, _ in texts:
        found = WORD.findall(lower(t))
        sets.append({tuple(found[i : i + 3]) for i in range(max(1, len(found) - 2))} if found else set())
    home = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    home[i] = home[j] = min(home[i], home[j])
        if all(home[h] == h for h in home):
            break
    got = similar_texts.alike_documents(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), home[i]) for i, s in enumerate(sets)}


def test_scored_documents(spark, folder, texts):
    tokens = [[*WORD.findall(lower(t)), None] for t, _ in texts]
    counts = collections.Counter(t for i, ts in enumerate(tokens) if not held_out(i, 5, 1) for t in ts)
    total = counts.total()
    for r in language_model.scored_documents(spark, folder).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(r.doc_id, 5, 1), len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_packed_documents(spark, folder, texts):
    from tokenizers import Tokenizer

    tokenizer, pieces = Tokenizer.from_file(packing.default_tokenizer()), collections.defaultdict(list)
    for r in packing.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    for i, (t, _) in enumerate(texts):
        ids, at = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], 0
        for start, length, crc, size in sorted(pieces[i]):
            piece = b"".join(x.to_bytes(4, "little") for x in ids[start : start + length])
            assert (start, crc, size) == (at, zlib.crc32(piece), len(ids))
            at += length
        assert at == len(ids)


def test_document_languages(spark, folder, texts):
    for r in language_id.document_languages(spark, folder).collect():
        text, lang = texts[r.doc_id]
        assert r.held_out == held_out(r.doc_id, 4, 2) and 0 <= r.score <= 1
        assert r.lang_pred == (lang if lang else r.lang_pred)
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
