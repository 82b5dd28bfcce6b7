"""Operators that judge or place each document, against plain Python on small made-up rows."""

import collections
import hashlib
import itertools
import os
import random
import re
import uuid
import zlib

import numpy as np
import pytest

from tests.llm.conftest import ODD_TEXTS, prose, word
from tracksynth.llm import exact_dedup, language_id, license_scan, packing, sharding, tables, url_filter
from tracksynth.llm.textblocks import digest_of


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


# Exact de-duplication


def fresh_index(spark):
    return exact_dedup.DigestIndex.open(spark, tables.fresh_path(spark, "index"), buckets=4)


def test_equal_texts_keep_the_largest_id(spark, make_docs):
    texts = ["One text", "one TEXT", "other", None, "", "É", "é", *ODD_TEXTS, *["hot"] * 50]
    got = {r.doc_id: r for r in exact_dedup.add(make_docs(texts), fresh_index(spark)).collect()}
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[lower(t)].append(i)
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_later_loads_are_compared_with_the_index(spark, make_docs):
    index = fresh_index(spark)
    exact_dedup.add(make_docs(["a", "b"]), index)
    later = make_docs(["B", "c", "c"], first_id=10)
    assert [(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.add(later, index).orderBy("doc_id").collect()] == [
        (10, 1, False), (11, 12, False), (12, 12, True)]
    # A load that is repeated gives the same decisions and adds nothing.
    assert [r.doc_id for r in exact_dedup.survivors(later.union(later), index).collect()] == [12]
    assert index.rows().count() == 3


def test_an_index_is_reopened_under_other_settings(spark, make_docs):
    path, texts = tables.fresh_path(spark, "index"), [f"text {i}" for i in range(200)]
    first = exact_dedup.DigestIndex.open(spark, path, buckets=4)
    exact_dedup.add(make_docs(texts), first)
    spark.sql(f"DROP TABLE {first.table}")  # as in a new session; the digests stay
    again = exact_dedup.DigestIndex.open(spark, path, buckets=8)
    assert exact_dedup.survivors(make_docs([*texts, "new"], first_id=1000), again).collect()[0].text == "new"
    assert again.rows().count() == 201


def test_missing_and_repeated_ids_cost_no_text(spark):
    rows = [(None, "alone"), (None, "two"), (None, "TWO"), (None, "with an id"), (3, "with an id"),
            (5, "copy"), (6, "copy"), (5, "own text"), (5, "more"), (5, "more"), (None, None)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, row string")
    left = exact_dedup.survivors(docs, fresh_index(spark))
    assert left.columns == docs.columns
    got = sorted((r.doc_id or 0, lower(r.text)) for r in left.collect())
    assert got == [(0, ""), (0, "alone"), (0, "two"), (3, "with an id"), (5, "more"), (5, "own text"), (6, "copy")]


def test_the_index_is_read_without_a_shuffle(spark, make_docs):
    index = fresh_index(spark)
    exact_dedup.add(make_docs(["a", "b"]), index)
    groups = make_docs(["a"]).select(exact_dedup.text_sha256().alias("text_sha256")).distinct()
    plan = groups.join(index.rows().hint("merge"), "text_sha256", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_no_documents(spark, make_docs):
    none = make_docs([])
    assert exact_dedup.add(none, fresh_index(spark)).count() == 0
    assert sharding.shard(none, "doc_id", "n_chars", "doc_id").count() == 0
    assert license_scan.scan(none).count() == 0
    assert packing.pack(none, packing.default_tokenizer()).count() == 0
    model = language_id.learn(none, [b"a"], rounds=1)
    assert language_id.identify(none, model).count() == 0
    assert {r.lang_pred for r in language_id.identify(make_docs(["some text", None]), model).collect()} == {"und"}


# Shards


def test_shards_are_even_gapless_and_keep_equal_keys_together(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(-500, 500), rng.randint(1, 2000), "own") for i in range(4000)]
    rows += [(5000 + i, 77, 500, "own") for i in range(3000)] + [(9000, None, None, None)] * 2
    records = spark.createDataFrame(rows, "id long, key long, size long, shard string")
    got = sharding.shard(records, "key", "size", "id", shards=5).collect()
    assert sorted(r.id for r in got) == sorted(r[0] for r in rows)
    bytes_in, slots, homes = collections.Counter(), collections.defaultdict(list), collections.defaultdict(set)
    for r in got:
        bytes_in[r.shard] += r["size"] or 0
        slots[r.shard].append(r.slot)
        homes[r.key].add(r.shard)
    assert set(bytes_in) == set(range(5))
    assert max(bytes_in.values()) - min(bytes_in.values()) < 0.02 * min(bytes_in.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(homes.pop(77)) == 5  # a third of all bytes fits no single shard
    assert all(len(h) == 1 for h in homes.values())


# URL lists


def test_urls_against_all_rules(spark):
    rules = url_filter.RULES + [("a.example.net", "/en/x", "block"), ("net", "/", "allow"), ("gone.org", "", "block")]
    urls = ["http://a.example.net/en/xy?q", "https://EXAMPLE.net/en/", "http://notexample.net/en/", "ftp://example.com/de/#a", "http://example.com/DE/",
            "http://net/", "http://net", "no scheme/net/", "", None, "http://x.gone.org", "http://gone.org?a=http://net/", "http://a/b://net/", "x\n://b.org/fr/\n?",
            "http://" + "a." * 3000 + "net/", "http://example.com:80/de/"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    listed = url_filter.publish(spark, rules)
    got = url_filter.judge(pages.withColumns({"host": url_filter.url_host(), "path": url_filter.url_path()}), listed).orderBy("page_id").collect()
    best = {}
    for host, path, verdict in rules:
        best[host, path] = "block" if "block" in (verdict, best.get((host, path))) else "allow"
    for r, url in zip(got, urls):
        rest = (url or "").partition("://")[2]
        cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = lower(rest[:cut]), rest[cut:].split("?")[0].split("#")[0]
        assert (r.host, r.path) == (host, path)
        fit = [(len(h + p), h + p, v) for (h, p), v in best.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fit)[1:] if fit else (None, "allow")), url


def test_a_colliding_digest_is_not_a_hit(spark, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda name: len(name))
    listed = url_filter.UrlList(url_filter.publish(spark, [("aa.net", "/", "block"), ("bb.net", "/", "block")]))
    names = [b"bb.net/", b"cc.net/", b"aa.net/", b"other"]
    found = listed.find(names)
    assert [url_filter._name(listed, k) if k >= 0 else None for k in found] == ["bb.net/", None, "aa.net/", None]


# Licences


def test_licenses_by_dice_of_word_pairs(spark, make_docs):
    template = license_scan.TEMPLATES["gpl-3.0-header"]
    texts = ["Some prose.\n" + license_scan.TEMPLATES["cc-by-nc-4.0"].upper() + "\nmore", "before\n\n" + template + "\n\nafter",
             "this program is free", "MIT License", "Released under the new MIT License.", *ODD_TEXTS]
    got = license_scan.scan(make_docs(texts)).orderBy("doc_id").collect()
    found = [[m.license for m in r.licenses] for r in got]
    assert found[:5] == [["cc-by-nc-4.0"], ["gpl-3.0-header"], [], [], []]
    assert not any(found[5:]) and got[0].words == "own"
    low = license_scan.scan(make_docs(texts[4:5]), least=0.6).first().licenses[0]
    assert low.license == "mit" and low.score == pytest.approx(2 * 3 / (4 + 5))


def test_licenses_within_other_words(spark, make_docs):
    rng, templates = random.Random(8), license_scan.TEMPLATES
    texts = ["Copyright 2020 Acme Inc. All rights reserved.", prose(rng, 50) + " " + templates["gpl-3.0-header"].replace("free", "good") + " " + prose(rng, 50),
             "Released under the MIT License.\nand once more, released under the MIT license, as I said. All rights reserved by nobody"]
    texts += [" ".join([prose(rng, 60), *templates[a].split()[cut:], templates[b], prose(rng, 60)]).replace("\n", " ") for a in templates for b, cut in (("mit", 0), ("gpl-2.0", 2))]
    got = license_scan.scan(make_docs(texts)).orderBy("doc_id").collect()
    assert [[m.license for m in r.licenses] for r in got[:3]] == [["all-rights-reserved"], ["gpl-3.0-header"], ["mit", "all-rights-reserved"]]

    # Every window of every text, with no pair needed beforehand. The texts are too long to match as lines.
    for text, r in zip(texts[3:], got[3:]):
        found, alike = re.findall(r"[^\W_]+", text.lower()), []
        for turn, name in enumerate(sorted(templates)):
            own, size = license_scan.word_pairs(templates[name]), len(re.findall(r"[^\W_]+", templates[name]))
            windows = [license_scan.word_pairs(" ".join(found[i : i + size])) for i in range(len(found) - size + 1)]
            alike += [max(((2 * len({*w} & {*own}) / (len(w) + len(own)), -turn, -i, name, i + size) for i, w in enumerate(windows)), default=(0,))]
        alike = [m for m in alike if m[0] >= 0.8]
        alone = [m for m in alike if not any(o > m and -o[2] < m[4] and -m[2] < o[4] for o in alike)]
        assert [(m.license, m.score) for m in r.licenses] == [(m[3], pytest.approx(m[0])) for m in sorted(alone, key=lambda m: -m[2])]


# Packing


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_returns_every_id_once(spark, make_docs, file):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], file)

    rng = random.Random(5)
    texts = [*ODD_TEXTS, "it's O'Neil's, he'll. 'S x.. y., z.,", "İi I\u0307 K Å", *(prose(rng, rng.choice([3, 40, 400, 2500])) for _ in range(60))]
    tokenizer = Tokenizer.from_file(path)
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    rows = packing.pack(make_docs(texts).coalesce(1), path, capacity=512).collect()
    got, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(got[r.doc_id]) and r.doc_tokens == len(want[r.doc_id])
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert got == want
    for pieces in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in itertools.pairwise(sorted(pieces))) and min(pieces)[0] == 0
    assert sum(sum(n for _, n in p) < 512 for p in sequences.values()) <= 1


def test_assignment_takes_the_cheapest_sequence_with_room():
    pieces = packing.assign(np.array([60, 50, 40, 30, 20]), 100)
    assert [tuple(p) for p in pieces] == [(0, 0, 60, 0, 0), (1, 0, 50, 1, 0), (2, 0, 40, 1, 50), (3, 0, 30, 0, 60), (4, 0, 10, 0, 90), (4, 10, 10, 1, 90)]


# Languages


def test_forward_pass_sums_all_segmentations():
    rng = np.random.default_rng(1)
    pieces = sorted({bytes([b]) for b in range(256)} | {b" a", b"ab", b"abc", b"bc", b" ab", b"ca", b" abcab"})
    model = language_id.PieceModel.empty(["x", "y"], pieces)
    model.probability[:] = rng.random(model.probability.shape)
    of = {p: model.probability[np.searchsorted(model.keys, digest_of([p])[0])] for p in pieces}

    def total(rest):
        return 1 if not rest else sum(of[rest[:n]] * total(rest[n:]) for n in range(1, len(rest) + 1) if rest[:n] in of)

    found = [b"abcab", b"c", b"abcabcabc"]
    data = np.frombuffer(b"".join(found), np.uint8)
    ends = np.cumsum([len(w) for w in found])
    lattice = language_id.Lattice(data, ends - [len(w) for w in found], ends, model)
    got = lattice.likelihood(model)[lattice.last]
    assert np.allclose(got, [total(b" " + w) for w in found])
    # Expected pieces cover every byte of every word once.
    use = lattice.expected(model, np.ones((3, 2)))
    size = {digest_of([p])[0]: len(p) for p in pieces}
    assert np.allclose(sum(use[k] * size[key] for k, key in enumerate(model.keys)), sum(len(w) + 1 for w in found))


def test_languages_of_held_out_texts(spark, make_docs):
    rng = random.Random(9)
    vocabulary = {k: [word(rng) for _ in range(300)] for k in ("aa", "bb", "cc")}
    texts = [(prose(rng, 40, vocabulary[k]), k) for k in vocabulary for _ in range(40)]
    rng.shuffle(texts)
    model = language_id.learn(make_docs([*texts[:60], (None, "aa"), ("text", None)]), language_id.default_pieces(), rounds=3)
    rows = language_id.identify(make_docs([t for t, _ in texts[60:]]), model).orderBy("doc_id").collect()
    assert sum(r.lang_pred == k for r, (_, k) in zip(rows, texts[60:])) >= 58
    odd = {ODD_TEXTS[r.doc_id]: r for r in language_id.identify(make_docs(ODD_TEXTS), model).collect()}
    assert {t for t, r in odd.items() if r.lang_pred == "und"} == {None, "", " ", "\n\n", ".", "7", "\U0001f600 " * 3}
    assert all(0 <= r.score <= 1 for r in odd.values())
