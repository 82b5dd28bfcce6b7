"""The whole pipeline on small made-up documents."""

import random

import corpus_pipeline
from tests.llm.conftest import ODD_TEXTS, prose
from tracksynth.llm import tables


def test_each_stage_drops_its_own(spark, make_docs):
    rng = random.Random(3)
    item = prose(rng, 20)
    good = [prose(rng, 60) for _ in range(20)]
    near = good[0].split(" ")
    near[30] = "other"
    texts = [(t, "xx") for t in [*good, good[1], " ".join(near), f"{good[2][:50]} {item} {good[3][:50]}", *ODD_TEXTS]]
    folder = tables.fresh_path(spark, "pipeline-input")
    make_docs(texts).union(make_docs(texts[:1])).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, left = tables.read(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        out = tables.stored(stage(spark, docs, folder), "step")
        left[name] = {r.doc_id for r in out.collect()}
        if name != "packing":
            assert out.columns == docs.columns
            docs = out
    empty = {23 + i for i, t in enumerate(ODD_TEXTS) if not any(c.isalpha() for c in t or "")}
    everything = set(range(len(texts)))
    assert left["language"] == everything - empty
    assert left["exact copies"] == left["language"] - {1, 23 + ODD_TEXTS.index("A") - 1}
    assert left["near copies"] == left["exact copies"] - {21}
    assert left["benchmark"] == left["near copies"] - {22}
    assert left["packing"] == left["benchmark"]
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == left["packing"]


def test_documents_without_any_language_label_stay(spark, make_docs):
    rng = random.Random(5)
    texts = [*(prose(rng, 60) for _ in range(10)), *ODD_TEXTS]
    folder = tables.fresh_path(spark, "pipeline-input")
    make_docs(texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(rng, 20))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    lettered = {i for i, t in enumerate(texts) if any(c.isalpha() for c in t or "")}
    left = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert left == lettered - {texts.index("a")}  # "A" has the same text and a larger id
