"""From raw documents to training sequences, in five steps.

Each step reads what the one before it has written, so that a run which loses
executors repeats little, and every step can be looked at on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracksynth.llm import decontamination, exact_dedup, language_id, packing, similar_texts, tables


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in no language, such as empty ones."""
    return language_id.in_a_language(docs, language_id.learn(docs, language_id.default_pieces()))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of all documents with the same text."""
    return exact_dedup.survivors(docs, exact_dedup.DigestIndex.open(spark, tables.fresh_path(spark, "digest-index")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its runs of five words."""
    return similar_texts.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    return decontamination.without_items(docs, tables.read(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language", in_a_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
