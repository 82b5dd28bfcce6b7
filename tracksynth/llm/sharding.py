"""Shards of near-equal size, by ranges of a key between sampled splitters.

A sample of keys, drawn in proportion to the records' sizes, gives boundaries
that cut the key's order into many ranges of about the same size. A key that is
frequent enough to become a boundary has a range of its own. The ranges are measured
and dealt to the shards, largest first. Records with equal keys stay in one shard,
unless they alone take more than a shard's share: then their range is subdivided.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksynth.llm import scans, tables

RANGES_PER_SHARD = 128
DRAWS_PER_RANGE = 16
#: Into how many parts a shard's share of an overfull key is cut.
PARTS_PER_SHARE = 8


def _splitters(records: DataFrame, ranges: int, total: int) -> np.ndarray:
    """Quantiles of the keys by size. A record is drawn with a chance in proportion to its size,
    so the sample has about the same number of keys however many records there are."""
    chance = F.col("size") * (ranges * DRAWS_PER_RANGE / max(1, total))
    uniform = F.pmod(F.xxhash64("key", "id", "size"), F.lit(1 << 52)) / float(1 << 52)
    keys = np.sort(records.where(uniform < chance).select("key").toPandas()["key"].to_numpy(np.int64))
    if not len(keys):
        return keys
    return np.unique(keys[np.linspace(0, len(keys) - 1, ranges + 1).astype(int)[1:-1]])


def shard(records: DataFrame, key: str, size: str, row_id: str, shards: int = 8) -> DataFrame:
    """Adds ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... in each shard) to every record.

    ``key`` is a column of whole numbers whose order the ranges follow (null
    counts as 0), ``size`` the bytes of a record (null counts as 0) and
    ``row_id`` tells records with equal keys apart. Repeated rows each get a
    slot of their own. Columns of the records that are named ``shard`` or
    ``slot`` are replaced. The driver holds a few hundred numbers for each shard.
    """
    spark = records.sparkSession
    named = records.select(
        F.struct("*").alias("record"),
        F.coalesce(F.col(key).cast("long"), F.lit(0)).alias("key"),
        F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"),
        F.col(row_id).alias("id"),
    )
    total = named.agg(F.sum("size")).first()[0] or 0
    splitters = _splitters(named.drop("record"), shards * RANGES_PER_SHARD, total)

    @F.pandas_udf("long")
    def range_of(keys: pd.Series) -> pd.Series:
        """Odd numbers are single keys, even ones what lies between two of them."""
        keys = keys.to_numpy()
        return pd.Series(np.searchsorted(splitters, keys, "left") + np.searchsorted(splitters, keys, "right"))

    ranged = named.withColumn("range", range_of("key"))
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("size")).where(F.col("size") > total / shards).collect()
    parts = [(r.range, int(-(-r["size"] * shards * PARTS_PER_SHARE // total))) for r in sizes if r.range % 2]
    split = spark.createDataFrame(parts, "range long, parts long")
    ranged = ranged.join(F.broadcast(split), "range", "left")
    ranged = ranged.withColumn("part", F.coalesce(F.pmod(F.xxhash64("id"), F.col("parts")), F.lit(0))).drop("parts")

    measured = ranged.groupBy("range", "part").agg(F.sum("size").alias("size")).collect()
    filled, plan = [(0, s) for s in range(shards)], []
    for r in sorted(measured, key=lambda r: (-r["size"], r.range, r.part)):
        used, to = heapq.heappop(filled)
        heapq.heappush(filled, (used + r["size"], to))
        plan.append((r.range, r.part, to))
    dealt = spark.createDataFrame(plan, "range long, part long, shard long")
    placed = tables.stored(ranged.join(F.broadcast(dealt), ["range", "part"]).select("record", "shard", "key", "id"), "dealt-records")
    kept = [F.col("record")[c].alias(c) for c in records.columns if c not in ("shard", "slot")]
    return scans.running(placed, "shard", ["key", "id"]).select(
        *kept, F.col("shard").cast("int").alias("shard"), (F.col("place") - 1).alias("slot")
    )


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Puts all documents into eight shards of near-equal bytes; equal texts share a key."""
    text = F.coalesce("text", F.lit(""))
    docs = tables.read(spark, base_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )
    measured = tables.stored(docs, "document-sizes")
    return shard(measured, "text_key", "size", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
