"""Exact top-k search by inner product: the threshold algorithm over sorted lists.

Vectors are dealt into blocks. A block has one list for every dimension, with
its vectors in the order of that component. A query reads all lists of a block
side by side from the end that raises its score, and scores each vector that it
meets. No vector that is still unmet can score more than one made of the
components read last; once that bound is below the k-th best score, the block is
done.

Every query searches one block first. The k-th score found there is what the
other blocks have to beat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracksynth.llm import tables

#: Components are compared as floor(SCALE * x).
SCALE = 256
BLOCK_VECTORS = 1 << 13
#: Queries that meet a block in one task.
PART_QUERIES = 1 << 14
FOUND = "query_id long, vec_id long, score long"
PLACE = ["size", "block", "part"]


def _whole(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Ids and vectors of whole numbers; those that can't be compared are left out."""
    x = F.col(vector)
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.where(F.col(key).isNotNull() & (F.size(x) > 0) & usable).select(
        F.col(key).cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(SCALE * v.cast("double")).cast("long")).alias("vector"),
        F.size(x).alias("size"),
    )


def _matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    return pa.concat_arrays([c.flatten() for c in vectors.chunks]).to_numpy().reshape(-1, size)


def _lists(key: tuple, group: pa.Table) -> pa.Table:
    """One row for a block: ids, components, and the vectors' order in each dimension."""
    size, block = (k.as_py() for k in key)
    vectors = _matrix(group["vector"], size)
    order = np.argsort(vectors, axis=0, kind="stable").astype(np.int32).T
    ids = group["id"].to_numpy()
    return pa.table({"size": pa.array([size], pa.int32()), "block": pa.array([block], pa.int64()), "ids": [ids.tobytes()],
                     "vectors": [vectors.tobytes()], "lists": [order.tobytes()]})


def _best(query: np.ndarray, own: np.ndarray, floor: int | None, vectors: np.ndarray, lists: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the k best vectors of a block that reach ``floor``; ``own`` marks those that don't count."""
    n = len(vectors)
    up, down = np.flatnonzero(query > 0), np.flatnonzero(query <= 0)
    met, done = own.copy(), own.copy()
    at, scores = np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
    depth, step = 0, max(k, n // 256)
    while depth < n:
        end = min(n, depth + step)
        met[lists[up, n - end : n - depth]] = True
        met[lists[down, depth:end]] = True
        new = np.flatnonzero(met & ~done)
        done[new] = True
        at, scores = np.concatenate([at, new]), np.concatenate([scores, vectors.take(new, 0) @ query])
        if len(at) > k:
            best = np.lexsort([ids[at], -scores])[:k] if len(at) <= 4 * k else np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            at, scores = at[best], scores[best]
        least = scores.min() if len(at) >= k else None
        if floor is not None:
            least = floor if least is None else max(least, floor)
        # Ties go to the smaller id, so a vector that can reach the k-th score still counts.
        bound = query[up] @ vectors[lists[up, n - end], up] + query[down] @ vectors[lists[down, end - 1], down]
        if least is not None and bound < least or done.all():
            break
        depth, step = end, 2 * step
    best = np.lexsort([ids[at], -scores])[:k]
    best = best if floor is None else best[scores[best] >= floor]
    return at[best], scores[best]


def _searched(queries: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The k best vectors for each query in each block that it is sent to."""

    def search(key: tuple, queries: pa.Table, block: pa.Table) -> pa.Table:
        size = key[0].as_py()
        found: list[list[np.ndarray]] = [[], [], []]
        if len(queries) and len(block):
            ids = np.frombuffer(block["ids"][0].as_py(), np.int64)
            vectors = np.frombuffer(block["vectors"][0].as_py(), np.int64).reshape(-1, size)
            lists = np.frombuffer(block["lists"][0].as_py(), np.int32).reshape(size, -1)
            asked = _matrix(queries["vector"], size)
            if size * float(np.abs(vectors).max()) * float(np.abs(asked).max()) < 2**53:
                vectors, asked = vectors.astype(np.float64), asked.astype(np.float64)  # exact, and faster
            for query, name, floor in zip(asked, queries["id"].to_pylist(), queries["floor"].to_pylist()):
                at, scores = _best(query, ids == name, floor, vectors, lists, ids, k)
                for column, values in zip(found, (np.full(len(at), name, np.int64), ids[at], scores.astype(np.int64))):
                    column.append(values)
        none = np.zeros(0, np.int64)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (np.concatenate([none, *c]) for c in found))))

    return queries.groupBy(*PLACE).cogroup(blocks.groupBy(*PLACE)).applyInArrow(search, FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def search(queries: DataFrame, vectors: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have an id and an array of numbers, whose components are taken as
    floor(256 * x); sums must fit into 64 bits. Equal scores are ranked by the
    smaller id. A query doesn't find rows with its own id, and finds all others if
    they are fewer than ``k``. Null or empty vectors, those with a null or
    non-finite component and those without an id take no part; vectors of
    different lengths never meet. Of queries that share an id the smallest vector
    counts; repeated rows of ``vectors`` are all found.
    """
    kept = tables.stored(_whole(vectors, key, vector), "whole-vectors")
    asked = _whole(queries, key, vector).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = tables.stored(asked.withColumn("size", F.size("vector")), "queries")
    blocks, parts = (-(-max(1, df.count()) // most) for df, most in ((kept, BLOCK_VECTORS), (asked, PART_QUERIES)))

    placed = kept.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    index = placed.groupBy("size", "block").applyInArrow(_lists, "size int, block long, ids binary, vectors binary, lists binary")
    index = tables.stored(index, "sorted-lists").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))

    home = F.pmod(F.xxhash64("id", F.lit("first")), F.lit(blocks))
    first = tables.stored(_searched(asked.select("*", home.alias("block"), F.lit(None).cast("long").alias("floor")), index, k), "first-found")
    floors = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    rest = asked.join(floors, "id", "left").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = first.union(_searched(rest.where(F.col("block") != home), index, k))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth of them."""
    vectors = tables.read(spark, base_dir, "embeddings")
    return search(vectors.where("vec_id % 50 = 0"), vectors)
