"""Exact ranked search over documents: a best-first walk of ball trees of sparse vectors.

A document is a sparse vector of term weights that only depend on it and on the
corpus, a query one of term rarities, and a score is their inner product. Documents
that lie close together make up a tree. Every node has a centroid and the radius
around it that holds all its documents, which bounds what any of them can score. A
query goes to the node with the best bound first and leaves out whole subtrees that
can't reach the documents it has found.

Only terms of the queries take part in vectors. Distances are taken with each term
scaled by the root of its rarity, so that frequent terms don't widen the balls.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracksynth.llm import tables
from tracksynth.llm.textblocks import LOWER, Spans, frees_memory, gather, text_blocks, words

#: Queries with this much text go through the documents together.
QUERY_BYTES = 1 << 18
#: Documents around which the trees are gathered, and the most that a tree and a leaf hold.
PIVOTS = 16
TREE_DOCS = 1 << 12
LEAF_DOCS = 64
#: Added to bounds and radii, far more than what floating-point sums can lose.
SLACK = 1e-9

# Terms consist of ASCII letters, digits and all characters beyond ASCII.
TERM_BYTES = LOWER.copy()
TERM_BYTES[[*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)]] = ord(" ")


@dataclass
class Queries:
    """Queries as rows of term numbers with their counts; ``terms`` has the digest of each term, ascending."""

    ids: list[int]
    terms: np.ndarray
    rows: list[tuple[np.ndarray, np.ndarray]]


def _digests(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with the digests of all their terms and the place of each row's first."""
    for rows, data, offsets in text_blocks(batch):
        data = TERM_BYTES[data]
        starts, ends, first = words(data, offsets)
        yield rows, Spans(data).digest(starts, ends), first


def _queries(found: pa.Table) -> Queries:
    ids, each = [], []
    for batch in found.to_batches():
        for rows, digests, first in _digests(batch):
            ids += rows.column("id").to_pylist()
            each += [digests[a:b] for a, b in zip(first[:-1], first[1:])]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *each]))
    return Queries(ids, terms, [np.unique(np.searchsorted(terms, d), return_counts=True) for d in each])


def _counted(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """For every document with terms how many it has, and how often those of the queries occur."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for batch in batches:
            for rows, digests, first in _digests(batch):
                at = np.searchsorted(terms, digests)
                known = terms[np.minimum(at, len(terms) - 1)] == digests if len(terms) else np.zeros(len(at), bool)
                owner = np.repeat(np.arange(len(rows)), np.diff(first))
                pairs, tf = np.unique(owner[known] * len(terms) + at[known], return_counts=True)
                cut = np.searchsorted(pairs, np.arange(len(rows) + 1) * len(terms))
                spans = list(zip(cut[:-1], cut[1:]))
                pairs, tf = (pairs % max(1, len(terms))).astype(np.int32), tf.astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(first)), *(pa.array([c[a:b].tobytes() for a, b in spans], pa.binary()) for c in (pairs, tf))],
                    ["doc_id", "n", "terms", "tf"],
                )

    return docs.mapInArrow(count, "doc_id long, n long, terms binary, tf binary").where("n > 0")


def _rarities(counted: DataFrame, terms: int, n_docs: int) -> np.ndarray:
    """The weight of each term, from the number of documents that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(terms, np.int64)
        for batch in batches:
            df += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(df)), pa.array(df[df > 0])], ["term", "df"])

    found = counted.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(terms, np.int64)
    df[found["term"].to_numpy()] = found["df"].to_numpy()
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)


class Vectors:
    """Sparse rows: ``terms`` and ``values`` of row i lie from offsets[i] to offsets[i + 1]; none is empty."""

    def __init__(self, terms: np.ndarray, values: np.ndarray, offsets: np.ndarray):
        self.terms, self.values, self.offsets = terms, values, offsets

    @classmethod
    def read(cls, terms: pa.ChunkedArray, values: pa.ChunkedArray) -> Vectors:
        parts = terms.to_pylist()
        offsets = np.cumsum([0, *(len(p) // 4 for p in parts)])
        return cls(np.frombuffer(b"".join(parts), np.int32), np.frombuffer(b"".join(values.to_pylist()), np.int32).astype(np.int64), offsets)

    def take(self, rows: np.ndarray) -> Vectors:
        spans = self.offsets[rows], self.offsets[rows + 1]
        terms, offsets = gather(self.terms, *spans)
        return Vectors(terms, gather(self.values, *spans)[0], offsets)

    def scaled(self, scale: np.ndarray) -> Vectors:
        return Vectors(self.terms, self.values * scale[self.terms], self.offsets)

    def dots(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * dense[self.terms], self.offsets[:-1])

    def dense(self, row: int, size: int) -> np.ndarray:
        a, b = self.offsets[row], self.offsets[row + 1]
        out = np.zeros(size)
        out[self.terms[a:b]] = self.values[a:b]
        return out


class BallTree:
    """Nodes with centroid, radius and either two children or a stretch of ``order``, the rows leaf by leaf."""

    def __init__(self, points: Vectors, size: int, leaf: int = LEAF_DOCS):
        self.centroids, self.radii, self.children, self.leaves, order = [], [], [], [], []
        todo = [(np.arange(len(points.offsets) - 1), None)]
        while todo:
            rows, parent = todo.pop()
            node = len(self.radii)
            if parent is not None:
                self.children[parent].append(node)
            own = points.take(rows)
            # The radius is taken around the rounded centroid, so rounding can't leave a row outside.
            centroid = (np.bincount(own.terms, own.values, size) / len(rows)).astype(np.float32)
            centre, squares = centroid.astype(np.float64), np.add.reduceat(own.values**2, own.offsets[:-1])

            def distance(to: np.ndarray) -> np.ndarray:
                return np.maximum(squares - 2 * own.dots(to) + to @ to, 0)

            far = distance(centre)
            self.centroids.append(centroid)
            self.radii.append(math.sqrt(far.max() + SLACK * (squares.max() + centre @ centre)))
            self.children.append([])
            self.leaves.append(None)
            if len(rows) <= leaf:
                self.leaves[node] = (sum(map(len, order)), len(rows))
                order.append(rows)
                continue
            to_one = distance(own.dense(int(far.argmax()), size))
            left = to_one < distance(own.dense(int(to_one.argmax()), size))
            if left.all() or not left.any():  # equal rows
                left = np.arange(len(rows)) < len(rows) // 2
            todo += [(rows[left], node), (rows[~left], node)]
        self.order, self.centroids, self.radii = np.concatenate(order), np.stack(self.centroids), np.array(self.radii)


def _best(tree: BallTree, docs: Vectors, ids: np.ndarray, query: tuple[np.ndarray, np.ndarray], rarity: np.ndarray, dense: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the query's k best documents that score ``least`` or more.

    ``docs`` and ``ids`` are in the order of the tree's leaves; ``dense`` is a row of zeros to work in.
    """
    terms, counts = query
    scaled = np.sqrt(rarity[terms]) * counts
    bounds = (tree.centroids[:, terms] @ scaled + math.sqrt(scaled @ scaled) * tree.radii) * (1 + SLACK) + 1
    dense[terms] = rarity[terms] * counts
    found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    nodes = [(-bounds[0], 0)]
    while nodes and -nodes[0][0] >= least:
        _, node = heapq.heappop(nodes)
        if tree.leaves[node] is None:
            for child in tree.children[node]:
                heapq.heappush(nodes, (-bounds[child], child))
            continue
        start, n = tree.leaves[node]
        a, b = docs.offsets[start], docs.offsets[start + n]
        score = np.add.reduceat(docs.values[a:b] * dense[docs.terms[a:b]], docs.offsets[start : start + n] - a)
        good = np.flatnonzero(score >= least)
        if len(good):
            found, scores = np.concatenate([found, ids[start + good]]), np.concatenate([scores, score[good]])
            best = np.lexsort([found, -scores])[:k]
            found, scores = found[best], scores[best]
            if len(found) == k:
                least = max(least, int(scores[-1]))
    dense[terms] = 0
    return found, scores


def _searched(vectors: DataFrame, queries: Queries, rarity: np.ndarray, least: dict[int, int], k: int) -> DataFrame:
    """The k best documents of each tree for each query, from ``least`` (1 if not given) up."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, rarity, least))

    def search(group: pa.Table) -> pa.Table:
        queries, rarity, least = shared.value
        docs = Vectors.read(group["terms"], group["weights"])
        tree = BallTree(docs.scaled(np.sqrt(rarity)), len(rarity))
        docs, ids = docs.take(tree.order), group["doc_id"].to_numpy()[tree.order]
        dense, found = np.zeros(len(rarity), np.int64), [[np.zeros(0, np.int64)] for _ in range(3)]
        for name, query in zip(queries.ids, queries.rows):
            if len(query[0]):
                best = _best(tree, docs, ids, query, rarity, dense, least.get(name, 1), k)
                for column, values in zip(found, (np.full(len(best[0]), name), *best)):
                    column.append(values)
        return pa.table(dict(zip(("item_id", "doc_id", "score"), map(np.concatenate, found))))

    return vectors.groupBy("pivot", "part").applyInArrow(search, "item_id long, doc_id long, score long")


def _placed(counted: DataFrame, rarity: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """Documents that have a term of the queries, with its weights, the nearest pivot and the part of its documents."""
    scale = np.sqrt(rarity)
    length = F.expr(f"cast(75 + (25 * n * {n_docs}) div {max(1, n_terms)} as long)").alias("length")
    counted = counted.where("doc_id is not null and octet_length(terms) > 0").select("doc_id", "terms", "tf", length)

    def weights(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * tf // (1000 * tf + 12 * length)

    drawn = counted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(PIVOTS).toArrow()
    pivots = np.zeros((len(rarity), max(1, len(drawn))))
    for i, r in enumerate(drawn.to_pylist()):
        at = np.frombuffer(r["terms"], np.int32)
        pivots[at, i] = weights(np.frombuffer(r["tf"], np.int32).astype(np.int64), r["length"]) * scale[at]
    shared = counted.sparkSession.sparkContext.broadcast((pivots.astype(np.float32), scale))

    @frees_memory
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, scale = shared.value
        half = (pivots**2).sum(0) / 2
        for batch in batches:
            out, nearest = [], []
            for terms, tf, length in zip(*(batch.column(c).to_pylist() for c in ("terms", "tf", "length"))):
                at, value = np.frombuffer(terms, np.int32), weights(np.frombuffer(tf, np.int32).astype(np.int64), length)
                nearest.append(int((half - (value * scale[at]) @ pivots[at]).argmin()))
                out.append(value.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("terms"), pa.array(out, pa.binary()), pa.array(nearest, pa.int32())],
                                             ["doc_id", "terms", "weights", "pivot"])

    placed = tables.stored(counted.mapInArrow(place, "doc_id long, terms binary, weights binary, pivot int"), "weighted-documents")
    sizes = {r.pivot: -(-r["count"] // TREE_DOCS) for r in placed.groupBy("pivot").count().collect()}
    parts = F.element_at(F.create_map(*(F.lit(x) for kv in sizes.items() for x in kv)), F.col("pivot")) if sizes else F.lit(1)
    return placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "terms"), parts))


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each item, above 0: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. The
    score adds up, for every term of the item, its rarity times a weight that grows
    with its occurrences in the document and falls with the document's length.
    Equal scores are ranked by ``doc_id``. A null text has no terms. Documents without
    a ``doc_id`` count in the corpus but aren't ranked; repeated rows are all ranked.
    Of items that share an id the smallest text counts. Terms are told apart by
    64-bit digests.

    Items go through the documents in groups of bounded size, whose terms every worker
    gets. A first search of one tree for each pivot tells what other trees have to beat.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("id")).agg(F.min("text").alias("text"))
    items = tables.stored(items, "queries")
    groups = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = None
    for group in range(groups):
        queries = _queries(items.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow())
        counted = tables.stored(_counted(docs, queries.terms), "counted-terms")
        n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        rarity = _rarities(counted, len(queries.terms), n_docs)
        vectors = _placed(counted, rarity, n_docs, n_terms)
        first = tables.stored(_searched(vectors.where("part = 0"), queries, rarity, {}, k), "first-found")
        least = {r.item_id: r.least for r in _ranked(first, k).groupBy("item_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(f"n = {k}").collect()}
        both = first.union(_searched(vectors.where("part > 0"), queries, rarity, least, k))
        found = both if found is None else found.union(both)
    return _ranked(found, k).select("item_id", "rank", "doc_id", "score")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def documents_for_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search(tables.read(spark, base_dir, "documents"), tables.read(spark, base_dir, "benchmark"))
