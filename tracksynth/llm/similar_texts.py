"""Groups of texts that share most of their word n-grams, found by a prefix-filtered join.

The n-grams of a text are ordered from rare to frequent. Two texts that are
alike enough share one of the first few of them, so only those are joined.
Candidates are sifted by length, by the position of the shared n-gram and by a
bound on what the rest can have in common, and the sets of those that remain are
compared once.

Groups can be very large, so their pairs are not listed. Every text is first
compared with two texts per shared n-gram. Only texts that are still in
different components after that are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksynth.llm import tables
from tracksynth.llm.components import components
from tracksynth.llm.textblocks import LOWER, Spans, frees_memory, mix, text_blocks, words

#: N-grams are counted in this many cells; a shared cell only blurs the order.
COUNT_CELLS = 1 << 20
CHUNK = 1 << 14
#: A sketch holds how many n-grams of a set fall into each cell, even or odd. Two sets
#: differ in at least as many n-grams as their sketches in cells.
SKETCH_LONGS = 8
WANTED_BITS = 1 << 26


def ngram_sets(batch: pa.RecordBatch, n: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The distinct n-grams of every text as ascending digests, A-Z in lower case.

    A text with fewer words has them all as one n-gram; one without words has none.
    """
    for rows, data, offsets in text_blocks(batch):
        data = LOWER[data]
        starts, ends, first = words(data, offsets)
        word = Spans(data).digest(starts, ends)
        gram = np.zeros(len(word), np.uint64)
        for k in range(min(n, len(word))):
            gram[: len(word) - k] = mix(gram[: len(word) - k] + np.uint64(k + 1)) + word[k:]
        sets = []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= n:
                sets.append(np.unique(gram[a : b - n + 1]))
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for k in range(a, b):
                    whole = mix(whole) + word[k]
                sets.append(whole)
            else:
                sets.append(word[:0])
        yield rows, sets


def _node(grams: np.ndarray) -> int:
    """One number for a set; texts with the same n-grams share it."""
    return int(np.bitwise_xor.reduce(mix(grams + np.uint64(len(grams)))).view(np.int64))


def _sketch(grams: np.ndarray, longs: int) -> np.ndarray:
    odd = np.bincount((grams & np.uint64(64 * longs - 1)).astype(np.int64), minlength=64 * longs) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """How many texts have an n-gram of each cell, on a logarithmic scale."""

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_CELLS, np.int64)
        for batch in batches:
            for _, sets in ngram_sets(batch, n):
                grams = np.concatenate(sets)
                total += np.bincount((grams & np.uint64(COUNT_CELLS - 1)).astype(np.int64), minlength=COUNT_CELLS)
        for chunk in range(COUNT_CELLS // CHUNK):
            counts = total[chunk * CHUNK : (chunk + 1) * CHUNK]
            if counts.any():
                yield pa.RecordBatch.from_pydict({"chunk": [chunk], "counts": [counts.astype("<i8").tobytes()]})

    @frees_memory
    def add(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in chunks:
            for chunk, counts in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts, "<i8")
        for chunk, counts in sums.items():
            yield pa.RecordBatch.from_pydict({"chunk": [chunk], "counts": [(16 * np.log2(counts + 1)).astype("<u2").tobytes()]})

    parts = docs.mapInArrow(count, "chunk long, counts binary").repartition("chunk").mapInArrow(add, "chunk long, counts binary")
    out = np.zeros(COUNT_CELLS, np.uint16)
    for r in parts.toLocalIterator():
        out[r.chunk * CHUNK : (r.chunk + 1) * CHUNK] = np.frombuffer(r.counts, "<u2")
    return out


def _signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """For each row: node, set size, rare-first prefix of the set, and sketches.

    ``fine`` has a cell for each n-gram, or more, for sets that ``sketch`` is too small for.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, n))

    @frees_memory
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for batch in batches:
            for rows, sets in ngram_sets(batch, n):
                nodes, prefixes, sketches, fine = [], [], [], []
                for grams in sets:
                    if not len(grams):
                        nodes.append(None)
                        prefixes.append(None)
                        sketches.append(None)
                        fine.append(None)
                        continue
                    size = len(grams) - -(-percent * len(grams) // 100) + 1
                    often = frequency[(grams & np.uint64(COUNT_CELLS - 1)).astype(np.int64)].astype(np.uint64)
                    order = (often << np.uint64(48)) | (grams >> np.uint64(16))
                    rare = np.argpartition(order, size - 1)[:size]
                    nodes.append(_node(grams))
                    prefixes.append(grams[rare[np.lexsort([grams[rare], order[rare]])]].view(np.int64))
                    sketches.append(_sketch(grams, SKETCH_LONGS))
                    fine.append(_sketch(grams, 1 << (len(grams) // 64).bit_length()) if len(grams) >= 64 * SKETCH_LONGS else sketches[-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array(nodes, pa.int64()),
                        pa.array(map(len, sets), pa.int64()),
                        pa.array(prefixes, pa.list_(pa.int64())),
                        pa.array(sketches, pa.list_(pa.int64())),
                        pa.array(fine, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "node", "n", "prefix", "sketch", "fine"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"doc_id {kind}, node long, n long, prefix array<long>, sketch array<long>, fine array<long>")


def _can_be_alike(percent: int) -> Column:
    """Length filter and suffix filter on the columns of two sides, a_* and b_*."""
    differing = sum(F.bit_count(F.col(f"a_s{k}").bitwiseXOR(F.col(f"b_s{k}"))) for k in range(SKETCH_LONGS))
    return (100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")) & (
        (100 + percent) * differing <= (100 - percent) * (F.col("a_n") + F.col("b_n"))
    )


def _promising(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sizes and fine sketches allow them to be alike."""
    sides = [classes.select(F.col("node").alias(s), F.col("n").alias(f"{s}_n"), F.col("fine").alias(s + s)) for s in "ab"]

    def halved(c: str, other: str) -> Column:
        """A sketch with as many cells as the other one, of which it may have twice as many."""
        half = F.size(other)
        both = F.zip_with(F.slice(c, 1, half), F.slice(c, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(c) > half, both).otherwise(F.col(c))

    differing = F.aggregate(
        F.zip_with(halved("aa", "bb"), halved("bb", "aa"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y
    )
    near = pairs.join(sides[0], "a").join(sides[1], "b").where(100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
    return near.where((100 + percent) * differing <= (100 - percent) * (F.col("a_n") + F.col("b_n"))).select("a", "b")


def _side(rows: DataFrame, side: str) -> DataFrame:
    return rows.select(*(F.col(c).alias(c if c == "gram" else f"{side}_{c}") for c in rows.columns))


def _links(docs: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are alike enough.

    Only the sets of nodes that occur in the pairs are shuffled, but for a few
    that a bitmap of fixed size can't tell from them.
    """
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    cells = nodes.selectExpr(f"node & {WANTED_BITS - 1} as bit").groupBy(F.expr("bit >> 6")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))"))
    found = cells.toArrow()
    bitmap = np.zeros(WANTED_BITS // 64, np.int64)
    bitmap[found.column(0).to_numpy()] = found.column(1).to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    @frees_memory
    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for batch in batches:
            for _, sets in ngram_sets(batch, n):
                found = {}
                for grams in sets:
                    if len(grams):
                        node = _node(grams)
                        bit = node & (WANTED_BITS - 1)
                        if int(bitmap[bit >> 6]) >> (bit & 63) & 1:
                            found[node] = grams.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.list_(pa.int64()))], ["node", "grams"]
                )

    sets = docs.mapInArrow(wanted, "node long, grams array<long>").dropDuplicates(["node"])
    sets = tables.stored(sets.join(nodes.distinct(), "node", "left_semi"), "ngram-sets")
    both = pairs.join(_side(sets, "a").withColumnRenamed("a_node", "a"), "a").join(_side(sets, "b").withColumnRenamed("b_node", "b"), "b")
    common = F.size(F.array_intersect("a_grams", "b_grams"))
    return both.where(100 * common >= percent * (F.size("a_grams") + F.size("b_grams") - common)).select("a", "b")


def group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Returns ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Two texts are linked when they have at least ``percent`` hundredths of the
    word n-grams of either in common. ``component_id`` is the smallest
    ``doc_id`` that links lead to. A null or empty text, or one of white space,
    has no n-grams and no links and is its own component. Equal texts are
    linked, also those of repeated rows. Only ``doc_id`` and ``text`` are read.
    A text's set is known by a 64-bit digest.
    """
    docs = docs.select("doc_id", "text")
    signed = tables.stored(_signatures(docs, n, percent), "signatures")
    classes = tables.stored(signed.where("node is not null").drop("doc_id").dropDuplicates(["node"]), "text-classes")
    sizes = classes.select("node", "n", *(F.col("sketch")[k].alias(f"s{k}") for k in range(SKETCH_LONGS)))
    grams = classes.select("node", F.posexplode("prefix").alias("place", "gram"))

    # Two comparisons per shared n-gram, with texts drawn anew for each n-gram, so that a
    # text of a large group meets many others of it.
    turn = F.xxhash64("gram", "node")
    drawn = grams.groupBy("gram").agg(F.min_by("node", turn).alias("one"), F.max_by("node", turn).alias("other")).where("one != other")
    shared = tables.stored(grams.join(drawn, "gram"), "shared-ngrams")
    met = shared.select("node", F.explode(F.array("one", "other")).alias("met")).where("node != met")
    pairs = met.select(F.least("node", "met").alias("a"), F.greatest("node", "met").alias("b")).distinct()
    pairs = tables.stored(_promising(pairs, classes, percent), "pairs")
    near = tables.stored(_links(docs, pairs, n, percent), "near-links")
    joined = tables.stored(components(near), "components")

    # Then texts of different components; those of an n-gram's largest component aren't compared with each other.
    placed = shared.drop("one", "other").join(sizes, "node").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = tables.stored(placed, "placed-ngrams")
    held = placed.groupBy("gram", "component").count()
    main = held.groupBy("gram").agg(F.max(F.struct("count", "component"))["component"].alias("main"), F.count("*").alias("parts")).where("parts > 1")
    placed = placed.join(main.drop("parts"), "gram")
    few, all_ = _side(placed.where("component != main"), "a"), _side(placed, "b")
    rest = few.join(all_, "gram").where(
        (F.col("a_component") != F.col("b_component"))
        & ((F.col("b_component") == F.col("b_main")) | (F.col("a_node") < F.col("b_node")))
        & ((100 + percent) * F.least(F.col("a_n") - F.col("a_place"), F.col("b_n") - F.col("b_place")) >= percent * (F.col("a_n") + F.col("b_n")))
        & _can_be_alike(percent)
    )
    rest = rest.select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).distinct()
    rest = rest.join(pairs, ["a", "b"], "left_anti")
    links = near.union(_links(docs, tables.stored(_promising(rest, classes, percent), "pairs"), n, percent))
    joined = tables.stored(components(links), "components")

    members = signed.select("doc_id", "node", "n").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = tables.stored(members, "members")
    smallest = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return members.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those whose group has a smaller ``doc_id``, with all their columns.

    Rows are told apart by ``doc_id`` and text together, so neither a missing nor a
    repeated ``doc_id`` costs a text. Rows that repeat both stay or go together.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    told = docs.withColumn(row, F.struct("doc_id", F.xxhash64("text").alias("text")))
    grouped = group(told.select(F.col(row).alias("doc_id"), "text"), n, percent)
    copies = tables.stored(grouped.where("doc_id != component_id").select(F.col("doc_id").alias(row)), "copies")
    return told.join(copies, row, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def alike_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups all documents that share nine tenths of their word triples."""
    return group(tables.read(spark, base_dir, "documents"), n=3, percent=90)
