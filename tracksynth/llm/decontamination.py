"""Finds test items in training texts, also with some characters changed.

If a passage differs from an item in at most k characters, and the item is cut
into k + 1 pieces, then at least one piece is in the passage unchanged. So all
pieces of all items are looked for at once, and only where one is found is the
edit distance of the whole item worked out, by Myers' bit-parallel method.

Texts are compared in lower case with single spaces between words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksynth.llm import tables
from tracksynth.llm.textblocks import frees_memory

#: So many hundredths of an item's characters may differ.
PERCENT = 8
#: Shorter items turn up in clean texts by chance and are not looked for.
SHORTEST_ITEM = 40
#: Items are looked for in blocks of about so many bytes, so that workers need no more memory for a longer list.
BLOCK_BYTES = 1 << 24


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def character_bits(item: str) -> dict[str, int]:
    bits: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        bits[c] |= 1 << i
    return dict(bits)


def closest(bits: dict[str, int], size: int, text: str, from_start: bool = False) -> tuple[int, int]:
    """The least edit distance of an item to a passage of the text, and where the first such passage ends.

    The passage may begin anywhere, or, if ``from_start``, at the text's start.
    """
    full, last = (1 << size) - 1, size - 1
    up, down, distance, best = full, 0, size, (size, 0)
    for end, c in enumerate(text, 1):
        same = bits.get(c, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | ~(across | up) & full, up & across
        distance += (more >> last) - (less >> last)
        if distance < best[0]:
            best = distance, end
        more, less = more << 1 & full | from_start, less << 1 & full
        same |= down
        up, down = less | ~(same | more) & full, more & same
    return best


class Items:
    """Test items with an automaton of all their pieces."""

    def __init__(self, items: list[tuple[object, str]], percent: int):
        import ahocorasick

        self.items = [(item_id, text, len(text) * percent // 100, character_bits(text)) for item_id, text in items]
        pieces = defaultdict(list)
        for i, (_, text, budget, _) in enumerate(self.items):
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((i, b))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[object, int, int, int]]:
        """Yields (item_id, start, end, distance) for each passage of a text in plain form."""
        if not self.items:
            return
        found = defaultdict(set)
        for last, places in self.pieces.iter(text):
            for i, b in places:
                found[i].add(last + 1 - b)  # where the item would begin
        for i, begins in sorted(found.items()):
            item_id, item, budget, bits = self.items[i]
            begins = sorted(begins)
            groups = [[begins[0], begins[0]]]
            for at in begins[1:]:
                if at - groups[-1][1] > 2 * budget:
                    groups.append([at, at])
                groups[-1][1] = at
            for low, high in groups:
                low = max(0, low - budget)
                window = text[low : high + len(item) + budget]
                distance, end = closest(bits, len(item), window)
                if distance <= budget:
                    _, size = closest(character_bits(item[::-1]), len(item), window[:end][::-1], from_start=True)
                    yield item_id, low + end - size, low + end, distance


def _blocks(items: DataFrame, percent: int) -> Iterator[Items]:
    """The items in blocks of bounded size; repeated ones once."""
    items = items.where(F.length("text") >= SHORTEST_ITEM).select("item_id", "text")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).distinct()
        rows = sorted(((r.item_id, plain(r.text)) for r in block.collect()), key=str)
        yield Items([r for r in rows if len(r[1]) >= SHORTEST_ITEM], percent)


def find(docs: DataFrame, items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Returns each passage of ``docs`` that is a test item, give or take ``percent`` hundredths of its characters.

    A row has the ``doc_id``, the ``item_id``, the edit ``distance`` and the
    passage's place, ``start`` to ``stop``, in the text's plain form. ``items``
    has ``item_id`` and ``text``. Null and empty texts have no passages, items
    with fewer than ``SHORTEST_ITEM`` characters are left out, and repeated
    rows of ``docs`` are told each. Other columns are not read.
    """
    kinds = [df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (items, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, distance long, start long, stop long"
    out = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(items, percent):
        out = out.union(docs.select("doc_id", "text").mapInArrow(_finder(docs, block), schema))
    return out


def _finder(docs: DataFrame, block: Items):
    shared = docs.sparkSession.sparkContext.broadcast(block)

    @frees_memory
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = shared.value
        for batch in batches:
            rows, found = [], []
            for i, text in enumerate(batch.column("text")):
                for item_id, start, stop, distance in listed.find(plain(text.as_py())):
                    rows.append(i)
                    found.append({"item_id": item_id, "distance": distance, "start": start, "stop": stop})
            if rows:
                told = pa.RecordBatch.from_pylist(found)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), *told.columns], ["doc_id", *told.schema.names])

    return look


def _without(docs: DataFrame, block: Items) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    @frees_memory
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [next(shared.value.find(plain(t.as_py())), None) is None for t in batch.column("text")]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def without_items(docs: DataFrame, items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` whose text has no test item in it, with all their columns.

    What a block of items leaves is written before the next one, so that a task holds one block at a time.
    """
    for n, block in enumerate(_blocks(items, percent)):
        docs = _without(tables.stored(docs, "without-items") if n else docs, block)
    return docs


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """All passages of the benchmark in the documents."""
    return find(tables.read(spark, base_dir, "documents"), tables.read(spark, base_dir, "benchmark"))
