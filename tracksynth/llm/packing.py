"""Packing tokenised documents into training sequences of balanced cost.

A sequence costs what its pieces cost: a part linear in their tokens and a
part quadratic in each piece's own length, for attention within the piece.
Pieces go, largest first, to the cheapest sequence that still has room for
them, so that sequences of equal length also take about equal time. A piece
that fits nowhere is cut across the sequences with most room.

Every task packs its own documents, a few million tokens at a time; nothing
is shuffled, and memory doesn't depend on the size of the corpus.
"""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksynth.llm import tables
from tracksynth.llm.textblocks import LOWER, Spans, frees_memory, text_blocks, words

END_OF_DOCUMENT = 1
TOKENS_AT_ONCE = 1 << 21
#: Attention over n tokens costs as much as everything else at about this many tokens.
EVEN_COST_TOKENS = 6144


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _keeps_words_apart(path: str) -> bool:
    """Whether the tokenizer lowers A-Z and marks word ends, as :class:`WordTokens` needs."""
    with open(path, encoding="utf-8") as file:
        kind = json.load(file)
    return bool(kind["model"].get("end_of_word_suffix")) and '"Lowercase"' in json.dumps(kind["normalizer"])


class TextTokens:
    """Token ids of whole texts, for any tokenizer."""

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)

    def encode(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, each text closed by the end id, and the offsets of the texts."""
        whole = raw.tobytes()
        texts = [whole[a:b].decode("utf-8", "replace") for a, b in itertools.pairwise(offsets.tolist())]
        ids = [np.array([*x.ids, END_OF_DOCUMENT], np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate(ids), np.cumsum([0, *map(len, ids)])


class WordTokens:
    """Token ids of words, kept from block to block within a task.

    The tokenizer drops white space and never joins words across it, so a text
    has the ids of its words in order. A stop or comma after a-z is a word of
    its own to the tokenizer, and A-Z is lowered by it.
    """

    MOST_WORDS = 1 << 20

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, each text closed by the end id, and the offsets of the texts."""
        data = raw if b"<|" in raw.tobytes() else LOWER[raw]  # special tokens are told by their case
        starts, ends, _ = words(data, offsets)
        starts, ends = _without_stops(data, starts, ends)
        first = np.searchsorted(starts, offsets)
        keys, one, like = np.unique(Spans(data).digest(starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            if len(self.keys) + new.sum() > self.MOST_WORDS:
                self._forget()
                new[:] = True
            self._learn(keys[new], data, starts[one[new]], ends[one[new]])
        row = self.at[np.searchsorted(self.keys, keys)][like]
        begin, size = self.offsets[row], self.offsets[row + 1] - self.offsets[row]
        # One more id after each text's last word.
        begin, size = np.insert(begin, first[1:], -1), np.insert(size, first[1:], 1)
        ends_at = np.cumsum(size)
        source = np.repeat(begin - (ends_at - size), size) + np.arange(ends_at[-1])
        closing = ends_at[first[1:] + np.arange(len(first) - 1)]
        source[closing - 1] = 0
        ids = self.ids[source] if len(self.ids) else np.zeros(len(source), np.uint32)
        ids[closing - 1] = END_OF_DOCUMENT
        return ids, np.concatenate([[0], closing])

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        whole = data.tobytes()
        texts = [whole[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        at = np.concatenate([self.at, len(self.keys) + np.arange(len(keys))])
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.uint32, sizes.sum())])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(sizes)])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys, self.at = keys[order], at[order]


def _without_stops(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    last, before = data[ends - 1], data[np.maximum(ends - 2, 0)]
    stop = (ends - starts > 1) & ((last == ord(".")) | (last == ord(","))) & (before >= 97) & (before <= 122)
    at = np.flatnonzero(stop)
    cut = ends[at] - 1
    closed = ends.copy()
    closed[at] = cut
    return np.insert(starts, at + 1, cut), np.insert(closed, at + 1, cut + 1)


def assign(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Packs documents of the given lengths; rows of (document, start, length, sequence, offset).

    The sequences are as few as their tokens allow: all are full but one.
    """
    pieces, sequence = [], 0
    full = lengths // capacity
    for doc in np.flatnonzero(full):
        for k in range(full[doc]):
            pieces.append((doc, k * capacity, capacity, sequence, 0))
            sequence += 1
    rest = lengths % capacity
    bins = int(-(-rest.sum() // capacity))
    room, cost = np.full(bins, capacity), np.zeros(bins)
    if bins:
        room[-1] -= bins * capacity - rest.sum()
    closing = np.zeros(bins, np.int64)
    for doc in np.argsort(-rest, kind="stable"):
        start, left = int(full[doc]) * capacity, int(rest[doc])
        while left:
            fits = room >= left
            at = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            size = min(left, int(room[at]))
            pieces.append((doc, start, size, sequence + at, closing[at]))
            room[at] -= size
            closing[at] += size
            cost[at] += size + size * size / EVEN_COST_TOKENS
            start, left = start + size, left - size
    return np.array(pieces, np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Cuts and packs all documents; one row per piece, with its token ids.

    Returns ``doc_id``, ``start`` and ``length`` (the piece within its
    document's ids), ``doc_tokens``, ``sequence_id``, ``offset`` (the piece
    within its sequence) and ``ids`` (little-endian 32-bit). A document is its
    text's ids and a closing id; a null or empty text has the closing id alone.
    Repeated rows are packed each. ``tokenizer`` is the path of a tokenizer
    file that the driver and all workers can read. Only ``doc_id`` and ``text`` are read.
    """
    encoder = WordTokens if _keeps_words_apart(tokenizer) else TextTokens  # told here, since the file is large for every worker

    @frees_memory
    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        doc_ids, ids, sizes, held = [], [], [], 0
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                block, at = tokens.encode(data, offsets)
                doc_ids.append(rows.column("doc_id"))
                ids.append(block)
                sizes.append(np.diff(at))
                held += len(block)
                if held >= TOKENS_AT_ONCE:
                    out, sequence = _packed(doc_ids, ids, sizes, capacity, sequence)
                    yield from out
                    doc_ids, ids, sizes, held = [], [], [], 0
        if held:
            yield from _packed(doc_ids, ids, sizes, capacity, sequence)[0]

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pack_rows,
        f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def _packed(doc_ids: list, ids: list, sizes: list, capacity: int, sequence: int) -> tuple[list[pa.RecordBatch], int]:
    doc_ids, ids, sizes = pa.concat_arrays(doc_ids), np.concatenate(ids).astype("<u4"), np.concatenate(sizes)
    first = np.cumsum(sizes) - sizes
    doc, start, length, place, offset = assign(sizes, capacity).T
    order = np.lexsort([offset, place])
    doc, start, length, place, offset = (x[order] for x in (doc, start, length, place, offset))
    begin = first[doc] + start
    binary = [ids[a : a + n].tobytes() for a, n in zip(begin.tolist(), length.tolist())]
    columns = [doc_ids.take(pa.array(doc)), *(pa.array(x) for x in (start, length, sizes[doc], place + sequence, offset)), pa.array(binary, pa.binary())]
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    return [pa.RecordBatch.from_arrays(columns, names)], sequence + int(place.max()) + 1


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packs all documents and gives a checksum of each piece's ids in their place."""
    pieces = pack(tables.read(spark, base_dir, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
