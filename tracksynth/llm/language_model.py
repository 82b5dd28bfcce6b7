"""Scores texts with a language model held in a log-frequency Bloom filter.

The counts of all neighbouring word pairs, and of all rare words, are kept as
levels on a logarithmic scale. A level is stored as so many entries of one Bloom
filter, and read back by probing for the first entry, the second and so on
until one is missing. The probability of a word after another one is their
count smoothed with the word's own probability.

The filter grows with the corpus. Up to ``MAPPED_SEGMENTS`` every worker has it as
a file; a larger one stays in a table, and what a text needs to know is sent to
the segment that holds it. The exact counts of the most frequent words are sent
along; those of all other words are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksynth.llm import tables, worker_files
from tracksynth.llm.packed import pack, schema, segment_of, segments_for, unpack
from tracksynth.llm.textblocks import LOWER, Spans, frees_memory, mix, text_blocks, words

#: Stands after each text's last word, and before its first one as context.
END = np.uint64(0x452821E638D01377)
RARE = np.uint64(0x13198A2E03707344)
FREQUENT_WORDS = 1 << 20
FREQUENT = np.dtype([("word", "<u8"), ("n", "<i8")])
#: Segments of a filter that every worker has as a file: those of 4 GB of text.
MAPPED_SEGMENTS = 1 << 8
#: Texts whose words and pairs are looked up together begin within so many bytes, as a power of two.
CHUNK_BITS = 24
BITS_PER_ENTRY = 16
#: Words or pairs that are counted together before they are sent.
TOKENS_AT_ONCE = 1 << 22
#: The least count of each level.
LEVELS = np.unique(np.ceil(1.5 ** np.arange(100))).astype(np.int64)
#: How much of a word's probability comes from the word before it, where that is known.
PAIR_WEIGHT = 0.2


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all words, A-Z in lower case, an end after each text, and where each text begins."""
    data = LOWER[data]
    starts, ends, first = words(data, offsets)
    return np.insert(Spans(data).digest(starts, ends), first[1:], END), first + np.arange(len(first))


def pairs(token: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each one, and a digest of both."""
    before = np.roll(token, 1)
    before[first[:-1]] = END
    return before, mix(mix(before) + token)


def _add_up(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(grams)
    grams, counts = grams[order], counts[order]
    at = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    return grams[at], np.add.reduceat(counts, at)


def _counted(docs: DataFrame, segments: int, of_pairs: bool) -> DataFrame:
    """Words or pairs of each block of texts with their counts."""

    def counted(found: list[np.ndarray]) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(found), return_counts=True)
        return pack(segment_of(grams, segments), grams=_short(grams) if of_pairs else grams, counts=counts)

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for _, data, offsets in text_blocks(batch):
                token, first = tokens(data, offsets)
                found.append(pairs(token, first)[1] if of_pairs else token)
                held += len(token)
                if held >= TOKENS_AT_ONCE:
                    yield counted(found)
                    found, held = [], 0
        if held:
            yield counted(found)

    return docs.select("text").mapInArrow(count, schema("grams", "counts"))


def _short(grams: np.ndarray) -> np.ndarray:
    """The low six bytes of digests. Within a segment they tell n-grams apart well enough for a filter."""
    return np.ascontiguousarray(grams, "<u8").view(np.uint8).reshape(-1, 8)[:, :6]


def _from_short(grams: np.ndarray) -> np.ndarray:
    out = np.zeros((len(grams) // 6, 8), np.uint8)
    out[:, :6] = grams.reshape(-1, 6)
    return out.view("<u8").ravel()


@dataclass
class LevelFilter:
    """A Bloom filter in segments, each for one range of digests."""

    bits: np.ndarray
    start: np.ndarray
    size: np.ndarray

    @staticmethod
    def _cells(entry: np.ndarray, size: np.ndarray | np.uint64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """An entry is four bits in each of two 64-bit cells."""
        for turn in (1, 2):
            x = mix(entry + np.uint64(turn))
            bits = np.uint64(0)
            for shift in (40, 46, 52, 58):
                bits = bits | np.uint64(1) << (x >> np.uint64(shift) & np.uint64(63))
            yield (x & np.uint64(0xFFFFFFFFFF)) % size, bits

    @staticmethod
    def _entry(grams: np.ndarray, level: int) -> np.ndarray:
        return mix((grams & np.uint64((1 << 48) - 1)) + np.uint64(level << 48))

    @classmethod
    def segment(cls, grams: np.ndarray, counts: np.ndarray, most_bytes: float = np.inf) -> np.ndarray:
        level = np.searchsorted(LEVELS, counts, "right")
        while level.sum() * BITS_PER_ENTRY > 8 * most_bytes:
            keep = level > level.min()
            grams, level = grams[keep], level[keep]
        size = int(level.sum()) * BITS_PER_ENTRY // 64 + 1
        entries = np.concatenate([cls._entry(grams[level >= k], k) for k in range(1, level.max(initial=0) + 1)] or [grams])
        cell, bits = (np.concatenate(x) for x in zip(*cls._cells(entries, np.uint64(size))))
        out = np.zeros(size, np.uint64)
        if len(cell):
            order = np.argsort(cell)
            cell, bits = cell[order], bits[order]
            at = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            out[cell[at].astype(np.int64)] = np.bitwise_or.reduceat(bits, at)
        return out

    def level(self, grams: np.ndarray) -> np.ndarray:
        """The level of each n-gram, 0 if it isn't held."""
        segment = segment_of(grams, len(self.start))
        start, size = self.start[segment], self.size[segment].astype(np.uint64)
        level, todo = np.zeros(len(grams), np.int64), np.flatnonzero(size)
        for k in range(1, len(LEVELS) + 1):
            held = np.ones(len(todo), bool)
            for cell, bits in self._cells(self._entry(grams[todo], k), size[todo]):
                held &= self.bits[start[todo] + cell.astype(np.int64)] & bits == bits
            todo = todo[held]
            if not len(todo):
                break
            level[todo] = k
        return level


@dataclass
class Model:
    """Counts of a corpus. Arrays are files on the workers, known by name."""

    words: DataFrame  # word, n: the exact count of every word
    total: int
    distinct: int
    frequent: str  # words and their counts, by ascending word
    bits: str
    start: np.ndarray
    size: np.ndarray
    table: DataFrame | None = None  # segment, bits: the filter, where it is too large for a file


def log_frequency(n: np.ndarray | Column, total: int, distinct: int) -> np.ndarray | Column:
    """log10 of a word's own probability, from its count."""
    log10 = F.log10 if isinstance(n, Column) else np.log10
    return log10((n + 0.5) / (total + 0.5 * (distinct + 1)))


def learn(docs: DataFrame) -> Model:
    """Counts the words and word pairs of every ``text``. A null text counts as empty."""
    segments = segments_for(docs)

    def sum_words(group: pa.Table) -> pa.Table:
        grams, counts = _add_up(*unpack(group, grams=np.uint64, counts=np.int64))
        return pa.table({"word": grams.view(np.int64), "n": counts})

    found = tables.stored(_counted(docs, segments, False).groupBy("segment").applyInArrow(sum_words, "word long, n long"), "word-counts")
    total, distinct = found.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # As many words as may be sent along: all that are seen at least so often.
    least, held = 1 << 62, 0
    by_size = found.groupBy(F.floor(F.log2("n") * 8).alias("size")).agg(F.count("*").alias("words"), F.min("n").alias("least"))
    for r in sorted(by_size.collect(), key=lambda r: -r["size"]):
        held += r.words
        if held > FREQUENT_WORDS:
            break
        least = r.least
    often = found.where(F.col("n") >= least).toArrow()
    frequent = np.zeros(len(often), FREQUENT)
    frequent["word"], frequent["n"] = often["word"].to_numpy().view(np.uint64), often["n"].to_numpy()
    frequent.sort(order="word")

    def fill(group: pa.Table) -> pa.Table:
        grams, counts = unpack(group, grams=np.uint8, counts=np.int64)
        grams, counts = _add_up(_from_short(grams), counts)
        bits = LevelFilter.segment(grams, counts)
        return pa.table({"segment": group.column("segment")[:1], "bits": pa.array([bits.tobytes()], pa.binary())})

    @frees_memory
    def pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram = mix(batch.column("word").to_numpy().view(np.uint64) ^ RARE)
            yield pack(segment_of(gram, segments), grams=_short(gram), counts=batch.column("n").to_numpy())

    rare = found.where(F.col("n") < least).mapInArrow(pack_words, schema("grams", "counts"))
    parts = _counted(docs, segments, True).union(rare).groupBy("segment").applyInArrow(fill, "segment long, bits binary")
    start, size = np.zeros(segments, np.int64), np.zeros(segments, np.int64)
    words_file = worker_files.publish(docs.sparkSession, [frequent.tobytes()])
    if segments > MAPPED_SEGMENTS:
        return Model(found, total, distinct, words_file, "", start, size, tables.stored(parts, "level-filter"))

    def filled() -> Iterator[bytes]:
        end = 0
        for r in parts.toLocalIterator():
            start[r.segment], size[r.segment] = end, len(r.bits) // 8
            end += size[r.segment]
            yield r.bits

    bits = worker_files.publish(docs.sparkSession, filled())
    return Model(found, total, distinct, words_file, bits, start, size)


def _looked_up(docs: DataFrame, model: Model) -> tuple[DataFrame, DataFrame]:
    """The texts by chunk, and the levels of all rare words and pairs of each chunk, from a filter in a table."""
    name, segments = model.frequent, len(model.start)

    @frees_memory
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A chunk has fewer texts than bytes, counting one more for each text.
        at = TaskContext.get().partitionId() << 44
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
            begin = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            yield pa.RecordBatch.from_arrays([pa.array(begin >> CHUNK_BITS), *batch.columns], ["chunk", "doc_id", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").mapInArrow(number, f"chunk long, doc_id {kind}, text string")
    texts = tables.stored(texts, "texts-by-chunk")

    @frees_memory
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = worker_files.mapped(name, FREQUENT)["word"].copy()

        def asked(chunk: int, found: list[np.ndarray]) -> pa.RecordBatch:
            grams = np.unique(np.concatenate(found))
            rows = pack(segment_of(grams, segments), grams=grams)
            return rows.append_column("chunk", pa.array(np.full(rows.num_rows, chunk)))

        chunk, found = -1, []
        for batch in batches:
            chunks = batch.column("chunk").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1).tolist(), len(chunks)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if chunks[a] != chunk and found:
                    yield asked(chunk, found)
                    found = []
                chunk = int(chunks[a])
                for _, data, offsets in text_blocks(batch.slice(a, b - a)):
                    token, first = tokens(data, offsets)
                    word = np.unique(token)
                    found += [mix(word[~np.isin(word, frequent)] ^ RARE), np.unique(pairs(token, first)[1])]
        if found:
            yield asked(chunk, found)

    def answer(asked: pa.Table, part: pa.Table) -> pa.Table:
        bits = np.frombuffer(b"".join(part.column("bits").to_pylist()), np.uint64)
        grams = asked.column("grams").to_pylist()
        level = LevelFilter(bits, np.zeros(1, np.int64), np.array([len(bits)])).level(np.frombuffer(b"".join(grams), np.uint64))
        ends = np.cumsum([len(g) // 8 for g in grams])
        levels = [x.tobytes() for x in np.split(level.astype(np.uint8), ends)[: len(grams)]]
        return pa.table({"chunk": asked.column("chunk"), "grams": asked.column("grams"), "levels": pa.array(levels, pa.binary())})

    asked = texts.select("chunk", "text").mapInArrow(ask, schema("grams") + ", chunk long")
    answers = asked.groupBy("segment").cogroup(model.table.groupBy("segment")).applyInArrow(answer, "chunk long, grams binary, levels binary")
    return texts, answers


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    ``score`` is the log10 probability of the text under the model, and
    ``base_score`` that from the words' own smoothed frequencies. A text's end
    counts as a token, so a null or empty text has one. ``n_known`` tokens occur
    in the texts that the model has learned from. Repeated rows are scored one by
    one. Only ``doc_id`` and ``text`` are read.
    """
    names, start, size, total, distinct = (model.frequent, model.bits), model.start, model.size, model.total, model.distinct

    def judged(batches: Iterator[pa.RecordBatch], row: int, level_of: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
        known = worker_files.mapped(names[0], FREQUENT)
        frequent, counts = known["word"].copy(), known["n"].copy()
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                token, first = tokens(data, offsets)
                word, like = np.unique(token, return_inverse=True)
                at = np.minimum(np.searchsorted(frequent, word), max(0, len(frequent) - 1))
                often = frequent[at] == word if len(frequent) else np.zeros(len(word), bool)
                count = np.zeros(len(word), np.int64)
                count[often] = counts[at[often]]
                level = level_of(mix(word[~often] ^ RARE))
                count[~often] = np.append(0, LEVELS)[level]
                own = log_frequency(count, total, distinct)
                # As a context, a rare word may have been seen as often as its level allows.
                seen = count.copy()
                seen[~often] = np.where(level > 0, LEVELS[np.minimum(level, len(LEVELS) - 1)] - 1, 0)

                before, pair = pairs(token, first)
                pair, one, alike = np.unique(pair, return_index=True, return_inverse=True)
                context = seen[np.searchsorted(word, before[one])]
                both = np.minimum(np.append(0, LEVELS)[level_of(pair)], context)
                weight = np.where(context > 0, PAIR_WEIGHT, 0)
                log = np.log10(weight * both / np.maximum(context, 1) + (1 - weight) * 10 ** own[like[one]])

                begin, often = first[:-1], often[like]
                rare_first = np.concatenate([[0], np.cumsum(~often)])[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row + np.arange(len(begin))),
                        rows.column("doc_id"),
                        pa.array(np.diff(first)),
                        pa.array(np.add.reduceat(often.astype(np.int64), begin)),
                        pa.array(np.add.reduceat(np.where(often, own[like], 0.0), begin)),
                        pa.array(np.add.reduceat(log[alike], begin)),
                        pa.ListArray.from_arrays(pa.array(rare_first, pa.int32()), pa.array(token[~often].view(np.int64))),
                    ],
                    ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"],
                )
                row += len(begin)

    @frees_memory
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = LevelFilter(worker_files.mapped(names[1], np.uint64), start, size)
        yield from judged(batches, TaskContext.get().partitionId() << 40, levels.level)

    def judge_chunk(texts: pa.Table, answers: pa.Table) -> pa.Table:
        grams, levels = unpack(answers, grams=np.uint64, levels=np.uint8)
        order = np.argsort(grams)
        grams, levels = grams[order], levels[order].astype(np.int64)
        row = texts.column("chunk")[0].as_py() << CHUNK_BITS
        return pa.Table.from_batches(judged(texts.combine_chunks().to_batches(), row, lambda x: levels[np.searchsorted(grams, x)]))

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"row long, doc_id {kind}, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    if model.table is None:
        scored = docs.select("doc_id", "text").mapInArrow(judge, columns)
    else:
        texts, answers = _looked_up(docs, model)
        scored = texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(judge_chunk, columns)
    scored = tables.stored(scored, "scored-texts")
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(model.words, "word", "left")
        .groupBy("row")
        .agg(F.count("n").alias("more_known"), F.sum(log_frequency(F.coalesce("n", F.lit(0)), total, distinct)).alias("more_score"))
    )
    none = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", none)).alias("n_known"),
        (F.col("base_score") + F.coalesce("more_score", none)).alias("base_score"),
        "score",
    )


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores all documents with a model that has not seen a fifth of them.

    ``held_out`` marks the documents that the model hasn't seen, to tell how
    well it predicts new text.
    """
    docs = tables.read(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = learn(docs.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
