"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, which a
forward pass over its bytes gives without listing them. A text's language is
the one under which its words are most probable.

The piece probabilities are learned from labelled texts by expectation
maximisation over the same segmentations.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksynth.llm import tables
from tracksynth.llm.textblocks import LOWER, Spans, digest_of, frees_memory, gather, per_text, text_blocks, words

UNKNOWN = "und"
#: Longer words are cut, so that one pass stays short; pieces don't span a cut.
LONGEST_WORD = 32
LONGEST_PIECE = 16
SMOOTHING = 0.1


def read_pieces(model_path: str) -> list[bytes]:
    """Pieces of a sentencepiece model as bytes; a leading space marks the start of a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = {bytes([b]) for b in range(256)}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = LOWER[np.frombuffer(model.id_to_piece(i).replace("▁", " ").encode(), np.uint8)].tobytes()
            if len(piece) <= LONGEST_PIECE:
                pieces.add(piece)
    return sorted(pieces)


@dataclass
class PieceModel:
    languages: list[str]
    keys: np.ndarray  # digests of the pieces, ascending
    probability: np.ndarray  # piece x language
    seen: np.ndarray  # by the low 20 bits of a digest: may it be a piece?

    @classmethod
    def empty(cls, languages: list[str], pieces: list[bytes]) -> PieceModel:
        keys = np.sort(digest_of(pieces))
        seen = np.zeros(1 << 20, bool)
        seen[keys & np.uint64(seen.size - 1)] = True
        return cls(languages, keys, np.full((len(keys), len(languages)), 1 / len(keys)), seen)


class Lattice:
    """All pieces that occur in a list of words, ordered for passes over the words' bytes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, model: PieceModel):
        flat, offsets = gather(data, starts, ends)
        # Every word is led by a space; the cells of its positions lie end to end.
        spaced = np.insert(flat, offsets[:-1], 32)
        self.first = offsets[:-1] + 2 * np.arange(len(starts))
        self.last = self.first + (ends - starts) + 1
        self.cells = int(self.last[-1]) + 1 if len(starts) else 0
        sizes = ends - starts + 1
        byte_word = np.repeat(np.arange(len(starts)), sizes)
        place = np.arange(len(spaced)) - np.repeat(offsets[:-1] + np.arange(len(starts)), sizes)
        room = sizes[byte_word] - place
        spans, found = Spans(spaced), []
        at = np.arange(len(spaced))
        for size in range(1, LONGEST_PIECE + 1):
            at = at[room[at] >= size]
            key = spans.digest(at, at + size)
            maybe = np.flatnonzero(model.seen[key & np.uint64(model.seen.size - 1)])
            piece = np.minimum(np.searchsorted(model.keys, key[maybe]), len(model.keys) - 1)
            hit = model.keys[piece] == key[maybe]
            begin = at[maybe[hit]]
            found.append((begin, np.full(len(begin), size), piece[hit]))
        begin, size, self.piece = (np.concatenate(x) for x in zip(*found))
        self.word = byte_word[begin]
        self.start = self.first[self.word] + place[begin]
        self.end = self.start + size
        self.place, self.size = place[begin], size

    def _passes(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order of a pass, and the bounds of its groups, in which every word has one piece at most."""
        key = (place * (LONGEST_PIECE + 1) + self.size).astype(np.uint16)
        order = np.argsort(key, kind="stable")
        return order, np.concatenate([[0], np.flatnonzero(np.diff(key[order])) + 1, [len(order)]])

    def likelihood(self, model: PieceModel) -> np.ndarray:
        """Probability of each position being reached from the word's start, by language."""
        reached = np.zeros((self.cells, len(model.languages)))
        reached[self.first] = 1
        order, bounds = self._passes(self.place + self.size)
        start, end = self.start[order], self.end[order]
        probability = model.probability.take(self.piece[order], 0)
        for a, b in zip(bounds[:-1], bounds[1:]):
            reached[end[a:b]] += reached.take(start[a:b], 0) * probability[a:b]
        return reached

    def expected(self, model: PieceModel, weight: np.ndarray) -> np.ndarray:
        """Expected uses of each piece by language, for words seen ``weight`` times in each."""
        reached = self.likelihood(model)
        rest = np.zeros_like(reached)
        rest[self.last] = weight / reached[self.last]
        order, bounds = self._passes(LONGEST_WORD + 4 - self.place)
        for a, b in zip(bounds[:-1], bounds[1:]):
            g = order[a:b]
            rest[self.start[g]] += rest[self.end[g]] * model.probability[self.piece[g]]
        use = reached[self.start] * model.probability[self.piece] * rest[self.end]
        return np.stack([np.bincount(self.piece, use[:, k], len(model.keys)) for k in range(use.shape[1])], 1)


class WordLogs:
    """Log-probabilities of words by language, kept from block to block within a task."""

    MOST_WORDS = 1 << 20
    AT_ONCE = 1 << 13  # few enough for the processor's cache

    def __init__(self, model: PieceModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.keys, self.logs = np.zeros(0, np.uint64), np.zeros((0, len(self.model.languages)))

    def of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        keys, one, like = np.unique(Spans(data).digest(starts, ends), return_index=True, return_inverse=True)
        new = one[~np.isin(keys, self.keys, assume_unique=True)]
        if len(new):
            if len(self.keys) + len(new) > self.MOST_WORDS:
                self._forget()
                new = one
            logs = [self._score(data, starts[x], ends[x]) for x in np.split(new, range(self.AT_ONCE, len(new), self.AT_ONCE))]
            added = keys[np.isin(one, new, assume_unique=True)]
            both = np.concatenate([self.keys, added])
            order = np.argsort(both, kind="stable")
            self.keys, self.logs = both[order], np.concatenate([self.logs, *logs])[order]
        return self.logs[np.searchsorted(self.keys, keys)][like]

    def _score(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lattice = Lattice(data, starts, ends, self.model)
        return np.log(lattice.likelihood(self.model)[lattice.last])


def _short_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, with long ones cut at character boundaries."""
    starts, ends, _ = words(data, offsets)
    parts = np.maximum(1, -(-(ends - starts) // LONGEST_WORD))
    if len(parts) and parts.max() > 1:
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        cut = np.repeat(starts, parts) + nth * LONGEST_WORD
        for _ in range(3):  # UTF-8 continuation bytes are at most three
            cut -= (nth > 0) & ((data[cut] & 0xC0) == 0x80)
        starts, ends = cut, np.append(np.where(nth[1:] > 0, cut[1:], np.repeat(ends, parts)[:-1]), ends[-1])
    return starts, ends, np.searchsorted(starts, offsets)


def learn(
    docs: DataFrame, pieces: list[bytes], texts_per_language: int = 1500, rounds: int = 4
) -> PieceModel:
    """Learns piece probabilities from the ``text`` and ``lang`` of labelled rows.

    About ``texts_per_language`` texts of each language are used, chosen by a
    hash of the text; a language with fewer gives all. Rows without text or
    language are left out. The driver receives one number per piece and
    language. Without any labelled row the model has no language.
    """
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    model = PieceModel.empty(sorted(counts), pieces)
    if not counts:
        return model
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    sample = tables.stored(labelled.where(draw < share[F.col("lang")]), "language-sample")
    for _ in range(rounds):
        model = _fit_round(sample, model)
    return model


def _fit_round(sample: DataFrame, model: PieceModel) -> PieceModel:
    shared = sample.sparkSession.sparkContext.broadcast(model)

    @frees_memory
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        column = {name: i for i, name in enumerate(model.languages)}
        total = np.zeros_like(model.probability)
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                data = LOWER[data]
                starts, ends, first = _short_words(data, offsets)
                if not len(starts):
                    continue
                lang = np.array([column[x] for x in rows.column("lang").to_pylist()])
                _, one, like = np.unique(Spans(data).digest(starts, ends), return_index=True, return_inverse=True)
                weight = np.zeros((len(one), len(column)))
                np.add.at(weight, (like, np.repeat(lang, np.diff(first))), 1)
                total += Lattice(data, starts[one], ends[one], model).expected(model, weight)
        piece, lang = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(total[piece, lang])], ["piece", "lang", "uses"])

    sums = sample.mapInArrow(expect, "piece long, lang long, uses double").groupBy("piece", "lang").agg(F.sum("uses")).toPandas()
    uses = np.full(model.probability.shape, SMOOTHING)
    uses[sums["piece"], sums["lang"]] += sums.iloc[:, 2]
    return PieceModel(model.languages, model.keys, uses / uses.sum(0), model.seen)


def _judged(batches: Iterator[pa.RecordBatch], model: PieceModel) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with the number of their language and its score; the number after the last language means none."""
    known = WordLogs(model)
    for batch in batches:
        for rows, raw, offsets in text_blocks(batch):
            data = LOWER[raw]
            starts, ends, first = _short_words(data, offsets)
            best, score = np.full(rows.num_rows, len(model.languages)), np.zeros(rows.num_rows)
            lettered = _has_letter(data, offsets)
            if len(starts) and model.languages:
                logs = known.of(data, starts, ends)
                total = np.stack([per_text(logs[:, k], first) for k in range(logs.shape[1])], 1)
                share = np.exp(total - total.max(1, keepdims=True))
                best = np.where(lettered, total.argmax(1), best)
                score = np.where(lettered, share.max(1) / share.sum(1), score)
            yield rows, best, score


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Returns the ``doc_id``, ``lang_pred`` and ``score`` of every row.

    ``score`` is the language's share of the text's probability under all
    languages. A text that is null, or has no letter, gets ``und`` with score 0,
    and so does every text when the model has no language. Repeated rows are
    judged one by one. Only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @frees_memory
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for rows, best, score in _judged(batches, shared.value):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, lang_pred string, score double")


def in_a_language(docs: DataFrame, model: PieceModel) -> DataFrame:
    """The rows, with all their columns, whose text is in one of the model's languages: not ``und``.

    A model without languages can't tell, so every text that has a letter stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @frees_memory
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not shared.value.languages:
            for batch in batches:
                for rows, data, offsets in text_blocks(batch):
                    yield rows.filter(pa.array(_has_letter(LOWER[data], offsets)))
            return
        for rows, best, _ in _judged(batches, shared.value):
            yield rows.filter(pa.array(best < len(shared.value.languages)))

    return docs.mapInArrow(keep, docs.schema)


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter; only texts without a-z are decoded."""
    seen = np.concatenate([[0], np.cumsum((data >= 97) & (data <= 122))])
    found = seen[offsets[1:]] > seen[offsets[:-1]]
    for i in np.flatnonzero(~found & (offsets[1:] > offsets[:-1])):
        found[i] = any(c.isalpha() for c in data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "ignore"))
    return found


def default_pieces() -> list[bytes]:
    return read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicts the language of every document from a model that has not seen a quarter of them.

    ``held_out`` marks the documents whose labels the model never saw, so that
    its accuracy can be measured on them.
    """
    docs = tables.read(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn(docs.where(~held_out), default_pieces())
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
