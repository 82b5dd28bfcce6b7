"""Removes passages that occur earlier in the corpus, by ranks of ever longer strings.

A passage is removed if a string of ``length`` bytes that covers it also starts
earlier. To find those strings, positions are ranked by the string that begins
there, first a short one and then longer ones, and a position drops out as soon as
its string is unique. Spark groups the ranks of all documents by their value.

Not every position needs a rank of its own. The strings that share their least
32-byte part (their anchor) begin next to each other, and equal strings have equal
anchors, so such a run is ranked as one: first by its anchor, then by all its
bytes. Runs whose anchor turns up in other surroundings too are cut into runs of
eight strings, which are ranked by the 93 bytes they share and the bytes around.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksynth.llm import tables
from tracksynth.llm.packed import pack, schema, segment_of, segments_for, unpack
from tracksynth.llm.textblocks import Spans, frees_memory, mix, text_blocks

ANCHOR = 32
#: Strings in a short run. Seven bytes before and after the shared ones fit into a number each.
SHORT = 8
NO_ID = -(1 << 63)

PLACE = {"id": np.int64, "digest": np.int64, "start": np.int32, "more": np.int32}
RUN = PLACE | {"lead": np.int32, "anchor": np.uint64, "extent": np.uint64, "kind": np.int8}
PIECE = PLACE | {"first": np.int32, "core": np.uint64, "left": np.uint64, "right": np.uint64}
UNDECIDED, COVERED, OPEN, MARK = range(4)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    size = -(-len(values) // width) * width
    padded = np.full(size, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table, 1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with a common anchor within a text.

    Returns the first and last start of each run, how far the anchor is from the
    first start, and digests of the anchor and of the whole run.
    """
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    spans, at = Spans(data), np.arange(len(data) - ANCHOR + 1)
    gram = spans.digest(at, at + ANCHOR)
    # Among equal ones the first is the anchor.
    least = _smallest(gram & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64), length - ANCHOR + 1)
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[: len(anchor)] == text[length - 1 :]
    turn = anchor[1:] != anchor[:-1]
    begin = np.flatnonzero(whole & np.append(True, turn | ~whole[:-1]))
    last = np.flatnonzero(whole & np.append(turn | ~whole[1:], True))
    place = anchor[begin]
    shape = mix((place - begin << 32 | last - begin).astype(np.uint64))
    # An anchor's own digest is a small number; mixed, it is spread evenly over the segments.
    return begin, last, place - begin, mix(gram[place]), mix(spans.digest(begin, last + length) + shape)


def _heads(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return new


def _ranked(run: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Sorts runs by anchor, extent and place.

    Returns them with what sets each apart: whether an equal run comes earlier,
    and whether its anchor has several extents. Repeated rows are left out.
    """
    order = np.lexsort([run[c] for c in ("start", "digest", "id", "extent", "anchor")])
    run = {c: v[order] for c, v in run.items()}
    own = _heads(*(run[c] for c in ("anchor", "extent", "id", "digest", "start")))
    run = {c: v[own] for c, v in run.items()}
    extent, anchor = _heads(run["anchor"], run["extent"]), _heads(run["anchor"])
    group = np.cumsum(anchor) - 1
    several = np.bincount(group, extent & (run["kind"] != MARK))[group] > 1 if len(group) else anchor
    several |= np.bincount(group, run["kind"] == MARK)[group] > 0 if len(group) else anchor
    return run, ~extent, several


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("digest"), text.alias("text"))


def _places(rows: pa.RecordBatch, offsets: np.ndarray, begin: np.ndarray, last: np.ndarray) -> dict[str, np.ndarray]:
    text = np.searchsorted(offsets, begin, "right") - 1
    ids = {c: rows.column(c).to_numpy()[text] for c in ("id", "digest")}
    return ids | {"start": (begin - offsets[text]).astype(np.int32), "more": (last - begin).astype(np.int32)}


def _told(places: dict[str, np.ndarray]) -> pa.Table:
    return pa.table({c: v.astype(np.int64) if c in PLACE else v for c, v in places.items()})


def _repeated_runs(texts: DataFrame, segments: int, length: int) -> DataFrame:
    """Runs that come earlier as a whole, and (``open``) those that may do so in part."""

    @frees_memory
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                begin, last, lead, anchor, extent = runs(data, offsets, length)
                run = _places(rows, offsets, begin, last) | {"lead": lead.astype(np.int32), "anchor": anchor, "extent": extent}
                run, again, several = _ranked(run | {"kind": np.full(len(begin), UNDECIDED, np.int8)})
                # What this block decides needs no company, so that a frequent anchor is sent once per block.
                run["kind"] = np.where(again, COVERED, np.where(several, OPEN, UNDECIDED)).astype(np.int8)
                mark = {c: v[several & _heads(run["anchor"])] for c, v in run.items()}
                mark["kind"] = np.full(len(mark["kind"]), MARK, np.int8)
                key = np.concatenate([np.where(run["kind"] == UNDECIDED, run["anchor"], run["extent"]), mark["anchor"]])
                yield pack(segment_of(key, segments), **{c: np.concatenate([run[c], mark[c]]) for c in RUN})

    def decide(group: pa.Table) -> pa.Table:
        run = dict(zip(RUN, unpack(group, **RUN)))
        done = np.isin(run["kind"], (COVERED, OPEN))
        decided = {c: v[done] for c, v in run.items()}
        run, again, several = _ranked({c: v[~done] for c, v in run.items()})
        run["kind"] = np.where(run["kind"] == MARK, MARK, np.where(again, COVERED, np.where(several, OPEN, UNDECIDED)))
        run = {c: np.concatenate([v, run[c]]) for c, v in decided.items()}
        told = np.isin(run["kind"], (COVERED, OPEN))
        return _told({c: run[c][told] for c in (*PLACE, "lead")} | {"open": run["kind"][told] == OPEN})

    ranked = texts.mapInArrow(rank, schema(*RUN))
    return ranked.groupBy("segment").applyInArrow(decide, "id long, digest long, start long, more long, lead int, open boolean")


def _repeated_pieces(texts: DataFrame, found: DataFrame, segments: int, length: int) -> DataFrame:
    """The strings of open runs that come earlier, in runs of eight at most."""
    listed = found.where("open").groupBy("id", "digest").agg(F.collect_list(F.struct("start", "more", "lead")).alias("runs"))
    listed = texts.drop("doc_id").join(listed, ["id", "digest"])

    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                lists = rows.column("runs")
                start, more, lead = (x.to_numpy() for x in lists.flatten().flatten())
                start = start + np.repeat(offsets[:-1], lists.value_lengths().to_numpy())
                # Cut where the distance to the anchor is a multiple of eight, so that equal strings are cut alike.
                parts = lead // SHORT - (lead - more) // SHORT + 1
                run = np.repeat(np.arange(len(start)), parts)
                nth = np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts)
                low = (start + lead)[run] - SHORT * (lead // SHORT)[run] + SHORT * nth - SHORT + 1
                begin, last = np.maximum(low, start[run]), np.minimum(low + SHORT - 1, (start + more)[run])
                around = np.zeros((2, len(low)), np.uint64)
                for k in range(SHORT - 1):
                    for side, at in enumerate((low + k, low + length + k)):
                        around[side] |= data[np.clip(at, 0, len(data) - 1)].astype(np.uint64) << np.uint64(8 * k)
                shared = Spans(data).digest(low + SHORT - 1, low + length)
                piece = _places(rows, offsets, begin, last) | {"first": (begin - low).astype(np.int32), "core": shared, "left": around[0], "right": around[1]}
                yield pack(segment_of(shared, segments), **piece)

    def decide(group: pa.Table) -> pa.Table:
        piece = dict(zip(PIECE, unpack(group, **PIECE)))
        out = []
        for k in range(SHORT):
            has = (piece["first"] <= k) & (k <= piece["first"] + piece["more"])
            string = {c: v[has] for c, v in piece.items()}
            shift = np.uint64(8 * k)
            before, after = string["left"] >> shift, string["right"] & (np.uint64(1) << shift) - np.uint64(1)
            start = string["start"] + (k - string["first"])
            order = np.lexsort([start, string["digest"], string["id"], after, before, string["core"]])
            core, before, after, ids, digest, start = (x[order] for x in (string["core"], before, after, string["id"], string["digest"], start))
            first = np.flatnonzero(_heads(core, before, after))
            first = np.repeat(first, np.diff(np.append(first, len(core))))
            again = (ids != ids[first]) | (digest != digest[first]) | (start != start[first])
            out.append({"id": ids[again], "digest": digest[again], "start": start[again]})
        ids, digest, start = (np.concatenate([o[c] for o in out]) for c in ("id", "digest", "start"))
        order = np.lexsort([start, digest, ids])
        ids, digest, start = ids[order], digest[order], start[order]
        # Neighbouring strings are told as one run.
        first = np.flatnonzero(_heads(ids, digest, start - np.arange(len(start))))
        more = np.diff(np.append(first, len(start))) - 1
        return _told({"id": ids[first], "digest": digest[first], "start": start[first], "more": more})

    return listed.mapInArrow(cut, schema(*PIECE)).groupBy("segment").applyInArrow(decide, "id long, digest long, start long, more long")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Returns ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` for every row.

    ``spans`` are the removed parts of the text's UTF-8 bytes, each (start, stop),
    none touching another, and ``kept`` are the bytes that remain. Every byte is
    removed that is covered by a string of ``length`` bytes which also starts in a
    document with a smaller ``doc_id``, or earlier in the same one. Strings don't
    span documents. A null text counts as empty. Rows without a ``doc_id`` come
    before all others; among rows that share one, the order is fixed by the text,
    and repeated rows count as one document. Only ``doc_id``, a whole number, and
    ``text`` are read.
    """
    texts, segments = _texts(docs), segments_for(docs)
    found = tables.stored(_repeated_runs(texts, segments, length), "repeated-runs")
    pieces = tables.stored(_repeated_pieces(texts, found, segments, length), "repeated-pieces")
    covered = found.where("not open").select(*pieces.columns).union(pieces)
    covered = covered.groupBy("id", "digest").agg(F.sort_array(F.collect_list(F.struct("start", (F.col("start") + F.col("more") + length).alias("stop")))).alias("found"))

    @frees_memory
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column("text").cast(pa.binary()), batch.column("found")
            sizes, spans, kept = [], [], []
            for text, runs in zip(texts, found):
                text, own = text.as_py(), []
                if runs.is_valid:
                    start, stop = (x.to_numpy() for x in runs.values.flatten())
                    stop = np.maximum.accumulate(stop)
                    apart = np.flatnonzero(start[1:] > stop[:-1])
                    own = list(zip(start[np.append(0, apart + 1)].tolist(), stop[np.append(apart, len(stop) - 1)].tolist()))
                edges = [0, *(x for span in own for x in span), len(text)]
                sizes.append(len(text))
                spans.append([{"start": a, "stop": b} for a, b in own])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(covered, ["id", "digest"], "left").select("doc_id", "text", "found").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    )


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document occurs earlier in the corpus, and a checksum of the rest."""
    sizes = F.transform("spans", lambda s: s["stop"] - s["start"])
    return without_repeats(tables.read(spark, base_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
