"""Row numbers and running totals over a table sorted by all its workers together.

A window would bring all rows of a key to one task. Here the sorted rows are cut
anywhere, also within a key. Every task sums up its own stretch; what the stretches
before it add is a few numbers per task, which the second pass puts on top.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksynth.llm import tables

_STRETCH = [
    T.StructField("place", T.LongType()), T.StructField("stretch", T.IntegerType()), T.StructField("line", T.LongType()), T.StructField("opening", T.BooleanType()),
]


def _put(batch: pa.RecordBatch, columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    for name, values in columns.items():
        values = pa.array(values)
        at = batch.schema.get_field_index(name)
        batch = batch.append_column(name, values) if at < 0 else batch.set_column(at, name, values)
    return batch


def running(rows: DataFrame, key: str | None, order: Sequence[str], adds: Sequence[str] = (), xors: Sequence[str] = ()) -> DataFrame:
    """Adds ``place``: 1, 2, ... for the rows of each ``key`` in ascending order, nulls first.

    The columns ``adds`` and ``xors`` turn into their running sums and running
    exclusive-ors, the row itself included. ``key`` and these columns hold whole
    64-bit numbers without nulls; without a key all rows are one sequence. Rows
    that are equal in ``key`` and ``order`` come in any order.
    """
    spark = rows.sparkSession
    lead = [key] if key else []
    totals = {"place": np.add} | {c: np.add for c in adds} | {c: np.bitwise_xor for c in xors}
    undo = {np.add: np.subtract, np.bitwise_xor: np.bitwise_xor}

    def stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, line = TaskContext.get().partitionId(), 0
        first = last = None
        carried = dict.fromkeys(totals, np.int64(0))
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            keys = batch.column(key).to_numpy() if key else np.zeros(n, np.int64)
            starts = np.ones(n, bool)
            starts[1:] = keys[1:] != keys[:-1]
            starts[0] = last is None or keys[0] != last
            first, last = keys[0] if first is None else first, keys[-1]
            at, group = np.flatnonzero(starts), np.cumsum(starts)
            made = {}
            for c, total in totals.items():
                values = np.ones(n, np.int64) if c == "place" else batch.column(c).to_numpy()
                sums = total.accumulate(values)
                before = np.concatenate([undo[total](np.zeros(1, np.int64), carried[c]), undo[total](sums[at], values[at])])
                made[c] = undo[total](sums, before[group])
                carried[c] = made[c][-1]
            yield _put(batch, made | {"stretch": np.full(n, part, np.int32), "line": np.arange(line, line + n), "opening": keys == first})
            line += n

    rows = rows.drop("place")
    kinds = T.StructType([*rows.schema, *_STRETCH])
    rows = rows.repartitionByRange(*lead, *order).sortWithinPartitions(*lead, *order)
    local = tables.stored(rows.mapInArrow(stretch, kinds), "stretches")

    end = F.max_by(F.struct(*totals), "line").alias("end")
    keys = (F.min(key), F.max(key)) if key else (F.lit(0), F.lit(0))
    open_key, held, brought = None, None, {}
    for part, low, high, end in local.groupBy("stretch").agg(keys[0].alias("low"), keys[1].alias("high"), end).orderBy("stretch").collect():
        own = np.array(end, np.int64)
        if open_key is not None and open_key == low:
            brought[part] = held
            if low == high:
                own = np.array([t(a, b) for t, a, b in zip(totals.values(), held, own)])
        open_key, held = high, own

    def put_on_top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, opening = batch.column("stretch").to_numpy(), batch.column("opening").to_numpy(zero_copy_only=False)
            made = {c: batch.column(c).to_numpy().copy() for c in totals}
            for p in np.unique(part).tolist():
                if p in brought:
                    rows = opening & (part == p)
                    for (c, total), more in zip(totals.items(), brought[p]):
                        made[c][rows] = total(made[c][rows], more)
            yield _put(batch, made).select([f for f in batch.schema.names if f not in ("stretch", "line", "opening")])

    return local.mapInArrow(put_on_top, T.StructType([*rows.schema, _STRETCH[0]]))


def positions(links: DataFrame, most: int = 1 << 17) -> DataFrame:
    """Ranks a linked list: from (``arc``, ``next``) to (``arc``, ``position``), from 0.

    ``next`` is null at the end of the list. In every round each arc tosses a coin,
    and an arc on heads whose predecessor is on tails is taken out; the predecessor
    notes the gap. That shortens the list by a quarter, so that all rounds together
    handle about four times its length. The last ``most`` arcs are walked in one task;
    then those taken out get their positions, the last round first.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("arc", pa.int64()), ("next", pa.int64()), ("gap", pa.int64())]))
        after = dict(zip(table["arc"].to_pylist(), zip(table["next"].to_pylist(), table["gap"].to_pylist())))
        arc, position, out = next(iter(after.keys() - {n for n, _ in after.values()}), None), 0, []
        while arc is not None:
            out.append((arc, position))
            arc, gap = after[arc]
            position += gap
        arcs, places = zip(*out) if out else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(arcs, pa.int64()), pa.array(places, pa.int64())], ["arc", "position"])

    left, out = tables.stored(links.select("arc", "next", F.lit(1).cast("long").alias("gap")), "list"), []
    while left.count() > most:
        heads = [F.xxhash64(c, F.lit(len(out))) % 2 == 0 for c in ("arc", "next")]
        takes = F.col("next").isNotNull() & ~heads[0] & heads[1]
        takers = left.where(takes).select(F.col("arc").alias("taker"), F.col("next").alias("arc"), F.col("gap").alias("behind"))
        round_ = tables.stored(left.withColumn("takes", takes).join(takers, "arc", "left"), "list-round")
        taken = round_.where("taker is not null")
        out.append(taken.select("arc", "taker", "behind"))
        left = round_.where("taker is null and not takes").select("arc", "next", "gap")
        left = tables.stored(left.union(taken.select("taker", "next", F.col("behind") + F.col("gap"))), "list")
    placed = left.repartition(1).mapInArrow(walk, "arc long, position long")
    for taken in reversed(out):
        placed = tables.stored(placed, "positions")
        found = taken.join(placed.withColumnRenamed("arc", "taker"), "taker")
        placed = placed.union(found.select("arc", F.col("position") + F.col("behind")))
    return placed
