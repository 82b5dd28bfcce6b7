"""Many small values in few rows: columns of numbers, packed by segment, for grouping with numpy.

A segment is a range of hash values. With as many segments as the data needs,
each one is small enough for one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose values make up a segment.
SEGMENT_BYTES = 1 << 24


def segments_for(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> int:
    """A power of two that grows with the texts."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 << (size // segment_bytes).bit_length()


def segment_of(hashes: np.ndarray, segments: int) -> np.ndarray:
    """The range in which each 64-bit hash lies. Ascending hashes have ascending segments."""
    return (hashes >> np.uint64(65 - segments.bit_length())).astype(np.int64) if segments > 1 else np.zeros(len(hashes), np.int64)


def pack(segment: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per segment, with the bytes of each column's values."""
    if len(segment) and (segment[1:] < segment[:-1]).any():
        order = np.argsort(segment, kind="stable")
        segment, columns = segment[order], {k: v[order] for k, v in columns.items()}
    segment, at = np.unique(segment, return_index=True)
    cut = list(zip(at.tolist(), [*at[1:].tolist(), *(len(v) for v in list(columns.values())[:1])]))
    packed = [pa.array([v[a:b].tobytes() for a, b in cut], pa.binary()) for v in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(segment, pa.int64()), *packed], ["segment", *columns])


def unpack(group: pa.Table, **kinds: type) -> list[np.ndarray]:
    """The values of each named column of a segment's rows, end to end."""
    return [np.frombuffer(b"".join(group.column(c).to_pylist()), kind) for c, kind in kinds.items()]


def schema(*columns: str) -> str:
    return ", ".join(["segment long", *(f"{c} binary" for c in columns)])
