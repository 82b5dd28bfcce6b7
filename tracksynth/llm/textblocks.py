"""Words and digests of a whole text column, computed with numpy on Arrow buffers.

Operators that look at every word or byte of a corpus run inside Spark tasks
on Arrow batches. A batch is cut into blocks of bounded size (a text is never
cut), and a block is handled as one array of bytes. Digests are 64-bit
polynomial hashes of byte spans: one running sum gives the digest of any span
of the block.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# Space and the control characters tab to carriage return separate words.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C17
# One random code per byte value and stream; two streams give 128-bit digests.
CODES = np.random.default_rng(20240506).integers(1, 2**64, (2, 256), dtype=np.uint64)


def frees_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Gives a task's memory back to the system when it ends.

    Spark keeps its Python workers for later tasks, and their allocator keeps
    what it has once had, beside whatever the later tasks and the JVM need.
    """

    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(
    batch: pa.RecordBatch, column: str = "text", block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yields (rows, bytes, offsets): text i of the rows is bytes[offsets[i]:offsets[i + 1]].

    A null text counts as empty. A block holds more than ``block_bytes`` only
    when a single text does.
    """
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (one more at the end)."""
    gap = SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    opens, closes = edge[:-1].copy(), edge[1:].copy()
    opens[1:] |= gap[:-1]
    closes[:-1] |= gap[1:]
    starts = np.flatnonzero(opens & ~gap)
    ends = np.flatnonzero(closes & ~gap) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 2**64)
    out = []
    for base in (BASE, inverse):
        x = np.full(size, base, np.uint64)
        x[0] = 1
        out.append(np.cumprod(x, dtype=np.uint64))
    return out[0], out[1]


class Spans:
    """Digests of any spans of one block of bytes."""

    def __init__(self, data: np.ndarray, stream: int = 0):
        size = 1 << max(16, int(len(data) - 1).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[stream][data] * powers[: len(data)], out=self.sums[1:])

    def digest(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def digest_of(values: list[bytes], stream: int = 0) -> np.ndarray:
    """The same digests for separate byte strings."""
    ends = np.cumsum([0, *map(len, values)])
    return Spans(np.frombuffer(b"".join(values), np.uint8), stream).digest(ends[:-1], ends[1:])


def gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given spans laid end to end, with the offsets of each."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    return data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])], offsets


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums values of words by text; ``first`` as from :func:`words`."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return np.bincount(owner, values, len(first) - 1)
