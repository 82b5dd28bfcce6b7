"""URL lists, looked up in a sorted array of digests that workers memory-map.

A rule is a host and the start of a path. The digests of all rules are sorted
and stored beside the rules' strings; every worker maps the same file, so a
list costs disk and page cache, not memory per process. A URL is looked up
under each form in which a rule could name it, and a digest that is found is
confirmed by the stored string.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksynth.llm import tables, worker_files
from tracksynth.llm.textblocks import frees_memory

LARGEST_LIST = 1 << 31
ENTRY = np.dtype([("key", "<u8"), ("start", "<i8"), ("size", "<i4"), ("labels", "<i4"), ("path", "<i4"), ("allow", "<i4")])

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_host(url: str = "url") -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str = "url") -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def publish(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> str:
    """Sends a list of (host, path, "allow" or "block") to all workers; returns its name.

    A repeated rule counts once; if its verdicts differ, it blocks. Lists of
    over 2 GB are refused, as every worker keeps a copy on disk.
    """
    verdicts: dict[tuple[str, str], str] = {}
    for host, path, verdict in rules:
        rule = host.lower(), path
        verdicts[rule] = "block" if "block" in (verdict, verdicts.get(rule)) else "allow"
    entries, names = np.zeros(len(verdicts), ENTRY), []
    for i, ((host, path), verdict) in enumerate(verdicts.items()):
        names.append((host + path).encode())
        entries[i] = (xxhash.xxh64_intdigest(names[-1]), 0, len(names[-1]), host.count(".") + 1, len(path), verdict == "allow")
    entries["start"] = np.cumsum(entries["size"]) - entries["size"]
    entries.sort(order=["key", "start"])
    if entries.nbytes + sum(map(len, names)) > LARGEST_LIST:
        raise ValueError("a URL list may take 2 GB at most; split it and combine the verdicts")
    return worker_files.publish(spark, [np.int64(len(entries)).tobytes(), entries.tobytes(), *names])


class UrlList:
    def __init__(self, name: str):
        data = worker_files.mapped(name, np.uint8)
        end = 8 + int(data[:8].view(np.int64)[0]) * ENTRY.itemsize
        self.entries, self.names = data[8:end].view(ENTRY), data[end:]
        self.keys = self.entries["key"]
        shapes = np.unique(self.entries[["labels", "path"]])
        self.shapes = sorted(((int(x["labels"]), int(x["path"])) for x in shapes), reverse=True)

    def find(self, names: list[bytes]) -> np.ndarray:
        """Index of the entry with each name, or -1."""
        keys = np.array([xxhash.xxh64_intdigest(x) for x in names], np.uint64)
        at, found = np.searchsorted(self.keys, keys), np.full(len(names), -1)
        todo = np.arange(len(names))
        while len(todo := todo[at[todo] < len(self.keys)]) and len(todo := todo[self.keys[at[todo]] == keys[todo]]):
            for i in todo:
                e = self.entries[at[i]]
                if self.names[e["start"] : e["start"] + e["size"]].tobytes() == names[i]:
                    found[i] = at[i]
            todo = todo[found[todo] < 0]
            at[todo] += 1
        return found


@lru_cache(maxsize=4)
def _opened(name: str) -> UrlList:
    return UrlList(name)


def judge(pages: DataFrame, url_list: str, otherwise: str = "allow") -> DataFrame:
    """Replaces or adds the columns ``rule`` and ``verdict`` of rows with ``host`` and ``path``.

    A rule fits its host and all subdomains if the path starts with the
    rule's; the longest fitting rule decides. Without one, ``rule`` is null and
    the verdict is ``otherwise``. Null hosts and paths count as empty, which
    no rule fits. A URL is looked up once for each number of host labels and
    path length that occur together in the list.
    """
    columns = [c for c in pages.columns if c not in ("rule", "verdict")]

    @frees_memory
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = _opened(url_list)
        for batch in batches:
            hosts = [x or "" for x in batch.column("host").to_pylist()]
            paths = [x or "" for x in batch.column("path").to_pylist()]
            best = np.full(len(hosts), -1)
            sizes = np.full(len(hosts), -1)
            for labels, size in listed.shapes:
                rows, names = [], []
                for i, (host, path) in enumerate(zip(hosts, paths)):
                    cut = host.rsplit(".", labels)
                    if len(path) >= size and len(cut) >= labels:
                        rows.append(i)
                        names.append((".".join(cut[-labels:]) + path[:size]).encode())
                hit = listed.find(names)
                rows = np.array(rows, int)[hit >= 0]
                hit = hit[hit >= 0]
                longer = listed.entries["size"][hit] > sizes[rows]
                best[rows[longer]] = hit[longer]
                sizes[rows[longer]] = listed.entries["size"][hit[longer]]
            rules = [None if k < 0 else _name(listed, k) for k in best]
            verdicts = [otherwise if k < 0 else "allow" if listed.entries["allow"][k] else "block" for k in best]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
                [*columns, "rule", "verdict"],
            )

    schema = pages.select(*columns).schema.add("rule", "string").add("verdict", "string")
    return pages.select(*columns).mapInArrow(look_up, schema)


def _name(listed: UrlList, k: int) -> str:
    e = listed.entries[k]
    return listed.names[e["start"] : e["start"] + e["size"]].tobytes().decode()


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judges the URL of every crawled page by the standing rules."""
    pages = tables.read(spark, base_dir, "pages").select("page_id", url_host().alias("host"), url_path().alias("path"))
    return judge(pages, publish(spark, RULES))
