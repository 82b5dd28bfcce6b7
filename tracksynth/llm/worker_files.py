"""Large arrays that all workers read: one copy on each machine's disk, mapped into memory."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession


def publish(spark: SparkSession, parts: Iterable[bytes]) -> str:
    """Sends the parts, end to end, to all workers as a file; returns its name."""
    path = os.path.join(tempfile.mkdtemp(prefix="to-workers-"), f"{uuid.uuid4().hex}.bin")
    with open(path, "wb") as out:
        for part in parts:
            out.write(part)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def mapped(name: str, kind: np.dtype | type) -> np.ndarray:
    """The published file as an array."""
    path = SparkFiles.get(name)
    return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)
