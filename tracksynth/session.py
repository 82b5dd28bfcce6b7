"""Where jobs put what they write.

Outputs go to ``spark.tracksynth.output.dir`` when the session sets it,
otherwise to the session's table location (``spark.sql.warehouse.dir``),
which a cluster points at shared storage. Intermediate tables that only cut
a long lineage go to the cluster's checkpoint folder
(``spark.checkpoint.dir``), falling back to a ``_work`` folder beside the
outputs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tracksynth.output.dir"


def output_root(spark: SparkSession, output_dir: str | None = None) -> str:
    if output_dir:
        return output_dir.rstrip("/")
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def work_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """Where intermediate tables go. On a cluster a place must be named: the
    default table location may be a disk that only one machine sees."""
    named = output_dir or spark.conf.get(OUTPUT_DIR_CONF, None)
    if not (checkpoint_root(spark) or named or spark.sparkContext.master.startswith("local")):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return checkpoint_root(spark) or f"{output_root(spark, output_dir)}/_work"


def work_folder(spark: SparkSession, name: str, output_dir: str | None = None) -> str:
    """A folder for one run's intermediate tables that no other run uses."""
    return f"{work_root(spark, output_dir)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def passing_folder(spark: SparkSession, name: str, output_dir: str | None = None) -> Iterator[str]:
    """A new work folder that is removed again when its tables have been used."""
    folder = work_folder(spark, name, output_dir)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def output_path(spark: SparkSession, name: str, output_dir: str | None = None) -> str:
    return f"{output_root(spark, output_dir)}/{name}"
