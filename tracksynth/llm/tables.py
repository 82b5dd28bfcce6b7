"""Reading the corpus tables and cutting long lineages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tracksynth import session


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A folder of the shared work folder that no other call uses."""
    return f"{session.work_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes rows to a fresh table in the shared work folder and reads them back.

    Later steps then read the table: a lost executor costs no recomputation,
    and rows that several steps use are made once.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
