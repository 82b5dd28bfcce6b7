"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new load is reduced to
one row per digest, compared with the index by a sort-merge anti-join that
reads the index without shuffling it, and what is new is appended. The index
remembers which document stays for each text, so a load that is repeated after
a failure gives the same decisions.
"""

from __future__ import annotations

import hashlib
import string
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksynth.llm import tables


def text_sha256(text: str | Column = "text") -> Column:
    """SHA-256 of a text with A-Z in lower case; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase), 256)


@dataclass
class DigestIndex:
    spark: SparkSession
    table: str

    @classmethod
    def open(cls, spark: SparkSession, path: str, buckets: int | None = None) -> DigestIndex:
        """Opens the index stored at ``path``, or makes an empty one there.

        ``buckets`` (the session's shuffle partitions if not given) is fixed
        when the index is made. It is kept beside the digests, and what is given
        when the index is opened again doesn't matter.
        """
        table = f"text_digests_{hashlib.md5(path.encode()).hexdigest()}"
        layout = f"{path}/_layout"
        try:
            buckets = spark.read.schema("buckets int").parquet(layout).first().buckets
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(layout)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (text_sha256 STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        return cls(spark, table)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        rows.select("text_sha256", "keep_id").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def add(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Adds documents to the index and tells for each whether it stays.

    Of equal texts in one load the row with the largest ``doc_id`` stays,
    unless the index already has the text. Returns ``doc_id``, ``keep_id`` (the
    document that stays), ``group_size`` (equal texts in this load), ``kept``
    and ``text_sha256``, one row per input row. A null ``doc_id`` never stays
    beside another; rows that repeat a ``doc_id`` and its text are marked
    alike. Only ``doc_id`` and ``text`` are read.
    """
    digests = tables.stored(docs.select("doc_id", text_sha256().alias("text_sha256")), "load-digests")
    groups = tables.stored(
        digests.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "load-groups"
    )
    index.append(groups.join(index.rows().hint("merge"), "text_sha256", "left_anti"))
    # Stored, so that the join below shuffles both sides and a text with very many copies can be split.
    decided = tables.stored(groups.drop("keep_id").join(index.rows().hint("merge"), "text_sha256"), "load-decisions")
    return digests.join(decided, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def survivors(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents that stay after :func:`add`, one row for each text, with their own columns.

    Rows are told apart by text and ``doc_id`` together, so neither a missing
    nor a repeated ``doc_id`` costs a text.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    # Equal structs may hold nulls, and one column serves both the join and the choice of a row.
    kept = add(docs, index).where("kept").select(F.struct("text_sha256", "doc_id").alias(row))
    told = docs.withColumn(row, F.struct(text_sha256().alias("text_sha256"), "doc_id"))
    return told.join(kept, row, "left_semi").dropDuplicates([row]).select(*(F.col(f"`{c}`") for c in docs.columns))


def equal_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups all documents by equal text, from a fresh index."""
    return add(tables.read(spark, base_dir, "documents"), DigestIndex.open(spark, tables.fresh_path(spark, "digest-index")))
