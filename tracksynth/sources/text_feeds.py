"""Comma-separated feeds: typed rows, and the lines that don't fit with the reason why.

A feed has a header line, columns in any order and double quotes around text that
needs them; a quote inside such text is doubled. An empty field is null, a quoted
empty one is empty text. Quoted text may hold line breaks, so a file is read by one
task: give large feeds as many files with the same header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksynth import schemas

TEXT_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}
#: What the parser puts for an empty field, so that quoted empty text is told from it.
NOTHING = "\0nothing\0"
LINE, REASON = "_line", "_reason"

#: Casts also take forms such as ``5d`` or ``yes``, which are no numbers or booleans in a feed.
FORMS = {
    T.DoubleType: r"[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)",
    T.BooleanType: "(?i)true|false",
    T.IntegerType: r"[+-]?\d+",
    T.LongType: r"[+-]?\d+",
}


def _typed(field: T.StructField) -> Column:
    """The field's value; null if its text is not of the declared type."""
    text = F.col(f"`{field.name}`")
    form = FORMS.get(type(field.dataType))
    return text if form is None else F.when(text.rlike(f"^({form})$"), text.try_cast(field.dataType))


def read_feed(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Rows of the feed of table ``name`` with its declared types, and rejected lines.

    Columns go by their header names; others than the declared ones are ignored. A
    line with too few or too many fields, or with a value that isn't of its column's
    type, is rejected: ``table_name``, ``line`` (its text) and ``reason``."""
    declared = schemas.TABLES[name]
    header = spark.read.options(**TEXT_OPTIONS).csv(path).columns
    if absent := set(declared.fieldNames()) - set(header):
        raise ValueError(f"{path} has no column {', '.join(sorted(absent))}")
    text = T.StructType([T.StructField(c, T.StringType()) for c in [*header, LINE]])
    # Without enforceSchema a file whose header differs from the first one's is an error, not misread.
    reader = spark.read.schema(text).options(**TEXT_OPTIONS, multiLine=True, nullValue=NOTHING, columnNameOfCorruptRecord=LINE)
    lines = reader.option("enforceSchema", False).csv(path)
    wrong = [F.when(F.col(f"`{f.name}`").isNotNull() & _typed(f).isNull(), F.lit(f"{f.name} is no {f.dataType.simpleString()}")) for f in declared]
    reason = F.when(F.col(LINE).isNotNull(), F.lit("number of fields")).otherwise(F.coalesce(*wrong))
    checked = lines.withColumn(REASON, reason)
    rows = checked.filter(F.col(REASON).isNull()).select(*[_typed(f).alias(f.name) for f in declared])
    as_read = F.coalesce(LINE, F.to_csv(F.struct(*[F.col(f"`{c}`") for c in header]), {"escape": '"'}))
    rejected = checked.filter(F.col(REASON).isNotNull()).select(F.lit(name).alias("table_name"), as_read.alias("line"), F.col(REASON).alias("reason"))
    return rows, rejected


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Rows, nulls and different values of each column, one row per column.

    Values are counted by column and value first, so that no column is ever held
    as a set in one place."""
    def text(f: T.StructField) -> Column:
        c = F.col(f"`{f.name}`")
        return (c + F.lit(0.0) if isinstance(f.dataType, T.DoubleType) else c).cast("string").alias(f.name)  # -0.0 equals 0.0

    values = table.select(*[text(f) for f in table.schema]).unpivot([], table.columns, "column_name", "value")
    counts = values.groupBy("column_name", "value").agg(F.count("*").alias("n")).groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values")
    )
    every = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "distinct_values")]
    return every.join(counts, "column_name", "left").select(F.lit(name).alias("table_name"), "column_name", *numbers)


def profile_sql(tables: dict[str, T.StructType]) -> str:
    """Reference SQL (DuckDB) of the profiles of whole tables."""
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {name}"
        for name, schema in tables.items()
        for c in schema.fieldNames()
    )
