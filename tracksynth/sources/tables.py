"""Typed scans of the input tables.

Every reader declares its schema, so no stage relies on inference and the
parquet scan only reads the columns a plan actually uses (Catalyst prunes
the projection and pushes filters into the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksynth import schemas


# Text must survive exactly: station names may carry padding spaces.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside a folder of input tables."""
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table with its declared schema.

    ``fmt`` may be ``parquet`` (default) or ``csv``; CSV files must carry a
    header line, as the timetable exports do; their columns may stand in any order.
    """
    schema = schemas.TABLES[name]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        text = spark.read.options(**CSV_OPTIONS).csv(path)
        return text.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return reader.format(fmt).load(path)


def read_timetable(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stop-level timetable in the canonical column order."""
    return read_table(spark, path, "timetable_stops", fmt).select(*schemas.TIMETABLE_COLUMNS)


def read_stations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, "stations", fmt)


def read_trip_stops(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, "trip_stops", fmt)


def read_journey_stops(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, "journey_stops", fmt)


def read_matched_users(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, "matched_users", fmt)


def read_observed_stops(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, "observed_stops", fmt)
