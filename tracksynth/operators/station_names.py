"""Station ids for timetable stops that were published with a name only."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_name(name: str | None) -> str | None:
    """A name without accents, case and surplus white space; null if nothing is left."""
    if name is None:
        return None
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split()) or None


@F.pandas_udf(T.StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def fill_station_ids(stops: DataFrame, stations: DataFrame) -> DataFrame:
    """Stops without a station id take the id that the registry gives their
    name, unless no record has the name or its records disagree. All other rows
    and columns stay as they are.

    Only the distinct names of stops without an id are normalised, so the
    timetable itself never leaves the JVM."""
    registry = (
        stations.select("station_id", _plain_names("station_name").alias("plain"))
        .groupBy("plain")
        .agg(F.min("station_id").alias("found"), F.max("station_id").alias("last"), F.count_if(F.isnull("station_id")).alias("open"))
        .filter((F.col("found") == F.col("last")) & (F.col("open") == 0))
    )
    wanted = stops.filter(F.col("station_id").isNull() & F.col("stazione").isNotNull()).select("stazione").distinct()
    names = wanted.withColumn("plain", _plain_names("stazione")).join(registry, "plain")
    names = names.select(F.col("stazione").alias("_name"), F.col("found").alias("_found"))
    joined = stops.join(names, F.col("station_id").isNull() & (F.col("stazione") == F.col("_name")), "left")
    return joined.withColumn("station_id", F.coalesce("station_id", "_found")).select(*stops.columns)
