"""Loads text feeds into tables that every other job can start from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tracksynth import schemas, session, sinks
from tracksynth.sources import table_path
from tracksynth.sources.text_feeds import column_profile, profile_sql, read_feed

FEEDS = ["timetable_stops", "stations", "trip_stops", "journey_stops", "matched_users"]
LOAD_TEXT_FEEDS_SQL = profile_sql({name: schemas.TABLES[name] for name in FEEDS})


def load_text_feeds(spark: SparkSession, feed_dir: str, output_dir: str | None = None, feeds: list[str] = FEEDS) -> DataFrame:
    """Reads ``<name>.csv`` of each feed and writes it as table ``<name>.parquet`` under
    ``loaded_feeds``, which then serves other jobs as the folder of their inputs.

    Lines that don't fit are written to the table ``rejected_lines`` there. Returns a
    profile of every column of the loaded tables."""
    root = session.output_path(spark, "loaded_feeds", output_dir)
    profiles, rejected = [], []
    for name in feeds:
        rows, bad = read_feed(spark, table_path(feed_dir, name, "csv"), name)
        rejected.append(bad)
        profiles.append(column_profile(sinks.write_table(rows, table_path(root, name)), name))
    sinks.write_table(reduce(DataFrame.unionByName, rejected), f"{root}/rejected_lines")
    return reduce(DataFrame.unionByName, profiles)
