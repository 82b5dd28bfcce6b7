"""Column expressions over a packed trajectory.

A packed trajectory holds its stops as one ``array<struct<station, t_start,
t_end>>`` column named ``stops``, so the three published lists can never
fall out of alignment; null fields keep their position and are only
skipped when the lists are written as '|' text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STOPS = "stops"


def stop_struct(station: Column, t_start: Column, t_end: Column) -> Column:
    return F.struct(
        station.cast("int").alias("station"),
        t_start.cast("bigint").alias("t_start"),
        t_end.cast("bigint").alias("t_end"),
    )


def joined(field: str, stops: str = STOPS) -> Column:
    """'|'-joined decimal text of one field; null elements are left out."""
    return F.concat_ws("|", F.transform(F.col(stops), lambda x: x[field].cast("string")))


def known_stations(stops: str = STOPS) -> Column:
    """Stations of the trajectory with null stations skipped."""
    return F.filter(F.transform(F.col(stops), lambda x: x["station"]), lambda s: s.isNotNull())


def first_station(stops: str = STOPS) -> Column:
    return F.get(known_stations(stops), 0)


def last_station(stops: str = STOPS) -> Column:
    ks = known_stations(stops)
    return F.get(ks, F.size(ks) - 1)
