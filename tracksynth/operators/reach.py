"""Earliest arrivals over any number of changes.

A change must follow an arrival within an hour, so a later arrival can open
connections that an earlier one misses: the search keeps every distinct arrival
(train, station, time), not just the first at a station. It goes ride by ride.
Each step is two semi-joins, departures with an arrival in reach and then stops
behind a boarded departure, so no pairs of trains are ever put out, and each
arrival is found once, with the fewest rides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksynth.operators.clean import cleaned_ctes
from tracksynth.operators.transfers import BUCKET_SECONDS, INTERCHANGES_SQL, WAIT_MAX, WAIT_MIN

ARRIVAL = ["codice_treno", "station_id", "arrival"]
DAY = 86400


def boardable(arrivals: DataFrame, departures: DataFrame, interchanges: DataFrame) -> DataFrame:
    """Departures of another train 5 to 60 minutes after one of ``arrivals`` at
    an interchange. Arrivals of one moment are merged first: its smallest and
    largest train code tell whether there is another train."""
    lo, hi = int(WAIT_MIN * 60), int(WAIT_MAX * 60)
    moments = (
        arrivals.join(interchanges, "station_id", "left_semi")
        .groupBy("station_id", "arrival")
        .agg(F.min("codice_treno").alias("low"), F.max("codice_treno").alias("high"))
    )
    slots = F.sequence(F.floor((F.col("arrival") + lo) / BUCKET_SECONDS), F.floor((F.col("arrival") + hi) / BUCKET_SECONDS))
    a = moments.withColumn("slot", F.explode(slots)).alias("a")
    d = departures.withColumn("slot", F.floor(F.col("departure") / BUCKET_SECONDS)).alias("d")
    near = (
        (F.col("a.station_id") == F.col("d.station_id"))
        & (F.col("a.slot") == F.col("d.slot"))
        & (F.col("d.departure") - F.col("a.arrival")).between(lo, hi)
        & ((F.col("a.low") != F.col("d.codice_treno")) | (F.col("a.high") != F.col("d.codice_treno")))
    )
    return d.join(a, near, "left_semi").drop("slot")


def behind() -> Column:
    """Whether a call ``c`` lies behind a boarded departure ``b`` of the same train."""
    return (
        (F.col("b.codice_treno") == F.col("c.codice_treno"))
        & (F.col("b.stop_order") < F.col("c.stop_order"))
        & (F.col("b.departure") <= F.col("c.arrival"))
    )


def ridden(boarded: DataFrame, calls: DataFrame) -> DataFrame:
    """Distinct arrivals behind a boarded departure of the same train."""
    return calls.alias("c").join(boarded.alias("b"), behind(), "left_semi").select(*ARRIVAL).distinct()


def calls_of_a_day(cleaned: DataFrame, start_time: int, keep: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Arrivals and departures with a station and a time within a day of ``start_time``."""
    end = start_time + DAY
    stops = cleaned.filter(F.col("station_id").isNotNull()).select(
        "codice_treno", "station_id", "stop_order",
        F.col("arrivo_teorico").alias("arrival"), F.col("partenza_teorica").alias("departure"),
    )
    stops = keep(stops.filter(F.col("arrival").between(start_time, end) | F.col("departure").between(start_time, end)), "stops")
    calls = stops.filter((F.col("arrival") != 0) & (F.col("arrival") <= end)).drop("departure")
    return calls, stops.filter((F.col("departure") != 0) & F.col("departure").between(start_time, end)).drop("arrival")


def earliest_arrivals(
    cleaned: DataFrame, interchanges: DataFrame, start: int, start_time: int, keep: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Per station reached within a day of ``start_time``: earliest arrival and
    the fewest changes with which it is met. Stops without a station, or without
    the time needed, are left out.

    ``keep(df, name)`` writes a table and returns it read back; each ride's new
    arrivals are kept so, which cuts the lineage. A journey takes five minutes at
    least for each change, so the search ends."""
    calls, departures = calls_of_a_day(cleaned, start_time, keep)
    boarded = departures.filter(F.col("station_id") == start)
    new = keep(ridden(boarded, calls).withColumn("changes", F.lit(0)), "rides-1")
    reached, changes = new, 0
    while not new.isEmpty():
        changes += 1
        found = ridden(boardable(new, departures, interchanges), calls).join(reached, ARRIVAL, "left_anti")
        new = keep(found.withColumn("changes", F.lit(changes)), f"rides-{changes + 1}")
        reached = reached.unionByName(new)
    best = F.min(F.struct("arrival", "changes")).alias("best")
    return reached.filter(F.col("station_id") != start).groupBy("station_id").agg(best).select(
        "station_id", F.col("best.arrival").alias("earliest_arrival"), F.col("best.changes").alias("changes")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): every journey's arrivals, ride by ride.


def earliest_arrivals_sql(start: int, start_time: int) -> str:
    arrives = f"c.arrivo_teorico <> 0 AND c.arrivo_teorico <= {start_time + DAY} AND c.station_id IS NOT NULL"
    behind = "c.codice_treno = b.codice_treno AND c.stop_order > b.stop_order AND c.arrivo_teorico >= b.partenza_teorica"
    return f"""
WITH RECURSIVE {cleaned_ctes()},{INTERCHANGES_SQL},
links AS (
  SELECT DISTINCT b.codice_treno, b.station_id AS boarded_at, b.partenza_teorica AS departure, c.station_id, c.arrivo_teorico AS arrival
  FROM cleaned b JOIN cleaned c ON {behind}
  WHERE {arrives} AND b.partenza_teorica >= {start_time}
),
reached AS (
  SELECT DISTINCT codice_treno, station_id, arrival, 0 AS changes FROM links WHERE boarded_at = {start}
  UNION
  SELECT l.codice_treno, l.station_id, l.arrival, r.changes + 1
  FROM reached r JOIN links l ON l.boarded_at = r.station_id AND l.codice_treno <> r.codice_treno
   AND l.departure - r.arrival BETWEEN {int(WAIT_MIN * 60)} AND {int(WAIT_MAX * 60)}
  WHERE r.station_id IN (SELECT station_id FROM interchanges)
),
firsts AS (SELECT station_id, min(arrival) AS earliest_arrival FROM reached WHERE station_id <> {start} GROUP BY station_id)
SELECT f.station_id, earliest_arrival, CAST(min(changes) AS INTEGER) AS changes
FROM firsts f JOIN reached r ON r.station_id = f.station_id AND r.arrival = f.earliest_arrival
GROUP BY ALL
"""
