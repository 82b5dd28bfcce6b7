"""The journeys worth taking from one station, for every time of leaving.

A journey is worth taking when no other one to the same station leaves as late,
arrives as early and has as few changes. The search goes ride by ride. For every
arrival (train, station, time) it keeps only the latest time at which one can have
left, so it never holds more rows than the timetable, however many journeys there are.

A change looks back from a departure: the best of the arrivals 5 to 60 minutes
before it is one sliding maximum, without pairs of trains. Its windows are cut by
time, so a hub's calls are spread over many of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksynth.operators.clean import cleaned_ctes
from tracksynth.operators.reach import ARRIVAL, DAY, behind, calls_of_a_day
from tracksynth.operators.transfers import BUCKET_SECONDS, INTERCHANGES_SQL, WAIT_MAX, WAIT_MIN

LO, HI = int(WAIT_MIN * 60), int(WAIT_MAX * 60)


def change(arrivals: DataFrame, departures: DataFrame, interchanges: DataFrame) -> DataFrame:
    """Departures from an interchange that an arrival is in time for, with the
    latest ``leaves`` among these arrivals. Going on with the same train counts
    as a change too; staying on board is never worse."""
    moments = arrivals.join(interchanges, "station_id", "left_semi").groupBy("station_id", F.col("arrival").alias("time")).agg(F.max("leaves").alias("came"))
    slots = F.sequence(F.floor((F.col("time") + LO) / BUCKET_SECONDS), F.floor((F.col("time") + HI) / BUCKET_SECONDS))
    both = departures.withColumns({"time": F.col("departure"), "slot": F.floor(F.col("departure") / BUCKET_SECONDS)}).unionByName(
        moments.withColumn("slot", F.explode(slots)), allowMissingColumns=True
    )
    before = Window.partitionBy("station_id", "slot").orderBy("time").rangeBetween(-HI, -LO)
    return both.withColumn("leaves", F.max("came").over(before)).filter("departure IS NOT NULL AND leaves IS NOT NULL").drop("time", "slot", "came")


def ride(boarded: DataFrame, calls: DataFrame) -> DataFrame:
    """Arrivals behind a boarded departure of the same train, with the latest ``leaves``."""
    return calls.alias("c").join(boarded.alias("b"), behind()).groupBy(*(F.col(f"c.{c}") for c in ARRIVAL)).agg(F.max("leaves").alias("leaves"))


def worth_taking(journeys: DataFrame, most: int) -> DataFrame:
    """The rows (station_id, leaves, arrives, changes) that no other row of the station beats; none has over ``most`` changes.

    A station has a row for each time of leaving and number of changes at most."""
    found = journeys.groupBy("station_id", "leaves", "changes").agg(F.min("arrives").alias("arrives"))
    # Each row competes with those that have as many changes or fewer.
    levels = found.withColumn("level", F.explode(F.sequence("changes", F.lit(most))))
    ahead = Window.partitionBy("station_id", "level").orderBy(F.desc("leaves"), "arrives", "changes").rowsBetween(Window.unboundedPreceding, -1)
    best = levels.withColumn("earlier", F.min("arrives").over(ahead)).filter("changes = level AND (earlier IS NULL OR earlier > arrives)")
    return best.select("station_id", "leaves", "arrives", "changes")


def best_journeys(
    cleaned: DataFrame, interchanges: DataFrame, start: int, start_time: int, keep: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Journeys from ``start`` within a day of ``start_time`` that are worth taking:
    ``station_id``, ``leaves``, ``arrives`` and ``changes``.

    Stops without a station, or without the time needed, are left out, and repeated
    stops count once. ``keep(df, name)`` writes a table and returns it read back; each
    ride's arrivals are kept so, which cuts the lineage. A ride is only followed where
    it lets one leave later than fewer rides do, so the search ends."""
    calls, departures = calls_of_a_day(cleaned, start_time, keep)
    boarded = departures.filter(F.col("station_id") == start).withColumn("leaves", F.col("departure"))
    new = keep(ride(boarded, calls).withColumn("changes", F.lit(0)), "rides-1")
    reached, changes = new, 0
    while not new.isEmpty():
        changes += 1
        found = ride(change(new, departures, interchanges), calls)
        known = reached.groupBy(*ARRIVAL).agg(F.max("leaves").alias("known"))
        later = found.join(known, ARRIVAL, "left").filter("known IS NULL OR leaves > known").drop("known")
        new = keep(later.withColumn("changes", F.lit(changes)), f"rides-{changes + 1}")
        reached = reached.unionByName(new)
    return worth_taking(reached.filter(F.col("station_id") != start).withColumnRenamed("arrival", "arrives"), changes)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): all journeys, then those that none beats.


def best_journeys_sql(start: int, start_time: int) -> str:
    end = start_time + DAY
    return f"""
WITH RECURSIVE {cleaned_ctes()},{INTERCHANGES_SQL},
links AS (
  SELECT DISTINCT b.station_id AS boarded_at, b.partenza_teorica AS departure, c.station_id, c.arrivo_teorico AS arrival
  FROM cleaned b JOIN cleaned c ON c.codice_treno = b.codice_treno AND c.stop_order > b.stop_order AND c.arrivo_teorico >= b.partenza_teorica
  WHERE c.arrivo_teorico <> 0 AND c.arrivo_teorico <= {end} AND c.station_id IS NOT NULL AND b.partenza_teorica >= {start_time}
),
reached AS (
  SELECT DISTINCT station_id, departure AS leaves, arrival AS arrives, 0 AS changes FROM links WHERE boarded_at = {start}
  UNION
  SELECT l.station_id, r.leaves, l.arrival, r.changes + 1
  FROM reached r JOIN links l ON l.boarded_at = r.station_id AND l.departure - r.arrives BETWEEN {LO} AND {HI}
  WHERE r.station_id IN (SELECT station_id FROM interchanges)
)
SELECT * FROM reached r
WHERE station_id <> {start} AND NOT EXISTS (
  FROM reached o WHERE o.station_id = r.station_id AND o.leaves >= r.leaves AND o.arrives <= r.arrives AND o.changes <= r.changes
    AND (o.leaves > r.leaves OR o.arrives < r.arrives OR o.changes < r.changes))
"""
