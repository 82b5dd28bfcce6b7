"""Passengers between each two stations, from counts at the stations alone.

Gates and doors tell how many people enter and leave at a station, not where they
came from. The estimate starts from the direct trains between two stations and is
scaled until every station's departures and arrivals add up to its counts (iterative
proportional fitting). The scale of a pair is a factor of its origin times one of its
destination, so a round passes on two numbers a station, never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksynth.operators.usage import TRIP

PAIR = ["origin", "destination"]


def direct_trains(cleaned: DataFrame) -> DataFrame:
    """How many trains call at ``origin`` and later at ``destination``: ``trains``."""
    calls = cleaned.filter("codice_treno IS NOT NULL AND station_id IS NOT NULL AND stop_order IS NOT NULL").select("codice_treno", "station_id", "stop_order")
    # Beside each call, the stations that its train serves later on. Where it calls twice, the first call reaches them all.
    runs = calls.groupBy("codice_treno").agg(F.collect_set(F.struct("stop_order", "station_id")).alias("run"))
    first = F.filter("run", lambda x: ~F.exists("run", lambda y: (y["station_id"] == x["station_id"]) & (y["stop_order"] < x["stop_order"])))

    def later(x):
        ahead = F.filter("run", lambda y: (y["stop_order"] > x["stop_order"]) & (y["station_id"] != x["station_id"]))
        return F.struct(x["station_id"].alias("origin"), F.array_distinct(F.transform(ahead, lambda y: y["station_id"])).alias("to"))

    pairs = runs.select(F.inline(F.transform(first, later))).select("origin", F.explode("to").alias("destination"))
    return pairs.groupBy(*PAIR).agg(F.count("*").alias("trains"))


def trips_between(trip_stops: DataFrame) -> DataFrame:
    """How many trips lead from ``origin`` to ``destination``: ``counted``. A trip back to
    its origin is left out."""
    trips = trip_stops.filter("origin != destination").select(*TRIP, *PAIR).distinct()
    return trips.groupBy(*PAIR).agg(F.count("*").alias("counted"))


def estimate_flows(
    trains: DataFrame, entries: DataFrame, exits: DataFrame, keep: Callable[[DataFrame, str], DataFrame], tolerance: float = 0.001
) -> DataFrame:
    """The pairs of ``trains`` with ``estimated`` passengers.

    ``entries`` and ``exits`` have ``station_id`` and ``people``; a station without a
    row has none. The exits are met exactly wherever a train comes from a station with
    entries. The search ends when all but a ``tolerance`` of the entries are met too,
    or when a round brings them closer by less than a hundredth: counts that no trips on these
    trains could give can't be met. ``keep(df, name)`` writes a table and returns it
    read back; it is called for the pairs and for each round's factors.
    """
    entries = entries.select(F.col("station_id").alias("origin"), F.col("people").alias("entered")).filter("entered > 0")
    exits = exits.select(F.col("station_id").alias("destination"), F.col("people").alias("left")).filter("left > 0")
    # Only pairs between an origin and a destination that people use can have passengers.
    used = keep(trains.join(entries, "origin").join(exits, "destination"), "pairs")
    to, before, rounds = used.select("destination").distinct().withColumn("to", F.lit(1.0)), None, 0
    out = used.select("origin").distinct().withColumn("out", F.lit(1.0))
    while True:
        # What leaves each origin under the factors so far, against what was counted there.
        sums = used.join(to, "destination").groupBy("origin", "entered").agg(F.sum(F.col("trains") * F.col("to")).alias("scale"))
        sums = keep(sums.join(out, "origin"), f"origins-{rounds}")
        off, all_ = sums.agg(F.sum(F.abs(F.col("scale") * F.col("out") - F.col("entered"))), F.sum("entered")).first()
        if all_ is None or rounds and (off <= tolerance * all_ or before is not None and off > 0.99 * before):
            break
        before, rounds = off if rounds else None, rounds + 1
        out = sums.select("origin", (F.col("entered") / F.col("scale")).alias("out"))
        came = used.join(out, "origin").groupBy("destination", "left").agg(F.sum(F.col("trains") * F.col("out")).alias("scale"))
        to = keep(came.select("destination", (F.col("left") / F.col("scale")).alias("to")), f"destinations-{rounds}")
    scaled = trains.join(out, "origin", "left").join(to, "destination", "left")
    return scaled.select(*PAIR, "trains", F.coalesce(F.col("trains") * F.col("out") * F.col("to"), F.lit(0.0)).alias("estimated"))
