"""Connections that delays break, and the next direct train to the destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksynth.operators.clean import cleaned_ctes

PAIR = ["change_station", "destination"]


def broken_connections(journey_stops: DataFrame) -> DataFrame:
    """Journeys whose first train arrives after the second one has left, both with their delay.

    The change row is the last one of the first train at the change station, the
    boarding row the first one of the second train. Journeys without either are
    left out; delays count in whole minutes."""
    at_change = ~F.col("change_train") & (F.col("station_id") == F.col("change_station"))
    change = F.struct("stop_order", "arrivo_teorico", "partenza_teorica", F.col("delay").cast("bigint").alias("late"), *PAIR)
    boarding = F.struct("stop_order", F.col("delay").cast("bigint").alias("late"))
    ends = journey_stops.groupBy("id").agg(
        F.max(F.when(at_change, change)).alias("c"), F.min(F.when(F.col("change_train"), boarding)).alias("b")
    )
    return ends.filter(F.col("b").isNotNull()).select(
        "id",
        *[F.col(f"c.{k}").alias(k) for k in PAIR],
        (F.col("c.arrivo_teorico") + F.col("c.late") * 60).alias("arrived"),
        (F.col("c.partenza_teorica") + F.col("b.late") * 60).alias("departed"),
    ).filter(F.col("arrived") > F.col("departed"))


def direct_trains(cleaned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair of stations and second of departure the train that arrives first.

    Stops of one run meet each other, which is bounded by the length of a run."""
    def known(time: str) -> DataFrame:
        return cleaned.filter(F.col("station_id").isNotNull() & (F.col(time) != 0))

    start = known("partenza_teorica").select("codice_treno", F.col("station_id").alias(PAIR[0]), F.col("partenza_teorica").alias("departure"), F.col("stop_order").alias("o"))
    end = known("arrivo_teorico").select("codice_treno", F.col("station_id").alias(PAIR[1]), F.col("arrivo_teorico").alias("arrival"), F.col("stop_order").alias("p"))
    start = start.join(pairs.select(PAIR[0]).distinct(), PAIR[0], "left_semi")
    end = end.join(pairs.select(PAIR[1]).distinct(), PAIR[1], "left_semi")
    rides = start.join(end, "codice_treno").filter((F.col("o") < F.col("p")) & (F.col("departure") <= F.col("arrival")))
    return (
        rides.join(pairs, PAIR, "left_semi")
        .groupBy(*PAIR, "departure")
        .agg(F.min(F.struct("arrival", F.col("codice_treno").alias("train"))).alias("best"))
    )


def next_trains(missed: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Adds ``next_train`` and ``next_arrival``: of the direct trains that leave the
    change station no sooner than the passenger arrives, the first at the destination.

    Passengers and trains of a pair of stations are first reduced to one row for
    each second, then read once backwards in time."""
    waits = missed.select(*PAIR, "arrived").distinct()
    trains = direct_trains(cleaned, waits.select(*PAIR).distinct())
    moments = trains.select(*PAIR, F.col("departure").alias("arrived"), F.lit(False).alias("waits"), "best").unionByName(
        waits.withColumn("waits", F.lit(True)), allowMissingColumns=True
    )
    later = Window.partitionBy(*PAIR).orderBy(F.desc("arrived"), "waits").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    served = moments.withColumn("best", F.min("best").over(later)).filter("waits")
    return missed.join(served, [*PAIR, "arrived"]).select(
        "id", *PAIR, "arrived", "departed", F.col("best.train").alias("next_train"), F.col("best.arrival").alias("next_arrival")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): every later direct train of every missed connection.

MISSED_CONNECTIONS_SQL = f"""
WITH {cleaned_ctes()},
change AS (
  SELECT DISTINCT ON (id) * FROM journey_stops WHERE NOT change_train AND station_id = change_station ORDER BY id, stop_order DESC
),
boarding AS (SELECT DISTINCT ON (id) * FROM journey_stops WHERE change_train ORDER BY id, stop_order),
missed AS (
  SELECT c.id, c.change_station, c.destination, c.arrivo_teorico + CAST(trunc(c.delay) AS BIGINT) * 60 AS arrived,
         c.partenza_teorica + CAST(trunc(b.delay) AS BIGINT) * 60 AS departed
  FROM change c JOIN boarding b USING (id)
),
found AS (
  SELECT m.id, min(struct_pack(arrival := e.arrivo_teorico, train := e.codice_treno)) AS best
  FROM missed m
  JOIN cleaned s ON s.station_id = m.change_station AND s.partenza_teorica <> 0 AND s.partenza_teorica >= m.arrived
  JOIN cleaned e ON e.codice_treno = s.codice_treno AND e.stop_order > s.stop_order AND e.station_id = m.destination
                AND e.arrivo_teorico <> 0 AND e.arrivo_teorico >= s.partenza_teorica
  WHERE arrived > departed GROUP BY m.id
)
SELECT m.*, best.train AS next_train, best.arrival AS next_arrival
FROM missed m LEFT JOIN found USING (id) WHERE arrived > departed
"""
