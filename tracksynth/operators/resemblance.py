"""How closely simulated trajectories resemble observed ones.

Four measures are compared by the largest distance between their distribution
functions (the Kolmogorov-Smirnov statistic). Values are whole numbers of stops or
seconds, so the functions are computed from counts per value, which stay small
however many trajectories there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksynth.operators.usage import TRIP

MEASURES = ["stops", "duration", "start", "gap"]
FAKE_STATION = -7
DAY = 86400


def points(rows: DataFrame, trajectory: Sequence[str], arrival: str) -> DataFrame:
    """Distinct (station, arrival) of each trajectory, without unknown or fake stations and times."""
    kept = rows.filter((F.col("station_id") != FAKE_STATION) & (F.col(arrival) != 0))
    return kept.select(F.struct(*trajectory).alias("trajectory"), "station_id", F.col(arrival).alias("arrival")).distinct()


def value_counts(points: DataFrame) -> DataFrame:
    """How often each value of each measure occurs: (measure, value, n)."""
    in_order = Window.partitionBy("trajectory").orderBy("arrival")
    gaps = points.select("trajectory", "arrival", (F.col("arrival") - F.lag("arrival").over(in_order)).alias("gap"))
    whole = gaps.groupBy("trajectory").agg(
        F.count("*").alias("stops"), (F.max("arrival") - F.min("arrival")).alias("duration"), F.pmod(F.min("arrival"), F.lit(DAY)).alias("start")
    )
    values = whole.unpivot([], MEASURES[:3], "measure", "value").unionByName(
        gaps.filter("gap is not null").select(F.lit("gap").alias("measure"), F.col("gap").alias("value"))
    )
    return values.groupBy("measure", "value").agg(F.count("*").alias("n"))


def distances(simulated: DataFrame, observed: DataFrame) -> DataFrame:
    """Per measure the number of values on both sides and the distance of their distributions.

    Takes two results of :func:`value_counts`; a side without values makes the distance null."""
    sides = ["simulated", "observed"]
    both = simulated.withColumnRenamed("n", sides[0]).unionByName(observed.withColumnRenamed("n", sides[1]), allowMissingColumns=True)
    both = both.groupBy("measure", "value").agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in sides])
    upto = Window.partitionBy("measure").orderBy("value")
    run = both.select("measure", *sides, *[F.sum(s).over(upto).alias(f"{s}_upto") for s in sides])
    totals = both.groupBy("measure").agg(*[F.sum(s).alias(f"{s}_all") for s in sides])
    shares = [F.col(f"{s}_upto") / F.nullif(F.col(f"{s}_all"), F.lit(0)) for s in sides]
    found = run.join(totals, "measure").groupBy("measure").agg(
        *[F.sum(s).alias(s) for s in sides], F.max(F.abs(shares[0] - shares[1])).alias("distance")
    )
    every = simulated.sparkSession.createDataFrame([(m,) for m in MEASURES], "measure string")
    return every.join(found, "measure", "left").select("measure", *[F.coalesce(s, F.lit(0)).alias(s) for s in sides], "distance")


def compare(simulated: dict[str, DataFrame], observed: DataFrame) -> DataFrame:
    """:func:`distances` of each named set of simulated points to the observed ones."""
    seen = value_counts(observed)
    out = None
    for source, own in simulated.items():
        rows = distances(value_counts(own), seen).select(F.lit(source).alias("source"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).


def _points_sql(source: str, trajectory: Sequence[str], arrival: str) -> str:
    return (
        f"SELECT DISTINCT '{source}' AS source, CAST(({', '.join(trajectory)},) AS VARCHAR) AS trajectory, station_id, {arrival} AS arrival "
        f"FROM {source} WHERE station_id IS NOT NULL AND station_id <> {FAKE_STATION} AND {arrival} IS NOT NULL AND {arrival} <> 0"
    )


COMPARE_SQL = f"""
WITH points AS (
  {_points_sql("trip_stops", TRIP, "arrivo_teorico")}
  UNION ALL {_points_sql("journey_stops", ["id"], "arrivo_teorico")}
  UNION ALL {_points_sql("observed_stops", ["trajectory_id"], "arrival")}
),
vals AS (
  SELECT source, 'stops' AS measure, count(*) AS v FROM points GROUP BY source, trajectory
  UNION ALL SELECT source, 'duration', max(arrival) - min(arrival) FROM points GROUP BY source, trajectory
  UNION ALL SELECT source, 'start', min(arrival) % {DAY} FROM points GROUP BY source, trajectory
  UNION ALL SELECT source, 'gap', g FROM (SELECT source, arrival - lag(arrival) OVER (PARTITION BY source, trajectory ORDER BY arrival) AS g FROM points) WHERE g IS NOT NULL
),
sides AS (
  SELECT s.source, measure, v, 1 AS simulated, 0 AS observed FROM vals s WHERE s.source <> 'observed_stops'
  UNION ALL SELECT x.source, measure, v, 0, 1 FROM vals, (VALUES ('trip_stops'), ('journey_stops')) x(source) WHERE vals.source = 'observed_stops'
),
run AS (
  SELECT source, measure, v, sum(simulated) OVER upto AS s, sum(observed) OVER upto AS o,
         sum(simulated) OVER whole AS ns, sum(observed) OVER whole AS no
  FROM sides WINDOW upto AS (PARTITION BY source, measure ORDER BY v), whole AS (PARTITION BY source, measure)
)
SELECT source, measure, CAST(max(ns) AS BIGINT) AS simulated, CAST(max(no) AS BIGINT) AS observed, max(abs(s / ns - o / no)) AS distance
FROM run GROUP BY source, measure
"""
