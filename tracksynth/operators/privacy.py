"""How few known places and hours single out a person among published trajectories.

A combination of points singles a trajectory out when no other one holds it. Most
people are found by one or two points. Only what is shared with a trajectory not
yet singled out goes on to pairs, and then to triples, so that few combinations
are ever made.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAKE_STATION = -7
HOUR = 3600


def station_hours(observed_stops: DataFrame) -> DataFrame:
    """The distinct points (station and hour) of each trajectory."""
    point = F.struct("station_id", F.floor(F.col("arrival") / HOUR).alias("hour")).alias("p1")
    usable = F.col("station_id").isNotNull() & (F.col("station_id") != FAKE_STATION) & F.col("arrival").isNotNull()
    return observed_stops.filter(usable).select("trajectory_id", point).distinct()


def singled_out(points: DataFrame, keep: Callable[[DataFrame, str], DataFrame], most: int = 3) -> DataFrame:
    """Per trajectory its number of ``points`` and ``needed``: the fewest of them, up
    to ``most``, that occur together in no other trajectory; null if there are none.

    ``keep(df, name)`` writes a table and returns it read back. The combinations of
    one size are made from those of the size before that share all but one point."""
    points = keep(points, "points")
    combos, singled = points, None
    for k in range(1, most + 1):
        of = [f"p{i + 1}" for i in range(k)]
        # A combination that one trajectory holds singles it out.
        alone = combos.groupBy(*of).agg(F.count("*").alias("held"), F.min("trajectory_id").alias("trajectory_id")).filter("held = 1")
        new = alone.select("trajectory_id").distinct().withColumn("needed", F.lit(k))
        new = new if singled is None else new.join(singled, "trajectory_id", "left_anti")
        new = keep(new, f"singled-out-{k}")
        singled = new if singled is None else singled.unionByName(new)
        if k < most:
            still_open = combos.join(singled, "trajectory_id", "left_anti")
            shared = keep(combos.join(still_open.select(*of).distinct(), of, "left_semi"), f"shared-{k}")
            ends = shared.select("trajectory_id", *[F.col(c).alias(f"p{i + 2}") for i, c in enumerate(of)])
            combos = shared.join(ends, ["trajectory_id", *of[1:]]).filter(F.col("p1") < F.col("p2"))
            combos = keep(combos, f"combinations-{k + 1}")
    return points.groupBy("trajectory_id").agg(F.count("*").alias("points")).join(singled, "trajectory_id", "left")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): all combinations of all trajectories.

SINGLED_OUT_SQL = f"""
WITH points AS (
  SELECT DISTINCT trajectory_id AS t, (station_id, arrival // {HOUR}) AS p FROM observed_stops
  WHERE station_id IS NOT NULL AND station_id <> {FAKE_STATION} AND arrival IS NOT NULL
),
combos AS (
  SELECT t, 1 AS k, [p] AS c FROM points
  UNION ALL SELECT t, 2, [a.p, b.p] FROM points a JOIN points b USING (t) WHERE a.p < b.p
  UNION ALL SELECT t, 3, [a.p, b.p, d.p] FROM points a JOIN points b USING (t) JOIN points d USING (t) WHERE a.p < b.p AND b.p < d.p
),
alone AS (SELECT k, min(t) AS t FROM combos GROUP BY k, c HAVING count(*) = 1)
SELECT t AS trajectory_id, count(*) AS points, (SELECT CAST(min(k) AS INTEGER) FROM alone WHERE alone.t = points.t) AS needed
FROM points GROUP BY t
"""
