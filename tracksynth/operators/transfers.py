"""Connections between trains at interchange stations.

``transfer_pairs`` is the one expensive join of the project: its only
equality is the station, and the hub takes a large share of all calls, so
a plain equi-join on the station multiplies the hub's departures by all of
its arrivals before the wait band is checked. The default ``bucketed``
strategy adds the time to the join key: arrivals are keyed by
``floor(t_arr / w)`` and each departure (there is only one per run) is
repeated for the few buckets its 5..60 minute band can reach, so each
(station, bucket) task only sees calls that are close in time. Both
strategies return the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksynth.functions import draws

WAIT_MIN, WAIT_MAX = 5.0, 60.0
BUCKET_SECONDS = 900
#: The plain strategy deals a station's arrivals into this many shares, each of which meets all its departures.
PLAIN_SHARES = 16
#: Departures that carry their train's stops are repeated for two buckets at most.
JOURNEY_BUCKET_SECONDS = 3600

PAIR_COLUMNS = [
    "station_id",
    "departure_train_id",
    "departure_stop_order",
    "arrival_train_id",
    "arrival_stop_order",
    "time_diff",
]
PAIR_KEY = PAIR_COLUMNS[:5]


def change_stations(stations: DataFrame) -> DataFrame:
    """Distinct station ids with at least one record saying change_station true."""
    return stations.filter(F.col("change_station")).select("station_id").distinct()


def _at_interchanges(cleaned: DataFrame, interchanges: DataFrame) -> DataFrame:
    """The interchanges are a list of station ids, short beside the timetable; the calls stay where they are."""
    return cleaned.join(F.broadcast(interchanges), "station_id", "left_semi")


def departing_legs(cleaned: DataFrame, interchanges: DataFrame) -> DataFrame:
    """First stops of runs at interchanges: candidate second trains."""
    return _at_interchanges(cleaned.filter(F.col("stop_order") == 1), interchanges).select(
        "station_id",
        F.col("codice_treno").alias("departure_train_id"),
        F.col("stop_order").alias("departure_stop_order"),
        F.col("arrivo_teorico").alias("departure_train_arrival_time"),
        F.col("partenza_teorica").alias("departure_train_departure_time"),
    )


def arriving_legs(cleaned: DataFrame, interchanges: DataFrame) -> DataFrame:
    """Later calls of runs at interchanges: candidate first trains."""
    return _at_interchanges(cleaned.filter(F.col("stop_order") != 1), interchanges).select(
        "station_id",
        F.col("codice_treno").alias("arrival_train_id"),
        F.col("stop_order").alias("arrival_stop_order"),
        F.col("arrivo_teorico").alias("arrival_train_arrival_time"),
        F.col("partenza_teorica").alias("arrival_train_departure_time"),
        "stazione",
    )


def connections(
    departing: DataFrame,
    arriving: DataFrame,
    lo: float = WAIT_MIN,
    hi: float = WAIT_MAX,
    strategy: str = "bucketed",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """One row per connection between an arriving call and a departing run, with
    its distinct waits of ``lo``..``hi`` minutes in ``waits``.

    Both sides are ``timed``; their further columns stay. A side may publish
    several times for one call, so a pair can meet in several buckets; it counts in
    the bucket of the earliest arrival that fits. Connections are thus distinct as
    they leave the join. Only the departures, the smaller side, are held in memory."""
    def fits(departure, arrival):
        return ((departure - arrival) / F.lit(60)).between(lo, hi)

    d, a = departing, arriving
    if strategy == "bucketed":
        w = int(bucket_seconds)
        reach = F.transform("departures", lambda t: F.sequence(F.floor((t - F.lit(int(hi * 60))) / w), F.floor((t - F.lit(int(lo * 60))) / w)))
        d = d.withColumn("_b", F.explode(F.array_distinct(F.flatten(reach))))
        a = a.withColumn("_b", F.explode(F.array_distinct(F.transform("arrivals", lambda t: F.floor(t / w)))))
    elif strategy == "plain":
        d = d.withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(PLAIN_SHARES - 1))))
        a = a.withColumn("_b", F.pmod(F.xxhash64("arrival_train_id"), F.lit(PLAIN_SHARES)).cast("int"))
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    d, a = d.hint("shuffle_hash").alias("d"), a.alias("a")
    # Most pairs of a busy station fail by their times, so whole seconds are compared first; ``once`` is exact.
    band = (
        (F.col("d.last_departure") - F.col("a.first_arrival") >= F.lit(math.floor(lo * 60)))
        & (F.col("d.first_departure") - F.col("a.last_arrival") <= F.lit(math.ceil(hi * 60)))
        & (F.col("d.departure_train_id") != F.col("a.arrival_train_id"))
        & (F.col("d.departure_stop_order") < F.col("a.arrival_stop_order"))
    )
    key = (F.col("a.station_id") == F.col("d.station_id")) & (F.col("a._b") == F.col("d._b"))
    earliest = F.array_min(F.filter("arrivals", lambda t: F.exists("departures", lambda u: fits(u, t))))
    once = earliest.isNotNull() if strategy == "plain" else F.floor(earliest / w) == F.col("a._b")
    waits = F.flatten(F.transform("departures", lambda u: F.transform(F.filter("arrivals", lambda t: fits(u, t)), lambda t: (u - t) / F.lit(60))))
    inner = {"station_id", "_b", *_TIMES}
    return a.join(d, key & band & once).select(
        F.col("d.station_id").alias("station_id"),
        *[F.col(f"d.{c}") for c in departing.columns if c not in inner],
        *[F.col(f"a.{c}") for c in arriving.columns if c not in inner],
        F.array_distinct(waits).alias("waits"),
    )


_TIMES = [*(f"{x}_{y}" for x in ("first", "last") for y in ("departure", "arrival")), "departures", "arrivals"]


def timed(legs: DataFrame, side: str) -> DataFrame:
    """One row per call of :func:`departing_legs` (``side`` is ``departure``) or
    :func:`arriving_legs` (``arrival``) with all times published for it."""
    time = F.col(f"{side}_train_{side}_time")
    return legs.groupBy("station_id", f"{side}_train_id", f"{side}_stop_order").agg(
        F.min(time).alias(f"first_{side}"), F.max(time).alias(f"last_{side}"), F.collect_set(time).alias(f"{side}s")
    )


def transfer_pairs(
    departing: DataFrame,
    arriving: DataFrame,
    lo: float = WAIT_MIN,
    hi: float = WAIT_MAX,
    strategy: str = "bucketed",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Distinct (arriving call, departing run) pairs at the same station with
    different trains, departure stop before arrival stop, and a wait of
    ``lo``..``hi`` minutes (both included)."""
    found = connections(timed(departing, "departure"), timed(arriving, "arrival"), lo, hi, strategy, bucket_seconds)
    return found.select(*PAIR_KEY, F.explode_outer("waits").alias("time_diff"))


def with_journey_id(pairs: DataFrame, seed: int = draws.DEFAULT_SEED) -> DataFrame:
    """Stable journey id: a hash of the connection's own key columns, so it
    does not change with partitioning, reruns or other connections."""
    return pairs.withColumn("id", draws.hash_id(*PAIR_KEY, salt="journey", seed=seed))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

INTERCHANGES_SQL = """
interchanges AS (SELECT DISTINCT station_id FROM stations WHERE change_station)"""

LEGS_SQL = """
departing AS (
  SELECT station_id, codice_treno AS departure_train_id, stop_order AS departure_stop_order,
         arrivo_teorico AS departure_train_arrival_time, partenza_teorica AS departure_train_departure_time
  FROM cleaned WHERE stop_order = 1 AND station_id IN (SELECT station_id FROM interchanges)
),
arriving AS (
  SELECT station_id, codice_treno AS arrival_train_id, stop_order AS arrival_stop_order,
         arrivo_teorico AS arrival_train_arrival_time, partenza_teorica AS arrival_train_departure_time, stazione
  FROM cleaned WHERE stop_order <> 1 AND station_id IN (SELECT station_id FROM interchanges)
)"""

PAIRS_SQL = f"""
pairs AS (
  SELECT DISTINCT d.station_id, d.departure_train_id, d.departure_stop_order, a.arrival_train_id, a.arrival_stop_order,
         (d.departure_train_departure_time - a.arrival_train_arrival_time) / 60 AS time_diff
  FROM departing d JOIN arriving a ON d.station_id = a.station_id
  WHERE d.departure_train_id <> a.arrival_train_id AND d.departure_stop_order < a.arrival_stop_order
    AND (d.departure_train_departure_time - a.arrival_train_arrival_time) / 60 BETWEEN {WAIT_MIN} AND {WAIT_MAX}
),
pairs_id AS (
  SELECT *, {draws.sql_hash_id(*PAIR_KEY, salt='journey')} AS id FROM pairs
)"""
