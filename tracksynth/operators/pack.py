"""Trajectory packing: one row per trip with ordered station/time lists.

Packing groups the distinct rows of one trip (a single ride, bounded by the
length of a run) with ``collect_set`` of a struct, which drops repeats before
the only shuffle, and sorts the array inside the aggregate, so the order never depends on an earlier sort surviving a
shuffle. Picking one trajectory per (passenger, origin, destination) is a
partial ``min`` of a struct, so a passenger with very many trips is
pre-aggregated on the map side instead of ranked inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksynth.functions.trajectory import STOPS, first_station, joined, known_stations, last_station, stop_struct
from tracksynth.schemas import TRAJECTORY_COLUMNS

DEFAULT_RUN_DATE = "20240506"
OD_KEY = ["IMSI", "ORIGIN", "DESTINATION"]

# Trip keys of the two ground-truth kinds (input column names).
SINGLE_TRIP_KEY = ["imsi", "codice_treno", "origin", "destination", "od_date_time_start", "od_date_time_end"]
JOURNEY_KEY = ["id", "origin", "destination", "od_date_time_start", "od_date_time_end"]


#: The array of a trip's distinct rows.
CALLS = "calls"
CALL_COLUMNS = ["stop_order", "arrivo_teorico", "partenza_teorica", "station_id", "delay"]


def _digest(columns: Sequence[str]) -> F.Column:
    """64 bits that tell rows apart by these columns. A null counts in its own place, which the hash alone would skip."""
    return F.xxhash64(F.lit(0), *[part for c in columns for part in (F.col(c).isNull(), F.col(c))])


def by_trip(rows: DataFrame, trip_key: Sequence[str]) -> DataFrame:
    """One row per trip with its distinct rows in the array ``calls``, ordered by
    stop_order, arrival, departure, station and delay (nulls first). :func:`pack`
    takes such rows too, so that several sets of trajectories can share them."""
    ordered = [c for c in CALL_COLUMNS if c in rows.columns]
    # The other columns only tell rows apart, as exact repeats count once; a digest does so in less room.
    rest = _digest([c for c in rows.columns if c not in (*trip_key, *ordered)]).alias("rest")
    return rows.groupBy(*trip_key).agg(F.array_sort(F.collect_set(F.struct(*ordered, rest))).alias(CALLS))


def pack(
    rows: DataFrame,
    trip_key: Sequence[str],
    user_col: str,
    run_date: str = DEFAULT_RUN_DATE,
    shift_times: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Pack the distinct rows of each trip into a ``stops`` array.

    ``rows`` are the trips' stops, or :func:`by_trip` of them. With ``shift_times``
    each row's times move by its own delay, truncated to whole minutes; the OD times
    stay scheduled. The result carries the trajectory columns, a ``traj_key`` text
    that identifies the trip (it keys the noise draws) and the ``stops`` array, plus
    the trip-key columns named in ``carry``.
    """

    def stop(x):
        late = x["delay"].cast("int").cast("bigint") * F.lit(60) if shift_times else F.lit(0)
        return stop_struct(x["station_id"], x["arrivo_teorico"] + late, x["partenza_teorica"] + late)

    grouped = rows if CALLS in rows.columns else by_trip(rows, trip_key)
    return grouped.select(
        F.lit(run_date).alias("DATE_ID"),
        F.col(user_col).cast("bigint").alias("IMSI"),
        F.col("origin").alias("ORIGIN"),
        F.col("destination").alias("DESTINATION"),
        F.col("od_date_time_start").alias("OD_DATE_TIME_START"),
        F.col("od_date_time_end").alias("OD_DATE_TIME_END"),
        F.concat_ws("|", *[F.col(c).cast("string") for c in trip_key]).alias("traj_key"),
        F.transform(CALLS, stop).alias(STOPS),
        *carry,
    )


def pack_single(
    trip_stops: DataFrame, run_date: str = DEFAULT_RUN_DATE, shift_times: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Single-train trips: one trajectory per passenger, train, OD and OD times."""
    return pack(trip_stops, SINGLE_TRIP_KEY, "imsi", run_date, shift_times, carry)


def pack_journeys(journey_stops: DataFrame, run_date: str = DEFAULT_RUN_DATE, shift_times: bool = False) -> DataFrame:
    """Two-train journeys: one trajectory per journey id, OD and OD times."""
    return pack(journey_stops, JOURNEY_KEY, "id", run_date, shift_times)


def serialize(packed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The nine-column exchange layout with '|'-joined lists (plus ``extra``)."""
    return packed.select(
        "DATE_ID",
        "IMSI",
        "ORIGIN",
        "DESTINATION",
        "OD_DATE_TIME_START",
        "OD_DATE_TIME_END",
        joined("station").alias("STATIONS_ALL"),
        joined("t_start").alias("DATES_TIME_START_ALL"),
        joined("t_end").alias("DATES_TIME_END_ALL"),
        *extra,
    )


def endpoints_consistent(packed: DataFrame) -> DataFrame:
    """Keep trajectories whose first and last known station equal the labels."""
    return packed.filter((first_station() == F.col("ORIGIN")) & (last_station() == F.col("DESTINATION")))


def length_between(packed: DataFrame, lo: int = 4, hi: int = 8) -> DataFrame:
    """Keep trajectories with ``lo``..``hi`` known stations (both included)."""
    n = F.size(known_stations())
    return packed.filter((n >= lo) & (n <= hi))


def one_per_od(trajectories: DataFrame) -> DataFrame:
    """One serialized trajectory per (IMSI, ORIGIN, DESTINATION): the smallest
    by OD start, OD end and then the three lists as text (byte order)."""
    best = F.min(
        F.struct(
            "OD_DATE_TIME_START",
            "OD_DATE_TIME_END",
            "STATIONS_ALL",
            "DATES_TIME_START_ALL",
            "DATES_TIME_END_ALL",
            "DATE_ID",
        )
    ).alias("b")
    return (
        trajectories.groupBy(*OD_KEY)
        .agg(best)
        .select(
            F.col("b.DATE_ID").alias("DATE_ID"),
            *OD_KEY,
            *[F.col(f"b.{c}").alias(c) for c in TRAJECTORY_COLUMNS[4:]],
        )
    )


def cap(trajectories: DataFrame, n: int = 10000) -> DataFrame:
    """The ``n`` trajectories smallest by (IMSI, ORIGIN, DESTINATION)."""
    return trajectories.orderBy(*OD_KEY).limit(n)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) building blocks.


def packed_sql(source: str, trip_key: Sequence[str], user_col: str, run_date: str = DEFAULT_RUN_DATE, shift_times: bool = False) -> str:
    """CTE ``packed`` (DATE_ID .. OD times, traj_key, stops) over ``source``."""
    if shift_times:
        ts = "arrivo_teorico + CAST(trunc(delay) AS BIGINT) * 60"
        te = "partenza_teorica + CAST(trunc(delay) AS BIGINT) * 60"
    else:
        ts, te = "arrivo_teorico", "partenza_teorica"
    keys = ", ".join(trip_key)
    key_text = ", ".join(f"CAST({k} AS VARCHAR)" for k in trip_key)
    return f"""
packed AS (
  SELECT '{run_date}' AS DATE_ID, CAST({user_col} AS BIGINT) AS IMSI, origin AS ORIGIN, destination AS DESTINATION,
         od_date_time_start AS OD_DATE_TIME_START, od_date_time_end AS OD_DATE_TIME_END,
         concat_ws('|', {key_text}) AS traj_key,
         list(struct_pack(station := station_id, t_start := {ts}, t_end := {te})
              ORDER BY stop_order NULLS FIRST, arrivo_teorico NULLS FIRST, partenza_teorica NULLS FIRST,
                       station_id NULLS FIRST, {ts} NULLS FIRST, {te} NULLS FIRST) AS stops
  FROM (SELECT DISTINCT * FROM {source})
  GROUP BY {keys}
)"""


def known_sql(stops: str = "stops") -> str:
    return f"list_filter(list_transform({stops}, lambda x: x.station), lambda s: s IS NOT NULL)"


def consistent_sql(stops: str = "stops") -> str:
    return f"({known_sql(stops)}[1] = ORIGIN AND {known_sql(stops)}[-1] = DESTINATION)"


def serialized_sql(source: str, stops: str = "stops", extra: str = "") -> str:
    return f"""
SELECT DATE_ID, IMSI, ORIGIN, DESTINATION, OD_DATE_TIME_START, OD_DATE_TIME_END,
       coalesce(array_to_string(list_transform({stops}, lambda x: CAST(x.station AS VARCHAR)), '|'), '') AS STATIONS_ALL,
       coalesce(array_to_string(list_transform({stops}, lambda x: CAST(x.t_start AS VARCHAR)), '|'), '') AS DATES_TIME_START_ALL,
       coalesce(array_to_string(list_transform({stops}, lambda x: CAST(x.t_end AS VARCHAR)), '|'), '') AS DATES_TIME_END_ALL{extra}
FROM {source}"""


def one_per_od_sql(source: str) -> str:
    return f"""
SELECT DATE_ID, IMSI, ORIGIN, DESTINATION, OD_DATE_TIME_START, OD_DATE_TIME_END,
       STATIONS_ALL, DATES_TIME_START_ALL, DATES_TIME_END_ALL
FROM (
  SELECT *, row_number() OVER (PARTITION BY IMSI, ORIGIN, DESTINATION
        ORDER BY OD_DATE_TIME_START, OD_DATE_TIME_END, STATIONS_ALL, DATES_TIME_START_ALL, DATES_TIME_END_ALL) AS rn
  FROM ({source})
) WHERE rn = 1"""


_SINGLE = packed_sql("trip_stops", SINGLE_TRIP_KEY, "imsi")

PACK_TRAJECTORIES_SQL = "WITH" + _SINGLE + serialized_sql("packed")

ENDPOINT_CONSISTENCY_SQL = "WITH" + _SINGLE + serialized_sql(f"(SELECT * FROM packed WHERE {consistent_sql()})")

PERFECT_TRAJECTORIES_SQL = "WITH" + _SINGLE + one_per_od_sql(serialized_sql(f"(SELECT * FROM packed WHERE {consistent_sql()})"))

CAP_TRAJECTORIES_SQL = (
    "WITH"
    + _SINGLE
    + "\nSELECT * FROM ("
    + one_per_od_sql(serialized_sql(f"(SELECT * FROM packed WHERE {consistent_sql()})"))
    + ") ORDER BY IMSI, ORIGIN, DESTINATION LIMIT 10000"
)

_SINGLE_SHIFTED = packed_sql("trip_stops", SINGLE_TRIP_KEY, "imsi", shift_times=True)

NOISE_TEMPORAL_SINGLE_SQL = (
    "WITH" + _SINGLE_SHIFTED + one_per_od_sql(serialized_sql(f"(SELECT * FROM packed WHERE {consistent_sql()})"))
)

_JOURNEYS = packed_sql("journey_stops", JOURNEY_KEY, "id")

TRANSFER_TRAJECTORIES_SQL = "WITH" + _JOURNEYS + serialized_sql(f"(SELECT * FROM packed WHERE {consistent_sql()})")

TRAJECTORY_LENGTH_FILTER_SQL = (
    "WITH"
    + _JOURNEYS
    + serialized_sql(f"(SELECT * FROM packed WHERE {consistent_sql()} AND len({known_sql()}) BETWEEN 4 AND 8)")
)

NOISE_TEMPORAL_TRANSFER_SQL = (
    "WITH"
    + packed_sql("journey_stops", JOURNEY_KEY, "id", shift_times=True)
    + serialized_sql(f"(SELECT * FROM packed WHERE {consistent_sql()} AND len({known_sql()}) BETWEEN 4 AND 8)")
)
