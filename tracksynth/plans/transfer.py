"""Two-train jobs: connections, stitched journeys, the transfer ground truth
and trajectories of the external journey table with their noisy variants.

Jobs take ``(spark, base_dir)``; see ``tracksynth.plans.single`` for where
written tables go. The trajectory and noise jobs also take the journeys
themselves, as a DataFrame; every passenger then counts as matched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksynth import session, sinks
from tracksynth.operators import clean as _clean
from tracksynth.operators import journeys, matching, noise, pack, transfers
from tracksynth.plans import single
from tracksynth.sources import read_journey_stops, read_matched_users, read_observed_stops, read_stations, table_path

RUN_DATE = pack.DEFAULT_RUN_DATE


def _interchanges(spark: SparkSession, base_dir: str) -> DataFrame:
    stations = read_stations(spark, table_path(base_dir, "stations"))
    return transfers.change_stations(stations)


def _journey_stops(spark: SparkSession, base_dir: str | DataFrame) -> DataFrame:
    if isinstance(base_dir, DataFrame):
        return base_dir
    return read_journey_stops(spark, table_path(base_dir, "journey_stops"))


def _matched_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_matched_users(spark, table_path(base_dir, "matched_users"))


# --- connections -------------------------------------------------------------


def change_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return transfers.change_stations(read_stations(spark, table_path(base_dir, "stations")))


def departing_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    return transfers.departing_legs(single.cleaned_timetable(spark, base_dir), _interchanges(spark, base_dir))


def arriving_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    return transfers.arriving_legs(single.cleaned_timetable(spark, base_dir), _interchanges(spark, base_dir))


def _pairs(spark: SparkSession, base_dir: str, cleaned: DataFrame, strategy: str = "bucketed") -> DataFrame:
    inter = _interchanges(spark, base_dir)
    return transfers.transfer_pairs(
        transfers.departing_legs(cleaned, inter), transfers.arriving_legs(cleaned, inter), strategy=strategy
    )


def transfer_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feasible connections, time-bucketed range join."""
    return _pairs(spark, base_dir, single.cleaned_timetable(spark, base_dir))


def transfer_pairs_plain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feasible connections by a plain equi-join on the station (same rows)."""
    return _pairs(spark, base_dir, single.cleaned_timetable(spark, base_dir), strategy="plain")


def journey_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return transfers.with_journey_id(transfer_pairs(spark, base_dir))


def _journeys(
    spark: SparkSession, base_dir: str, cleaned: DataFrame, truncate_first_leg: bool = False, stations: DataFrame | None = None
) -> DataFrame:
    """The legs of every connection as whole journeys. Each call gets its train's
    stops before the connections are found, so what is shuffled grows with the
    timetable and not with the connections."""
    inter = _interchanges(spark, base_dir) if stations is None else transfers.change_stations(stations)
    departing = transfers.timed(transfers.departing_legs(cleaned, inter), "departure")
    arriving = transfers.timed(transfers.arriving_legs(cleaned, inter), "arrival")
    found = transfers.connections(
        journeys.with_run(departing, cleaned, "departure"),
        journeys.with_run(arriving, cleaned, "arrival", truncate_first_leg),
        bucket_seconds=transfers.JOURNEY_BUCKET_SECONDS,
    )
    return journeys.joined_legs(transfers.with_journey_id(found))


def _stitched(spark: SparkSession, base_dir: str, truncate_first_leg: bool) -> DataFrame:
    return journeys.stitch(_journeys(spark, base_dir, single.cleaned_timetable(spark, base_dir), truncate_first_leg))


def journey_legs(spark: SparkSession, base_dir: str, truncate_first_leg: bool = False) -> DataFrame:
    return journeys.unfold(_journeys(spark, base_dir, single.cleaned_timetable(spark, base_dir), truncate_first_leg))


def journey_legs_truncated(spark: SparkSession, base_dir: str) -> DataFrame:
    return journey_legs(spark, base_dir, truncate_first_leg=True)


def stitched_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both uncut legs stitched by time."""
    return journeys.unfold(_stitched(spark, base_dir, False))


def stitched_journeys_truncated(spark: SparkSession, base_dir: str) -> DataFrame:
    return journeys.unfold(_stitched(spark, base_dir, True))


def change_context(spark: SparkSession, base_dir: str) -> DataFrame:
    return journeys.unfold(journeys.change_context(_stitched(spark, base_dir, True)))


def thin_context(spark: SparkSession, base_dir: str) -> DataFrame:
    return journeys.unfold(journeys.thin_context(journeys.change_context(_stitched(spark, base_dir, True))))


def journey_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return journeys.unfold(journeys.journey_endpoints(_stitched(spark, base_dir, True))).select(*journeys.LABELLED_COLUMNS)


def transfer_ground_truth_plan(
    spark: SparkSession,
    base_dir: str,
    truncate_first_leg: bool = False,
    cleaned: DataFrame | None = None,
    stations: DataFrame | None = None,
    by_train_order: bool = False,
) -> DataFrame:
    cleaned = single.cleaned_timetable(spark, base_dir) if cleaned is None else cleaned
    stitched = journeys.stitch(_journeys(spark, base_dir, cleaned, truncate_first_leg, stations))
    return journeys.journey_ground_truth(journeys.thin_context(journeys.change_context(stitched, by_train_order=by_train_order)))


def _transfer_ground_truth_job(name: str, truncate_first_leg: bool):
    def job(
        spark: SparkSession,
        base_dir: str,
        output_dir: str | None = None,
        cleaned: DataFrame | None = None,
        stations: DataFrame | None = None,
        by_train_order: bool = False,
    ) -> DataFrame:
        # The cleaned timetable is read four times, so it is written once.
        with session.passing_folder(spark, name, output_dir) as work:
            if cleaned is None:
                cleaned = sinks.write_table(single.cleaned_timetable(spark, base_dir), f"{work}/cleaned")
            truth = transfer_ground_truth_plan(spark, base_dir, truncate_first_leg, cleaned, stations, by_train_order)
            return sinks.write_table(truth, session.output_path(spark, name, output_dir))

    job.__name__ = name
    job.__doc__ = (
        "Transfer ground truth job (first leg "
        + ("cut at the interchange" if truncate_first_leg else "uncut")
        + f"); writes ``{name}``. ``cleaned`` may pass an already written cleaned timetable, ``stations`` the registry. "
        "``by_train_order`` counts the stops around the change by their numbers on their own trains."
    )
    return job


transfer_ground_truth = _transfer_ground_truth_job("transfer_ground_truth", False)
transfer_ground_truth_truncated = _transfer_ground_truth_job("transfer_ground_truth_truncated", True)


# --- the external journey table ---------------------------------------------------


def valid_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    return journeys.valid_journeys(_journey_stops(spark, base_dir))


def leg_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    return journeys.leg_delay(journeys.valid_journeys(_journey_stops(spark, base_dir)))


def _consistent(spark: SparkSession, base_dir: str, run_date: str, shift_times: bool = False) -> DataFrame:
    return pack.endpoints_consistent(pack.pack_journeys(_journey_stops(spark, base_dir), run_date, shift_times))


def transfer_trajectories(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return pack.serialize(_consistent(spark, base_dir, run_date))


def trajectory_length_filter(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return pack.serialize(pack.length_between(_consistent(spark, base_dir, run_date), 4, 8))


def noise_temporal_transfer_plan(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return pack.serialize(pack.length_between(_consistent(spark, base_dir, run_date, shift_times=True), 4, 8))


def matched_users_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return matching.matched_users(_matched_users(spark, base_dir))


def _restricted(spark: SparkSession, base_dir: str, run_date: str) -> DataFrame:
    """Trajectories of matched users; the others' stops are dropped before anything is packed."""
    if isinstance(base_dir, DataFrame):
        return _consistent(spark, base_dir, run_date)
    users = matching.matched_users(_matched_users(spark, base_dir))
    stops = _journey_stops(spark, base_dir)
    stops = stops.join(users.withColumnRenamed("imsi", "id"), "id", "left_semi").select(*stops.columns)
    return pack.endpoints_consistent(pack.pack_journeys(stops, run_date))


def restrict_matched_users(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return pack.serialize(_restricted(spark, base_dir, run_date))


def noise_removal_transfer_plan(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE, p: float = 0.2) -> DataFrame:
    return pack.serialize(noise.remove_stations(_restricted(spark, base_dir, run_date), p))


def noise_insert_transfer_plan(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return pack.serialize(noise.insert_noise(_restricted(spark, base_dir, run_date)))


def noise_insert_transfer_shifted_plan(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    packed = pack.pack_journeys(_journey_stops(spark, base_dir), run_date, shift_times=True)
    return pack.serialize(noise.insert_noise(packed))


def noise_combined_transfer_plan(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return pack.one_per_od(noise_insert_transfer_shifted_plan(spark, base_dir, run_date))


def match_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return matching.match_accuracy(_matched_users(spark, base_dir), _journey_stops(spark, base_dir))


noise_temporal_transfer = single.written("noise_temporal_transfer", noise_temporal_transfer_plan)
noise_removal_transfer = single.written("noise_removal_transfer", noise_removal_transfer_plan)
noise_insert_transfer = single.written("noise_insert_transfer", noise_insert_transfer_plan)
noise_insert_transfer_shifted = single.written("noise_insert_transfer_shifted", noise_insert_transfer_shifted_plan)
noise_combined_transfer = single.written("noise_combined_transfer", noise_combined_transfer_plan)


def match_trajectories_to_trains(
    spark: SparkSession, base_dir: str, run_date: str = RUN_DATE, output_dir: str | None = None
) -> DataFrame:
    """Match the noisy trajectories of both ground truths (single-train:
    delay shift plus station removal; two-train: per-train shift plus fake
    stations) to the cleaned timetable runs they most likely rode.

    The cleaned timetable, the per-(trajectory, run) scores and the trajectory
    labels are written once to the work folder, since they are read several
    times."""
    work = session.work_folder(spark, "match-trajectories", output_dir)
    cleaned = sinks.write_table(single.cleaned_timetable(spark, base_dir), f"{work}/cleaned")
    single_rides = noise.remove_stations(
        pack.endpoints_consistent(pack.pack_single(single._trip_stops(spark, base_dir), run_date, shift_times=True)), 0.5
    )
    journey_rides = noise.insert_noise(pack.pack_journeys(_journey_stops(spark, base_dir), run_date, shift_times=True))
    rides = single_rides.unionByName(journey_rides)
    rides = sinks.write_table(rides, f"{work}/match_rides")
    scored = sinks.write_table(matching.score_runs(matching.observations(rides), cleaned), f"{work}/match_scores")
    return matching.pick_trains(scored, matching.trajectory_info(rides))


def match_observed_stops(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The train or trains that each person most likely rode, from the stations
    where their phone was seen; people who took no train have a null train."""
    work = session.work_folder(spark, "match-observed", output_dir)
    seen = matching.sightings(read_observed_stops(spark, table_path(base_dir, "observed_stops")))
    cleaned = sinks.write_table(single.cleaned_timetable(spark, base_dir), f"{work}/cleaned")
    scored = sinks.write_table(matching.score_runs(seen, cleaned), f"{work}/scores")
    people = read_observed_stops(spark, table_path(base_dir, "observed_stops")).select("trajectory_id").distinct()
    counts = seen.groupBy("traj_key").agg(F.count("*").cast("int").alias("observed_stops"))
    info = people.join(counts, F.col("trajectory_id") == F.col("traj_key"), "left").select(
        F.col("trajectory_id").alias("traj_key"), "trajectory_id", F.coalesce("observed_stops", F.lit(0)).alias("observed_stops")
    )
    return matching.pick_trains(scored, info)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the jobs above.


_BASE = "WITH" + _clean.cleaned_ctes() + "," + transfers.INTERCHANGES_SQL + "," + transfers.LEGS_SQL + "," + transfers.PAIRS_SQL


def _journey_sql(truncate_first_leg: bool) -> str:
    return _BASE + "," + journeys.legs_sql(truncate_first_leg) + "," + journeys.STITCH_SQL


CHANGE_STATIONS_SQL = "SELECT DISTINCT station_id FROM stations WHERE change_station"
DEPARTING_LEGS_SQL = _BASE + "\nSELECT * FROM departing"
ARRIVING_LEGS_SQL = _BASE + "\nSELECT * FROM arriving"
TRANSFER_PAIRS_SQL = _BASE + "\nSELECT * FROM pairs"
JOURNEY_ID_SQL = _BASE + "\nSELECT * FROM pairs_id"
JOURNEY_LEGS_SQL = _BASE + "," + journeys.legs_sql(False) + "\nSELECT * FROM legs"
JOURNEY_LEGS_TRUNCATED_SQL = _BASE + "," + journeys.legs_sql(True) + "\nSELECT * FROM legs"
STITCHED_JOURNEYS_SQL = _journey_sql(False) + "\nSELECT * FROM stitched"
STITCHED_JOURNEYS_TRUNCATED_SQL = _journey_sql(True) + "\nSELECT * FROM stitched"
CHANGE_CONTEXT_SQL = _journey_sql(True) + "," + journeys.CONTEXT_SQL + "\nSELECT * FROM context"
THIN_CONTEXT_SQL = _journey_sql(True) + "," + journeys.CONTEXT_SQL + "," + journeys.THIN_SQL + "\nSELECT * FROM thinned"
JOURNEY_ENDPOINTS_SQL = (
    _journey_sql(True)
    + ","
    + journeys.ENDPOINTS_SQL.format(source="stitched")
    + "\nSELECT * EXCLUDE (s_, e_), s_.v AS od_date_time_start, e_.v AS od_date_time_end FROM labelled"
)


def _ground_truth_sql(truncate_first_leg: bool) -> str:
    core = (
        "id, codice_treno, arrivo_teorico, partenza_teorica, station_id, stazione, change_train, change_station, "
        "stop_order_unified, origin, destination, s_.v AS od_date_time_start, e_.v AS od_date_time_end"
    )
    valid = journeys.VALID_SQL.format(source=f"(SELECT {core} FROM labelled)")
    numbered = f"(SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY stop_order_unified, codice_treno) AS INTEGER) AS stop_order FROM ({valid}))"
    return (
        _journey_sql(truncate_first_leg)
        + ","
        + journeys.CONTEXT_SQL
        + ","
        + journeys.THIN_SQL
        + ","
        + journeys.ENDPOINTS_SQL.format(source="thinned")
        + journeys.leg_delay_sql(numbered)
    )


TRANSFER_GROUND_TRUTH_SQL = _ground_truth_sql(False)
TRANSFER_GROUND_TRUTH_TRUNCATED_SQL = _ground_truth_sql(True)

VALID_JOURNEYS_SQL = journeys.VALID_SQL.format(source="journey_stops")
LEG_DELAY_SQL = journeys.leg_delay_sql(f"({VALID_JOURNEYS_SQL})")

_JOURNEYS = pack.packed_sql("journey_stops", pack.JOURNEY_KEY, "id")
_JOURNEYS_SHIFTED = pack.packed_sql("journey_stops", pack.JOURNEY_KEY, "id", shift_times=True)
_RESTRICTED = (
    f"(SELECT * FROM packed WHERE {pack.consistent_sql()} "
    "AND IMSI IN (SELECT imsi FROM matched_users WHERE imsi IS NOT NULL))"
)

RESTRICT_MATCHED_USERS_SQL = "WITH" + _JOURNEYS + pack.serialized_sql(_RESTRICTED)
NOISE_REMOVAL_TRANSFER_SQL = "WITH" + _JOURNEYS + pack.serialized_sql(noise.removed_sql(_RESTRICTED, 0.2))
NOISE_INSERT_TRANSFER_SQL = "WITH" + _JOURNEYS + pack.serialized_sql(noise.inserted_sql(noise.drawn_sql(_RESTRICTED)))
NOISE_INSERT_TRANSFER_SHIFTED_SQL = "WITH" + _JOURNEYS_SHIFTED + pack.serialized_sql(noise.inserted_sql(noise.drawn_sql("packed")))
NOISE_COMBINED_TRANSFER_SQL = (
    "WITH" + _JOURNEYS_SHIFTED + pack.one_per_od_sql(pack.serialized_sql(noise.inserted_sql(noise.drawn_sql("packed"))))
)
