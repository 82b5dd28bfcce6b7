"""Single-train jobs: timetable cleaning, ground truth, trajectories and
their noisy variants.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the input
tables as ``<name>.parquet``. The trajectory and noise jobs also take the
ground truth itself, as a DataFrame, in its place. Jobs that deliver a table write it under the
session's output folder (see ``tracksynth.session``) and return the rows
read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksynth import session, sinks
from tracksynth.operators import clean, matching, noise, pack, sampling, trips
from tracksynth.sources import read_timetable, read_trip_stops, table_path

RUN_DATE = pack.DEFAULT_RUN_DATE


def _timetable(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_timetable(spark, table_path(base_dir, "timetable_stops"))


def _trip_stops(spark: SparkSession, base_dir: str | DataFrame) -> DataFrame:
    if isinstance(base_dir, DataFrame):
        return base_dir
    return read_trip_stops(spark, table_path(base_dir, "trip_stops"))


def _repaired(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.repair_times(_timetable(spark, base_dir))


# --- timetable cleaning ----------------------------------------------------


def scan_timetable(spark: SparkSession, base_dir: str) -> DataFrame:
    """The timetable feed with its declared types, every row as published."""
    return _timetable(spark, base_dir)


def repair_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return _repaired(spark, base_dir)


def train_signature(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.train_signature(_repaired(spark, base_dir))


def train_signature_reference(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.train_signature_reference(_repaired(spark, base_dir))


def complete_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.complete_signatures(clean.train_signature(_repaired(spark, base_dir)))


def duplicate_train_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.duplicate_train_groups(complete_signatures(spark, base_dir))


def representative_trains(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.representative_trains(complete_signatures(spark, base_dir))


def cleaned_timetable(spark: SparkSession, base_dir: str, signature: str = "route_end") -> DataFrame:
    """The cleaned timetable as a plan (not written)."""
    return clean.clean_timetable(_timetable(spark, base_dir), signature=signature)


def clean_timetable(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole cleaning job; writes ``clean_timetable`` sorted by train and arrival."""
    path = session.output_path(spark, "clean_timetable", output_dir)
    return sinks.write_table(cleaned_timetable(spark, base_dir), path, sort_by=clean.CLEAN_SORT)


def clean_timetable_reference(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Cleaning by the signature read at the first stop; writes ``clean_timetable_reference``."""
    path = session.output_path(spark, "clean_timetable_reference", output_dir)
    return sinks.write_table(cleaned_timetable(spark, base_dir, "reference"), path, sort_by=clean.CLEAN_SORT)


# --- trip sampling and ground truth ------------------------------------------


def train_stop_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.train_stop_counts(cleaned_timetable(spark, base_dir))


def train_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.train_delay(train_stop_counts(spark, base_dir))


def replicate_users(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    return sampling.replicate_users(train_delay(spark, base_dir), n)


def assign_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.assign_user(sampling.replicate_users(train_delay(spark, base_dir), 1))


def sample_od(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.sample_od(train_delay(spark, base_dir))


def sample_od_shared(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.sample_od(train_delay(spark, base_dir), uniforms="shared")


def slice_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips of the given ground truth cut again from the cleaned timetable."""
    return trips.slice_trips(trips.trip_draws(_trip_stops(spark, base_dir)), cleaned_timetable(spark, base_dir))


def trip_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips.trip_endpoints(slice_trips(spark, base_dir))


def valid_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips.valid_trips(_trip_stops(spark, base_dir))


def ground_truth_plan(spark: SparkSession, base_dir: str, cleaned: DataFrame | None = None) -> DataFrame:
    return trips.ground_truth(cleaned if cleaned is not None else cleaned_timetable(spark, base_dir))


def ground_truth(
    spark: SparkSession, base_dir: str, output_dir: str | None = None, cleaned: DataFrame | None = None
) -> DataFrame:
    """Whole single-train job; writes ``ground_truth``. Draws are keyed
    hashes, so a rerun after a stop writes the same rows. ``cleaned`` may
    pass an already written cleaned timetable."""
    path = session.output_path(spark, "ground_truth", output_dir)
    return sinks.write_table(ground_truth_plan(spark, base_dir, cleaned), path)


def ground_truth_csv(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The ground truth delivered as CSV with a header, read back typed, as
    stages exchange it in text form."""
    path = session.output_path(spark, "ground_truth_csv", output_dir)
    return sinks.write_csv(ground_truth_plan(spark, base_dir), path)


# --- trajectories ---------------------------------------------------------------


def pack_trajectories(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return pack.serialize(pack.pack_single(_trip_stops(spark, base_dir), run_date))


def endpoint_consistency(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return pack.serialize(pack.endpoints_consistent(pack.pack_single(_trip_stops(spark, base_dir), run_date)))


def perfect_trajectories_plan(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return pack.one_per_od(endpoint_consistency(spark, base_dir, run_date))


def perfect_trajectories(spark: SparkSession, base_dir: str | DataFrame, output_dir: str | None = None, run_date: str = RUN_DATE) -> DataFrame:
    """Noise-free trajectories, one per passenger and OD pair; writes ``perfect_trajectories``."""
    path = session.output_path(spark, "perfect_trajectories", output_dir)
    return sinks.write_table(perfect_trajectories_plan(spark, base_dir, run_date), path)


def cap_trajectories(spark: SparkSession, base_dir: str, output_dir: str | None = None, n: int = 10000) -> DataFrame:
    """The first ``n`` perfect trajectories by (IMSI, ORIGIN, DESTINATION), one file."""
    path = session.output_path(spark, "cap_trajectories", output_dir)
    return sinks.write_table(pack.cap(perfect_trajectories_plan(spark, base_dir), n), path, single_file=True)


def write_trajectory_csv(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Perfect trajectories delivered as CSV with a header; returns the rows read back."""
    path = session.output_path(spark, "perfect_trajectories_csv", output_dir)
    return sinks.write_trajectory_csv(perfect_trajectories_plan(spark, base_dir), path)


def noise_gate(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Packed trajectories with the insertion gate and position drawn."""
    drawn = noise.draw_insertion(pack.pack_single(_trip_stops(spark, base_dir), run_date))
    return pack.serialize(drawn, extra=["NOISE", "idx"])


def noise_temporal_single_plan(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    packed = pack.pack_single(_trip_stops(spark, base_dir), run_date, shift_times=True)
    return pack.one_per_od(pack.serialize(pack.endpoints_consistent(packed)))


def noise_removal_single_plan(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE, p: float = 0.5) -> DataFrame:
    packed = pack.endpoints_consistent(pack.pack_single(_trip_stops(spark, base_dir), run_date))
    return pack.one_per_od(pack.serialize(noise.remove_stations(packed, p)))


def noise_insert_single_plan(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    packed = pack.pack_single(_trip_stops(spark, base_dir), run_date, shift_times=True)
    return pack.serialize(noise.insert_noise(packed))


def noise_combined_single_plan(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE, p: float = 0.5) -> DataFrame:
    packed = pack.endpoints_consistent(pack.pack_single(_trip_stops(spark, base_dir), run_date, shift_times=True))
    return pack.one_per_od(pack.serialize(noise.remove_stations(packed, p)))


def written(name: str, plan):
    def job(spark: SparkSession, base_dir: str | DataFrame, output_dir: str | None = None, run_date: str = RUN_DATE) -> DataFrame:
        return sinks.write_table(plan(spark, base_dir, run_date), session.output_path(spark, name, output_dir))

    job.__name__ = name
    job.__doc__ = f"Build ``{name}`` and write it as its own table; returns the written rows."
    return job


noise_temporal_single = written("noise_temporal_single", noise_temporal_single_plan)
noise_removal_single = written("noise_removal_single", noise_removal_single_plan)
noise_insert_single = written("noise_insert_single", noise_insert_single_plan)
noise_combined_single = written("noise_combined_single", noise_combined_single_plan)


def noisy_rides(spark: SparkSession, base_dir: str | DataFrame, run_date: str = RUN_DATE) -> DataFrame:
    """The single-train trajectories in every noise kind, packed, with the
    ride's own train (``ride_train``) and the kind in ``kind``; the noise
    draws are the same as in the noise jobs."""
    ts = _trip_stops(spark, base_dir)
    plain = pack.pack_single(ts, run_date, carry=["codice_treno"])
    shifted = pack.pack_single(ts, run_date, shift_times=True, carry=["codice_treno"])
    variants = {
        "perfect": pack.endpoints_consistent(plain),
        "temporal": pack.endpoints_consistent(shifted),
        "removal": noise.remove_stations(pack.endpoints_consistent(plain), 0.5),
        "insertion": noise.insert_noise(shifted),
        "combined": noise.remove_stations(pack.endpoints_consistent(shifted), 0.5),
    }
    out = None
    for kind, df in variants.items():
        tagged = df.select(
            *[c for c in df.columns if c not in ("traj_key", "codice_treno")],
            F.concat_ws("|", F.lit(kind), F.col("traj_key")).alias("traj_key"),
            F.col("codice_treno").alias("ride_train"),
            F.lit(kind).alias("kind"),
        )
        out = tagged if out is None else out.unionByName(tagged)
    return out


def matcher_recall(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """How often matching a noisy single-train trajectory back to the cleaned
    timetable recovers the ride's own train, per noise kind. The cleaned
    timetable, the trips, the rides and their run scores are written once to the work folder."""
    work = session.work_folder(spark, "matcher-recall", output_dir)
    trips = sinks.write_table(pack.by_trip(_trip_stops(spark, base_dir), pack.SINGLE_TRIP_KEY), f"{work}/trips")
    rides = sinks.write_table(noisy_rides(spark, trips), f"{work}/recall_rides")
    cleaned = sinks.write_table(cleaned_timetable(spark, base_dir), f"{work}/cleaned")
    scored = sinks.write_table(matching.score_runs(matching.observations(rides), cleaned), f"{work}/recall_scores")
    return matching.matcher_recall(scored, rides)
