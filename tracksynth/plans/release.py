"""Jobs to run before data is handed on: does it resemble what was observed, and whom does it give away?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracksynth import session, sinks
from tracksynth.operators import privacy, resemblance, usage
from tracksynth.sources import read_journey_stops, read_observed_stops, read_trip_stops, table_path


def _observed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_observed_stops(spark, table_path(base_dir, "observed_stops"))


def compare_simulated_with_observed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far stops, durations, starts and gaps of simulated trips and journeys are from observed ones."""
    trips = read_trip_stops(spark, table_path(base_dir, "trip_stops"))
    journeys = read_journey_stops(spark, table_path(base_dir, "journey_stops"))
    return resemblance.compare(
        {
            "trip_stops": resemblance.points(trips, usage.TRIP, "arrivo_teorico"),
            "journey_stops": resemblance.points(journeys, ["id"], "arrivo_teorico"),
        },
        resemblance.points(_observed(spark, base_dir), ["trajectory_id"], "arrival"),
    )


def singled_out_trajectories(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """How few known places and hours are enough to find each observed person."""
    work = session.work_folder(spark, "singled-out", output_dir)
    points = privacy.station_hours(_observed(spark, base_dir))
    return privacy.singled_out(points, keep=lambda df, name: sinks.write_table(df, f"{work}/{name}"))
