"""Readers for the input tables and for files the jobs write."""

from tracksynth.sources.tables import (
    CSV_OPTIONS,
    read_journey_stops,
    read_matched_users,
    read_observed_stops,
    read_stations,
    read_table,
    read_timetable,
    read_trip_stops,
    table_path,
)

__all__ = [
    "CSV_OPTIONS",
    "read_journey_stops",
    "read_matched_users",
    "read_observed_stops",
    "read_stations",
    "read_table",
    "read_timetable",
    "read_trip_stops",
    "table_path",
]
