"""Declared schemas of the input tables and of the trajectory layout."""

from pyspark.sql import types as T

TIMETABLE = T.StructType(
    [
        T.StructField("codice_treno", T.StringType()),
        T.StructField("categoria", T.StringType()),
        T.StructField("station_id", T.IntegerType()),
        T.StructField("stazione", T.StringType()),
        T.StructField("arrivo_teorico", T.LongType()),
        T.StructField("partenza_teorica", T.LongType()),
        T.StructField("stop_order", T.IntegerType()),
    ]
)

# Column order of the timetable as every job hands it on.
TIMETABLE_COLUMNS = [
    "categoria",
    "codice_treno",
    "station_id",
    "arrivo_teorico",
    "partenza_teorica",
    "stop_order",
    "stazione",
]

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.IntegerType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("change_station", T.BooleanType()),
        T.StructField("region", T.StringType()),
        T.StructField("platforms", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

TRIP_STOPS = T.StructType(
    [
        T.StructField("imsi", T.LongType()),
        T.StructField("codice_treno", T.StringType()),
        T.StructField("origin_idx", T.IntegerType()),
        T.StructField("destination_idx", T.IntegerType()),
        T.StructField("delay", T.DoubleType()),
        T.StructField("categoria", T.StringType()),
        T.StructField("station_id", T.IntegerType()),
        T.StructField("arrivo_teorico", T.LongType()),
        T.StructField("partenza_teorica", T.LongType()),
        T.StructField("stop_order", T.IntegerType()),
        T.StructField("stazione", T.StringType()),
        T.StructField("origin_name", T.StringType()),
        T.StructField("destination_name", T.StringType()),
        T.StructField("origin", T.IntegerType()),
        T.StructField("destination", T.IntegerType()),
        T.StructField("od_date_time_start", T.LongType()),
        T.StructField("od_date_time_end", T.LongType()),
    ]
)

JOURNEY_STOPS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("codice_treno", T.StringType()),
        T.StructField("arrivo_teorico", T.LongType()),
        T.StructField("partenza_teorica", T.LongType()),
        T.StructField("station_id", T.IntegerType()),
        T.StructField("stazione", T.StringType()),
        T.StructField("change_train", T.BooleanType()),
        T.StructField("change_station", T.IntegerType()),
        T.StructField("stop_order_unified", T.IntegerType()),
        T.StructField("origin", T.IntegerType()),
        T.StructField("destination", T.IntegerType()),
        T.StructField("od_date_time_start", T.LongType()),
        T.StructField("od_date_time_end", T.LongType()),
        T.StructField("stop_order", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("delay", T.DoubleType()),
    ]
)

JOURNEY_COLUMNS = [f.name for f in JOURNEY_STOPS.fields]

MATCHED_USERS = T.StructType(
    [
        T.StructField("imsi", T.LongType()),
        T.StructField("matched_train", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)

OBSERVED_STOPS = T.StructType(
    [
        T.StructField("trajectory_id", T.LongType()),
        T.StructField("station_id", T.IntegerType()),
        T.StructField("arrival", T.LongType()),
        T.StructField("departure", T.LongType()),
    ]
)

# The matcher's exchange layout: one row per trajectory, lists as '|' text.
TRAJECTORY = T.StructType(
    [
        T.StructField("DATE_ID", T.StringType()),
        T.StructField("IMSI", T.LongType()),
        T.StructField("ORIGIN", T.IntegerType()),
        T.StructField("DESTINATION", T.IntegerType()),
        T.StructField("OD_DATE_TIME_START", T.LongType()),
        T.StructField("OD_DATE_TIME_END", T.LongType()),
        T.StructField("STATIONS_ALL", T.StringType()),
        T.StructField("DATES_TIME_START_ALL", T.StringType()),
        T.StructField("DATES_TIME_END_ALL", T.StringType()),
    ]
)

TRAJECTORY_COLUMNS = [f.name for f in TRAJECTORY.fields]

TABLES = {
    "timetable_stops": TIMETABLE,
    "stations": STATIONS,
    "trip_stops": TRIP_STOPS,
    "journey_stops": JOURNEY_STOPS,
    "matched_users": MATCHED_USERS,
    "observed_stops": OBSERVED_STOPS,
}
