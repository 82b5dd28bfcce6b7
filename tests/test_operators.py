"""Hand-computed cases per operator, odd inputs included."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksynth import schemas
from tracksynth.functions import draws
from tracksynth.operators import clean, pack, transfers

STOP_ELEM = "array<struct<station:int,t_start:bigint,t_end:bigint>>"


def timetable(spark, rows):
    """rows: (train, station, arr, dep, stop_order)."""
    data = [("REG", t, s, f"st{s}", a, d, o) for t, s, a, d, o in rows]
    df = spark.createDataFrame(
        data,
        "categoria string, codice_treno string, station_id int, stazione string, arrivo_teorico bigint, partenza_teorica bigint, stop_order int",
    )
    return df.select(*schemas.TIMETABLE_COLUMNS)


def packed(spark, rows):
    """rows: (key, stations, starts, ends[, NOISE, idx])."""
    out = []
    for r in rows:
        stops = [(s, a, b) for s, a, b in zip(r[1], r[2], r[3])]
        out.append(("20240101", 1, 1, 2, 0, 0, r[0], stops) + tuple(r[4:]))
    extra = ", NOISE boolean, idx int" if len(rows[0]) > 4 else ""
    return spark.createDataFrame(
        out,
        f"DATE_ID string, IMSI bigint, ORIGIN int, DESTINATION int, OD_DATE_TIME_START bigint, "
        f"OD_DATE_TIME_END bigint, traj_key string, stops {STOP_ELEM}{extra}",
    )


def test_repair_times(spark):
    df = timetable(spark, [("X", 1, 0, 100, 1), ("X", 2, 200, 0, 2), ("X", 3, 0, 0, 3), ("X", 4, None, 5, 4), ("X", 5, 0, None, 5)])
    once = clean.repair_times(df)
    got = {r.stop_order: (r.arrivo_teorico, r.partenza_teorica) for r in once.collect()}
    assert got == {1: (100, 100), 2: (200, 200), 3: (0, 0), 4: (None, 5), 5: (None, None)}
    assert sorted(clean.repair_times(once).collect()) == sorted(once.collect())


def test_signature_destination_route_end_and_reference(spark):
    df = timetable(spark, [("X", 1, 100, 110, 1), ("X", 2, 200, 210, 2), ("X", 3, 300, 310, 3)])
    route = clean.train_signature(df).collect()[0]
    assert (route.od_date_time_start, route.second_value, route.origin, route.destination) == (110, 210, 1, 3)
    ref = clean.train_signature_reference(df).collect()[0]
    assert (ref.od_date_time_start, ref.second_value, ref.origin, ref.destination) == (110, 210, 1, 1)


def test_repeated_first_row_is_its_own_second_row(spark):
    df = timetable(spark, [("X", 1, 100, 110, 1), ("X", 1, 100, 110, 1), ("X", 2, 200, 210, 2)])
    assert clean.train_signature(df).collect()[0].second_value == 110


def test_one_stop_train_is_incomplete(spark):
    df = timetable(spark, [("X", 1, 100, 110, 1)])
    sig = clean.train_signature(df)
    assert sig.collect()[0].second_value is None
    assert clean.complete_signatures(sig).count() == 0


def test_train_without_first_stop_has_no_signature(spark):
    df = timetable(spark, [("X", 1, 100, 110, 2), ("X", 2, 200, 210, 3)])
    assert clean.train_signature(df).count() == 0


def test_duplicate_runs_keep_smallest_code_in_byte_order(spark):
    rows = []
    for code in ["9", "10", "9B"]:
        rows += [(code, 1, 100, 110, 1), (code, 2, 200, 210, 2)]
    cleaned = clean.clean_timetable(timetable(spark, rows))
    assert {r.codice_treno for r in cleaned.collect()} == {"10"}
    groups = clean.duplicate_train_groups(clean.complete_signatures(clean.train_signature(timetable(spark, rows))))
    g = groups.collect()[0]
    assert (g.trains, g.n_trains) == ("10|9|9B", 3)


def _trip_rows(spark, stop_orders, delay=8.73):
    rows = [(7, "T", 1, 3, delay, "REG", 10 + o, 1000 * o, 1000 * o + 60, o, f"s{o}", "a", "b", 12, 20, 1000, 2000) for o in stop_orders]
    return spark.createDataFrame(rows, schemas.TRIP_STOPS)


def test_pack_orders_by_numeric_stop_order_and_shifts(spark):
    trips_df = _trip_rows(spark, [2, 10, 9])
    plain = pack.serialize(pack.pack_single(trips_df)).collect()[0]
    assert plain.STATIONS_ALL == "12|19|20"
    shifted = pack.serialize(pack.pack_single(trips_df, shift_times=True)).collect()[0]
    assert shifted.DATES_TIME_START_ALL.split("|")[0] == str(2000 + 480)
    assert (shifted.OD_DATE_TIME_START, shifted.OD_DATE_TIME_END) == (1000, 2000)


def test_null_delay_empties_time_lists(spark):
    row = pack.serialize(pack.pack_single(_trip_rows(spark, [1, 2], delay=None), shift_times=True)).collect()[0]
    assert (row.STATIONS_ALL, row.DATES_TIME_START_ALL, row.DATES_TIME_END_ALL) == ("11|12", "", "")


def test_null_elements_are_skipped_per_list(spark):
    p = packed(spark, [("k", [1, None, 3], [10, 20, None], [11, 21, 31])])
    row = pack.serialize(p).collect()[0]
    assert (row.STATIONS_ALL, row.DATES_TIME_START_ALL, row.DATES_TIME_END_ALL) == ("1|3", "10|20", "11|21|31")


def test_endpoint_check_skips_null_stations(spark):
    p = packed(spark, [("a", [1, 5, 2, None], [1, 2, 3, 4], [1, 2, 3, 4]), ("b", [1, 5, 3], [1, 2, 3], [1, 2, 3]), ("c", [], [], [])])
    assert [r.traj_key for r in pack.endpoints_consistent(p).collect()] == ["a"]


def test_length_filter(spark):
    rows = [(str(n), list(range(n)), list(range(n)), list(range(n))) for n in (3, 4, 8, 9)]
    kept = [r.traj_key for r in pack.length_between(packed(spark, rows), 4, 8).collect()]
    assert sorted(kept) == ["4", "8"]


def test_wait_band_is_inclusive(spark):
    dep = spark.createDataFrame(
        [(1, "D", 1, 0, 10000)], "station_id int, departure_train_id string, departure_stop_order int, departure_train_arrival_time bigint, departure_train_departure_time bigint"
    )
    arrivals = [("A1", 10000 - 299), ("A2", 10000 - 300), ("A3", 10000 - 3600), ("A4", 10000 - 3601), ("D", 10000 - 600)]
    arr = spark.createDataFrame(
        [(1, t, 3, a, a + 30, "x") for t, a in arrivals],
        "station_id int, arrival_train_id string, arrival_stop_order int, arrival_train_arrival_time bigint, arrival_train_departure_time bigint, stazione string",
    )
    for strategy in ("plain", "bucketed"):
        got = {r.arrival_train_id for r in transfers.transfer_pairs(dep, arr, strategy=strategy).collect()}
        assert got == {"A2", "A3"}, strategy


def _legs(spark, rows):
    """rows: (codice_treno, arr, dep, stop_order, station, change_train)."""
    data = [(1, 9, "L1", 2, "L2", t, a, d, o, s, f"s{s}", ct) for t, a, d, o, s, ct in rows]
    return spark.createDataFrame(
        data,
        "id bigint, pair_station_id int, arrival_train_id string, arrival_stop_order int, departure_train_id string, "
        "codice_treno string, arrivo_teorico bigint, partenza_teorica bigint, stop_order int, station_id int, stazione string, change_train boolean",
    )


def test_clamp(spark):
    df = spark.range(1)
    cols = [draws.clamped_normal("x", "id", mean=m, sd=0.0, lo=0.0, hi=10.0).alias(f"c{i}") for i, m in enumerate([-3.0, 4.0, 25.0])]
    r = df.select(*cols).collect()[0]
    assert (r.c0, r.c1, r.c2) == (0.0, 4.0, 10.0)


def test_draws_are_stable_and_salted(spark):
    df = spark.range(1000).select("id", draws.uniform("a", "id").alias("a"), draws.uniform("b", "id").alias("b"))
    rows = sorted(df.collect())
    assert rows == sorted(spark.range(1000).repartition(7).select("id", draws.uniform("a", "id").alias("a"), draws.uniform("b", "id").alias("b")).collect())
    assert all(0.0 <= r.a < 1.0 for r in rows)
    assert sum(r.a == r.b for r in rows) == 0


def test_draw_matches_known_md5_prefix(spark):
    # md5('42|s|a') computed independently: the draw is its first 8 hex digits / 2**32.
    import hashlib

    want = int(hashlib.md5(b"42|s|a").hexdigest()[:8], 16) / 2**32
    got = spark.createDataFrame([("a",)], "k string").select(draws.uniform("s", "k").alias("u")).collect()[0].u
    assert got == want


def test_schema_of_trip_rows():
    assert isinstance(schemas.TRIP_STOPS["imsi"].dataType, T.LongType)


def test_merged_run_states_equal_the_state_of_all_rows(spark):
    # Each train's rows are split over two parts in a different way.
    a = [
        ("A", 1, 100, 110, 1), ("A", 3, 300, 310, 3),              # first and last here, second in b
        ("B", 1, 100, 110, 1),                                       # first row repeated across parts
        ("C", 2, 200, 210, 2), ("C", 3, 300, 310, 3),              # stop_order 1 arrives later
        ("D", 1, None, 50, 1), ("D", 2, 200, 210, 2),              # null arrival sorts first
        ("E", 1, 100, 110, 1), ("E", 2, 200, 210, 2),              # only in a
    ]
    b = [
        ("A", 2, 200, 210, 2),
        ("B", 1, 100, 110, 1), ("B", 2, 200, 210, 2),
        ("C", 1, 100, 110, 1),
        ("D", 3, 0, 310, 3),
        ("F", 1, 100, 110, 1), ("F", 2, 200, 210, 2),              # only in b
    ]
    da, db = clean.repair_times(timetable(spark, a)), clean.repair_times(timetable(spark, b))
    merged = clean.merge_run_states(clean.run_state(da), clean.run_state(db))
    got = sorted(clean.state_signature(merged).collect())
    want = sorted(clean.train_signature(da.unionByName(db).distinct()).collect())
    assert got == want
    assert {r.codice_treno: r.second_value for r in got}["B"] == 210
    assert {r.codice_treno for r in got} == {"A", "B", "C", "D", "E", "F"}


def test_calls_published_with_several_times(spark):
    """Waits are distinct, though the calls meet in several time buckets."""
    calls = timetable(spark, [("A", 1, 0, 0, 1), ("A", 9, 9000, 9000, 2), ("A", 9, 19000, 19000, 2), ("B", 9, 10000, 10000, 1), ("B", 9, 20000, 20000, 1), ("B", 9, 20060, 20060, 1)])
    at = spark.createDataFrame([(9,)], "station_id int")
    for strategy in ("plain", "bucketed"):
        found = transfers.transfer_pairs(transfers.departing_legs(calls, at), transfers.arriving_legs(calls, at), strategy=strategy)
        assert sorted(r.time_diff for r in found.collect()) == [1000 / 60, 1060 / 60], strategy


def test_sets_of_trajectories_share_the_trips_brought_together_once(spark, tmp_path):
    columns = "id bigint, origin int, destination int, od_date_time_start bigint, od_date_time_end bigint, stop_order int, arrivo_teorico bigint, partenza_teorica bigint, station_id int, delay double, codice_treno string, stazione string"
    trip = (7, 1, 2, 10, 90)
    first, last = (1, 10, 20, 1, 2.9), (2, 80, 90, 2, None)
    rows = [(*trip, *first, "A", None), (*trip, *first, "A", None), (*trip, *first, None, "A"), (*trip, *last, "A", "b")]
    stops = spark.createDataFrame(rows, columns)
    pack.by_trip(stops, pack.JOURNEY_KEY).write.parquet(f"{tmp_path}/trips")
    trips = spark.read.parquet(f"{tmp_path}/trips")
    for shift, expected in ((False, [(1, 10, 20), (1, 10, 20), (2, 80, 90)]), (True, [(1, 130, 140), (1, 130, 140), (2, None, None)])):
        shared = pack.pack_journeys(trips, shift_times=shift)
        assert "Exchange" not in shared._jdf.queryExecution().executedPlan().toString()
        assert shared.collect() == pack.pack_journeys(stops, shift_times=shift).collect()
        assert [tuple(s) for s in shared.first().stops] == expected
