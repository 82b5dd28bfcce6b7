"""Station ids, load, trip checks, reach and whole runs, on cases worked out by hand."""

import uuid
from collections import Counter

import pytest

from tests.conftest import duck, norm
from tests.test_operators import timetable
from tracksynth import session
from tracksynth.operators import clean, flows, missed, privacy, profiles, reach, resemblance, station_names
from tracksynth.plans import  release, single

TRIP_ROW = (
    "imsi bigint, codice_treno string, origin_idx int, destination_idx int, od_date_time_start bigint, "
    "od_date_time_end bigint, stop_order int, station_id int, arrivo_teorico bigint, partenza_teorica bigint"
)


@pytest.fixture
def keep(spark):
    work = session.work_folder(spark, "network-test")

    def written(df, name):
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    return written


@pytest.mark.parametrize(
    "job, sql",
    [
        (release.compare_simulated_with_observed, resemblance.COMPARE_SQL),
        (release.singled_out_trajectories, privacy.SINGLED_OUT_SQL),
    ],
)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    df, want = job(spark, odd), duck(odd).sql(sql)
    assert df.columns == want.columns
    assert Counter(map(norm, df.collect())) == Counter(map(norm, want.fetchall()))


def test_station_ids_are_found_by_name(spark):
    stations = spark.createDataFrame(
        [(1, "Forlì  Centro"), (2, "Twin"), (3, "TWIN"), (4, "Nome"), (4, "nome "), (5, "  ")], "station_id int, station_name string"
    )
    names = ["FORLÌ centro", "Forli Centro ", "twin", "Nome", "unknown", " ", None, "Twin", "Nome"]
    given = [None] * 7 + [9, None]
    stops = spark.createDataFrame(list(zip(given, names, range(9))), "station_id int, stazione string, stop_order int")
    filled = station_names.fill_station_ids(stops, stations)
    want = list(zip([1, 1, None, 4, None, None, None, 9, 4], names, range(9)))
    assert sorted(map(tuple, filled.collect()), key=lambda r: r[2]) == want
    again = station_names.fill_station_ids(filled, stations)
    assert sorted(map(tuple, again.collect()), key=lambda r: r[2]) == want


def test_a_later_arrival_opens_a_connection_that_the_first_misses(spark):
    minute = 60
    rows = [
        ("A", 1, 0, 10, 1), ("A", 2, 20, 21, 2),  # first at station 2
        ("B", 1, 0, 10, 1), ("B", 2, 60, 61, 2), ("B", 5, 70, 71, 3),  # later there, still in time for C
        ("C", 2, 0, 100, 1), ("C", 3, 110, 0, 2),
        ("D", 3, 0, 114, 1), ("D", 4, 120, 121, 2),  # leaves four minutes after C arrives
        ("E", 5, 0, 80, 1), ("E", 4, 90, 91, 2),  # station 5 is no interchange
    ]
    base = 1_000_000
    stops = timetable(spark, [(t, s, a and base + a * minute, d and base + d * minute, o) for t, s, a, d, o in rows])
    interchanges = spark.createDataFrame([(2,), (3,)], "station_id int")
    work = session.work_folder(spark, "reach-test")

    def keep(df, name):
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    got = reach.earliest_arrivals(stops, interchanges, 1, base, keep)
    assert {(r[0], (r[1] - base) // minute, r[2]) for r in got.collect()} == {(2, 20, 0), (5, 70, 0), (3, 110, 1)}


def test_journeys_worth_taking(spark, keep):
    minute, base = 60, 1_000_000
    rows = [
        ("A", 1, 0, 10, 1), ("A", 2, 30, 31, 2), ("A", 3, 90, 91, 3),  # slow, but without a change
        ("B", 1, 0, 20, 1), ("B", 2, 40, 41, 2),  # leaves later and still meets C
        ("C", 2, 0, 45, 1), ("C", 3, 60, 61, 2),
        ("D", 1, 0, 15, 1), ("D", 3, 95, 96, 2),  # slower than B and C, but without a change and later than A
        ("E", 1, 0, 5, 1), ("E", 3, 92, 93, 2),  # A leaves later and arrives earlier
        ("F", 3, 0, 122, 1), ("F", 4, 130, 131, 2),  # too long after C, in time for A and D
        ("G", 2, 0, 44, 1), ("G", 4, 50, 51, 2),  # four minutes after B, in time for A
    ]
    stops = timetable(spark, [(t, s, a and base + a * minute, d and base + d * minute, o) for t, s, a, d, o in rows + rows[:3]])
    interchanges = spark.createDataFrame([(2,), (3,)], "station_id int")

    def told(df):
        return {(r.station_id, (r.leaves - base) // minute, (r.arrives - base) // minute, r.changes) for r in df.collect()}

    assert told(profiles.best_journeys(stops, interchanges, 1, base, keep)) == {
        (2, 10, 30, 0), (2, 20, 40, 0), (3, 10, 90, 0), (3, 15, 95, 0), (3, 20, 60, 1), (4, 10, 50, 1), (4, 15, 130, 1)}


def test_no_journeys_from_an_unserved_station(spark, keep):
    stops = timetable(spark, [("A", 1, 0, 10, 1), ("A", 2, 30, 31, 2)])
    assert profiles.best_journeys(stops, spark.createDataFrame([(2,)], "station_id int"), 99, 0, keep).isEmpty()


def people(spark, **counts):
    return spark.createDataFrame([(int(k[1:]), n) for k, n in counts.items()], "station_id int, people bigint")


def test_direct_trains_between_stations(spark):
    # A calls twice at station 1, so it also leads from 2 to 1; B has no station at its second stop.
    stops = timetable(spark, [("A", 1, 1, 1, 1), ("A", 2, 2, 2, 2), ("A", 1, 3, 3, 3), ("B", 1, 1, 1, 1), ("B", None, 2, 2, 2), ("B", 2, 3, 3, 3), ("B", 2, 3, 3, 3)])
    assert sorted(map(tuple, flows.direct_trains(stops).collect())) == [(1, 2, 2), (2, 1, 1)]


def test_direct_trains_pair_the_stations_within_a_run(spark):
    """Each run is brought together once; joining it with itself would sort and hold every call several times."""
    rows = [("A", 1, 1), ("A", 2, 2), ("A", 1, 3), ("A", 3, 4), ("A", 4, None), (None, 1, 1), (None, 2, 2)]
    pairs = flows.direct_trains(spark.createDataFrame(rows, "codice_treno string, station_id int, stop_order int"))
    assert sorted(map(tuple, pairs.collect())) == [(1, 2, 1), (1, 3, 1), (2, 1, 1), (2, 3, 1)]
    assert "Join" not in pairs._jdf.queryExecution().executedPlan().toString()
    trips = [(7, "A", 1, 2, 1, 2, 1, 2), (7, "A", 1, 2, 1, 2, 1, 2), (8, "A", 1, 2, 1, 2, 1, 2), (8, "A", 1, 3, 1, 3, 1, 1), (9, "A", 2, 3, 2, 3, 2, 1)]
    kind = "imsi int, codice_treno string, origin_idx int, destination_idx int, od_date_time_start int, od_date_time_end int, origin int, destination int"
    assert sorted(map(tuple, flows.trips_between(spark.createDataFrame(trips, kind)).collect())) == [(1, 2, 2), (2, 1, 1)]


def test_passengers_between_stations_from_counts(spark, keep):
    trains = {(1, 2): 5, (1, 3): 1, (2, 3): 2, (2, 1): 1, (3, 1): 4, (4, 1): 9}
    entries, exits = {1: 60, 2: 30, 3: 10}, {1: 20, 2: 45, 3: 35}
    want = {pair: float(n) if pair[0] in entries else 0.0 for pair, n in trains.items()}
    for _ in range(500):
        for side, counts in ((0, entries), (1, exits)):
            sums = {k: sum(v for pair, v in want.items() if pair[side] == k) for k in counts}
            want = {pair: v * counts.get(pair[side], 0) / sums.get(pair[side], 1) for pair, v in want.items()}
    seeds = spark.createDataFrame([(*pair, n) for pair, n in trains.items()], "origin int, destination int, trains bigint")
    counts = people(spark, _1=60, _2=30, _3=10, _4=0), people(spark, _1=20, _2=45, _3=35)
    got = flows.estimate_flows(seeds, *counts, keep, tolerance=1e-6)
    assert {(r.origin, r.destination): r.estimated for r in got.collect()} == pytest.approx(want, abs=0.001)


def test_counts_that_no_trips_could_give(spark, keep):
    seeds = spark.createDataFrame([(1, 2, 3), (3, 4, 1)], "origin int, destination int, trains bigint")
    got = flows.estimate_flows(seeds, people(spark, _1=10, _3=5), people(spark, _2=5, _4=10), keep)
    assert {(r.origin, r.destination): r.estimated for r in got.collect()} == pytest.approx({(1, 2): 5, (3, 4): 10})


def test_no_counts_give_no_passengers(spark, keep):
    seeds = spark.createDataFrame([(1, 2, 3)], "origin int, destination int, trains bigint")
    nobody = people(spark, _1=1).limit(0)
    assert [tuple(r) for r in flows.estimate_flows(seeds, nobody, nobody, keep).collect()] == [(1, 2, 3, 0.0)]


def test_cleaning_again_changes_nothing(spark, odd):
    # Run 2 is run 1 with its first row repeated.
    twins = timetable(spark, [("1", 1, 5, 6, 1), ("1", 2, 7, 8, 2), ("2", 1, 5, 6, 1), ("2", 1, 5, 6, 1), ("2", 2, 7, 8, 2)])
    assert {r.codice_treno for r in clean.clean_timetable(twins).collect()} == {"1"}
    once = single.clean_timetable(spark, odd)
    assert Counter(once.collect()) == Counter(clean.clean_timetable(once).collect())


JOURNEY_ROW = (
    "id bigint, stop_order int, change_train boolean, station_id int, change_station int, destination int, "
    "arrivo_teorico bigint, partenza_teorica bigint, delay double"
)


def test_missed_connections_get_the_next_direct_train(spark):
    def journey(i, late, later=0.0, to=3):
        return [(i, 1, False, 1, 2, to, 500, 510, late), (i, 2, False, 2, 2, to, 1000, 1300, late), (i, 3, True, 5, 2, to, 1400, 1410, later)]

    rows = journey(1, 5.9) + journey(2, 6.0) + journey(3, 6.0, 1.0) + journey(4, 30.0) + journey(5, 59.0) + journey(6, 6.0, to=9)
    rows += [(7, 1, False, 2, 2, 3, 1000, 1300, 60.0)]  # never boards a second train
    rows += rows[:6]
    stops = timetable(spark, [
        ("B", 2, 1300, 1360, 1), ("B", 3, 1900, 1900, 2),  # leaves in the second in which passenger 2 arrives
        ("A", 2, 1400, 1500, 1), ("A", 3, 1900, 0, 2),  # arrives with B and has the smaller code
        ("C", 3, 2000, 2000, 1), ("C", 2, 2900, 2900, 2),  # the other way
        ("D", 2, 3000, 3100, 1), ("D", 3, 3500, 3500, 2), ("E", 2, 0, 4600, 1), ("E", 3, 0, 0, 2),
    ])
    broken = missed.broken_connections(spark.createDataFrame(rows, JOURNEY_ROW))
    got = {r.id: (r.arrived, r.departed, r.next_train, r.next_arrival) for r in missed.next_trains(broken, stops).collect()}
    assert got == {2: (1360, 1300, "A", 1900), 4: (2800, 1300, "D", 3500), 5: (4540, 1300, None, None), 6: (1360, 1300, None, None)}


def test_distance_of_distributions(spark):
    def points(*trajectories):
        rows = [(i, s, t) for i, stops in enumerate(trajectories) for s, t in stops]
        return resemblance.points(spark.createDataFrame(rows + rows, "id int, station_id int, t bigint"), ["id"], "t")

    observed = points([(1, 100), (2, 160)], [(1, 86500), (2, 86560), (3, 86600)], [(-7, 5), (None, 6), (1, 0)])
    simulated = points([(1, 100), (2, 160), (3, 200)], [(1, 100), (2, 160), (3, 200)])
    got = {r.measure: (r.simulated, r.observed, r.distance) for r in resemblance.compare({"own": simulated}, observed).collect()}
    assert got == {"stops": (2, 2, 0.5), "duration": (2, 2, 0.5), "start": (2, 2, 0.0), "gap": (4, 3, pytest.approx(1 / 6))}
    none = {r.measure: (r.simulated, r.observed, r.distance) for r in resemblance.compare({"own": simulated.limit(0)}, observed).collect()}
    assert none == {"stops": (0, 2, None), "duration": (0, 2, None), "start": (0, 2, None), "gap": (0, 3, None)}


def test_points_that_single_a_person_out(spark):
    people = {1: "pq", 2: "pr", 3: "qr", 4: "xyz", 5: "xyw", 6: "xzw", 7: "yzw", 8: "ab", 9: "ab", 10: "abu", 11: "a"}
    rows = [(i, ord(p), 7200 + n) for i, points in people.items() for p in points for n in (0, 9)] + [(12, -7, 1), (13, None, 1)]
    points = privacy.station_hours(spark.createDataFrame(rows, "trajectory_id bigint, station_id int, arrival bigint"))
    work = session.work_folder(spark, "privacy-test")

    def keep(df, name):
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    got = {r.trajectory_id: (r.points, r.needed) for r in privacy.singled_out(points, keep).collect()}
    needed = {1: 2, 2: 2, 3: 2, 4: 3, 5: 3, 6: 3, 7: 3, 8: None, 9: None, 10: 1, 11: None}
    assert got == {i: (len(people[i]), n) for i, n in needed.items()}
