"""One small railway, followed through every step by hand.

Train A runs 1 - 2 - 9 - 3 and train B 9 - 5 - 6; passengers may change at station 9,
where B leaves 700 seconds after A has arrived.
"""

import glob
import hashlib
import tempfile

import pytest

from tests.test_operators import timetable
from tracksynth import schemas, sinks
from tracksynth.operators import  pack, transfers
from tracksynth.plans import single, transfer

A = [("A", 1, 9000, 9060, 1), ("A", 2, 9500, 9560, 2), ("A", 9, 10000, 10060, 3), ("A", 3, 10500, 10500, 4)]
B = [("B", 9, 10600, 10700, 1), ("B", 5, 11000, 11060, 2), ("B", 6, 11500, 11500, 3)]


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


@pytest.fixture(scope="module")
def stops(spark):
    return timetable(spark, A + B)


@pytest.fixture(scope="module")
def interchanges(spark):
    stations = [(9, False), (9, True), (9, True), (1, None), (2, False), (5, None)]
    return transfers.change_stations(spark.createDataFrame(stations, "station_id int, change_station boolean"))


@pytest.fixture(scope="module")
def pairs(stops, interchanges):
    found = transfers.transfer_pairs(transfers.departing_legs(stops, interchanges), transfers.arriving_legs(stops, interchanges))
    return transfers.with_journey_id(found)


def test_connections(stops, interchanges, pairs):
    assert rows(interchanges) == [(9,)]
    assert rows(transfers.departing_legs(stops, interchanges)) == [(9, "B", 1, 10600, 10700)]
    assert rows(transfers.arriving_legs(stops, interchanges)) == [(9, "A", 3, 10000, 10060, "st9")]
    key = int.from_bytes(hashlib.md5(b"42|journey|9|B|1|A|3").digest()[:8], "big", signed=True)
    assert rows(pairs) == [(9, "B", 1, "A", 3, 700 / 60, key)]


def test_one_trajectory_for_each_origin_and_destination(spark):
    def ride(user, to, start, stations):
        return ("20240101", user, 1, to, start, 900, stations, "1|2", "1|2")

    first, other, early, last = ride(1, 2, 100, "1|2"), ride(1, 3, 50, "1|3"), ride(1, 2, 90, "1|7|2"), ride(2, 2, 5, "1|2")
    chosen = pack.one_per_od(spark.createDataFrame([last, first, other, early, early], schemas.TRAJECTORY))
    assert rows(chosen) == sorted([early, other, last])
    assert rows(pack.cap(chosen, 2)) == sorted([early, other])


def draw(salt, key):
    """The draw for a key, worked out without Spark."""
    return int(hashlib.md5(f"42|{salt}|{key}".encode()).hexdigest()[:8], 16) / 2**32


def test_people_seen_along_the_line(spark):
    folder = tempfile.mkdtemp(prefix="run-hand-")
    timetable(spark, A + B).write.parquet(f"{folder}/timetable_stops.parquet")
    # Person 1 rides A a minute late, then B on time; 2 only B; 3 is at two stations that no train links in time; 4 is nowhere.
    seen = [(1, 1, 9060), (1, 2, 9560), (1, -7, 9700), (1, 9, 10060), (1, 5, 11000), (1, 6, 11500),
            (2, 5, 11300), (2, 6, 11800), (3, 6, 9000), (3, 1, 9100), (4, None, 9000)]
    seen = [(i, s, t, t) for i, s, t in seen]
    spark.createDataFrame(seen + seen[:4], schemas.OBSERVED_STOPS).write.parquet(f"{folder}/observed_stops.parquet")
    got = transfer.match_observed_stops(spark, folder).collect()
    assert sorted((r.trajectory_id, r.leg or 0, r.matched_train, r.matched_stops, r.observed_stops) for r in got) == [
        (1, 1, "A", 3, 5), (1, 2, "B", 2, 5), (2, 1, "B", 2, 2), (3, 0, None, 0, 2), (4, 0, None, 0, 0)]


def test_written_tables(spark):
    folder = tempfile.mkdtemp(prefix="run-hand-")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files
    numbers = spark.range(1000, numPartitions=5).selectExpr("id * 7919 % 1000 AS n")
    sinks.write_table(numbers, f"{folder}/sorted", sort_by=["n"])
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = [[r.n for r in spark.read.parquet(f).collect()] for f in sorted(glob.glob(f"{folder}/sorted/part-*"))]
    assert len(parts) > 1 and sum(parts, []) == list(range(1000))
    assert all(f.endswith(".zstd.parquet") for f in spark.read.parquet(f"{folder}/sorted").inputFiles())
    sinks.write_table(numbers, f"{folder}/single", single_file=True)
    assert len(glob.glob(f"{folder}/single/part-*")) == 1

    ride = ("20240101", 1, 2, 3, 4, 5, "2|-7|3", "", "7|8")
    back = sinks.write_trajectory_csv(spark.createDataFrame([(*ride, "own")], [*schemas.TRAJECTORY_COLUMNS, "more"]), f"{folder}/csv", single_file=True)
    with open(glob.glob(f"{folder}/csv/part-*")[0]) as text:
        assert text.read() == ",".join(schemas.TRAJECTORY_COLUMNS) + '\n20240101,1,2,3,4,5,2|-7|3,"",7|8\n'
    assert back.schema == schemas.TRAJECTORY and back.count() == 1
