"""Laws of the random draws (checked where there are at least 10 000 units),
partition independence, and properties of the physical plans."""

import re

import pytest
from pyspark.sql import functions as F

from tracksynth.functions.trajectory import known_stations
from tracksynth.operators import  pack
from tracksynth.plans import single, transfer


def test_train_delay_law(spark, sf01):
    d = single.train_delay(spark, sf01)
    r = d.agg(
        F.count("*").alias("n"),
        F.avg((F.col("delay") == 0).cast("double")).alias("zero"),
        F.avg("delay").alias("mean"),
        F.avg((F.col("delay") < 10).cast("double")).alias("below"),
        F.min("delay").alias("lo"),
        F.max("delay").alias("hi"),
    ).collect()[0]
    assert r.n >= 10000
    assert abs(r.zero - 0.1587) <= 0.01
    assert abs(r.mean - 10.83) <= 0.2
    assert abs(r.below - 0.5) <= 0.01
    assert 0.0 <= r.lo and r.hi <= 60.0


def test_user_ids_are_uniform(spark, sf01):
    u = single.assign_user(spark, sf01)
    n = u.count()
    assert n >= 10000
    blocks = u.groupBy(F.floor(F.col("imsi") / 1000).alias("b")).count().collect()
    assert len(blocks) == 10
    assert all(abs(b["count"] / n - 0.1) <= 0.01 for b in blocks)
    assert u.filter(~F.col("imsi").between(0, 9999)).isEmpty()


def test_od_positions_are_in_range(spark, sf01):
    od = single.sample_od(spark, sf01).join(single.train_stop_counts(spark, sf01).select("codice_treno", "stop_count"), "codice_treno")
    bad = od.filter(
        (F.col("stop_count") >= 3)
        & ~((F.col("origin_idx") >= 1) & (F.col("origin_idx") <= F.col("stop_count") - 2)
            & (F.col("destination_idx") > F.col("origin_idx")) & (F.col("destination_idx") <= F.col("stop_count") - 1))
    )
    assert bad.count() == 0


def test_noise_gate_law(spark, sf01, odd):
    g = single.noise_gate(spark, sf01).withColumn("n", F.when(F.col("STATIONS_ALL") == "", 0).otherwise(F.size(F.split("STATIONS_ALL", r"\|"))))
    r = g.agg(F.count("*").alias("n"), F.avg(F.col("NOISE").cast("double")).alias("p")).collect()[0]
    assert r.n >= 10000 and abs(r.p - 0.5) <= 0.01
    shares = [(r.n, r.idx, r["count"]) for r in g.groupBy("n", "idx").count().collect()]
    for n in {n for n, *_ in shares}:
        drawn = {i: c for m, i, c in shares if m == n}
        assert set(drawn) <= set(range(max(n, 1)))
        if sum(drawn.values()) >= 2000:
            assert all(abs(drawn.get(i, 0) / sum(drawn.values()) - 1 / n) <= 0.02 for i in range(n))
    # Many stations are unknown there; idx only counts the known ones.
    for r in single.noise_gate(spark, odd).select("STATIONS_ALL", "idx").collect():
        assert 0 <= r.idx < max(1, len([s for s in r.STATIONS_ALL.split("|") if s]))


def test_leg_delay_law(spark, sf01):
    d = transfer.leg_delay(spark, sf01).select("id", "codice_treno", "delay").distinct()
    r = d.agg(
        F.count("*").alias("n"),
        F.avg((F.col("delay") == 0).cast("double")).alias("zero"),
        F.avg((F.col("delay") == 10).cast("double")).alias("ten"),
        F.avg("delay").alias("mean"),
    ).collect()[0]
    assert r.n >= 10000
    assert abs(r.zero - 0.1587) <= 0.01 and abs(r.ten - 0.1587) <= 0.01
    assert abs(r.mean - 5.0) <= 0.1


def test_transfer_ground_truth_invariants(spark, sf001):
    gt = transfer.transfer_ground_truth_plan(spark, sf001)
    assert gt.filter(F.col("origin") == F.col("destination")).count() == 0
    assert gt.filter((F.col("od_date_time_start") == 0) | (F.col("od_date_time_end") == 0)).count() == 0
    assert gt.filter((F.col("delay") < 0) | (F.col("delay") > 10)).count() == 0


def test_same_result_with_any_partitioning(spark, sf001):
    def run(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            return sorted(single.ground_truth_plan(spark, sf001).collect()), sorted(
                transfer.transfer_ground_truth_plan(spark, sf001).collect()
            )
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert run(1) == run(13)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [single.ground_truth_plan, single.noise_combined_single_plan, single.noise_insert_single_plan, transfer.noise_combined_transfer_plan],
)
def test_no_python_in_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_registry_is_broadcast_and_pairs_join_on_time_bucket(spark, sf001):
    plan = _plan(transfer.transfer_pairs(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    keys = [line for line in plan.split("\n") if "Join" in line and "departure_train_id" in line]
    assert keys and all(re.search(r"\[station_id#\d+, _b#\d+L?\], \[station_id#\d+, _b#\d+L?\]", line) for line in keys)


def test_plain_connections_deal_a_station_into_shares(spark, sf001):
    plan = _plan(transfer.transfer_pairs_plain(spark, sf001))
    keys = [line for line in plan.split("\n") if "Join" in line and "departure_train_id" in line]
    assert keys and all(re.search(r"\[station_id#\d+, _b#\d+\], \[station_id#\d+, _b#\d+\]", line) for line in keys)


def test_scan_prunes_columns(spark, sf001):
    df = single.train_stop_counts(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "stazione" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_known_stations_skip_nulls(spark):
    df = spark.createDataFrame([([(1, 2, 3), (None, 1, 1)],)], "stops array<struct<station:int,t_start:bigint,t_end:bigint>>")
    assert df.select(known_stations().alias("k")).collect()[0].k == [1]


def test_matcher_recall_per_kind(spark, sf001):
    rows = {r.kind: r for r in single.matcher_recall(spark, sf001).collect()}
    assert set(rows) == {"perfect", "temporal", "removal", "insertion", "combined"}
    for r in rows.values():
        assert r.trajectories > 0
        assert 0.0 <= r.recall <= r.matched_share <= 1.0
    # Without noise almost every ride matches its own run (codes dropped as
    # duplicate publications of another run account for the rest).
    assert rows["perfect"].recall >= 0.9


def test_journey_chain_shuffles_once_by_id(spark, sf001):
    plan = _plan(transfer.thin_context(spark, sf001))
    chain = plan.split("Exchange hashpartitioning(id")
    assert len(chain) == 1, "stitching, context and thinning should need no exchange of the journeys' stops"
