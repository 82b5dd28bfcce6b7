"""The full run on changing inputs."""

import uuid

import pytest
from pyspark.errors import AnalysisException

from tracksynth import session
from tracksynth.plans import single

SOME = ["clean_timetable", "noise_removal_single", "noise_combined_transfer"]


def rows(df):
    return {r.output: r.rows for r in df.collect()}


def test_calls_do_not_share_work_tables(spark, sf001):
    one, two = single.matcher_recall(spark, sf001), single.matcher_recall(spark, sf001)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))


def test_passing_tables_are_removed_and_others_stay(spark):
    kept = session.work_folder(spark, "kept")
    spark.range(3).write.parquet(kept)
    with session.passing_folder(spark, "passing") as folder:
        spark.range(3).write.parquet(f"{folder}/table")
        assert spark.read.parquet(f"{folder}/table").count() == 3
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{folder}/table")
    assert spark.read.parquet(kept).count() == 3
