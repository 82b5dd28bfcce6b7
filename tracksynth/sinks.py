"""Writers. Each writes with Spark's committers (no driver-side files) and
returns the rows read back from what was written, so callers see exactly
the delivered table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tracksynth.schemas import TRAJECTORY
from tracksynth.sources import CSV_OPTIONS

#: Journeys repeat the stops of their trains many times over, which this finds better than Spark's default.
COMPRESSION = "zstd"


def write_table(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str] | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write ``df`` as a parquet table at ``path``, replacing earlier output.

    ``sort_by`` writes the rows in that global order (range-partitioned
    sort). ``single_file`` writes one file; use it only for bounded outputs
    such as a capped set.
    """
    out = df
    if sort_by:
        out = out.orderBy(*sort_by)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Comma-separated files with one header line, columns in order, no
    index column; the folder is replaced. Returns the rows read back with
    ``df``'s schema, so types survive the text round trip."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS).csv(path)


def write_trajectory_csv(trajectories: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Comma-separated files with one header line, the nine trajectory
    columns in order, no index column; the folder is replaced."""
    out = trajectories.select(*TRAJECTORY.fieldNames())
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return read_trajectory_csv(trajectories.sparkSession, path)


def read_trajectory_csv(spark, path: str) -> DataFrame:
    """Read trajectory CSV files with the declared layout (DATE_ID stays text)."""
    return spark.read.schema(TRAJECTORY).options(**CSV_OPTIONS).csv(path)
