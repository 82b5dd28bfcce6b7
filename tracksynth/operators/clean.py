"""Timetable cleaning: time repair, run signatures and duplicate-run collapse.

A run is described by its signature: first departure, second departure,
first station and final station. Runs published twice under another code
share a signature; the cleaned timetable keeps the smallest code of each
signature group.

Scale notes. Signatures are computed with partial aggregates
(``min``/``max`` of a struct that encodes the stop order) instead of
windows over the train code, so a train code is pre-aggregated on the map
side rather than sorted inside one task. The second row of a run needs the
first row's key, so the rows meet their per-train aggregate once more in a
join on the train code. The per-train tables grow with the timetable (one
row per run), so those joins are sort-merge joins on the train code rather
than broadcasts. The cleaning job deals the rows by train once, before all of
this (:func:`by_train`), and no later step shuffles them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksynth.schemas import TIMETABLE_COLUMNS

SIGNATURE_COLUMNS = ["od_date_time_start", "second_value", "origin", "destination"]


def repair_times(stops: DataFrame) -> DataFrame:
    """Arrival 0 takes the departure; then departure 0 takes the repaired
    arrival. Nulls stay null; both 0 stays 0. Idempotent."""
    arr = F.when(F.col("arrivo_teorico") == 0, F.col("partenza_teorica")).otherwise(F.col("arrivo_teorico"))
    dep = F.when(F.col("partenza_teorica") == 0, arr).otherwise(F.col("partenza_teorica"))
    return stops.withColumns({"arrivo_teorico": arr, "partenza_teorica": dep})


def by_train(stops: DataFrame) -> DataFrame:
    """The same rows with each train's in one partition. The row keys are structs, whose
    smallest and largest Spark finds by sorting: on rows as they were read, one task would
    sort a whole input file, however large; here it sorts a share of the trains."""
    return stops.repartition("codice_treno")


def stop_key() -> Column:
    """Total order of a run's rows: arrival (nulls first), stop_order,
    station (nulls first), departure. Struct comparison orders nulls first."""
    return F.struct(
        F.col("arrivo_teorico").alias("a"),
        F.col("stop_order").alias("o"),
        F.col("station_id").alias("s"),
        F.col("partenza_teorica").alias("d"),
    )


def _keyed(repaired: DataFrame) -> DataFrame:
    return repaired.select("codice_treno", "stop_order", stop_key().alias("k"))


def _run_extremes(keyed: DataFrame) -> DataFrame:
    """First and last row key per train, and whether it has a stop_order 1 row."""
    return keyed.groupBy("codice_treno").agg(
        F.min("k").alias("k1"),
        F.max("k").alias("kn"),
        F.max((F.col("stop_order") == 1).cast("int")).alias("has_first"),
    )


def train_signature(repaired: DataFrame) -> DataFrame:
    """Run signature per train code that has a stop_order 1 row; the
    destination is the station of the run's last row."""
    keyed = _keyed(repaired)
    ext = _run_extremes(keyed).filter(F.col("has_first") == 1).drop("has_first")
    sig = (
        keyed.join(ext.hint("shuffle_merge"), "codice_treno")
        .groupBy("codice_treno")
        .agg(
            F.max("k1").alias("k1"),
            F.max("kn").alias("kn"),
            F.sum(F.col("k").eqNullSafe(F.col("k1")).cast("int")).alias("n1"),
            F.min(F.when(F.col("k") > F.col("k1"), F.col("k"))).alias("k2"),
        )
    )
    return sig.select(
        "codice_treno",
        F.col("k1.d").alias("od_date_time_start"),
        F.when(F.col("n1") >= 2, F.col("k1.d")).otherwise(F.col("k2.d")).alias("second_value"),
        F.col("k1.s").alias("origin"),
        F.col("kn.s").alias("destination"),
    )


RUN_STATE_COLUMNS = ["k1", "k2", "kn", "has_first"]


def run_state(repaired: DataFrame) -> DataFrame:
    """Per train code what the signature of its distinct rows needs: first row
    ``k1``, next row ``k2``, last row ``kn`` and whether a stop_order 1 row was
    seen. The row keys hold every column, so repeated rows fall together and two
    states of a code combine with :func:`merge_run_states` whatever they share."""
    whole = F.struct(stop_key().alias("k"), "categoria", "stazione")
    keyed = by_train(repaired).select("codice_treno", "stop_order", whole.alias("k"))
    ext = _run_extremes(keyed)
    return (
        keyed.join(ext.hint("shuffle_merge"), "codice_treno")
        .groupBy("codice_treno")
        .agg(
            F.max("k1").alias("k1"),
            F.min(F.when(F.col("k") > F.col("k1"), F.col("k"))).alias("k2"),
            F.max("kn").alias("kn"),
            F.max("has_first").alias("has_first"),
        )
    )


def merge_run_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer merge of two run states by train code (either side may lack
    a code). The merged state equals :func:`run_state` over both row sets."""
    o = old.select("codice_treno", *[F.col(c).alias(f"o_{c}") for c in RUN_STATE_COLUMNS])
    n = new.select("codice_treno", *[F.col(c).alias(f"n_{c}") for c in RUN_STATE_COLUMNS])
    k1 = F.least("o_k1", "n_k1")
    above = [F.when(F.col(c) > k1, F.col(c)) for c in ("o_k1", "o_k2", "n_k1", "n_k2")]
    return o.join(n, "codice_treno", "full_outer").select(
        "codice_treno",
        k1.alias("k1"),
        F.least(*above).alias("k2"),
        F.greatest("o_kn", "n_kn").alias("kn"),
        F.greatest("o_has_first", "n_has_first").alias("has_first"),
    )


def state_signature(state: DataFrame) -> DataFrame:
    """Run signature of a run's distinct rows. :func:`train_signature` counts
    repeated rows as stops; this one does not, so cleaning a cleaned timetable
    again finds the same signatures."""
    return state.filter(F.col("has_first") == 1).select(
        "codice_treno",
        F.col("k1.k.d").alias("od_date_time_start"),
        F.col("k2.k.d").alias("second_value"),
        F.col("k1.k.s").alias("origin"),
        F.col("kn.k.s").alias("destination"),
    )


def train_signature_reference(repaired: DataFrame) -> DataFrame:
    """The signature read at the first stop: taken at every
    stop_order 1 row, with the second departure read right after that row and
    the destination read from the last row sharing its arrival (the default
    window frame ends at the current row's peers)."""
    keyed = _keyed(repaired)
    firsts = keyed.filter(F.col("stop_order") == 1).groupBy("codice_treno", F.col("k").alias("f")).agg(F.count(F.lit(1)).alias("nf"))
    around = (
        firsts.hint("shuffle_merge").join(keyed, "codice_treno")
        .groupBy("codice_treno", "f", "nf")
        .agg(
            F.min("k").alias("k1"),
            F.min(F.when(F.col("k") > F.col("f"), F.col("k"))).alias("nxt"),
            F.max(F.when(F.col("k.a").eqNullSafe(F.col("f.a")), F.col("k"))).alias("peer"),
        )
    )
    seconds = F.when(F.col("nf") >= 2, F.array(F.col("f.d"), F.col("nxt.d"))).otherwise(F.array(F.col("nxt.d")))
    return around.select(
        "codice_treno",
        F.col("k1.d").alias("od_date_time_start"),
        F.explode(seconds).alias("second_value"),
        F.col("k1.s").alias("origin"),
        F.col("peer.s").alias("destination"),
    ).distinct()


def complete_signatures(signatures: DataFrame) -> DataFrame:
    """Signatures with no null field and a published first departure.
    Both signature builders already return distinct rows."""
    cond = F.lit(True)
    for c in SIGNATURE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return signatures.filter(cond & (F.col("od_date_time_start") != 0))


def duplicate_train_groups(complete: DataFrame) -> DataFrame:
    """One row per signature with its codes sorted in byte order and '|'-joined."""
    return complete.groupBy(*SIGNATURE_COLUMNS).agg(
        F.array_join(F.array_sort(F.collect_set("codice_treno")), "|").alias("trains"),
        F.count_distinct("codice_treno").cast("int").alias("n_trains"),
    )


def smallest_codes(complete: DataFrame) -> DataFrame:
    """Smallest code (byte order) of each signature group; a code may repeat
    when it is the smallest of several groups."""
    return complete.groupBy(*SIGNATURE_COLUMNS).agg(F.min("codice_treno").alias("codice_treno")).select("codice_treno")


def representative_trains(complete: DataFrame) -> DataFrame:
    """Distinct smallest codes of the signature groups."""
    return smallest_codes(complete).distinct()


def clean_timetable(stops: DataFrame, signature: str = "route_end") -> DataFrame:
    """All distinct rows of the representative runs, times repaired. Cleaning
    the result again changes nothing.

    ``signature='route_end'`` reads the destination at the end of the run;
    ``'reference'`` reads it at the first stop, under which
    branches sharing a start collapse into one run.
    """
    repaired = repair_times(stops.select(*TIMETABLE_COLUMNS))
    if signature == "route_end":
        sig = state_signature(run_state(repaired))
    elif signature == "reference":
        sig = train_signature_reference(repaired)
    else:
        raise ValueError(f"unknown signature {signature!r}")
    # The rows are made distinct anyway, so the codes need not be. Spark would move a semi-join
    # below the dealing by train, which would then be done twice.
    reps = smallest_codes(complete_signatures(sig))
    kept = by_train(repaired).join(reps.hint("shuffle_merge"), "codice_treno")
    return kept.select(*TIMETABLE_COLUMNS).distinct()


CLEAN_SORT = ["codice_treno", "arrivo_teorico", "stop_order", "station_id", "partenza_teorica", "categoria", "stazione"]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the input tables, used by the tests.

REPAIRED_SQL = """
repaired AS (
  SELECT categoria, codice_treno, station_id,
         CASE WHEN arrivo_teorico = 0 THEN partenza_teorica ELSE arrivo_teorico END AS arrivo_teorico,
         CASE WHEN partenza_teorica = 0
              THEN (CASE WHEN arrivo_teorico = 0 THEN partenza_teorica ELSE arrivo_teorico END)
              ELSE partenza_teorica END AS partenza_teorica,
         stop_order, stazione
  FROM {source}
)"""

_RUN_ORDER = "ORDER BY arrivo_teorico NULLS FIRST, stop_order, station_id NULLS FIRST, partenza_teorica NULLS FIRST"

SIGNATURE_SQL = f"""
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY codice_treno {_RUN_ORDER}) AS rn,
         count(*) OVER (PARTITION BY codice_treno) AS n_rows
  FROM repaired
),
signature AS (
  SELECT codice_treno,
         max(partenza_teorica) FILTER (WHERE rn = 1) AS od_date_time_start,
         max(partenza_teorica) FILTER (WHERE rn = 2) AS second_value,
         max(station_id) FILTER (WHERE rn = 1) AS origin,
         max(station_id) FILTER (WHERE rn = n_rows) AS destination
  FROM ordered
  GROUP BY codice_treno
  HAVING bool_or(stop_order = 1)
)"""

SIGNATURE_REFERENCE_SQL = f"""
windowed AS (
  SELECT codice_treno, stop_order,
         first_value(partenza_teorica) OVER (PARTITION BY codice_treno {_RUN_ORDER}
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS od_date_time_start,
         lead(partenza_teorica) OVER (PARTITION BY codice_treno {_RUN_ORDER}) AS second_value,
         first_value(station_id) OVER (PARTITION BY codice_treno {_RUN_ORDER}
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS origin,
         last_value(station_id) OVER (PARTITION BY codice_treno, arrivo_teorico {_RUN_ORDER}
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS destination
  FROM repaired
),
signature AS (
  SELECT DISTINCT codice_treno, od_date_time_start, second_value, origin, destination
  FROM windowed WHERE stop_order = 1
)"""

COMPLETE_SQL = """
complete AS (
  SELECT DISTINCT * FROM signature
  WHERE od_date_time_start IS NOT NULL AND second_value IS NOT NULL
    AND origin IS NOT NULL AND destination IS NOT NULL AND od_date_time_start <> 0
),
representatives AS (
  SELECT DISTINCT min(codice_treno) AS codice_treno
  FROM complete GROUP BY od_date_time_start, second_value, origin, destination
)"""

CLEANED_SQL = """
cleaned AS (
  SELECT DISTINCT categoria, codice_treno, station_id, arrivo_teorico, partenza_teorica, stop_order, stazione
  FROM repaired WHERE codice_treno IN (SELECT codice_treno FROM representatives)
)"""


def cleaned_ctes(source: str = "timetable_stops", signature: str = "route_end") -> str:
    """CTE chain ending in ``cleaned`` (the cleaned timetable)."""
    distinct_rows = SIGNATURE_SQL.replace("FROM repaired", "FROM (SELECT DISTINCT * FROM repaired)")
    sig = distinct_rows if signature == "route_end" else SIGNATURE_REFERENCE_SQL
    return ",".join([REPAIRED_SQL.format(source=source), sig, COMPLETE_SQL, CLEANED_SQL])


SCAN_TIMETABLE_SQL = """
SELECT categoria, codice_treno, station_id, arrivo_teorico, partenza_teorica, stop_order, stazione
FROM timetable_stops
"""

REPAIR_TIMES_SQL = "WITH" + REPAIRED_SQL.format(source="timetable_stops") + "\nSELECT * FROM repaired"

TRAIN_SIGNATURE_SQL = "WITH" + REPAIRED_SQL.format(source="timetable_stops") + "," + SIGNATURE_SQL + "\nSELECT * FROM signature"

TRAIN_SIGNATURE_REFERENCE_SQL = (
    "WITH" + REPAIRED_SQL.format(source="timetable_stops") + "," + SIGNATURE_REFERENCE_SQL + "\nSELECT * FROM signature"
)

COMPLETE_SIGNATURES_SQL = (
    "WITH" + REPAIRED_SQL.format(source="timetable_stops") + "," + SIGNATURE_SQL + "," + COMPLETE_SQL + "\nSELECT * FROM complete"
)

DUPLICATE_TRAIN_GROUPS_SQL = (
    "WITH"
    + REPAIRED_SQL.format(source="timetable_stops")
    + ","
    + SIGNATURE_SQL
    + ","
    + COMPLETE_SQL
    + """
SELECT od_date_time_start, second_value, origin, destination,
       array_to_string(list_sort(list(DISTINCT codice_treno)), '|') AS trains,
       CAST(count(DISTINCT codice_treno) AS INTEGER) AS n_trains
FROM complete GROUP BY od_date_time_start, second_value, origin, destination
"""
)

REPRESENTATIVE_TRAINS_SQL = (
    "WITH" + REPAIRED_SQL.format(source="timetable_stops") + "," + SIGNATURE_SQL + "," + COMPLETE_SQL + "\nSELECT * FROM representatives"
)

CLEAN_TIMETABLE_SQL = "WITH" + cleaned_ctes() + "\nSELECT * FROM cleaned"

CLEAN_TIMETABLE_REFERENCE_SQL = "WITH" + cleaned_ctes(signature="reference") + "\nSELECT * FROM cleaned"
