"""Judging and roll-up on a hand-built golden table (every row is made up for the test)."""

import math

import pytest
from pyspark.sql import functions as F

from yieldspark.operators import kpi, limits, stats
from yieldspark.operators.status import evaluate_status
from yieldspark.schema import MEASUREMENT_COLUMNS, conform

SPEC = [("Power", [("rail_v", None, "Rail", "V", "numeric", (3.0, 3.6)), ("rssi", None, "RSSI", "dBm", "numeric", (-60.0, -30.0)),
                   ("lux", None, "Lux", "lx", "numeric", (100.0, None))])]
SPEC_SCHEMA = ("category string, tests array<struct<test_name:string,csv_key:string,display_name:string,unit:string,"
               "type:string,limits:struct<min:double,max:double>>>")
SHEET = [(1, "RF", "rssi", "-50", "-40"), (2, "Final", "rssi", "-70", "-20")]
SHEET_SCHEMA = "line_no int, tester_sheet string, test_name string, lower_limit string, upper_limit string"

# (sn, station, raw_date, operation, test, value, origin, expected status)
ROWS = [
    ("A", "ST-1", "d1", "FCT", "rail_v", 3.0, None, "OK"),
    ("A", "ST-1", "d1", "FCT", "lux", 150.0, None, "OK"),
    ("B", "ST-1", "d1", "FCT", "rail_v", 3.7, None, "NOK"),
    ("B", "ST-1", "d1", "FCT", "lux", 50.0, None, "NOK"),
    ("B", "ST-1", "d2", "FCT", "rail_v", 3.3, None, "OK"),
    ("C", "ST-2", "d1", "RF", "rssi", -55.0, None, "NOK"),
    ("C", "ST-3", "d1", "FT", "rssi", -55.0, None, "OK"),
    ("D", "ST-1", "d1", "FCT", "rssi", -55.0, None, "NOK"),
    ("E", "ST-1", "d1", "FCT", "rail_v", None, None, "N/A"),
    ("F", "ST-1", "d1", "FCT", "other", 7.0, None, "OK"),
    ("G", "ST-4", "d1", None, "err_a", 0.5, "provisioning_results", "OK"),
    ("G", "ST-4", "d1", None, "err_b", None, "provisioning_results", "OK"),
    ("H", "ST-4", "d1", None, "err_a", 17.0, "provisioning_results", "NOK"),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], "file", r[7]) for r in ROWS],
        "sn string, station string, raw_date string, operation string, test_name string, value double, "
        "origin string, source string, expected string",
    ).withColumn("source", F.lit(None).cast("string"))
    spec = limits.load_spec_catalog(spark.createDataFrame(SPEC, SPEC_SCHEMA))
    tester = limits.load_tester_limits(spark.createDataFrame(SHEET, SHEET_SCHEMA))
    m = conform(rows, extra=["expected"])
    return evaluate_status(m, spec, tester).cache()


def test_golden_statuses(judged):
    for r in judged.collect():
        assert r.status == r.expected, (r.sn, r.test_name, r.status, r.expected)


def test_golden_limit_sources(judged):
    src = {(r.sn, r.station, r.test_name): r.limit_source for r in judged.collect()}
    assert src[("C", "ST-2", "rssi")] == "tester"
    assert src[("C", "ST-3", "rssi")] == "tester"
    assert src[("D", "ST-1", "rssi")] == "test_only"
    assert src[("F", "ST-1", "other")] == "spec"
    assert src[("G", "ST-4", "err_a")] == "provisioning"
    assert src[("E", "ST-1", "rail_v")] is None


def test_golden_yield(judged):
    units = kpi.unit_status(judged)
    y = kpi.yield_kpi(units).collect()[0]
    assert (y.total_units, y.ok_units, y.nok_units, y.yield_pct, y.band) == (10, 6, 4, 60.0, "Risk")


def test_golden_pareto_and_stations(judged):
    pareto = [(r.rank, r.test_name, r.nok_rows) for r in kpi.failure_pareto(judged).orderBy("rank").collect()]
    assert pareto == [(1, "rssi", 2), (2, "err_a", 1), (3, "lux", 1), (4, "rail_v", 1)]
    st = {r.station: (r.nok_rows, r.share_pct) for r in kpi.failures_by_station(judged).collect()}
    assert st == {"ST-1": (3, 60.0), "ST-2": (1, 20.0), "ST-4": (1, 20.0)}


def test_golden_representative(judged):
    reps = {(r.sn, r.raw_date, r.station): r.rep_test for r in kpi.kpi_units(judged).collect()}
    assert reps[("B", "d1", "ST-1")] == "lux"
    assert reps[("A", "d1", "ST-1")] == "lux"


def test_golden_selection_limits(spark, judged):
    spec = limits.load_spec_catalog(spark.createDataFrame(SPEC, SPEC_SCHEMA))
    sl = limits.selection_limits(judged, ["lux", "other", "err_b"], limits.spec_limits(judged.select("test_name"), spec))
    got = {r.test_name: (r.lo, r.hi, r.n_values) for r in sl.collect()}
    assert got["lux"] == (100.0, 170.0, 2)
    assert got["other"][0] == pytest.approx(6.8) and got["other"][1] == pytest.approx(7.2)
    assert got["err_b"] == (0.0, 100.0, 0)


def test_widening_never_lowers_yield(spark, judged):
    base = kpi.yield_kpi(kpi.unit_status(judged)).collect()[0].yield_pct
    wide = judged.withColumn("lo", F.lit(-math.inf)).withColumn("hi", F.lit(math.inf))
    per_test = wide.select("test_name", "lo", "hi").distinct()
    from yieldspark.operators.status import evaluate_with_limits
    rejudged = evaluate_with_limits(judged.select(*MEASUREMENT_COLUMNS), per_test, None)
    assert kpi.yield_kpi(kpi.unit_status(rejudged)).collect()[0].yield_pct >= base


def _values(spark, vals):
    return spark.createDataFrame([("t", float(v)) for v in vals], "test_name string, value double")


def test_statistical_limits(spark):
    v = _values(spark, [1, 2, 3, 4, 100])
    iqr = limits.iqr_limits(v).collect()[0]
    assert (iqr.lo, iqr.hi) == (-1.0, 7.0)
    sig = limits.sigma_limits(v).collect()[0]
    assert sig.lo == pytest.approx(-95.038455, abs=1e-6) and sig.hi == pytest.approx(139.038455, abs=1e-6)
    vs = stats.value_stats(v).collect()[0]
    assert vs.mean == 22.0 and vs.sd == pytest.approx(43.617657, abs=1e-6)
    two = _values(spark, [1, 2])
    assert (limits.iqr_limits(two).collect()[0].lo, limits.iqr_limits(two).collect()[0].hi) == (0.0, 100.0)
    assert (limits.sigma_limits(two).collect()[0].lo, limits.sigma_limits(two).collect()[0].hi) == (0.0, 100.0)


def test_limits_of_all_rows_take_one_reading_of_them(spark):
    read = spark.sparkContext.accumulator(0)

    def name(k):
        read.add(1)
        return f"test {k % 3}"

    rows = conform(spark.range(0, 60, 1, 2).select(F.udf(name)("id").alias("test_name"), F.col("id").cast("double").alias("value")))
    judged = evaluate_status(rows, limits.load_spec_catalog(spark.createDataFrame(SPEC, SPEC_SCHEMA)), None)
    assert read.value == 60
    assert {r.status for r in judged.collect()} == {"OK"}
