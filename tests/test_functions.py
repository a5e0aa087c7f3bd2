"""Column functions: lenient numbers, name keys, labels, date parsing."""

import math

from pyspark.sql import functions as F

from yieldspark.functions.names import key_alnum, key_spaces, key_underscore, readable_label
from yieldspark.functions.numbers import as_finite, as_limit, as_number
from yieldspark.functions.times import parse_time


def test_lenient_numbers(spark):
    texts = [" 3.3 ", "inf", "-Infinity", "nan", "1e3", "3,15", "PASS", "", "NULL", ".5", "3.", "1d", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = {r.t: r for r in df.select("t", as_number("t").alias("n"), as_limit("t").alias("l"), as_finite(as_number("t")).alias("f")).collect()}
    assert rows[" 3.3 "].n == 3.3
    assert rows["inf"].n == math.inf and rows["inf"].f is None
    assert rows["-Infinity"].n == -math.inf
    assert rows["nan"].n is None
    assert rows["1e3"].n == 1000.0
    assert rows["3,15"].n is None and rows["3,15"].l == 3.15
    assert rows["PASS"].n is None and rows[""].n is None and rows["NULL"].n is None
    assert rows[".5"].n == 0.5 and rows["3."].n == 3.0
    assert rows["1d"].n is None
    assert rows[None].n is None


def test_name_keys(spark):
    df = spark.createDataFrame([("  BLE  RSSI\t",), ("Die Temp",), ("ble_rssi-Check",)], "n string")
    out = df.select("n", key_underscore("n").alias("a"), key_spaces("n").alias("b"), key_alnum("n").alias("c")).collect()
    got = {r.n: (r.a, r.b, r.c) for r in out}
    assert got["  BLE  RSSI\t"] == ("ble__rssi", "ble rssi", "blerssi")
    assert got["Die Temp"] == ("die_temp", "die temp", "dietemp")
    assert got["ble_rssi-Check"][2] == "blerssicheck"


def test_labels(spark):
    df = spark.createDataFrame([("a_b_c_d",), ("vbat_voltage",), ("lux",), ("__",), ("  ",)], "n string")
    got = {r.n: r.l for r in df.select("n", readable_label("n").alias("l")).collect()}
    assert got["a_b_c_d"] == "A b - c d"
    assert got["vbat_voltage"] == "Vbat voltage"
    assert got["lux"] == "Lux"
    assert got["__"] == "__"
    assert got["  "] == ""


def test_parse_times_order(spark):
    texts = ["2026/02/03 06:29:16", "2026-02-03 07:00:00", "2026-02-03T08:00:00", "2026-02-03",
             "03/02/2026 10:00:00", "13/02/2026 10:00:00", "not a date"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_time("t").alias("ts")).collect()}
    assert str(got["2026/02/03 06:29:16"]) == "2026-02-03 06:29:16"
    assert str(got["2026-02-03"]) == "2026-02-03 00:00:00"
    assert got["03/02/2026 10:00:00"].month == 3
    assert got["13/02/2026 10:00:00"].month == 2 and got["13/02/2026 10:00:00"].day == 13
    assert got["not a date"] is None
