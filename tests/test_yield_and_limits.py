"""Yield by device, reference-unit drift and derived limits on small made-up measurements."""

import random
from datetime import date, datetime, timedelta

import numpy as np

from yieldspark.operators.drilldown import error_text
from yieldspark.operators.kpi import first_pass_yield
from yieldspark.operators.limits import exact_quantiles
from yieldspark.operators.selection import select_measurements
from yieldspark.operators.stats import reference_unit_drift


def test_each_device_counts_once_in_the_week_it_began(spark):
    units = [
        ("board", "D1", "2026-01-11 10:00:00", "NOK"),  # a Sunday: the week of the 5th
        ("board", " D1 ", "2026-01-20 10:00:00", "OK"),
        ("board", "D2", "2026-01-05 00:00:00", "OK"),
        ("board", "D2", "2026-01-05 00:00:00", "NOK"),  # another station at the same time
        ("board", "D3", "2026-01-12 00:00:00", "OK"),
        ("board", "D3", "2026-01-12 00:00:01", "OK"),
        ("board", "D3", "2026-01-12 00:00:02", "NOK"),
        ("final", "D1", "2026-01-12 00:00:00", "OK"),
        ("final", "d1", "2026-01-12 00:00:00", "OK"),
        ("final", "  ", "2026-01-12 00:00:00", "NOK"),
        ("final", None, "2026-01-12 00:00:00", "NOK"),
        ("final", "D5", None, "NOK"),
    ]
    df = spark.createDataFrame(units, "source string, sn string, raw_date string, status string")
    want = {("board", date(2026, 1, 5), 2, 0, 1, 1, 0.0, 50.0), ("board", date(2026, 1, 12), 1, 1, 0, 1, 100.0, 0.0), ("final", date(2026, 1, 12), 2, 2, 2, 0, 100.0, 100.0)}
    assert set(map(tuple, first_pass_yield(df).collect())) == want
    assert set(map(tuple, first_pass_yield(df.union(df)).collect())) == want


def test_shifted_station_is_out_of_control_and_constant_tests_are_not(spark):
    draw, rows = random.Random(1), []
    for day in range(28):
        for station in "ABCD":
            for _ in range(20):
                shift = 0.8 if station == "C" and day >= 21 else 0.0
                rows.append((" REF ", "volt", station, datetime(2026, 1, 5) + timedelta(days=day), draw.gauss(10 + shift, 1)))
            rows.append(("REF", "fixed", station, datetime(2026, 1, 5) + timedelta(days=day), 0.1))
    rows += [("REF", "once", "A", datetime(2026, 1, 5), 1.0), ("OTHER", "volt", "A", datetime(2026, 1, 5), 99.0), ("REF", "volt", "A", datetime(2026, 1, 5), float("inf")), ("REF", "volt", None, datetime(2026, 1, 5), 99.0)]
    got = reference_unit_drift(spark.createDataFrame(rows, "sn string, test_name string, station string, ts timestamp_ntz, value double"), "REF").collect()
    assert {(r["station"], r["week"]) for r in got if r["out_of_control"]} == {("C", date(2026, 1, 26))}
    assert not any(r["out_of_control"] for r in got if r["test_name"] != "volt")
    values = np.array([r[4] for r in rows if r[1] == "volt" and r[0] == " REF "])
    for r in got:
        if r["test_name"] == "volt":
            own = [x[4] for x in rows if x[0] == " REF " and x[2] == r["station"] and 0 <= (x[3].date() - r["week"]).days < 7 and x[1] == "volt"]
            assert r["n_values"] == len(own) and np.isclose(r["mean"], np.mean(own))
            assert np.isclose(r["line_mean"], values.mean()) and np.isclose(r["line_sd"], values.std(ddof=1))
            assert r["out_of_control"] == bool(abs(np.mean(own) - values.mean()) > 3 * values.std(ddof=1) / np.sqrt(len(own)))
    assert [r["line_sd"] for r in got if r["test_name"] == "once"] == [None]


def test_quantiles_of_repeated_values(spark):
    draw = random.Random(5)
    tests = {"mostly": [7.0] * 5000 + [draw.gauss(0, 9) for _ in range(700)], "spread": [draw.gauss(0, 9) for _ in range(3001)], "two": [1.0, 2.0], "one": [4.0]}
    df = spark.createDataFrame([(t, v) for t, values in tests.items() for v in values], "test_name string, value double").repartition(7)
    got = exact_quantiles(df, "test_name", [0.0, 0.25, 0.5, 0.75, 1.0]).collect()
    assert {r["test_name"]: r["n"] for r in got} == {t: len(v) for t, v in tests.items()}
    for r in got:
        assert np.allclose([r[f"q{i}"] for i in range(5)], np.quantile(tests[r["test_name"]], [0, 0.25, 0.5, 0.75, 1]))


def test_failure_texts_show_numeric_cells_as_numbers(spark):
    rows = [(17.0, None, "short circuit"), (0.5, "0.50", "open"), (2.0, "2", None), (3.0, None, None)]
    df = spark.createDataFrame(rows, "value double, value_raw string, error_desc string")
    assert [r[0] for r in df.select(error_text()).collect()] == ["17.0 - short circuit", "0.50 - open", "2", None]


def test_selections_keep_the_order_of_columns(spark):
    df = spark.createDataFrame([("s", "b", 1), ("s", "a", 2), (None, "a", 3)], "station string, test_name string, value int")
    assert sorted(map(tuple, select_measurements(df).collect())) == [("s", "a", 2), ("s", "b", 1)]
    assert select_measurements(df).columns == df.columns
