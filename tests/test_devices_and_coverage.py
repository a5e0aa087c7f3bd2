"""Device life, gaps in testing, capability and tester use on small made-up rows, against plain Python."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from yieldspark.operators.coverage import limit_audit, skipped_tests, tests_failing_together as failing_together
from yieldspark.operators.drilldown import list_all_units
from yieldspark.operators.kpi import kpi_units, unit_status
from yieldspark.operators.limits import spec_limits
from yieldspark.operators.stats import process_capability
from yieldspark.operators.utilisation import tester_utilisation as busy_testers

ROW = "source string, sn string, station string, raw_date string, operation string, test_name string, value double, value_raw string, status string, origin string, error_desc string, ts timestamp_ntz"


def made_up_rows(seed, n=600):
    draw, rows = random.Random(seed), []
    for _ in range(n):
        source = draw.choice(["board", "rf_results", "final_results"])
        status = draw.choice(["OK", "OK", "OK", "NOK", "N/A"])
        text = draw.choice([None, " null ", "", "7"])
        rows.append((source, draw.choice(["A", " A ", "B", "b", "C", " ", None]), draw.choice(["S1", "S2", None]), draw.choice([None, *(f"2026-01-{d:02} 00:00:00" for d in range(5, 15))]), None, draw.choice(["lux", "LUX ", "volt", "amp", "extra", None]), draw.choice([None, 1.0]), text, status, source, None, None))
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_rows(3)


@pytest.fixture(scope="module")
def judged(spark, rows):
    return spark.createDataFrame(rows, ROW).repartition(5).persist()


@pytest.fixture(scope="module")
def entries(spark):
    rows = [("a", 1, "Lux", "light", "Lux", 0.0, None, None), ("a", 2, "volt", "volt", None, None, None, None), ("b", 1, "volt", "volt", None, 1.0, 2.0, None), ("b", 2, "never run", "x", "never run", None, 5.0, None), ("b", 3, " ", " ", None, None, 5.0, None)]
    return spark.createDataFrame(rows, "category string, position int, key string, test_name string, csv_key string, lo double, hi double, unit string")


def attempts_of(rows):
    """Rows of each attempt (source, serial, time)."""
    attempts = defaultdict(list)
    for r in rows:
        if r[1] and r[1].strip() and r[3]:
            attempts[r[0], r[1].strip(), r[3]].append(r)
    return attempts


def units_of(rows):
    units = defaultdict(list)
    for r in rows:
        units[r[:5]].append(r)
    return units


def test_pairs_of_failing_tests(rows, judged):
    want = defaultdict(lambda: [0, 0, 0, 0])
    for own in units_of(rows).values():
        ran = {r[5] for r in own if r[5] and r[8] != "N/A"}
        failed = {r[5] for r in own if r[5] and r[8] == "NOK"}
        for a, b in combinations(sorted(ran), 2):
            for k, hit in enumerate((True, a in failed, b in failed, {a, b} <= failed)):
                want[a, b][k] += hit
    got = failing_together(judged.union(judged)).collect()
    assert {(r[0], r[1]): list(r)[2:6] for r in got} == {k: v for k, v in want.items() if v[3]}
    assert all(np.isclose(r["lift"], r["both_failed"] * r["n_units"] / (r["a_failed"] * r["b_failed"])) for r in got)


def test_units_that_skipped_a_specified_test(rows, judged, entries):
    entry = {"lux": ("a", 1), "volt": ("a", 2)}
    ran = {k: {entry.get(r[5]) if r[5] else None for r in own if r[6] is not None or r[7] == "7"} for k, own in units_of(rows).items()}
    # "LUX " has the same name once trimmed.
    for k, own in units_of(rows).items():
        if any(r[5] == "LUX " and (r[6] is not None or r[7] == "7") for r in own):
            ran[k].add(("a", 1))
    want = defaultdict(lambda: [0, 0, 0])
    for k, own in units_of(rows).items():
        for e, name in ((("a", 1), "Lux"), (("a", 2), "volt")):
            count = want[(k[0], k[2], *e, name)]
            count[0] += 1
            count[1] += e not in ran[k]
            count[2] += e not in ran[k] and all(r[8] != "NOK" for r in own)
    got = skipped_tests(judged.union(judged), spec_limits(judged, entries), entries).collect()
    assert {tuple(r)[:5]: list(r)[5:] for r in got} == want


def test_limit_audit_names_unguarded_and_unmeasured_tests(spark, entries):
    rows = [("lux", "board")] * 3 + [("volt", "board"), ("Amp", "board"), ("free", "board"), ("code", "provisioning_results"), (None, "board")]
    testers = spark.createDataFrame([("test", "amp"), ("tester", "free")], "scope string, test string")
    got = {r["name"]: tuple(r)[1:] for r in limit_audit(spark.createDataFrame(rows, "test_name string, origin string"), entries, testers).collect()}
    assert got == {
        "lux": (True, 3, True, False, False), "volt": (True, 1, False, False, True), "Amp": (True, 1, False, True, False),
        "free": (True, 1, False, False, True), "code": (True, 1, False, False, False), "never run": (False, 0, True, False, False),
    }


def test_process_capability(spark):
    draw = random.Random(2)
    values = {("both", "S"): [draw.gauss(5, 1) for _ in range(200)], ("low", "S"): [draw.gauss(-1, 1) for _ in range(50)], ("open", "S"): [1.0, 2.0], ("both", "same"): [0.1] * 7, ("both", "one"): [12.0]}
    rows = [(t, s, v) for (t, s), own in values.items() for v in own] + [("both", "S", float("nan")), ("both", "S", None), ("both", None, 1.0), (None, "S", 1.0)]
    inf = float("inf")
    bounds = {"both": (3.0, 8.0), "low": (0.0, inf), "open": (-inf, inf)}
    spec = spark.createDataFrame([(t, *b) for t, b in bounds.items()], "test_name string, lo double, hi double")
    got = {tuple(r)[:2]: r for r in process_capability(spark.createDataFrame(rows, "test_name string, station string, value double").repartition(3), spec).collect()}
    assert got.keys() == values.keys()
    for key, r in got.items():
        own, (lo, hi) = np.array(values[key]), bounds[key[0]]
        assert r["n_values"] == len(own) and r["n_outside"] == ((own < lo) | (own > hi)).sum() and np.isclose(r["mean"], own.mean())
    sd = np.std(values["both", "S"], ddof=1)
    mean = np.mean(values["both", "S"])
    assert np.isclose(got["both", "S"]["cp"], 5 / (6 * sd)) and np.isclose(got["both", "S"]["cpk"], min(8 - mean, mean - 3) / (3 * sd))
    assert got["low", "S"]["cp"] is None and got["low", "S"]["cpk"] < 0 and got["low", "S"]["hi"] is None
    assert [got[k][c] for k in (("open", "S"), ("both", "same"), ("both", "one")) for c in ("cp", "cpk")] == [None] * 6
    assert got["both", "same"]["sd"] == 0 and got["both", "one"]["sd"] is None


def test_testers_are_busy_once_where_runs_overlap(spark):
    draw, begin = random.Random(4), datetime(2026, 1, 5)
    runs = []
    for _ in range(40):
        start = begin + timedelta(minutes=draw.randrange(4 * 1440))
        runs.append((draw.choice([1, 2]), start, start + timedelta(minutes=draw.choice([-5, 0, 30, 600, 3000]))))
    runs += [(3, begin, begin + timedelta(days=1)), (3, begin + timedelta(days=1), begin + timedelta(days=1, seconds=0.25)), (None, begin, begin + timedelta(days=1)), (3, None, begin), (3, begin, None)]
    want = {}
    for tester in (1, 2):
        for day in range(8):
            minutes = [begin + timedelta(days=day, minutes=m) for m in range(1440)]
            running = [sum(t == tester and a <= m < b for t, a, b in runs if a and b) for m in minutes]
            if any(running):
                begun = sum(t == tester and a < b and a.date() == minutes[0].date() for t, a, b in runs if a and b)
                want[tester, minutes[0].date()] = ("T1" if tester == 1 else None, begun, 60.0 * sum(map(bool, running)), max(running))
    want |= {(3, date(2026, 1, 5)): (None, 1, 86400.0, 1), (3, date(2026, 1, 6)): (None, 1, 0.25, 1)}
    got = busy_testers(spark.createDataFrame(runs, "tester_id int, start_test timestamp_ntz, end_test timestamp_ntz"), spark.createDataFrame([(1, "T1")], "tester_id int, description string"))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == want


def test_full_unit_lists_rank_every_unit(rows, judged):
    bad = {k: any(r[8] == "NOK" for r in own) for k, own in units_of(rows).items()}
    got = defaultdict(dict)
    for r in list_all_units(kpi_units(judged)).collect():
        got[r["bucket"]][r["rank"]] = ((r["source"], r["sn"], r["station"], r["raw_date"], r["operation"]), r["total_count"])
    order = lambda k: [(v is not None, v or "") for v in (k[3], k[1], k[2], k[0], k[4])]
    for bucket, units in {"ok": [k for k in bad if not bad[k]], "nok": [k for k in bad if bad[k]], "total": list(bad)}.items():
        assert got[bucket] == {i: (k, len(units)) for i, k in enumerate(sorted(units, key=order), 1)}
