"""File ingest on made-up landing files (every file here is invented for the test)."""

import io
import tarfile
import time
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from yieldspark.plans import file_jobs as fj
from yieldspark.sources import files as fl
from yieldspark.sources.files import LOADED_NAMES

UNIT = "file:/landing/20260203/ST-01/100000000000001_20260203062916"
CSV = (
    "SerialNumber,StartDateTime,TestName,Operation,TestVariation,Value,Units,LowerLimit,UpperLimit\n"
    "100000000000001,2026/02/03 06:29:16,rail_v,FCT,,3.30,V,3.0,3.6\n"
    "100000000000001,2026/02/03 06:29:16,rail_v,FCT,Retry Times,2,times,,\n"
    "100000000000001,2026/02/03 06:29:16,button,FCT,,PASS,,,\n"
    "100000000000001,2026/02/03 06:29:16,Fixture_ID,FCT,,A1F0,,,\n"
    "100000000000001,2026/02/03 06:29:16,presses,FCT,,4,times,n/a,\n"
    "100000000000001,2026/02/03 06:29:16,lux,FCT,,,lx,100,\n"
)
TRANSCRIPT = (
    "set bat_name=final\nset fw_prodtest_ver=1.2.3\nSET BOOTLOADER_VER = 2.0.1\nset boardloader_ver=2.0.0\n"
    "set hwid=7\nset touch_ver=5\nset hwid=9\n"
    "diags.exe /cvf 0 log\\lux.log # 100\n150.000000 > 100.000000\n"
    "diags.exe /cvf 0 log\\rail_v.log # 3\n3.300000 > 3.000000\n"
    "diags.exe /cvf 0 log\\a.log # 1\ndiags.exe /cvf 0 log\\b.log # 1\ndiags.exe /cvf 0 log\\c.log # 1\n7.000000 = 1.000000\n"
)
DELIMITED = "TestName;Value;SerialNumber;Units;StartDateTime\nrail_v;3.31;SN0002;V;2026-02-03 07:00:00\n\n"
TEXT = "# ignored\n2026-02-03 08:00:00 TestName=rail_v, Value=3.2, SN=SN0003\nlux 120 SN0004\nlux 120 ab\n"


def _listing(spark, files):
    return spark.createDataFrame(
        [(p, None, len(b), b) for p, b in files], "path string, modification_time timestamp_ntz, length bigint, content binary"
    )


@pytest.fixture(scope="module")
def landing(spark):
    latin = "SerialNumber,TestName,Value\n200000000000002,temp,21\n200000000000002,Operator,J\xf6rg\n".encode("latin-1")
    return _listing(spark, [
        (f"{UNIT}/100000000000001_20260203062916.csv", CSV.encode()),
        (f"{UNIT}/100000000000001_20260203062917.csv", ("﻿" + CSV).encode()),
        (f"{UNIT}/detail.log", TRANSCRIPT.encode()),
        (f"{UNIT}/chip_id.log", b"OK 00AB12\n"),
        ("file:/landing/20260203/ST-02/100000000000002_20260203070000/detail.log", DELIMITED.encode()),
        ("file:/landing/20260203/st-03/100000000000003_20260203080000/detail.log", TEXT.encode()),
        ("file:/landing/unsorted/ST-04/200000000000002_20260204/200000000000002_20260204.csv", latin),
        ("file:/landing/20260203/ST-05/300000000000003_20260203/300000000000003_20260203.csv", b"A,B\n1,2\n"),
        ("file:/landing/20260203/ST-06/300000000000004_20260203/300000000000004_20260203.csv",
         b'SerialNumber,TestName,Value,Units\n300000000000004,"multi\nline",5,V\n'),
    ])


def test_scan_and_paths(landing):
    kinds = {r.path.rsplit("/", 1)[1]: r.kind for r in fl.scan_log_tree(landing).collect()}
    assert "chip_id.log" not in kinds and kinds["detail.log"] == "log"
    attrs = {r.path: r for r in fl.path_attributes(landing).collect()}
    a = attrs[f"{UNIT}/detail.log"]
    assert (a.station, a.sn, a.raw_date, a.day_ymd) == ("ST-01", "100000000000001", "2026-02-03 06:29:16", 20260203)
    assert attrs["file:/landing/20260203/st-03/100000000000003_20260203080000/detail.log"].station == "ST-03"
    u = attrs["file:/landing/unsorted/ST-04/200000000000002_20260204/200000000000002_20260204.csv"]
    assert (u.raw_date, u.day_ymd) == ("2026-02-04", None)


def test_csv_cleaning(landing):
    rows, skipped = fl.ingest_csv(landing)
    first = rows.where(F.col("path") == f"{UNIT}/100000000000001_20260203062916.csv").orderBy("line").collect()
    assert [(r.test_name, r.value, r.value_raw) for r in first] == [
        ("rail_v", 3.3, "3.30"), ("Fixture_ID", None, "A1F0"), ("presses", 4.0, "4")]
    presses = first[2]
    assert presses.unit is None and presses.lower_limit is None and presses.upper_limit is None
    assert str(first[0].ts) == "2026-02-03 06:29:16" and first[0].operation == "FCT"
    bom = rows.where(F.col("path").endswith("062917.csv")).count()
    assert bom == 3
    latin = rows.where(F.col("path").contains("unsorted")).orderBy("line").collect()
    assert [r.value_raw for r in latin] == ["21", "Jörg"] and latin[0].sn == "200000000000002"
    quoted = rows.where(F.col("path").contains("ST-06")).collect()
    assert [r.test_name for r in quoted] == ["multi\nline"]
    assert {r.reason for r in skipped.collect()} == {"no TestName or Value header"}


def test_first_csv_per_folder(landing):
    rows, _ = fl.ingest_csv(landing)
    kept = fl.first_csv_per_folder(rows).where(F.col("folder") == UNIT).select("file").distinct().collect()
    assert [r.file for r in kept] == ["100000000000001_20260203062916.csv"]


def test_logs(landing):
    logs = fl.detail_logs(landing)
    out = fl.ingest_logs(logs).collect()
    by_format = {}
    for r in out:
        by_format.setdefault(r.format, []).append((r.test_name, r.value, r.sn))
    # The streak a, b, c: b is consumed by a, c counts.
    assert by_format["transcript"] == [("lux", 150.0, "100000000000001"), ("c", 7.0, "100000000000001")] or \
        sorted(by_format["transcript"]) == sorted([("lux", 150.0, "100000000000001"), ("c", 7.0, "100000000000001")])
    assert by_format["delimited"] == [("rail_v", 3.31, "SN0002")]
    assert sorted(by_format["text"]) == [("lux", 120.0, "SN0004"), ("rail_v", 3.2, "SN0003")]
    v = fl.extract_versions(logs).where(F.col("path") == f"{UNIT}/detail.log").collect()[0]
    assert (v.fw_version, v.bootloader_version, v.hw_version, v.touch_version) == ("1.2.3", "2.0.1", "7", "5")


def test_sidecars(landing):
    got = fl.metadata_from_sidecars(landing, fj.SIDECAR_RULES).collect()
    assert [(r.field, r.value) for r in got] == [("chip_id", "00AB12")]


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def _tgz(members):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as t:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            t.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def test_file_contents_are_not_shuffled(landing):
    for rows in (fl.ingest_csv(landing)[0], fl.ingest_logs(fl.detail_logs(landing))):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan and "Aggregate" not in plan and "Window" not in plan


def test_long_unbroken_log_line_takes_time_by_its_length(spark):
    # A made-up memory dump: were every place in it tried as the start of a name, this would take minutes.
    text = "x" * 500_000 + "\nlux 120 SN0004\n" + "a" * 500_000 + " 12 SN0005\n"
    logs = spark.createDataFrame([("file:/landing/20260203/ST-02/100000000000002_20260203070000/detail.log", text)], "path string, text string")
    began = time.monotonic()
    rows = fl.ingest_text_log(logs).select("line", "sn", "value").collect()
    assert sorted(map(tuple, rows)) == [(2, "SN0004", 120.0), (3, "SN0005", 12.0)]
    assert time.monotonic() - began < 30


def test_csv_rows_are_sent_on_in_parts(spark, monkeypatch):
    monkeypatch.setattr(fl, "CSV_ROWS_SENT", 3)
    files = [(f"file:/landing/20260203/ST-01/1/{n}_1.csv", "TestName,Value,SerialNumber\n" + "".join(f"t,{k},S{n}\n" for k in range(n))) for n in (0, 1, 2, 7)]
    rows, skipped = fl.ingest_csv(_listing(spark, [(p, t.encode()) for p, t in files] + [("file:/landing/1/5_5.csv", b"")]))
    assert sorted((r.sn, r.line, r.value) for r in rows.collect()) == [(f"S{n}", k + 1, float(k)) for n in (1, 2, 7) for k in range(n)]
    assert [tuple(r) for r in skipped.collect()] == [("file:/landing/1/5_5.csv", "no TestName or Value header")]


def test_long_files_reach_python_a_few_at_a_time(spark):
    # Made-up files of half a megabyte each.
    files = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 500_000).alias("text"))
    sizes = files.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long").collect()
    assert sum(r["n"] for r in sizes) >= 20_000_000 and max(r["n"] for r in sizes) <= 2_000_000
