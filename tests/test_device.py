from datetime import datetime

from yieldspark.operators.device import MetadataRule, extract_metadata, serial_metadata


def test_history_blocks_of_files_and_database_rows_have_metadata(spark):
    # Made-up serials and values.
    rows = spark.createDataFrame(
        [
            ("db", "S1", "Firmware", "1.3.7", None),
            ("db", "S1", "Voltage", "5", None),
            ("db", "S2", "Voltage", "5", None),
            (None, "S1", "Voltage", "5", "a/S1"),
        ],
        "source string, station string, test_name string, value_raw string, folder string",
    ).selectExpr(
        "*", "'500000000000001' AS sn", "CAST(null AS string) AS device_sn", "'A' AS operation",
        "CAST(null AS string) AS raw_date", "CAST(null AS double) AS value", "CAST(null AS timestamp_ntz) AS ts",
    )
    sidecars = spark.createDataFrame([("a/S1", "chip", "C9")], "folder string, field string, value string")
    rules = [MetadataRule("firmware", key="Firmware"), MetadataRule("chip", log_file="chip.log", regex="(.*)")]
    got = {r.block: (r.n_rows, r.metadata) for r in serial_metadata(rows, "500000000000001", rules, sidecars).collect()}
    assert got == {
        "db / S1": (2, {"firmware": "1.3.7"}),
        "db / S2": (1, {}),
        "folder:a/S1": (1, {"chip": "C9"}),
    }


def test_first_source_with_a_value_wins(spark):
    # Made-up units: each has one source less than the one before.
    schema = "unit string, folder string, versions struct<fw:string>, note string, test_name string, value_raw string, value double, ts timestamp_ntz"
    rows = []
    for n, unit in enumerate(["u0", "u1", "u2", "u3", "u4", "u5", None]):
        fw = ("V1",) if n < 1 else (" ",)
        note = "N1" if n < 2 else None
        folder = "f" if n < 4 else "other"
        rows += [
            (unit, folder, fw, note, "fw", "M1" if n < 3 else None, None, None),
            (unit, folder, (None,), None, "FW", "M2" if n < 3 else "", None, datetime(2026, 1, 5)),
            (unit, folder, (None,), None, "Fw-Log", None, 3.5 if n < 5 else None, None),
        ]
    rules = [MetadataRule("firmware", key="fw", version_column="fw", log_file="fw_log.log", regex="x", column="note"), MetadataRule("nowhere", column="no_such_column")]
    sidecars = spark.createDataFrame([("f", "firmware", "S1")], "folder string, field string, value string")
    got = extract_metadata(spark.createDataFrame(rows, schema), ["unit"], rules, sidecars).collect()
    assert {r["unit"]: (r["field"], r["value"], r["origin"]) for r in got} == {
        "u0": ("firmware", "V1", "version"),
        "u1": ("firmware", "N1", "column"),
        "u2": ("firmware", "M2", "measurement"),
        "u3": ("firmware", "S1", "sidecar"),
        "u4": ("firmware", "3.5", "log name"),
    }


def test_rows_of_a_folder_are_aggregated_before_its_logs_are_joined(spark, capsys):
    # Made-up folders and values.
    rows = spark.createDataFrame(
        [("f", "Voltage", "5"), ("f", "Current", "2"), ("g", "chip", "M1")], "folder string, test_name string, value_raw string"
    ).selectExpr("*", "CAST(null AS double) AS value", "CAST(null AS timestamp_ntz) AS ts")
    sidecars = spark.createDataFrame([("f", "chip", " C9 "), ("h", "chip", "C7")], "folder string, field string, value string")
    got = extract_metadata(rows, ["folder"], [MetadataRule("chip", log_file="chip.log", regex="(.*)")], sidecars)
    assert sorted(map(tuple, got.collect())) == [("f", "chip", "C9", "sidecar"), ("g", "chip", "M1", "log name")]
    got.explain(True)
    plan = capsys.readouterr().out.partition("== Optimized Logical Plan ==")[2]
    assert 0 < plan.index("Join ") < plan.index("Aggregate ")


def test_rows_without_a_folder_are_not_joined_with_logs(spark, capsys):
    # Made-up units and values; one unit has two folders with logs.
    rows = spark.createDataFrame(
        [("u", None, "Voltage"), ("u", "f", "Voltage"), ("u", "g", "Voltage"), ("v", None, "Voltage")], "unit string, folder string, test_name string"
    ).selectExpr("*", "'5' AS value_raw", "CAST(null AS double) AS value", "CAST(null AS timestamp_ntz) AS ts")
    sidecars = spark.createDataFrame([("f", "chip", "C9"), ("g", "chip", "C7")], "folder string, field string, value string")
    got = extract_metadata(rows, ["unit"], [MetadataRule("chip", log_file="chip.log", regex="(.*)")], sidecars)
    assert sorted(map(tuple, got.collect())) == [("u", "chip", "C7", "sidecar")]
    got.explain(True)
    plan = capsys.readouterr().out.partition("== Optimized Logical Plan ==")[2]
    assert 0 < plan.index("Join ") < plan.index("Aggregate ")
