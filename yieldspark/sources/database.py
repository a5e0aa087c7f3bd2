"""The test database as measurements.

Two branches feed the measurement table:

* the **board** branch: one ``test_runs`` row per board run, joined to its device, tester and three
  wide child tables (in-circuit, functional, provisioning) holding one column per test, then
  unpivoted to one row per run and test column, null cells included;
* the **station** branch: long per-station tables (final assembly, RF box) with one row per
  measurement, stacked and given station names from the tester table.

Test columns are discovered from the child tables' schemas, so new tests need no code change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yieldspark.functions.names import strip_ws
from yieldspark.functions.numbers import as_number, is_finite, truncate
from yieldspark.functions.times import format_time
from yieldspark.schema import conform
from yieldspark.sources.tables import (
    BOARD_CHILD_TABLES,
    STATION_TABLES,
    read_table,
    table_exists,
)

# Columns of a child table that are not tests: its own key (first column), the run it belongs to
# and the database server's insert time.
CHILD_NON_TEST = ("run_key", "db_server_time")
PROVISIONING = "provisioning_results"
BOARD_SOURCE = "board"
UNKNOWN_CODE = "Unknown provisioning error code: "


@dataclass
class TestColumn:
    table_name: str
    column_name: str
    position: int
    data_type: str


@dataclass
class BoardTables:
    runs: DataFrame
    devices: DataFrame
    testers: DataFrame
    children: dict[str, DataFrame]


def child_key(child: DataFrame) -> str:
    """A child table's own key: its first column."""
    return child.columns[0]


def test_columns(children: dict[str, DataFrame]) -> list[TestColumn]:
    """Test columns of each child table in stored order (from the schema, no data is read)."""
    out: list[TestColumn] = []
    for table_name, df in children.items():
        key = child_key(df)
        pos = 0
        for field in df.schema.fields:
            if field.name == key or field.name in CHILD_NON_TEST:
                continue
            pos += 1
            out.append(TestColumn(table_name, field.name, pos, field.dataType.simpleString()))
    return out


def read_test_db(spark: SparkSession, children: dict[str, DataFrame]) -> DataFrame:
    """Discovered test columns: one row per (child table, test column)."""
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("data_type", T.StringType()),
        ]
    )
    rows = [(c.table_name, c.column_name, c.position, c.data_type) for c in test_columns(children)]
    return spark.createDataFrame(rows, schema)


def load_board_tables(spark: SparkSession, tables_dir: str) -> BoardTables | None:
    """The board branch's tables; None when the run or device table is missing."""
    if not (table_exists(spark, tables_dir, "test_runs") and table_exists(spark, tables_dir, "devices")):
        return None
    children = {
        name: read_table(spark, tables_dir, name)
        for name in BOARD_CHILD_TABLES
        if table_exists(spark, tables_dir, name)
    }
    return BoardTables(
        runs=read_table(spark, tables_dir, "test_runs"),
        devices=read_table(spark, tables_dir, "devices"),
        testers=read_table(spark, tables_dir, "testers"),
        children=children,
    )


def load_station_tables(
    spark: SparkSession, tables_dir: str, names: list[str] | None = None
) -> dict[str, DataFrame]:
    """The long per-station tables that exist, by name."""
    return {
        name: read_table(spark, tables_dir, name)
        for name in (names or STATION_TABLES)
        if table_exists(spark, tables_dir, name)
    }


def _cell(table: str, column: str) -> str:
    return f"{table}__{column}"


def join_run_tables(
    board: BoardTables,
    run_filter: Column | None = None,
    tests: list[str] | None = None,
    by_end: bool = False,
) -> DataFrame:
    """Board runs joined to device, tester and child rows.

    A run counts at the time it started or, with ``by_end``, at the time it ended, if known.

    Runs without a device row are dropped; a child table without a matching row gives one null
    side, several matching rows multiply the run. ``run_filter`` (on ``test_runs`` columns) and
    ``tests`` (test column names) are applied before the joins, so filters reach the scans and
    only the needed child columns are read.
    """
    runs = board.runs
    if run_filter is not None:
        runs = runs.where(run_filter)
    devices = board.devices.select("device_id", "device_sn_man", "device_sn")
    joined = runs.select(
        "run_key", "device_id", "tester_id",
        (F.coalesce("end_test", "start_test") if by_end else F.col("start_test")).alias("run_time"), F.col("db_server_time").alias("server_time"),
    ).join(devices, "device_id", "inner")
    cells: list[str] = []
    for table_name, child in board.children.items():
        key = child_key(child)
        cols = [
            c for c in test_columns({table_name: child})
            if tests is None or c.column_name in tests
        ]
        side = child.select(
            "run_key",
            F.col(key),
            *[F.col(c.column_name).alias(_cell(table_name, c.column_name)) for c in cols],
        )
        joined = joined.join(side, "run_key", "left")
        cells += [_cell(table_name, c.column_name) for c in cols]
    testers = board.testers.select("tester_id", F.col("description").alias("station"))
    joined = joined.join(testers, "tester_id", "left")
    keys = []
    for name in ("ict_id", "func_id", "prov_id"):
        keys.append(F.col(name) if name in joined.columns else F.lit(None).cast("bigint").alias(name))
    return joined.select(
        "run_key",
        *keys,
        F.col("device_sn_man").alias("sn"),
        "device_sn",
        "station",
        "run_time",
        "server_time",
        *cells,
    )


def provisioning_error(cell: Column, numeric: bool) -> tuple[Column, Column]:
    """(code, marker) of a provisioning cell.

    No error (null): a null cell, blank text, 'NULL' or 'NONE', or a finite number truncating to 0.
    A finite non-zero number gives its truncated integer code; anything else is an unknown code
    shown as 'n/a'.
    """
    num = cell.cast("double") if numeric else as_number(cell)
    trunc = truncate(num)
    code_text = F.when(
        F.abs(trunc) < F.lit(9.0e18), trunc.cast("bigint").cast("string")
    ).otherwise(F.format_string("%.0f", trunc))
    if numeric:
        no_error = cell.isNull() | (is_finite(num) & (trunc == 0))
    else:
        t = strip_ws(cell)
        no_error = (
            cell.isNull()
            | (t == "")
            | F.upper(t).isin("NULL", "NONE")
            | (is_finite(num) & (trunc == 0))
        )
    code = F.when(no_error, F.lit(None).cast("string")).when(is_finite(num), code_text).otherwise(F.lit("n/a"))
    return code, no_error


def describe_codes(df: DataFrame, code_col: str, error_codes: DataFrame, out: str = "error_desc") -> DataFrame:
    """Attach the description of an error code column; unknown codes get an explicit fallback."""
    codes = error_codes.select(F.col("code").alias("__code"), F.col("description").alias("__desc"))
    joined = df.join(codes, F.col(code_col) == F.col("__code"), "left")
    desc = F.when(F.col(code_col).isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.col("__desc"), F.concat(F.lit(UNKNOWN_CODE), F.col(code_col)))
    )
    return joined.withColumn(out, desc).drop("__code", "__desc")


def unpivot_runs(
    joined: DataFrame,
    columns: list[TestColumn],
    error_codes: DataFrame | None,
    tests: list[str] | None = None,
) -> DataFrame:
    """One measurement row per joined run row and per test column, null cells included.

    String cells keep their text in ``value_raw`` and are parsed leniently into ``value``; numeric
    cells become ``value``. Provisioning cells also get their error description.
    """
    structs = []
    for c in columns:
        if tests is not None and c.column_name not in tests:
            continue
        cell = F.col(_cell(c.table_name, c.column_name))
        numeric = c.data_type != "string"
        if numeric:
            v = cell.cast("double")
            value = F.when(~F.isnan(v), v)
            raw = F.lit(None).cast("string")
        else:
            value = as_number(cell)
            raw = cell.cast("string")
        if c.table_name == PROVISIONING:
            code, _ = provisioning_error(cell, numeric)
        else:
            code = F.lit(None).cast("string")
        structs.append(
            F.struct(
                F.lit(c.table_name).alias("origin"),
                F.lit(c.column_name).alias("test_name"),
                raw.alias("value_raw"),
                value.alias("value"),
                code.alias("err_code"),
            )
        )
    ts = F.coalesce(F.col("run_time"), F.col("server_time"))
    if not structs:
        # No test columns at all: one placeholder row per run carrying the run key.
        structs = [F.struct(
            F.lit(None).cast("string").alias("origin"), F.lit("_run").alias("test_name"),
            F.col("run_key").cast("string").alias("value_raw"), F.lit(None).cast("double").alias("value"),
            F.lit(None).cast("string").alias("err_code"),
        )]
    long = joined.select(
        "run_key", "ict_id", "func_id", "prov_id", "sn", "device_sn", "station", "run_time",
        ts.alias("ts"), F.inline(F.array(*structs)),
    )
    if error_codes is not None:
        long = describe_codes(long, "err_code", error_codes)
    else:
        long = long.withColumn("error_desc", F.lit(None).cast("string"))
    return long.select(
        "run_key", "ict_id", "func_id", "prov_id",
        F.lit(BOARD_SOURCE).alias("source"),
        "origin", "sn", "device_sn", "station",
        F.lit(None).cast("string").alias("operation"),
        "test_name", "value_raw", "value",
        F.lit(None).cast("string").alias("unit"),
        "ts",
        format_time("ts").alias("raw_date"),
        F.lit(None).cast("string").alias("file"),
        F.lit(None).cast("double").alias("lower_limit"),
        F.lit(None).cast("double").alias("upper_limit"),
        "error_desc",
        "run_time",
    )


def union_station_tables(tables: dict[str, DataFrame]) -> DataFrame | None:
    """All rows of the long station tables (a bag), tagged with their table name."""
    out = None
    for name, df in tables.items():
        tagged = df.select(F.lit(name).alias("source_table"), *df.columns)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def join_station_tables(stacked: DataFrame, testers: DataFrame) -> DataFrame:
    """Long station rows as measurement rows, station named by the tester table."""
    t = testers.select(F.col("tester_id").alias("__tid"), F.col("description").alias("__desc"))
    j = stacked.join(t, stacked["tester_id"] == t["__tid"], "left")
    value_raw = F.when(F.col("value") != "", F.col("value"))
    return j.select(
        F.col("source_table").alias("source"),
        F.lit(None).cast("string").alias("origin"),
        F.col("serial_number").alias("sn"),
        F.lit(None).cast("string").alias("device_sn"),
        F.coalesce(F.col("__desc"), F.col("operation")).alias("station"),
        "operation",
        "test_name",
        value_raw.alias("value_raw"),
        as_number(value_raw).alias("value"),
        F.col("units").alias("unit"),
        F.col("start_datetime").alias("ts"),
        format_time("start_datetime").alias("raw_date"),
        F.col("vendor_code").alias("file"),
        as_number("lower_limit").alias("lower_limit"),
        as_number("upper_limit").alias("upper_limit"),
        F.lit(None).cast("string").alias("error_desc"),
    )


def board_measurements(
    spark: SparkSession,
    tables_dir: str,
    run_filter: Column | None = None,
    tests: list[str] | None = None,
    by_end: bool = False,
) -> DataFrame | None:
    """The unpivoted board branch, or None without run and device tables."""
    board = load_board_tables(spark, tables_dir)
    if board is None:
        return None
    error_codes = (
        read_table(spark, tables_dir, "error_codes")
        if table_exists(spark, tables_dir, "error_codes") else None
    )
    joined = join_run_tables(board, run_filter, tests, by_end)
    return unpivot_runs(joined, test_columns(board.children), error_codes, tests)


def station_measurements(
    spark: SparkSession, tables_dir: str, names: list[str] | None = None
) -> DataFrame | None:
    """The station branch as measurement rows, or None without station tables."""
    tables = load_station_tables(spark, tables_dir, names)
    stacked = union_station_tables(tables)
    if stacked is None:
        return None
    testers = read_table(spark, tables_dir, "testers")
    return join_station_tables(stacked, testers)


def database_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole database as one measurement table: board rows, then station rows."""
    parts = []
    board = board_measurements(spark, tables_dir)
    if board is not None:
        parts.append(conform(board))
    station = station_measurements(spark, tables_dir)
    if station is not None:
        parts.append(conform(station))
    if not parts:
        raise ValueError(f"no test database tables under {tables_dir}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) for the stacked station tables: every row, tagged by table.
STATION_ROWS_SQL = """
SELECT 'final_results' AS source_table, serial_number, operation, tester_id, test_name, measurement_name,
       value, units, lower_limit, upper_limit, start_datetime, vendor_code
FROM final_results
UNION ALL
SELECT 'rf_results' AS source_table, serial_number, operation, tester_id, test_name, measurement_name,
       value, units, lower_limit, upper_limit, start_datetime, vendor_code
FROM rf_results
"""

# Reference SQL (DuckDB dialect) for board runs joined to devices and the three child tables.
BOARD_RUN_ROWS_SQL = """
SELECT r.run_key, i.ict_id, f.func_id, p.prov_id, d.device_sn_man AS sn, d.device_sn, t.description AS station,
       r.start_test AS run_time, r.db_server_time AS server_time
FROM test_runs r
JOIN devices d ON d.device_id = r.device_id
LEFT JOIN testers t ON t.tester_id = r.tester_id
LEFT JOIN ict_results i ON i.run_key = r.run_key
LEFT JOIN functional_results f ON f.run_key = r.run_key
LEFT JOIN provisioning_results p ON p.run_key = r.run_key
"""
