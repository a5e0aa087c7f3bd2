"""Database searches over both branches, with filters pushed below the joins and the unpivot.

Board rows are filtered on the run's start time (or end time in the end-time profile) before
the wide tables are joined, and a test filter selects only those tests' columns before unpivoting.
Station rows are filtered on the table columns, so Parquet scans skip row groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldspark.schema import MEASUREMENT_COLUMNS, conform
from yieldspark.sources import database as db


@dataclass
class SearchFilter:
    """Optional inclusive filters; ``time_to`` is exclusive when ``time_to_exclusive`` is set."""

    serial: str | None = None
    serial_any: bool = False  # board rows: match either serial column
    station: str | None = None
    tests: list[str] | None = None
    sources: list[str] | None = None  # 'board' and names of station tables; None searches all
    time_from: str | None = None
    time_to: str | None = None
    time_to_exclusive: bool = False
    min_value: float | None = None
    max_value: float | None = None
    profile: str = "default"  # runs count at their start time; in 'end' at their end time
    limit: int | None = None


def _time_filter(col: Column, f: SearchFilter) -> Column | None:
    conds = []
    if f.time_from is not None:
        conds.append(col >= F.lit(f.time_from).cast("timestamp_ntz"))
    if f.time_to is not None:
        to = F.lit(f.time_to).cast("timestamp_ntz")
        conds.append(col < to if f.time_to_exclusive else col <= to)
    if not conds:
        return None
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def search_board(spark: SparkSession, tables_dir: str, f: SearchFilter) -> DataFrame | None:
    board = db.load_board_tables(spark, tables_dir) if f.sources is None or db.BOARD_SOURCE in f.sources else None
    if board is None:
        return None
    time_col = F.col("start_test") if f.profile == "default" else F.col("end_test")
    run_filter = _time_filter(time_col, f)
    error_codes = (
        db.read_table(spark, tables_dir, "error_codes")
        if db.table_exists(spark, tables_dir, "error_codes") else None
    )
    joined = db.join_run_tables(board, run_filter, f.tests, f.profile != "default")
    if f.serial is not None:
        cond = F.col("sn") == f.serial
        if f.serial_any:
            cond = cond | (F.col("device_sn") == f.serial)
        joined = joined.where(cond)
    if f.station is not None:
        joined = joined.where(F.col("station") == f.station)
    if f.limit is not None:
        # The cap applies to wide rows, newest first, before the test and value filters.
        joined = joined.orderBy(F.desc_nulls_last("run_time"), F.desc("run_key")).limit(f.limit)
    long = db.unpivot_runs(joined, db.test_columns(board.children), error_codes, f.tests)
    if f.tests is not None:
        long = long.where(F.col("test_name").isin(f.tests))
    if f.min_value is not None:
        long = long.where(F.col("value") >= f.min_value)
    if f.max_value is not None:
        long = long.where((F.col("value") <= f.max_value) | (F.col("value").isNull() & F.col("value_raw").isNotNull()))
    return conform(long)


def search_station(spark: SparkSession, tables_dir: str, f: SearchFilter) -> DataFrame | None:
    if f.profile != "default":
        return None  # the end-time profile searches board runs only
    tables = {n: t for n, t in db.load_station_tables(spark, tables_dir).items() if f.sources is None or n in f.sources}
    filtered = {}
    for name, t in tables.items():
        cond = _time_filter(F.col("start_datetime"), f)
        if f.serial is not None:
            cond = (F.col("serial_number") == f.serial) if cond is None else cond & (F.col("serial_number") == f.serial)
        if f.tests is not None:
            c = F.col("test_name").isin(f.tests)
            cond = c if cond is None else cond & c
        filtered[name] = t.where(cond) if cond is not None else t
    stacked = db.union_station_tables(filtered)
    if stacked is None:
        return None
    m = db.join_station_tables(stacked, db.read_table(spark, tables_dir, "testers"))
    if f.station is not None:
        m = m.where(F.col("station") == f.station)
    if f.min_value is not None:
        m = m.where(F.col("value") >= f.min_value)
    if f.max_value is not None:
        m = m.where(F.col("value") <= f.max_value)
    if f.limit is not None:
        m = m.orderBy(F.desc_nulls_last("ts")).limit(f.limit)
    return conform(m)


def search(spark: SparkSession, tables_dir: str, f: SearchFilter) -> DataFrame:
    """Board rows, then station rows, passing every given filter (repeats kept). Sources that do not exist are an error."""
    parts = [p for p in (search_board(spark, tables_dir, f), search_station(spark, tables_dir, f)) if p is not None]
    if not parts:
        raise ValueError(f"no test database tables for sources {f.sources} under {tables_dir}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*MEASUREMENT_COLUMNS)
