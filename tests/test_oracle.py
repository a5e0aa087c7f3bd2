"""Queries compared with reference SQL run by DuckDB over the same Parquet tables (sf0.01)."""

import math
import os

import duckdb
import pytest

from yieldspark.plans import database_jobs, file_jobs
from yieldspark.sources import database, files

TABLES = ["test_runs", "devices", "testers", "ict_results", "functional_results", "provisioning_results",
          "final_results", "rf_results", "spec_catalog", "tester_limits", "error_codes", "station_files"]


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    return c


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _same(spark_df, con, sql):
    cols = spark_df.columns
    a = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=repr)
    rel = con.sql(sql)
    assert [c for c in rel.columns] == cols
    b = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert a == b


def test_union_station_tables(spark, sf001, con):
    _same(database_jobs.union_station_tables(spark, sf001), con, database.STATION_ROWS_SQL)


def test_join_run_tables(spark, sf001, con):
    _same(database_jobs.join_run_tables(spark, sf001), con, database.BOARD_RUN_ROWS_SQL)


def test_latest_runs(spark, sf001, con):
    _same(database_jobs.latest_runs(spark, sf001), con, database_jobs.LATEST_RUNS_SQL)


def test_analysable_tests(spark, sf001, con):
    _same(database_jobs.analysable_tests(spark, sf001), con, database_jobs.ANALYSABLE_TESTS_SQL)


def test_scan_log_tree(spark, sf001, con):
    _same(file_jobs.scan_log_tree(spark, sf001), con, files.LOG_TREE_FILES_SQL)
