"""Database loads with filters equal the full load filtered afterwards."""

from pyspark.sql import functions as F

from yieldspark.plans import database_jobs as dbj
from yieldspark.plans.file_jobs import load_measurements


def rows(df):
    return sorted(map(repr, df.collect()))


def test_selection_equals_filtered_load(spark, sf0001):
    tests = ("vbat_voltage", "lux", "provision_result", "no_such_test")
    full = dbj.measurements(spark, sf0001).where(F.col("source").isin("board", "final_results") & F.col("test_name").isin(*tests))
    # Board rows without a start time show the server's time instead, and have no place in a range of days.
    started = spark.read.parquet(f"{sf0001}/test_runs.parquet").where("start_test is not null").select(F.date_format("start_test", "yyyy-MM-dd HH:mm:ss").alias("raw_date")).distinct()
    want = full.where("source <> 'board'").unionByName(full.where("source = 'board'").join(started, "raw_date", "left_semi"))
    want = want.where("ts >= timestamp_ntz'2026-02-01 00:00:00' and ts < timestamp_ntz'2026-03-01 00:00:00'")
    got = dbj.load_db_selection(spark, sf0001)
    assert rows(got) == rows(want) and got.count() > 0
    same = load_measurements(spark, sf0001, "database", 20260201, 20260228, list(tests))
    assert rows(same.where("source <> 'rf_results'")) == rows(got)


def test_runs_count_at_their_end(spark, sf0001):
    times = spark.read.parquet(f"{sf0001}/test_runs.parquet").select("run_key", F.coalesce("end_test", "start_test", "db_server_time").alias("at"))
    start, end = dbj.unpivot_runs(spark, sf0001), dbj.load_by_end_time(spark, sf0001)
    assert start.columns == end.columns
    others = [c for c in end.columns if c not in ("ts", "raw_date")]
    assert rows(start.select(others)) == rows(end.select(others))
    assert end.join(times, "run_key").where("not ts <=> at or raw_date <> date_format(at, 'yyyy-MM-dd HH:mm:ss')").count() == 0
