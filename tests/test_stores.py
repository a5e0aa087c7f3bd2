"""Stored runs, override sets and incrementally loaded days when they are written again."""

import pytest
from pyspark.sql import functions as F

from yieldspark.plans import overrides, runs
from yieldspark.schema import MEASUREMENT_SCHEMA
from yieldspark.session import configure, read_stored
from yieldspark.streaming import incremental


def measurements(spark, rows):
    """Made-up measurements: (run_id, test_name), all else null."""
    named = spark.createDataFrame(rows, "run_id string, test_name string")
    others = [F.lit(None).cast(t).alias(n) for n, t in MEASUREMENT_SCHEMA if n != "test_name"]
    return named.select("*", *others)


def stored_rows(spark, store):
    return sorted((r["run_id"], r["test_name"]) for r in runs.read_runs(spark, store).collect())


def test_each_task_stores_its_own_rows_of_a_run(spark, tmp_path):
    store = str(tmp_path / "runs")
    rows = measurements(spark, [("r1", str(i)) for i in range(40)]).repartition(4)
    runs.save_runs(rows.withColumn("file", F.spark_partition_id().cast("string")), store, ["r1"])
    stored = spark.read.parquet(store).where("not placeholder")
    files = stored.groupBy("_metadata.file_path").agg(F.count_distinct("file").alias("tasks")).collect()
    assert [f["tasks"] for f in files] == [1] * 4


def test_tasks_read_little_of_a_large_table(spark, tmp_path):
    configure(spark)
    spark.range(12_000_000).select(F.rand(1).alias("x")).coalesce(1).write.parquet(str(tmp_path / "numbers"))
    size = sum(f.stat().st_size for f in (tmp_path / "numbers").glob("*.parquet"))
    assert spark.read.parquet(str(tmp_path / "numbers")).rdd.getNumPartitions() >= size / 2**23


def test_run_written_again_replaces_only_itself_even_without_rows(spark, tmp_path):
    store = str(tmp_path / "runs")
    runs.save_runs(measurements(spark, [("r1", "a"), ("r1", "b"), ("r2", "c")]), store, ["r1", "r2"])
    assert stored_rows(spark, store) == [("r1", "a"), ("r1", "b"), ("r2", "c")]
    runs.save_runs(measurements(spark, []), store, ["r1"])
    assert stored_rows(spark, store) == [("r2", "c")]


def test_last_override_removed_leaves_an_empty_set(spark, tmp_path):
    store = str(tmp_path / "overrides")
    overrides.apply_edits(spark, store, "r1", [("set", "lux", 1.0, 2.0)])
    overrides.apply_edits(spark, store, "r2", [("set", "rssi", 3.0, 4.0)])
    overrides.apply_edits(spark, store, "r1", [("remove", "lux")])
    assert overrides.read_overrides(spark, store, "r1").count() == 0
    assert [tuple(r) for r in overrides.read_overrides(spark, store, "r2").collect()] == [("rssi", 3.0, 4.0)]


def test_only_a_missing_table_reads_as_empty(spark, tmp_path):
    assert read_stored(spark, str(tmp_path / "none"), "a long").count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_stored(spark, str(tmp_path / "broken"), "a long").collect()


def test_archive_members_belong_to_the_day_of_their_archive(spark):
    groups = [
        ["file:/land/20260203/u1/result.csv"],
        ["file:/land/late.zip", "file:/land/late.zip/20260203/u1/result.csv", "file:/land/late.zip/u2/detail.log"],
        ["file:/land/20260204_x.tar.gz", "file:/land/20260204_x.tar.gz/20260203/u1/detail.log"],
        ["file:/land/u1/result.csv", "file:/land/u1/detail.log"],
    ]
    rows = spark.createDataFrame([(p,) for g in groups for p in g], "path string").select("path", incremental.day_key().alias("day"))
    days = {r["path"]: r["day"] for r in rows.collect()}
    keys = [{days[p] for p in g} for g in groups]
    assert all(len(k) == 1 for k in keys)
    dated, late, packed, loose = [k.pop() for k in keys]
    assert (dated, packed) == ("20260203", "20260204")
    assert late.startswith("undated-") and loose.startswith("undated-")


def test_lost_file_run_is_loaded_again_and_stored(spark, tmp_path):
    store = str(tmp_path / "runs")
    rows = measurements(spark, [("f1", "a"), ("f1", "b"), ("r1", "c")])
    runs.save_runs(rows, store, ["f1", "r1"])
    catalog = spark.createDataFrame(
        [("f1", "files", "land", 1, 2), ("f2", "files", "land", 3, 4), ("r1", "db", None, None, None), ("r2", "db", None, None, None)],
        "run_id string, data_source string, path string, date_from int, date_to int",
    )
    asked = []

    def load(*source):
        asked.append(source)
        return measurements(spark, [("", "again"), ("", "again")]).drop("run_id")

    for second in ("source", "snapshot"):
        found, origins = runs.reload_runs(spark, store, catalog, load)
        assert {r["run_id"]: r["loaded_from"] for r in origins.collect()} == {"f1": "snapshot", "f2": second, "r1": "snapshot", "r2": "none"}
        assert sorted((r["run_id"], r["test_name"]) for r in found.collect()) == [("f1", "a"), ("f1", "b"), ("f2", "again"), ("f2", "again"), ("r1", "c")]
    assert asked == [("land", 3, 4)]


def test_merge_reports_what_it_skipped(spark, tmp_path):
    store, reports = str(tmp_path / "runs"), str(tmp_path / "reports")
    runs.save_runs(measurements(spark, [("r1", "a"), ("r1", "b"), ("r2", "c"), ("r4", "d")]), store, ["r1", "r2", "r3", "r4"])
    catalog = spark.createDataFrame(
        [("r1", "success"), ("r2", "failed"), ("r3", "success"), ("r4", "success")], "run_id string, status string"
    ).selectExpr("*", "timestamp_ntz'2026-01-05 00:00:00' AS created_at", "'db' AS data_source", "'default' AS db_profile", "'db:all' AS path")
    merged, report = runs.merge_runs(spark, store, catalog, ["r3", "r1", "r9", "r2"], reports)
    want = [(1, "r3", False, 0, "empty"), (2, "r1", True, 2, None), (3, "r9", False, 0, "missing"), (4, "r2", False, 0, "unfinished")]
    assert sorted(map(tuple, report.collect())) == want
    assert sorted(map(tuple, spark.read.option("recursiveFileLookup", "true").parquet(reports).collect())) == want
    assert sorted((r["run_id"], r["run_pos"], r["test_name"]) for r in merged.collect()) == [("r1", 2, "a"), ("r1", 2, "b")]
    with pytest.raises(runs.RunError, match="r9"):
        runs.merge_runs(spark, store, catalog, ["r9", "r3"], reports)


def test_runs_without_measurements_are_not_summarised(spark):
    catalog = spark.createDataFrame([("r1",), ("r2",)], "run_id string")
    with pytest.raises(runs.RunError, match="r2"):
        runs.run_summaries(measurements(spark, [("r1", "a")]), catalog, None, None)
