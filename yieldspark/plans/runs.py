"""Runs: stored measurement snapshots, their summaries, and analyses within and across runs.

A run is one load of a source. Its measurements are stored without verdicts in a table
partitioned by ``run_id`` so that new limits never need a re-read of the sources; writing a run
replaces only its own partition, and reading a run prunes to its partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldspark.operators import kpi
from yieldspark.operators import limits as lim
from yieldspark.operators import status as st
from yieldspark.operators.metadata import match_serial
from yieldspark.operators.sizing import broadcast_if_small
from yieldspark.schema import MEASUREMENT_COLUMNS, MEASUREMENT_SCHEMA, RUN_ATTRIBUTES, UNIT_KEY
from yieldspark.session import read_stored, store_dir

# Each stored run has one placeholder row, so that a run without measurements replaces its older rows too.
SNAPSHOT_SCHEMA = ", ".join(f"{n} {t}" for n, t in MEASUREMENT_SCHEMA) + ", placeholder boolean, run_id string"
CATALOG_SCHEMA = "run_id string, created_at timestamp_ntz, data_source string, db_profile string, path string"
MERGED_TEST_DEFAULT = 50
PREVIEW_ROWS = 1000


class RunError(ValueError):
    """A run or selection that cannot be analysed."""


def snapshot_store(spark: SparkSession) -> str:
    return store_dir(spark, "snapshots")


def summary_store(spark: SparkSession) -> str:
    return store_dir(spark, "summaries")


def save_runs(measurements: DataFrame, store: str, run_ids: list[str]) -> None:
    """Write the rows of the given runs (column ``run_id``) into their partitions, replacing only those runs.

    A run without rows is stored as empty. Each task writes the rows it has, so no row is shuffled to be stored.
    """
    spark = measurements.sparkSession
    rows = measurements.where(F.col("run_id").isin(run_ids)).select(*MEASUREMENT_COLUMNS, F.lit(False).alias("placeholder"), "run_id")
    placeholders = spark.createDataFrame([(r, True) for r in run_ids], "run_id string, placeholder boolean").coalesce(1)
    (
        rows.unionByName(placeholders, allowMissingColumns=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(store)
    )


def read_runs(spark: SparkSession, store: str, run_ids: list[str] | None = None) -> DataFrame:
    """Stored rows of the given runs (all runs when None); a run never written reads as empty."""
    df = read_stored(spark, store, SNAPSHOT_SCHEMA).where(~F.coalesce("placeholder", F.lit(False))).drop("placeholder")
    if run_ids is not None:
        df = df.where(F.col("run_id").isin(run_ids))
    return df


def snapshot_counts(rows: DataFrame) -> DataFrame:
    """Rows and units per run."""
    return rows.groupBy("run_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.struct(*UNIT_KEY)).alias("n_units"),
    )


def reload_runs(
    spark: SparkSession, store: str, catalog: DataFrame, load: Callable[[str, int | None, int | None], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Open stored runs again: (rows with run_id, where each run came from).

    ``catalog`` has run_id, data_source, path, date_from and date_to. A file run that has lost its snapshot is loaded again
    from its path and days by ``load`` and stored as a new snapshot; a database run without one stays empty, as its login is
    not stored. loaded_from is 'snapshot', 'source' or 'none'.
    """
    stored = {r["run_id"] for r in read_stored(spark, store, SNAPSHOT_SCHEMA).where("placeholder").select("run_id").collect()}
    origins = []
    for run in catalog.collect():
        origin = "snapshot" if run["run_id"] in stored else "source" if run["data_source"] == "files" else "none"
        if origin == "source":
            rows = load(run["path"], run["date_from"], run["date_to"])
            save_runs(rows.withColumn("run_id", F.lit(run["run_id"])), store, [run["run_id"]])
        origins.append((run["run_id"], origin))
    return read_runs(spark, store, [r for r, _ in origins]), spark.createDataFrame(origins, "run_id string, loaded_from string")


def requested(spark: SparkSession, run_ids: list[str]) -> DataFrame:
    """The request as a table: (run_id, run_pos) in request order, first mention kept."""
    order = list(dict.fromkeys(run_ids))
    return spark.createDataFrame([(r, i + 1) for i, r in enumerate(order)], "run_id string, run_pos int")


def merge_runs(
    spark: SparkSession, store: str, catalog: DataFrame, run_ids: list[str], reports: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Stack the requested runs' rows with their attributes and request position: (rows, report).

    The report tells for each requested run whether it went in, with how many rows, or why not: 'missing' from the
    catalog, 'unfinished' (the catalog has a status other than 'success') or 'empty'. It is also stored in a new folder under
    ``reports``, if given. A merge that skips every run raises ``RunError``.
    """
    req = requested(spark, run_ids)
    status = F.col("status") if "status" in catalog.columns else F.lit("success")
    known = catalog.select("run_id", F.coalesce(status, F.lit("")).alias("state"))
    counts = read_runs(spark, store, run_ids).groupBy("run_id").agg(F.count("*").alias("found"))
    reason = (
        F.when(F.col("state").isNull(), "missing").when(F.col("state") != "success", "unfinished").when(F.col("found").isNull(), "empty")
    )
    merged = reason.isNull()
    report = req.join(known, "run_id", "left").join(counts, "run_id", "left").select(
        "run_pos", "run_id", merged.alias("merged"), F.when(merged, F.col("found")).otherwise(0).cast("bigint").alias("n_rows"), reason.alias("reason")
    )
    # One row for each requested run: computed once, for the check, the merge and the report.
    report = spark.createDataFrame(report.toArrow(), report.schema)
    if reports:
        report.coalesce(1).write.parquet(f"{reports}/{uuid.uuid4().hex}")
    taken = [r["run_id"] for r in report.where("merged").collect()]
    if not taken:
        raise RunError(f"none of the runs {', '.join(run_ids)} can be merged")
    attributes = F.broadcast(catalog.join(req, "run_id").where(F.col("run_id").isin(taken)))
    rows = read_runs(spark, store, taken).join(attributes, "run_id")
    return rows.select("run_id", "run_pos", *RUN_ATTRIBUTES[1:], *MEASUREMENT_COLUMNS), report


def select_merged(merged: DataFrame, tests: list[str] | None, stations: list[str] | None) -> DataFrame:
    """Rows of requested tests and stations that exist in the merged runs.

    No requested test present raises ``RunError``. Stations requested but none present select
    nothing. Without a test list the first ``MERGED_TEST_DEFAULT`` tests by name are taken and
    ``truncated`` says whether more exist.
    """
    if tests:
        kept_tests = merged.select("test_name").where(F.col("test_name").isin(tests)).distinct()
        if kept_tests.isEmpty():
            raise RunError("none of the requested tests exists in the selected runs")
        truncated = F.lit(False)
        rows = merged.where(F.col("test_name").isin(tests))
    else:
        names = merged.select("test_name").where(F.col("test_name").isNotNull()).distinct()
        first = names.orderBy("test_name").limit(MERGED_TEST_DEFAULT + 1)
        n = first.agg(F.count("*")).scalar()
        # At most MERGED_TEST_DEFAULT + 1 rows by construction.
        keep = F.broadcast(first.orderBy("test_name").limit(MERGED_TEST_DEFAULT))
        rows = merged.join(keep, "test_name", "left_semi")
        truncated = n > MERGED_TEST_DEFAULT
    if stations:
        rows = rows.where(F.col("station").isin(stations))
    else:
        rows = rows.where(F.col("station").isNotNull())
    return rows.withColumn("truncated", truncated)


def judge_selection(
    selection: DataFrame,
    tests: list[str],
    spec_entries: DataFrame,
    tester_table: DataFrame | None,
    overrides: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Judge a selection with tester limits first, then its selection limits (with overrides).

    Returns (judged rows, limits in force per test).
    """
    spec = lim.spec_limits(selection.select("test_name").distinct(), spec_entries)
    limits = lim.selection_limits(selection, tests, spec)
    if overrides is not None:
        limits = lim.apply_limit_overrides(limits, overrides)
    judged = st.evaluate_with_limits(selection, limits, tester_table, "selection")
    return judged, limits


def selection_kpis(judged: DataFrame, unit_key: list[str]) -> DataFrame:
    """One row: unit counts, yield, band and the top-10 failing tests."""
    units = kpi.unit_status(judged, unit_key)
    y = kpi.yield_kpi(units)
    top = kpi.top_failures_array(judged, 10).select("top_failures").scalar()
    empty = F.array().cast("array<struct<test_name:string,nok_rows:bigint>>")
    return y.select(
        "total_units", "ok_units", "nok_units", "yield_pct", "band",
        F.coalesce(top, empty).alias("top_failures"),
    )


def merged_analysis(
    merged: DataFrame, tests: list[str], stations: list[str] | None, spec_entries: DataFrame,
    tester_table: DataFrame | None,
) -> DataFrame:
    """Pooled analysis of several runs: limits over the pooled selection, units keyed with the run."""
    selection = merged.where(F.col("test_name").isin(tests))
    selection = selection.where(F.col("station").isin(stations)) if stations else selection.where(F.col("station").isNotNull())
    judged, _ = judge_selection(selection, tests, spec_entries, tester_table)
    base = selection_kpis(judged, ["run_id"] + UNIT_KEY)
    by_station = kpi.failure_counts(judged, "station").agg(
        F.map_from_entries(F.collect_list(F.struct("station", "nok_rows"))).alias("m")
    ).select("m").scalar()
    return base.withColumn(
        "nok_by_station", F.coalesce(by_station, F.create_map().cast("map<string,bigint>"))
    )


def run_summaries(
    rows: DataFrame, catalog: DataFrame, spec_entries: DataFrame, tester_table: DataFrame | None,
    metadata: DataFrame | None = None,
) -> DataFrame:
    """One summary row per run: yield, tests, stations, top failures and metadata.

    A run of the catalog without measurements raises ``RunError``.
    """
    empty = catalog.select("run_id").join(rows.select("run_id").distinct(), "run_id", "left_anti").collect()
    if empty:
        raise RunError(f"no measurements in {', '.join(sorted(r['run_id'] for r in empty))}")
    judged = st.evaluate_status(rows, spec_entries, tester_table)
    units = kpi.unit_status(judged, ["run_id"] + UNIT_KEY)
    y = kpi.yield_kpi(units, ["run_id"])
    lists = rows.groupBy("run_id").agg(
        F.array_sort(F.collect_set("test_name")).alias("tests"),
        F.array_sort(F.collect_set("station")).alias("stations"),
    )
    top = kpi.top_failures_array(judged, 10, ["run_id"])
    empty_top = F.array().cast("array<struct<test_name:string,nok_rows:bigint>>")
    out = y.join(lists, "run_id").join(top, "run_id", "left").join(catalog.select("run_id", "created_at"), "run_id", "left")
    if metadata is not None:
        out = out.join(metadata, "run_id", "left")
    else:
        out = out.withColumn("metadata", F.lit(None).cast("map<string,string>"))
    return out.select(
        "run_id", "created_at", F.lit("success").alias("status"),
        "total_units", "ok_units", "nok_units", "yield_pct", "band", "tests", "stations",
        F.coalesce(F.col("top_failures"), empty_top).alias("top_failures"),
        F.coalesce(F.col("metadata"), F.create_map().cast("map<string,string>")).alias("metadata"),
    )


def save_summaries(summaries: DataFrame, store: str) -> None:
    """Store summary rows, replacing only the runs written."""
    (
        summaries.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(store)
    )


def run_history(
    runs: DataFrame, status: str | None, path_text: str | None, page: int, page_size: int
) -> DataFrame:
    """A page of runs (run_id, created_at, path, status), newest first, with per-status counts."""
    page_size = max(5, min(100, page_size))
    counts = runs.groupBy("status").agg(F.count("*").alias("n"))
    n_success = counts.where(F.col("status") == "success").agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    n_failed = counts.where(F.col("status") == "failed").agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    rows = runs
    if status:
        rows = rows.where(F.col("status") == status)
    if path_text:
        rows = rows.where(F.lower("path").contains(path_text.lower()))
    total = rows.agg(F.count("*")).scalar()
    order = [F.col("created_at").desc(), F.col("run_id").desc()]
    ranked = rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    pages = F.greatest(F.lit(1), F.ceil(total / F.lit(page_size)))
    page_no = F.least(F.greatest(F.lit(page), F.lit(1)), pages)
    start = (page_no - 1) * page_size
    return ranked.where((F.col("rank") > start) & (F.col("rank") <= start + page_size)).select(
        "rank", "run_id", "created_at", "path",
        total.cast("bigint").alias("total_matching"),
        n_success.cast("bigint").alias("n_success"),
        n_failed.cast("bigint").alias("n_failed"),
    )


def serial_across_runs(judged_runs: DataFrame, query: str, k: int = PREVIEW_ROWS) -> DataFrame:
    """First k matching rows per run in time order, with per-run truncation and matched-run count.

    The per-run limit is applied before the shuffle (each task keeps at most k rows per run).
    """
    rows = match_serial(judged_runs, query)
    order = [F.col(c).asc_nulls_first() for c in ("ts", "source", "station", "operation", "test_name", "value_raw")]
    w = Window.partitionBy("run_id").orderBy(*order)
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k + 1)
    per_run = rows.groupBy("run_id").agg(F.count("*").alias("n_match"))
    matched = per_run.agg(F.count("*")).scalar()
    out = ranked.where(F.col("rank") <= k).join(broadcast_if_small(per_run), "run_id")
    return out.select(
        "run_id", F.col("rank").cast("int").alias("rank"), "sn", "device_sn", "station", "source", "test_name",
        "value", "value_raw", "status", "ts",
        (F.col("n_match") > k).alias("run_truncated"),
        matched.cast("int").alias("matched_runs"),
    )

