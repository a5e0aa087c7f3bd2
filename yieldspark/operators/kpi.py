"""Unit roll-up and yield figures: unit verdicts, yield, failure Pareto, station split, summaries.

Every aggregate is a partial (map-side) plus final aggregation on small keys; only the final,
small results are ordered or ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldspark.functions.times import parse_time
from yieldspark.schema import NOK, OK, UNIT_KEY

HEALTHY_MIN = 95.0
WATCH_MIN = 85.0


def is_nok() -> Column:
    return F.col("status") == NOK


def unit_status(judged: DataFrame, unit_key: list[str] | None = None) -> DataFrame:
    """One row per unit: NOK if any of its rows is NOK, else OK (all-N/A units pass)."""
    key = unit_key or UNIT_KEY
    return judged.groupBy(*key).agg(
        F.when(F.max(is_nok().cast("int")) == 1, F.lit(NOK)).otherwise(F.lit(OK)).alias("status"),
        F.count("*").alias("n_rows"),
        F.count_if(is_nok()).cast("bigint").alias("nok_rows"),
    )


def kpi_units(judged: DataFrame, unit_key: list[str] | None = None) -> DataFrame:
    """Units with verdict and a representative row: the first failing row, else the first row.

    Rows are ordered NOK first, then by test name, value (nulls last) and raw value (nulls last).
    """
    key = unit_key or UNIT_KEY
    order = F.struct(
        (~F.coalesce(is_nok(), F.lit(False))).alias("o0"),
        F.col("test_name").isNull().alias("o1"),
        F.col("test_name").alias("o2"),
        F.col("value").isNull().alias("o3"),
        F.col("value").alias("o4"),
        F.col("value_raw").isNull().alias("o5"),
        F.col("value_raw").alias("o6"),
    )
    rep = F.struct("test_name", "value", "value_raw", "error_desc", "ts")
    agg = judged.groupBy(*key).agg(
        F.when(F.max(is_nok().cast("int")) == 1, F.lit(NOK)).otherwise(F.lit(OK)).alias("status"),
        F.min_by(rep, order).alias("rep"),
        F.min("ts").alias("first_ts"),
    )
    return agg.select(
        *key,
        "status",
        F.col("rep.test_name").alias("rep_test"),
        F.col("rep.value").alias("rep_value"),
        F.col("rep.value_raw").alias("rep_value_raw"),
        F.col("rep.error_desc").alias("rep_error"),
        F.col("rep.ts").alias("rep_ts"),
        "first_ts",
    )


def pct(part: Column, total: Column) -> Column:
    """100 * part / total rounded half-even to 2 places; 0 when total is 0."""
    return F.when(total > 0, F.bround(F.lit(100.0) * part / total, 2)).otherwise(F.lit(0.0))


def band(yield_pct: Column) -> Column:
    return (
        F.when(yield_pct >= HEALTHY_MIN, F.lit("Healthy"))
        .when(yield_pct >= WATCH_MIN, F.lit("Watch"))
        .otherwise(F.lit("Risk"))
    )


def yield_kpi(units: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Total, passing and failing units, yield and fail percentages and the health band."""
    g = group or []
    agg = units.groupBy(*g).agg(
        F.count("*").alias("total_units"),
        F.count_if(F.col("status") == OK).cast("bigint").alias("ok_units"),
        F.count_if(F.col("status") == NOK).cast("bigint").alias("nok_units"),
    )
    y = pct(F.col("ok_units"), F.col("total_units"))
    return agg.select(
        *g,
        "total_units", "ok_units", "nok_units",
        y.alias("yield_pct"),
        pct(F.col("nok_units"), F.col("total_units")).alias("fail_pct"),
        band(y).alias("band"),
    )


def failure_counts(judged: DataFrame, by: str, group: list[str] | None = None) -> DataFrame:
    """NOK rows (repeats counted) per value of ``by``, null values left out."""
    g = group or []
    return (
        judged.where(is_nok() & F.col(by).isNotNull())
        .groupBy(*g, by)
        .agg(F.count("*").alias("nok_rows"))
    )


def failure_pareto(judged: DataFrame, group: list[str] | None = None) -> DataFrame:
    """NOK rows per test, most first (ties by name), ranked from 1."""
    g = group or []
    counts = failure_counts(judged, "test_name", g)
    w = Window.partitionBy(*g).orderBy(F.desc("nok_rows"), F.asc("test_name"))
    return counts.select(*g, F.row_number().over(w).cast("int").alias("rank"), "test_name", "nok_rows")


def top_failures(judged: DataFrame, n: int = 10, group: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of the failure Pareto."""
    return failure_pareto(judged, group).where(F.col("rank") <= n)


def top_failures_array(judged: DataFrame, n: int = 10, group: list[str] | None = None) -> DataFrame:
    """The first ``n`` Pareto rows as an ordered array of (test_name, nok_rows) per group."""
    g = group or []
    top = top_failures(judged, n, g)
    arr = top.groupBy(*g).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "test_name", "nok_rows"))),
            lambda s: F.struct(s["test_name"].alias("test_name"), s["nok_rows"].alias("nok_rows")),
        ).alias("top_failures")
    )
    return arr


def failures_by_station(judged: DataFrame) -> DataFrame:
    """NOK rows per station (null stations left out) and each station's share of them."""
    counts = failure_counts(judged, "station")
    total = counts.agg(F.sum("nok_rows")).scalar()
    return counts.select(
        "station", "nok_rows", (F.lit(100.0) * F.col("nok_rows") / total).alias("share_pct")
    )


def status_summary(judged: DataFrame) -> DataFrame:
    """Row counts per (station, test_name, status); null stations and tests left out."""
    return (
        judged.where(F.col("station").isNotNull() & F.col("test_name").isNotNull())
        .groupBy("station", "test_name", "status")
        .agg(F.count("*").alias("n"))
    )


def device_attempts(units: DataFrame) -> DataFrame:
    """Attempts (source, sn, raw_date) of each device, with bad = 1 if any unit tested at that time fails, else 0.

    A device is a serial within a source, without spaces at its ends. Units without a serial or test time are left out.
    """
    serial = F.trim("sn")
    dated = units.where((serial != "") & F.col("raw_date").isNotNull())
    return dated.groupBy("source", serial.alias("sn"), "raw_date").agg(F.max((F.col("status") == NOK).cast("int")).alias("bad"))


def first_pass_yield(units: DataFrame) -> DataFrame:
    """First-pass and final yield per source and week, each device counted once.

    Devices and their attempts are those of device_attempts. Devices count in the week (from Monday) of their first attempt.
    """
    first, attempts = F.min("raw_date"), device_attempts(units)
    devices = attempts.groupBy("source", "sn").agg(
        F.date_trunc("week", parse_time(first)).cast("date").alias("week"),
        (F.min_by("bad", "raw_date") == 0).alias("first_ok"),
        (F.max_by("bad", "raw_date") == 0).alias("final_ok"),
        F.count("*").alias("attempts"),
    )
    share = lambda c: F.lit(100.0) * F.col(c) / F.col("devices")
    return devices.groupBy("source", "week").agg(
        F.count("*").alias("devices"),
        F.count_if("first_ok").cast("bigint").alias("first_pass_ok"),
        F.count_if("final_ok").cast("bigint").alias("final_ok"),
        F.count_if(F.col("attempts") > 1).cast("bigint").alias("retested"),
    ).withColumn("first_pass_pct", share("first_pass_ok")).withColumn("final_pct", share("final_ok"))
