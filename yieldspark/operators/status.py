"""Judging measurements: OK, NOK or N/A against the limits that apply to each row.

Limits are resolved once per distinct (operation, source, station, test_name) and joined back to
the measurements, so the per-row work is a hash lookup and a comparison inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldspark.functions.numbers import truncate
from yieldspark.operators.limits import LIMIT_KEY, resolve_tester_limits, spec_limits
from yieldspark.operators.sizing import broadcast_if_small
from yieldspark.schema import NA, NOK, OK
from yieldspark.session import ensure_checkpoint_dir
from yieldspark.sources.database import PROVISIONING

INF = float("inf")


def provisioning_status(value: Column | str) -> Column:
    """Status of a provisioning error number: null or a code truncating to 0 passes, an infinite
    value is N/A, any other code fails. Text that did not parse is null and therefore passes."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v.isNull(), F.lit(OK))
        .when(F.abs(v) == F.lit(INF), F.lit(NA))
        .when(truncate(v) == 0, F.lit(OK))
        .otherwise(F.lit(NOK))
    )


def limit_table(
    measurements: DataFrame,
    tester_table: DataFrame | None,
    fallback: DataFrame,
    fallback_source: str,
) -> DataFrame:
    """Applied (lo, hi, limit_source) per distinct limit key of the measurements.

    Tester limits come first; ``fallback`` (test_name, lo, hi) covers the rest. Keys without
    either get null bounds.
    """
    keys = measurements.select(*LIMIT_KEY).distinct()
    if tester_table is not None:
        t = resolve_tester_limits(keys, tester_table)
    else:
        t = keys.select(
            *LIMIT_KEY,
            F.lit(None).cast("double").alias("lo"),
            F.lit(None).cast("double").alias("hi"),
            F.lit(None).cast("string").alias("limit_source"),
        )
    f = fallback.select(F.col("test_name").alias("f_test"), F.col("lo").alias("f_lo"), F.col("hi").alias("f_hi"))
    j = t.join(f, t["test_name"].eqNullSafe(f["f_test"]), "left")
    has_t = F.col("limit_source").isNotNull()
    has_f = F.col("f_lo").isNotNull() | F.col("f_hi").isNotNull()
    return j.select(
        *LIMIT_KEY,
        F.when(has_t, F.col("lo")).otherwise(F.col("f_lo")).alias("applied_lo"),
        F.when(has_t, F.col("hi")).otherwise(F.col("f_hi")).alias("applied_hi"),
        F.when(has_t, F.col("limit_source"))
        .when(has_f, F.lit(fallback_source))
        .alias("applied_source"),
    )


def judge(measurements: DataFrame, limits: DataFrame) -> DataFrame:
    """Attach status and applied bounds to every measurement row (a bag: no row added or lost)."""
    lim = broadcast_if_small(limits.select(*[F.col(c).alias("k_" + c) for c in LIMIT_KEY],
                                           "applied_lo", "applied_hi", "applied_source"))
    cond = [measurements[c].eqNullSafe(lim["k_" + c]) for c in LIMIT_KEY]
    j = measurements.join(lim, cond, "left")
    prov = F.col("origin").eqNullSafe(F.lit(PROVISIONING))
    no_value = F.col("value").isNull()
    lo, hi = F.col("applied_lo"), F.col("applied_hi")
    has_limits = lo.isNotNull() & hi.isNotNull()
    status = (
        F.when(prov, provisioning_status("value"))
        .when(no_value, F.lit(NA))
        .when(~has_limits, F.lit(NA))
        .when((F.col("value") >= lo) & (F.col("value") <= hi), F.lit(OK))
        .otherwise(F.lit(NOK))
    )
    judged = prov | no_value | ~has_limits
    return j.select(
        *[measurements[c] for c in measurements.columns],
        status.alias("status"),
        F.when(~judged, lo).alias("applied_lo"),
        F.when(~judged, hi).alias("applied_hi"),
        F.when(prov, F.lit("provisioning")).when(~judged, F.col("applied_source")).alias("limit_source"),
    )


def evaluate_status(
    measurements: DataFrame, spec_entries: DataFrame, tester_table: DataFrame | None
) -> DataFrame:
    """Judge rows with tester limits first, then the specified limits.

    Unknown tests get infinite specified limits, so any number passes; the row's own limits are
    never used.
    """
    # The few distinct keys are kept: each further lookup on them would join and read all measurements again.
    ensure_checkpoint_dir(measurements.sparkSession)
    keys = measurements.select(*LIMIT_KEY).distinct().checkpoint()
    spec = spec_limits(keys.select("test_name").distinct(), spec_entries)
    limits = limit_table(keys, tester_table, spec, "spec")
    # Null test names match no catalog entry and also get infinite limits.
    limits = limits.withColumn(
        "applied_lo", F.when(F.col("applied_source").isNull(), F.lit(-INF)).otherwise(F.col("applied_lo"))
    ).withColumn(
        "applied_hi", F.when(F.col("applied_source").isNull(), F.lit(INF)).otherwise(F.col("applied_hi"))
    ).withColumn(
        "applied_source", F.coalesce(F.col("applied_source"), F.lit("spec"))
    )
    return judge(measurements, limits)


def evaluate_with_limits(
    measurements: DataFrame, per_test: DataFrame, tester_table: DataFrame | None, source: str = "selection"
) -> DataFrame:
    """Judge rows with tester limits first, then the given per-test limits (test_name, lo, hi)."""
    limits = limit_table(measurements, tester_table, per_test, source)
    return judge(measurements, limits)


def judge_against(measurements: DataFrame, per_test: DataFrame, source: str = "derived") -> DataFrame:
    """Judge rows against per-test limits only: N/A for null values, else inclusive bounds."""
    lim = broadcast_if_small(per_test.select(
        F.col("test_name").alias("k_test"), F.col("lo").alias("applied_lo"), F.col("hi").alias("applied_hi")))
    j = measurements.join(lim, measurements["test_name"] == lim["k_test"], "left").drop("k_test")
    lo, hi = F.col("applied_lo"), F.col("applied_hi")
    status = (
        F.when(F.col("value").isNull(), F.lit(NA))
        .when(lo.isNull() | hi.isNull(), F.lit(NA))
        .when((F.col("value") >= lo) & (F.col("value") <= hi), F.lit(OK))
        .otherwise(F.lit(NOK))
    )
    return j.withColumn("status", status).withColumn("limit_source", F.lit(source))
