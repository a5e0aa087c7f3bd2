"""Gaps in testing: tests that nothing limits, specified tests that were not run, and tests that fail together.

Units are first reduced to the few distinct combinations of tests they had, with their number, so pairs of tests and
expected tests are worked out per combination and not per unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldspark.functions.names import key_spaces, key_underscore
from yieldspark.operators.kpi import is_nok
from yieldspark.operators.limits import INF, spec_limits
from yieldspark.operators.sizing import broadcast_if_small
from yieldspark.schema import NOK, OK, UNIT_KEY
from yieldspark.session import ensure_checkpoint_dir
from yieldspark.sources.database import PROVISIONING


def limit_audit(measurements: DataFrame, entries: DataFrame, tester_table: DataFrame | None) -> DataFrame:
    """Every measured test with the kinds of limits it has, and every specified test that was never measured.

    A measured test is unguarded if no row of it could fail: it has neither a specified nor a tester limit, and no
    provisioning result, which has a rule of its own.
    """
    ensure_checkpoint_dir(measurements.sparkSession)
    names = measurements.where(F.col("test_name").isNotNull()).groupBy("test_name").agg(
        F.count("*").alias("n_rows"), F.max(F.col("origin").eqNullSafe(PROVISIONING)).alias("own_rule"),
    ).checkpoint()
    limited = (F.col("lo") > -INF) | (F.col("hi") < INF)
    measured = names.join(spec_limits(names, entries), "test_name").select(
        F.col("test_name").alias("name"), F.lit(True).alias("measured"), "n_rows", limited.alias("has_spec_limit"), "own_rule",
    )
    used = names.select(key_underscore("test_name").alias("match")).where(F.col("match") != "").distinct().withColumn("used", F.lit(True))
    keys = entries.where(F.trim("key") != "").select(
        "key", (F.col("lo").isNotNull() | F.col("hi").isNotNull()).alias("bound"), F.explode(F.array(key_underscore("csv_key"), key_underscore("test_name"))).alias("match"),
    )
    unused = keys.join(used, "match", "left").groupBy(F.col("key").alias("name")).agg(F.max("used").alias("used"), F.max("bound").alias("has_spec_limit")).where(F.col("used").isNull())
    both = measured.unionByName(unused.select("name", F.lit(False).alias("measured"), F.lit(0).cast("bigint").alias("n_rows"), "has_spec_limit", F.lit(False).alias("own_rule")))
    if tester_table is None:
        both = both.withColumn("has_tester_limit", F.lit(False))
    else:
        tests = tester_table.where(F.col("scope") == "test").select(F.col("test").alias("match"), F.lit(True).alias("has"))
        both = both.withColumn("match", key_spaces("name")).join(tests, "match", "left").withColumn("has_tester_limit", F.coalesce("has", F.lit(False)))
    unguarded = F.col("measured") & ~F.col("has_spec_limit") & ~F.col("has_tester_limit") & ~F.col("own_rule")
    return both.select("name", "measured", "n_rows", "has_spec_limit", "has_tester_limit", unguarded.alias("unguarded"))


def skipped_tests(judged: DataFrame, spec: DataFrame, entries: DataFrame) -> DataFrame:
    """Per source, station and specified test: units that never ran it, and those of them that passed all the same.

    spec is the result of spec_limits. A row counts as a result if it has a value, or a text other than blank or NULL. A
    specified test is expected in a source if any of the source's rows measures it.
    """
    ensure_checkpoint_dir(judged.sparkSession)
    matched = spec.where(F.col("matched_category").isNotNull()).select("test_name", F.struct(F.col("matched_category").alias("category"), F.col("matched_position").alias("position")).alias("entry"))
    text = F.upper(F.trim("value_raw"))
    has_result = F.col("value").isNotNull() | ((text != "") & (text != "NULL"))
    units = judged.join(broadcast_if_small(matched), "test_name", "left").groupBy(*UNIT_KEY).agg(
        (F.max(is_nok().cast("int")) == 0).alias("passed"), F.array_sort(F.collect_set(F.when(has_result, F.col("entry")))).alias("ran"),
    )
    kinds = units.groupBy("source", "station", "passed", "ran").agg(F.count("*").alias("n")).checkpoint()
    expected = kinds.select(F.col("source").alias("in_source"), F.explode("ran").alias("entry")).distinct()
    skipped = ~F.array_contains("ran", F.col("entry"))
    number = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    counts = kinds.join(expected, F.col("source").eqNullSafe(F.col("in_source"))).groupBy("source", "station", "entry").agg(
        F.sum("n").alias("n_units"), number(skipped).alias("n_skipped"), number(skipped & F.col("passed")).alias("n_escaped"),
    )
    names = entries.groupBy("category", "position").agg(F.min("key").alias("test"))
    return counts.select("source", "station", "entry.*", "n_units", "n_skipped", "n_escaped").join(names, ["category", "position"]).select(
        "source", "station", "category", "position", "test", "n_units", "n_skipped", "n_escaped",
    )


def tests_failing_together(judged: DataFrame) -> DataFrame:
    """Pairs of tests that failed in the same unit, with how much more often than independent tests would (lift).

    Only units in which both tests had a verdict count.
    """
    rows = judged.where(F.col("test_name").isNotNull() & F.col("status").isin(OK, NOK))
    units = rows.groupBy(*UNIT_KEY).agg(
        F.array_sort(F.collect_set("test_name")).alias("ran"), F.array_sort(F.collect_set(F.when(is_nok(), F.col("test_name")))).alias("failed"),
    )
    kinds = units.groupBy("ran", "failed").agg(F.count("*").alias("n"))
    pairs = kinds.withColumn("test_a", F.explode("ran")).withColumn("test_b", F.explode(F.filter("ran", lambda t: t > F.col("test_a"))))
    a, b = F.array_contains("failed", F.col("test_a")), F.array_contains("failed", F.col("test_b"))
    number = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    counts = pairs.groupBy("test_a", "test_b").agg(
        F.sum("n").alias("n_units"), number(a).alias("a_failed"), number(b).alias("b_failed"), number(a & b).alias("both_failed"),
    ).where(F.col("both_failed") > 0)
    return counts.withColumn("lift", F.col("both_failed").cast("double") * F.col("n_units") / (F.col("a_failed").cast("double") * F.col("b_failed")))
