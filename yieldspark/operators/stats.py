"""Distribution statistics for charts: value summaries, histograms, pairs, correlation, sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldspark.functions.numbers import is_finite
from yieldspark.operators.limits import INF, finite_values, sequence_index
from yieldspark.operators.sizing import broadcast_if_small

PLACEHOLDER_UNITS = ("nan", "times")


def value_stats(measurements: DataFrame) -> DataFrame:
    """Per test: count, mean, sample standard deviation (0 for one value), min and max."""
    s = finite_values(measurements).groupBy("test_name").agg(
        F.count("*").alias("n_values"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return s.select(
        "test_name", "n_values", "mean",
        F.when(F.col("n_values") == 1, F.lit(0.0)).otherwise(F.col("sd")).alias("sd"),
        "min", "max",
    )


def histogram(measurements: DataFrame, test_name: str, limits: DataFrame | None = None, bins: int = 50) -> DataFrame:
    """Per-station counts of one test over ``bins`` equal bins shared by all stations.

    The range is the test's min and max over all stations; the maximum falls in the last bin, and
    a constant test gets one bin. ``limits`` (test_name, lo, hi) are attached to every row.
    """
    vals = measurements.where(
        (F.col("test_name") == test_name) & F.col("station").isNotNull() & is_finite("value")
    ).select("test_name", "station", "value")
    rng = vals.groupBy("test_name").agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    j = vals.join(rng, "test_name")
    w = (F.col("vmax") - F.col("vmin")) / bins
    b = F.when(F.col("vmax") == F.col("vmin"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("vmin")) / w), F.lit(bins - 1))
    ).cast("int")
    counted = j.select("test_name", "station", b.alias("bin"), "vmin", "vmax").groupBy(
        "test_name", "station", "bin", "vmin", "vmax"
    ).agg(F.count("*").alias("count"))
    const = F.col("vmax") == F.col("vmin")
    out = counted.select(
        "test_name", "station", "bin",
        F.when(const, F.col("vmin")).otherwise(F.col("vmin") + F.col("bin") * w).alias("bin_lo"),
        F.when(const, F.col("vmin")).otherwise(F.col("vmin") + (F.col("bin") + 1) * w).alias("bin_hi"),
        "count",
    )
    if limits is not None:
        out = out.join(limits.select("test_name", "lo", "hi"), "test_name", "left")
    else:
        out = out.withColumn("lo", F.lit(None).cast("double")).withColumn("hi", F.lit(None).cast("double"))
    return out.select("station", "bin", "bin_lo", "bin_hi", "count", "lo", "hi")


def pair_tests(measurements: DataFrame, x: str, y: str) -> DataFrame:
    """Mean of test x and of test y per (sn, station); groups missing either are dropped."""
    rows = measurements.where(
        F.col("sn").isNotNull() & F.col("station").isNotNull()
        & F.col("test_name").isin(x, y) & is_finite("value")
    )
    g = rows.groupBy("sn", "station").agg(
        F.avg(F.when(F.col("test_name") == x, F.col("value"))).alias("x_mean"),
        F.avg(F.when(F.col("test_name") == y, F.col("value"))).alias("y_mean"),
    )
    return g.where(F.col("x_mean").isNotNull() & F.col("y_mean").isNotNull())


def test_correlation(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson r over the pairs; null under 2 pairs or with zero variance on either side."""
    a = pairs.agg(
        F.count("*").alias("n_pairs"),
        F.covar_samp("x_mean", "y_mean").alias("cov"),
        F.stddev_samp("x_mean").alias("sx"),
        F.stddev_samp("y_mean").alias("sy"),
    )
    ok = (F.col("n_pairs") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("cov") / (F.col("sx") * F.col("sy")))))
    return a.select(F.lit(x).alias("x"), F.lit(y).alias("y"), "n_pairs", r.alias("r"))


def dominant_unit(measurements: DataFrame) -> DataFrame:
    """Most frequent unit per test, ignoring placeholders; ties go to the smallest unit text."""
    tests = measurements.select("test_name").where(F.col("test_name").isNotNull()).distinct()
    u = F.col("unit")
    counted = (
        measurements.where(
            F.col("test_name").isNotNull() & u.isNotNull() & (F.trim(u) != "")
            & ~F.lower(F.trim(u)).isin(*PLACEHOLDER_UNITS)
        )
        .groupBy("test_name", "unit")
        .agg(F.count("*").alias("n"))
    )
    best = counted.groupBy("test_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("unit").alias("unit"))).alias("b")
    )
    j = tests.join(best, "test_name", "left")
    return j.select(
        "test_name",
        F.coalesce(F.col("b.unit"), F.lit("")).alias("unit"),
        F.coalesce(-F.col("b.neg"), F.lit(0)).cast("bigint").alias("n"),
    )


def station_sequence(judged: DataFrame, tests: list[str]) -> DataFrame:
    """Per (station, test) the rows in sequence with a 0-based index, for run charts."""
    rows = judged.where(F.col("test_name").isin(tests) & F.col("station").isNotNull()).select(
        "station", "test_name", "ts", "sn", "source", "operation", "value", "value_raw", "status",
        F.col("applied_lo").alias("lo"), F.col("applied_hi").alias("hi"),
    )
    seq = sequence_index(rows, ["station", "test_name"], ["ts", "sn", "source", "operation", "value", "value_raw"])
    return seq.select(
        "station", "test_name", F.col("idx").cast("int").alias("idx"), "value", "status", "sn", "ts", "lo", "hi"
    )


def trend(judged: DataFrame, test_name: str) -> DataFrame:
    """One test's dated rows in time order with a 0-based index; no resampling."""
    rows = judged.where((F.col("test_name") == test_name) & F.col("ts").isNotNull()).select(
        F.lit(test_name).alias("__g"), "ts", "sn", "station", "source", "operation", "value", "status",
        F.col("applied_lo").alias("lo"), F.col("applied_hi").alias("hi"),
    )
    seq = sequence_index(rows, ["__g"], ["ts", "sn", "station", "source", "operation", "value"])
    return seq.select(F.col("idx").cast("int").alias("idx"), "ts", "value", "station", "sn", "status", "lo", "hi")


def reference_unit_drift(measurements: DataFrame, serial: str) -> DataFrame:
    """Weekly control chart of one device that every station tests again and again.

    One row per test, station and week (from Monday) with its mean and that of the whole line. The control limits are three
    standard errors of a group of that size, so small groups may stray further. Tests with one value, or only equal ones, are
    always in control. The rows are read once: the line's figures follow from the groups' counts, means and variances.
    """
    rows = measurements.where((F.trim("sn") == serial) & F.col("test_name").isNotNull() & F.col("station").isNotNull() & F.col("ts").isNotNull() & is_finite("value"))
    groups = rows.groupBy("test_name", "station", F.date_trunc("week", "ts").cast("date").alias("week")).agg(
        F.count("*").alias("n_values"), F.avg("value").alias("mean"), F.var_pop("value").alias("var"), F.min("value").alias("low"), F.max("value").alias("high"),
    )
    test = Window.partitionBy("test_name")
    n = F.sum("n_values").over(test)
    groups = groups.withColumn("n", n).withColumn("line_mean", F.sum(F.col("mean") * F.col("n_values")).over(test) / n)
    spread = F.sum(F.col("n_values") * (F.col("var") + (F.col("mean") - F.col("line_mean")) ** 2)).over(test)
    groups = groups.withColumn("line_sd", F.when(F.col("n") > 1, F.sqrt(spread / (F.col("n") - 1))))
    varies = F.min("low").over(test) < F.max("high").over(test)
    far = F.abs(F.col("mean") - F.col("line_mean")) > 3 * F.col("line_sd") / F.sqrt("n_values")
    return groups.select("test_name", "station", "week", "n_values", "mean", "line_mean", F.when(varies, F.col("line_sd")).when(F.col("n") > 1, 0.0).alias("line_sd"), (varies & F.coalesce(far, F.lit(False))).alias("out_of_control"))


def process_capability(measurements: DataFrame, spec: DataFrame) -> DataFrame:
    """Cp and Cpk of every test at every station against its specified limits (test_name, lo, hi).

    Finite values at a known station count. Open sides are null: cpk then follows from the other side, and cp is null. Both
    are null for one value or only equal ones.
    """
    rows = measurements.where(F.col("test_name").isNotNull() & F.col("station").isNotNull() & is_finite("value")).select("test_name", "station", "value")
    bounds = spec.select("test_name", F.when(is_finite("lo"), F.col("lo")).alias("lo"), F.when(is_finite("hi"), F.col("hi")).alias("hi"))
    outside = (F.col("value") < F.coalesce("lo", F.lit(-INF))) | (F.col("value") > F.coalesce("hi", F.lit(INF)))
    groups = rows.join(broadcast_if_small(bounds), "test_name", "left").groupBy("test_name", "station", "lo", "hi").agg(
        F.count("*").alias("n_values"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        (F.min("value") < F.max("value")).alias("varies"), F.count_if(outside).cast("bigint").alias("n_outside"),
    )
    sd = F.when(F.col("varies"), F.col("sd"))
    cp = (F.col("hi") - F.col("lo")) / (6 * sd)
    cpk = F.least((F.col("hi") - F.col("mean")) / (3 * sd), (F.col("mean") - F.col("lo")) / (3 * sd))
    return groups.select(
        "test_name", "station", "n_values", "mean", F.when(F.col("varies") | (F.col("n_values") == 1), F.col("sd")).otherwise(0.0).alias("sd"),
        "lo", "hi", cp.alias("cp"), cpk.alias("cpk"), "n_outside",
    )
