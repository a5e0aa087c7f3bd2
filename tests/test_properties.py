"""Distributed operators against brute-force versions on small, skewed inputs."""

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from yieldspark.operators import limits, stats


def _skewed(spark, n=3000):
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])
        rows.append((g, float(rnd.randint(0, 50)), rnd.choice(["x", "y", None])))
    return spark.createDataFrame(rows, "g string, v double, t string").repartition(7)


def test_sequence_index_matches_row_number(spark):
    df = _skewed(spark)
    got = limits.sequence_index(df, ["g"], ["v", "t"], "idx")
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first(), F.col("t").asc_nulls_first())
    ref = df.withColumn("rn", F.row_number().over(w) - 1)
    # Rows tying on every order column are interchangeable: compare the multiset per position.
    a = sorted((r.g or "", r.idx, r.v, r.t or "") for r in got.collect())
    b = sorted((r.g or "", r.rn, r.v, r.t or "") for r in ref.collect())
    assert a == b


def test_sequence_index_is_whole_when_only_the_index_is_read(spark):
    rows = spark.range(0, 200_000, 1, 16).select(
        F.when(F.col("id") % 3 > 0, F.lit("hot")).otherwise((F.col("id") % 40).cast("string")).alias("g"),
        F.pmod(F.xxhash64("id"), F.lit(1_000_003)).alias("v"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("t"),
    )
    got = limits.sequence_index(rows, ["g"], ["v", "t"], "idx")
    per_group = got.groupBy("g").agg(F.count("*").alias("n"), F.count_distinct("idx").alias("d"), F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    wrong = per_group.where((F.col("n") != F.col("d")) | (F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1))
    assert wrong.count() == 0


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(3)
    vals = [("hot", rnd.gauss(0, 1)) for _ in range(2000)] + [("small", float(x)) for x in (1, 2, 3, 4, 100)]
    df = spark.createDataFrame(vals, "test_name string, value double").repartition(5)
    q = {r.test_name: (r.q0, r.q1) for r in limits.exact_quantiles(df, "test_name", [0.25, 0.75]).collect()}
    hot = np.array([v for g, v in vals if g == "hot"])
    assert abs(q["hot"][0] - np.percentile(hot, 25)) < 1e-12
    assert abs(q["hot"][1] - np.percentile(hot, 75)) < 1e-12
    assert q["small"] == (2.0, 4.0)


def test_approx_quartiles_rank_error(spark):
    rnd = random.Random(5)
    vals = sorted(rnd.random() for _ in range(5000))
    df = spark.createDataFrame([("t", v) for v in vals], "test_name string, value double")
    r = limits.iqr_limits_approx(df).collect()[0]
    n = len(vals)
    for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
        rank = vals.index(q)
        assert abs(rank - int((n - 1) * p)) <= int(np.ceil(0.001 * n))


def test_histogram_matches_numpy(spark):
    rnd = random.Random(11)
    rows = [("charge", rnd.choice(["S1", "S2"]), rnd.uniform(150, 230)) for _ in range(500)]
    df = spark.createDataFrame(rows, "test_name string, station string, value double")
    h = stats.histogram(df, "charge")
    total = {r.station: 0 for r in h.collect()}
    for r in h.collect():
        total[r.station] += r["count"]
    assert sum(total.values()) == 500
    vals = np.array([v for _, _, v in rows])
    counts, _ = np.histogram(vals, bins=50, range=(vals.min(), vals.max()))
    got = np.zeros(50, dtype=int)
    for r in h.collect():
        got[r.bin] += r["count"]
    assert (got == counts).all()


def test_constant_histogram_single_bin(spark):
    df = spark.createDataFrame([("c", "S", 5.0)] * 4, "test_name string, station string, value double")
    rows = stats.histogram(df, "c").collect()
    assert [(r.bin, r.bin_lo, r.bin_hi, r["count"]) for r in rows] == [(0, 5.0, 5.0, 4)]


def test_correlation_null_cases(spark):
    one = spark.createDataFrame([("s", "S", 1.0, 2.0)], "sn string, station string, x_mean double, y_mean double")
    assert stats.test_correlation(one, "x", "y").collect()[0].r is None
    const = spark.createDataFrame([("s1", "S", 1.0, 2.0), ("s2", "S", 1.0, 3.0)], "sn string, station string, x_mean double, y_mean double")
    assert stats.test_correlation(const, "x", "y").collect()[0].r is None
    line = spark.createDataFrame([("s1", "S", 1.0, 2.0), ("s2", "S", 2.0, 4.0), ("s3", "S", 3.0, 6.5)], "sn string, station string, x_mean double, y_mean double")
    r = stats.test_correlation(line, "x", "y").collect()[0].r
    assert abs(r - np.corrcoef([1, 2, 3], [2, 4, 6.5])[0, 1]) < 1e-12
