"""How long testers were busy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tester_utilisation(runs: DataFrame, testers: DataFrame) -> DataFrame:
    """Per tester and day: runs begun, seconds with at least one run, and the most runs at one moment.

    A run occupies its tester from its start up to, but not including, its end. It is cut at midnight first, so a window
    holds one tester's runs of one day. Runs without a tester or start, or that do not end later than they start, are left out.
    """
    micros = lambda c: F.unix_micros(c.cast("timestamp"))
    runs = runs.where(F.col("tester_id").isNotNull() & (F.col("end_test") > F.col("start_test")))
    start, end = micros(F.col("start_test")), micros(F.col("end_test"))
    last_day = F.timestamp_micros(end - 1).cast("date")
    days = runs.select("tester_id", start.alias("start"), end.alias("end"), F.explode(F.sequence(F.col("start_test").cast("date"), last_day)).alias("day"))
    midnight, next_midnight = micros(F.col("day")), micros(F.date_add("day", 1))
    begins = F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("step"), (F.col("start") >= midnight).cast("int").alias("begun"))
    ends = F.struct(F.least("end", next_midnight).alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("begun"))
    moments = days.select("tester_id", "day", F.inline(F.array(begins, ends))).groupBy("tester_id", "day", "at").agg(F.sum("step").alias("step"), F.sum("begun").alias("begun"))
    in_order = Window.partitionBy("tester_id", "day").orderBy("at")
    moments = moments.withColumn("running", F.sum("step").over(in_order)).withColumn("lasts", F.lead("at").over(in_order) - F.col("at"))
    used = moments.groupBy("tester_id", "day").agg(
        F.sum("begun").alias("n_runs"), (F.sum(F.when(F.col("running") > 0, F.col("lasts"))) / 1e6).alias("busy_seconds"), F.max("running").alias("max_parallel"),
    )
    stations = testers.groupBy("tester_id").agg(F.min("description").alias("station"))
    return used.join(stations, "tester_id", "left").select("tester_id", "day", "station", "n_runs", "busy_seconds", "max_parallel")
