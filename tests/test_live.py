"""Failure counts of streamed results: any split into batches, with stops in between, gives the batch result."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from yieldspark.streaming import live

SCHEMA = "station string, ts timestamp_ntz, status string"


def made_results(n=400):
    """Made-up verdicts, in no order of time."""
    draw = random.Random(2)
    times = [datetime(2026, 1, 5) + timedelta(minutes=draw.randrange(5000)) for _ in range(n)]
    return [(draw.choice(["A", "B", None]), t, draw.choice(["OK", "NOK", "N/A", None])) for t in times]


def counted(rows):
    want = {}
    for station, ts, status in rows:
        if station:
            n, bad = want.get((station, ts.replace(minute=0)), (0, 0))
            want[station, ts.replace(minute=0)] = n + 1, bad + (status == "NOK")
    return want


def counts(df):
    return {(r["station"], r["hour"]): (r["n_rows"], r["nok_rows"]) for r in df.collect()}


def test_any_split_with_restarts_gives_the_batch_result(spark, tmp_path):
    rows, landing = made_results(), str(tmp_path / "results")
    cuts = [0, 10, 11, 200, 400]
    for low, high in zip(cuts, cuts[1:]):
        spark.createDataFrame(rows[low:high], SCHEMA).repartition(2).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        got = live.follow_failures(stream, lambda df: df, str(tmp_path / "state"))
        assert counts(got) == counted(rows[:high])


def test_failed_and_repeated_batches_count_once(spark, tmp_path):
    rows, landing, state = made_results(), str(tmp_path / "results"), str(tmp_path / "state")
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(landing)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    seen = []

    def fails_later(df):
        if len(seen) == 3:
            raise OSError("stopped for the test")
        seen.append(df)
        return df

    with pytest.raises(Exception, match="stopped for the test"):
        live.follow_failures(stream, fails_later, state)
    # The failed batch is stored in part, as if the stream had stopped before it could note that.
    before = counts(live.read_counts(spark, f"{state}/totals"))
    live.add_batch(live.count_failures(seen[2].select("*").limit(0)), f"{state}/totals", 3)
    assert counts(live.read_counts(spark, f"{state}/totals")) == before
    assert counts(live.follow_failures(stream, lambda df: df, state)) == counted(rows)


def test_missing_totals_are_an_error(spark, tmp_path):
    none = live.count_failures(spark.createDataFrame([], SCHEMA))
    with pytest.raises(live.LostTotalsError):
        live.add_batch(none, str(tmp_path / "totals"), 5)
    live.add_batch(none, str(tmp_path / "totals"), 0)
    assert live.read_counts(spark, str(tmp_path / "totals")).select(F.count("*")).first()[0] == 0
