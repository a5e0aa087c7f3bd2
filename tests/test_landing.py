"""Passes over a landing area: what is loaded and what is recorded belong together."""

import pytest
from pyspark.sql import functions as F

from yieldspark.streaming import landing
from yieldspark.streaming.landing import LandingStore

LISTING = "path string, modification_time timestamp_ntz, length bigint, content binary"


def listing(spark, files):
    return spark.createDataFrame([(p, None, len(text), text.encode()) for p, text in files.items()], LISTING)


def words(files):
    """Stands in for a parser: a row for each word of a file; zip files hold two members."""
    rows = files.select("path", F.explode(F.split(F.col("content").cast("string"), " ")).alias("word"))
    member = F.when(F.col("path").endswith(".zip"), F.concat("path", F.lit("/m/"), "word")).otherwise(F.col("path"))
    return rows.where("word <> ''").withColumn("path", member)


def picked(df):
    return {(r["path"], r["reason"], r["n_rows"]) for r in df.collect()}


def loaded(store):
    return sorted((r["path"], r["word"]) for r in store.measurements().collect())


def test_passes_pick_up_new_and_changed_files_once(spark, tmp_path):
    store = LandingStore(spark, str(tmp_path / "store"))
    store.adopt(spark.createDataFrame([("old", 3), ("grown", 1)], "path string, length bigint"))
    files = {"old": "a b", "grown": "a b", "new": "x y z", "pack.zip": "m1 m2", "blank": ""}
    assert picked(store.sync(listing(spark, files), words)) == {("grown", "changed", 2), ("new", "new", 3), ("pack.zip", "new", 2), ("blank", "new", 0)}
    files |= {"new": "x", "late": "l"}
    assert picked(store.sync(listing(spark, files), words)) == {("new", "changed", 1), ("late", "new", 1)}
    assert picked(store.sync(listing(spark, files), words)) == set()
    assert loaded(store) == [("grown", "a"), ("grown", "b"), ("late", "l"), ("new", "x"), ("pack.zip/m/m1", "m1"), ("pack.zip/m/m2", "m2")]


def test_failed_pass_records_nothing(spark, tmp_path):
    store = LandingStore(spark, str(tmp_path / "store"))
    store.sync(listing(spark, {"a": "1"}), words)
    fails = F.udf(lambda x: 1 / 0, "string")
    for broken in (lambda df: 1 / 0, lambda df: words(df).withColumn("word", fails("word"))):
        with pytest.raises(Exception, match="division by zero"):
            store.sync(listing(spark, {"a": "1", "b": "2"}), broken)
        assert len(store.loads()) == 1 and loaded(store) == [("a", "1")]
    assert picked(store.sync(listing(spark, {"a": "1", "b": "2"}), words)) == {("b", "new", 1)}


def test_a_large_pass_picks_its_files_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "BROADCAST_MAX_ROWS", 1)
    plans = []

    def load(files):
        plans.append(files._jdf.queryExecution().optimizedPlan().toString())
        return words(files)

    store = LandingStore(spark, str(tmp_path / "store"))
    assert picked(store.sync(listing(spark, {"a": "1", "b": "2 3"}), load)) == {("a", "new", 1), ("b", "new", 2)}
    assert "Join" not in plans[0]
