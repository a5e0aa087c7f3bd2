"""User limit overrides, stored per run as a table partitioned by ``run_id``.

An override is (test_name, lo, hi) for an exact test name. Edits upsert or remove entries; the
stored set replaces the judged limits of those tests in later analyses of the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldspark.operators.limits import override_edits
from yieldspark.session import read_stored, store_dir

OVERRIDE_SCHEMA = "test_name string, lo double, hi double, run_id string"


def override_store(spark: SparkSession) -> str:
    return store_dir(spark, "overrides")


def read_overrides(spark: SparkSession, store: str, run_id: str) -> DataFrame:
    """The stored override set of a run (empty when none was saved)."""
    stored = read_stored(spark, store, OVERRIDE_SCHEMA)
    return stored.where((F.col("run_id") == run_id) & F.col("test_name").isNotNull()).drop("run_id")


def apply_edits(
    spark: SparkSession, store: str, run_id: str, edits: list[tuple], replace_all: bool = False
) -> DataFrame:
    """Apply edits in order to a run's stored set and store the result, replacing its partition.

    ``('set', test, lo, hi)`` upserts (both bounds required), ``('remove', test)`` deletes and
    ``('clear',)`` empties the set. With ``replace_all`` the edits start from an empty set.
    """
    sets = override_edits(edits)
    touched = {e[1] for e in edits if e[0] in ("set", "remove") and (e[0] == "remove" or (e[2] is not None and e[3] is not None))}
    cleared = replace_all or any(e[0] == "clear" for e in edits)
    new_rows = spark.createDataFrame([(t, lo, hi) for t, lo, hi in sets], "test_name string, lo double, hi double")
    if cleared:
        result = new_rows
    else:
        current = read_overrides(spark, store, run_id)
        names = spark.createDataFrame([(t,) for t in sorted(touched)], "test_name string")
        result = current.join(names, "test_name", "left_anti").unionByName(new_rows)
    # Materialise before overwriting the partition the result may have been read from.
    result = result.checkpoint()
    # The row without a test name replaces the older set even if no override is left.
    stored = result.unionByName(spark.createDataFrame([(None, None, None)], result.schema)).withColumn("run_id", F.lit(run_id))
    stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(store)
    return result
