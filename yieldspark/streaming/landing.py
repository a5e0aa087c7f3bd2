"""A landing area loaded in passes: each pass takes only new and changed files.

A pass writes its measurements and the list of its files, and then one small commit file that makes both valid at
once. Readers look only at committed passes, so a pass that fails leaves no trace and its files are picked up again.
One pass runs at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldspark.operators.sizing import BROADCAST_MAX_ROWS, broadcast_if_small
from yieldspark.session import read_stored
from yieldspark.sources.files import listed_file
from yieldspark.streaming.incremental import new_files

FILES_SCHEMA = "path string, length bigint, modification_time timestamp_ntz, reason string, n_rows bigint, load string"


class LandingStore:
    """Measurements of a landing area and the manifest of the files they came from."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def loads(self) -> list[str]:
        """Committed passes, oldest first."""
        return sorted(r["load"] for r in read_stored(self.spark, f"{self.folder}/commits", "load string").collect())

    def _files(self) -> DataFrame:
        return read_stored(self.spark, f"{self.folder}/files", FILES_SCHEMA).where(F.col("load").isin(self.loads()))

    def manifest(self) -> DataFrame:
        """Each file's path, and the length and pass with which it was loaded last."""
        last = F.max_by(F.struct("length", "load"), "load")
        return self._files().groupBy("path").agg(last.alias("last")).select("path", "last.*")

    def measurements(self) -> DataFrame:
        """Rows of all files, each as loaded last: a changed file replaces its older rows."""
        loads = self.loads()
        if not loads:
            raise ValueError(f"nothing has been loaded into {self.folder}")
        rows = self.spark.read.option("mergeSchema", "true").parquet(f"{self.folder}/rows").where(F.col("load").isin(loads))
        current = self.manifest().select(F.col("path").alias("_path"), F.col("load").alias("_load"))
        return rows.join(current, (listed_file() == F.col("_path")) & (F.col("load") == F.col("_load")), "left_semi").drop("load")

    def _commit(self, files: DataFrame, rows: DataFrame | None) -> str:
        # The name is new even after a pass that failed, so nothing of that is overwritten or read.
        load = f"{len(self.loads()) + 1:08d}-{uuid.uuid4().hex}"
        if rows is not None:
            rows.write.parquet(f"{self.folder}/rows/load={load}")
            counts = self.spark.read.parquet(f"{self.folder}/rows/load={load}").groupBy(listed_file().alias("_path")).agg(F.count("*").alias("n_rows"))
            files = files.join(counts, F.col("path") == F.col("_path"), "left").drop("_path")
        files = files.withColumn("n_rows", F.coalesce("n_rows", F.lit(0).cast("bigint")) if rows is not None else F.lit(None).cast("bigint"))
        files.select("path", "length", "modification_time", "reason", "n_rows").write.parquet(f"{self.folder}/files/load={load}")
        self.spark.createDataFrame([(load,)], "load string").coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        return load

    def adopt(self, files: DataFrame) -> None:
        """Record files (path, length) as loaded before, elsewhere: only changes to them are picked up."""
        times = [F.lit(None).cast("timestamp_ntz").alias("modification_time"), F.lit("adopted").alias("reason")]
        self._commit(files.select("path", "length", *times), None)

    def sync(self, listing: DataFrame, load: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Load the listing's new and changed files, and record them with their rows.

        ``load`` turns listed files into rows with the file's path; those of archive members start with the archive's path. If it
        fails, nothing is recorded. Returns a row for each file picked up: path, length, modification_time, reason and n_rows.
        """
        known = self.manifest().select("path", "length")
        picked = new_files(listing.drop("content"), known).checkpoint()
        if picked.isEmpty():
            return picked.withColumn("n_rows", F.lit(0).cast("bigint"))
        paths = broadcast_if_small(picked.select("path"))
        files = listing.join(paths, "path", "left_semi")
        if picked.count() > BROADCAST_MAX_ROWS:
            # Such a join shuffles the files' contents, and each parser would do so again.
            files = files.checkpoint()
        done = self._commit(picked, load(files))
        return self._files().where(F.col("load") == done).drop("load")
