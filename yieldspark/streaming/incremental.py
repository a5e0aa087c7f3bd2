"""Incremental ingest of a landing folder with Structured Streaming.

New files are picked up by the ``binaryFile`` stream source, which remembers processed paths in
its checkpoint, so a stopped job resumes where it left off. Each micro-batch is merged into a
listing table and every touched day partition is rebuilt from all of its files, then written
over the measurement table's partition for that day. A folder's CSV and detail.log may arrive in
different batches and still give the same rows as a batch load; replaying a batch rewrites the
same partitions with the same rows.

Files that grow in place keep their path, so the stream does not see them again; ``landing`` loads
in passes and compares each listing with its manifest of (path, length) to find those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldspark.session import read_stored
from yieldspark.sources import files as fl

LISTING_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary, day string"
# Undated files are kept in so many parts, by folder, so that a late one does not rebuild them all.
UNDATED_PARTS = 64
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def day_key() -> F.Column:
    """Partition key of a listed file: its folder (or archive name) date, else an 'undated' part.

    Rows from an archive member have the archive's key, whatever dates the member's own path holds, so that
    rebuilding a partition always finds all files whose rows it replaces.
    """
    listed = fl.listed_file()
    day = F.coalesce(fl.path_day(listed), F.nullif(fl.archive_day(listed), F.lit("")).cast("int"))
    owner = F.when(listed.rlike(fl.ARCHIVE_SUFFIX), listed).otherwise(fl.folder_of(listed))
    return F.coalesce(day.cast("string"), F.concat(F.lit("undated-"), F.pmod(F.xxhash64(owner), F.lit(UNDATED_PARTS)).cast("string")))


def new_files(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Listed files absent from the manifest ('new') or present with another length ('changed')."""
    m = manifest.select(F.col("path").alias("m_path"), F.col("length").alias("m_length"))
    j = listing.join(m, listing["path"] == m["m_path"], "left")
    reason = F.when(F.col("m_path").isNull(), F.lit("new")).when(F.col("length") != F.col("m_length"), F.lit("changed"))
    return j.select("path", "length", "modification_time", reason.alias("reason")).where(F.col("reason").isNotNull())


def merge_listing(spark: SparkSession, listing_path: str, batch: DataFrame) -> list[str]:
    """Merge a batch of listed files into the listing table; return the touched day partitions."""
    batch = batch.withColumn("day", day_key())
    touched = [r.day for r in batch.select("day").distinct().collect()]
    current = read_stored(spark, listing_path, LISTING_SCHEMA).where(F.col("day").isin(touched))
    merged = current.join(batch.select("path"), "path", "left_anti").unionByName(batch.select(*current.columns))
    merged = merged.checkpoint()
    (
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day").parquet(listing_path)
    )
    return touched


def rebuild_days(spark: SparkSession, listing_path: str, table_path: str, days: list[str], load) -> None:
    """Recompute the measurement rows of the given day partitions from all of their files."""
    files = spark.read.schema(LISTING_SCHEMA).parquet(listing_path).where(F.col("day").isin(days))
    rows, _ = load(files.drop("day"))
    out = rows.withColumn("day", day_key())
    (
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day").parquet(table_path)
    )


def landing_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The files of a landing folder as a stream, each once."""
    files = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true").load(landing_dir)
    return files.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"), "length", "content")


def ingest_incremental(files: DataFrame, state_dir: str, load, available_now: bool = True) -> DataFrame:
    """Ingest a stream of listed files (see ``landing_stream``) until no new file is left.

    ``state_dir`` holds the stream checkpoint, the listing table and the measurement table;
    ``load`` turns a listing into (measurements, rejects). Returns the measurement table.
    """
    listing_path = f"{state_dir}/listing"
    table_path = f"{state_dir}/measurements"

    spark = files.sparkSession

    def batch(listed: DataFrame, epoch_id: int) -> None:
        if listed.isEmpty():
            return
        touched = merge_listing(spark, listing_path, listed)
        rebuild_days(spark, listing_path, table_path, touched, load)

    writer = files.writeStream.foreachBatch(batch).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return read_measurements(spark, table_path)


def read_measurements(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path)
