"""Failure counts per station and hour, kept up to date while test results stream in.

Rows may arrive however late: counts have no watermark, since they take one row for each station and hour. Each
micro-batch adds its counts to the totals that the batch before it stored, and stores the sum beside them, not
over them. A batch that is repeated after a stop starts from the same totals and gives the same sum, so no row is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldspark.operators.kpi import is_nok
from yieldspark.session import read_stored

COUNT_COLUMNS = ["station", "hour", "n_rows", "nok_rows"]
# One row without a station names the batch that the totals include last.
TOTALS_SCHEMA = "station string, hour timestamp_ntz, n_rows bigint, nok_rows bigint, batch bigint"


class LostTotalsError(RuntimeError):
    """The totals that a batch builds on are missing."""


def count_failures(judged: DataFrame) -> DataFrame:
    """Rows and failing rows per station and hour; rows without a station are left out."""
    hour = F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour")
    return judged.where(F.col("station").isNotNull()).groupBy("station", hour).agg(
        F.count("*").alias("n_rows"), F.count_if(F.coalesce(is_nok(), F.lit(False))).cast("bigint").alias("nok_rows")
    )


def _totals(spark: SparkSession, store: str, slot: int) -> tuple[int, DataFrame]:
    """The last batch of one of the two stored totals (-1: none), and its counts."""
    rows = read_stored(spark, f"{store}/{slot}", TOTALS_SCHEMA)
    batch = rows.agg(F.max("batch")).first()[0]
    return -1 if batch is None else batch, rows.where(F.col("batch").isNull()).select(*COUNT_COLUMNS)


def add_batch(counts: DataFrame, store: str, batch: int) -> None:
    """Add the counts of a batch to the stored totals; adding the same batch again changes nothing."""
    spark = counts.sparkSession
    last, before = _totals(spark, store, (batch + 1) % 2)
    if last != batch - 1:
        raise LostTotalsError(f"batch {batch} needs the totals of batch {batch - 1}, but {store} has those of batch {last}")
    total = before.unionByName(counts).groupBy("station", "hour").agg(F.sum("n_rows").alias("n_rows"), F.sum("nok_rows").alias("nok_rows"))
    mark = spark.createDataFrame([(batch,)], "batch bigint")
    # One file, so that totals appear whole or not at all: a row for each station and hour is little.
    total.unionByName(mark, allowMissingColumns=True).coalesce(1).write.mode("overwrite").parquet(f"{store}/{batch % 2}")


def read_counts(spark: SparkSession, store: str) -> DataFrame:
    """The counts after the last batch that was stored whole."""
    return max((_totals(spark, store, slot) for slot in (0, 1)), key=lambda x: x[0])[1]


def follow_failures(results: DataFrame, judge: Callable[[DataFrame], DataFrame], state_dir: str, available_now: bool = True) -> DataFrame:
    """Count the failures of a stream of results; ``judge`` turns a batch of them into judged measurements.

    ``state_dir`` holds the stream's checkpoint and the totals. A stopped stream goes on where it ended when it is started
    again with the same folder. By default it ends once all that has arrived is counted. Returns the counts.
    """
    writer = results.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.foreachBatch(lambda rows, batch: add_batch(count_failures(judge(rows)), f"{state_dir}/totals", batch))
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        query.awaitTermination()
    return read_counts(results.sparkSession, f"{state_dir}/totals")
