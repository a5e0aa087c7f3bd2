"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldspark.session import ensure_checkpoint_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """The table, computed once and kept in the shared checkpoint folder; later reads survive lost executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def saved_as_dealt(df: DataFrame) -> DataFrame:
    """Like saved, but later joins on the key by which df is partitioned need no shuffle of it.

    A table saved from an adaptive plan forgets its partitioning, so adaptive planning is off while it is computed.
    """
    conf, name = df.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(name)
    conf.set(name, "false")
    try:
        return saved(df.select("*"))
    finally:
        conf.set(name, before)


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes; null as no bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def map_batches(df: DataFrame, schema: str, work: Callable[[pa.RecordBatch], dict[str, object]]) -> DataFrame:
    """Apply work to each Arrow batch of df; it returns the columns of schema by name."""
    names = StructType.fromDDL(schema).fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = work(batch)
            yield pa.RecordBatch.from_arrays([pa.array(columns[n]) if not isinstance(columns[n], pa.Array) else columns[n] for n in names], names)

    return df.mapInArrow(run, schema)
