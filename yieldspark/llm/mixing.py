"""Mixing sources to target weights by weighted fair queueing.

Each source's documents are shuffled by a hash. A document's virtual finish time is the running number
of words of its source divided by the source's target; read in order of finish time, the mix holds each
source in proportion to its target at any point, and it ends where the total budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldspark.llm.tables import WORD, read, saved

WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source with source_size and target, in words.

    Sources in code point order, null last, take the weights in turn. They share ``share`` times all
    words by weight; a target stops at ``most`` times its source's size, and the excess goes to the others
    by weight. The level at which that ends follows in one pass over the sources sorted by size to weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    by_ratio = Window.orderBy("ratio", F.col("source").isNull(), "source")
    full = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    open_ = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = (F.row_number().over(order) - 1) % len(weights)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("budget", share * F.sum("source_size").over(Window.partitionBy()))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(full), F.lit(0.0))) / F.sum("weight").over(open_))
        # The first source, from the smallest cap for its weight, that stays below its cap sets the level.
        .withColumn("open", F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", F.col("source").isNull().alias("last"), "source", "level")))
        .withColumn("level", F.min("open").over(Window.partitionBy())["level"])
        .select("source", "source_size", "budget", F.least("cap", F.coalesce("level", F.lit(float("inf"))) * F.col("weight")).alias("target"))
    )


def running_total(rows: DataFrame, keys: list[str], order: Column, piece: Column, value: str, name: str) -> DataFrame:
    """Add the running total of value within keys, in an order cut into pieces.

    piece must not fall as order rises. Totals of whole pieces are added up first, so no window holds more
    than one piece of a key.
    """
    rows = rows.withColumn("_piece", piece).withColumn("_order", order)
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys, "_piece").agg(F.sum(value).alias("_sum")).withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    starts = starts.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_piece").alias("_of"), "_start")
    same = F.col("_piece") == F.col("_of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    within = F.sum(value).over(Window.partitionBy(*keys, "_piece").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0))
    return rows.join(starts, same).withColumn(name, F.col("_start") + within).drop("_piece", "_order", "_of", "_start", *[f"_{k}" for k in keys])


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: int = 2, seed: int = 17) -> DataFrame:
    """The mix, a row for each copy of a document that it takes.

    docs has doc_key (any type; rows with equal keys are shuffled as one block), source and size. The
    result adds copy (from 1), source_size, target, finish and total (words of the mix up to this copy),
    and reading it in order of total gives the mix. Documents without words take no part. The same input
    gives the same mix.
    """
    docs = saved(docs)
    targets = source_targets(docs, weights, share, most).withColumnRenamed("source", "_source")
    rows = docs.where("size > 0")
    pieces = max(16, rows.count() // 20_000)
    shuffle = F.xxhash64("doc_key", F.lit(seed))
    place = F.pmod(F.shiftright(shuffle, 11), F.lit(2**52)) / 2.0**52
    queued = running_total(rows, ["source"], F.struct(place.alias("place"), "doc_key", "size"), F.floor(place * pieces), "size", "queued")
    copies = (
        queued.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(most))))
        .withColumn("finish", (F.col("queued") + (F.col("copy") - 1) * F.col("source_size")) / F.col("target"))
        # Each source passes its target by less than one document before the budget ends.
        .where((F.col("finish") - F.col("size") / F.col("target")) <= 1)
    )
    order = F.struct("finish", F.col("source").isNull().alias("last"), "source", "doc_key", "copy")
    total = running_total(copies, [], order, F.floor(F.least(F.col("finish"), F.lit(2.0)) * pieces), "size", "total")
    return total.where("total <= budget").drop("budget")


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and number of words of each document."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document: sources weigh 5, 2, 1 in turn and share 150 % of all words."""
    docs = saved(document_sizes(read(spark, tables_dir, "documents")))
    targets = source_targets(docs, WEIGHTS, 1.5, 2).select(F.col("source").alias("_source"), "source_size", "target")
    taken = mix_sources(docs.withColumnRenamed("doc_id", "doc_key")).groupBy("doc_key").agg(F.sum("size").alias("taken"))
    return (
        docs.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .join(taken, F.col("doc_id") == F.col("doc_key"), "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )
