"""Contiguous shards of near-equal bytes in which equal texts stay together.

Groups of equal texts are atomic and ordered by a hash of the text. The smallest shard capacity for
which a greedy pass over the ordered group sizes needs no more than the wanted number of shards is
found by binary search, and the shards are cut where that pass cuts. The driver sees sizes of hash
ranges only; ranges in which a cut may fall are split further until each cut lies between groups.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldspark.llm.tables import read, saved

FIRST_BITS, MORE_BITS = 14, 8


def greedy_cuts(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Numbers of leading cells after each greedily filled shard; ends: running sizes of the ordered cells."""
    cuts, at = [], 0
    for _ in range(shards):
        base = int(ends[at - 1]) if at else 0
        at = int(np.searchsorted(ends, base + capacity, side="right"))
        cuts.append(at)
    return cuts


def smallest_capacity(ends: np.ndarray, shards: int) -> int:
    """Smallest capacity at which greedy filling puts all cells into the given number of shards."""
    low, high = -(-int(ends[-1]) // shards), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, middle, shards)[-1] == len(ends):
            high = middle
        else:
            low = middle + 1
    return low


def _cells(groups: DataFrame, bits: int) -> list[tuple[int, int, bool]]:
    """(first hash, size, whether it is a single group) of each hash range of 64 - bits bits, in order."""
    found = groups.groupBy(F.shiftright("text_key", 64 - bits).alias("cell")).agg(F.sum("size").alias("size"), F.min("text_key").alias("first"), F.max("text_key").alias("last"))
    return sorted((r["first"], r["size"], r["first"] == r["last"]) for r in found.collect())


def _first_keys(groups: DataFrame, shards: int) -> list[int]:
    """The hash with which each shard but the first begins."""
    bits, cells = FIRST_BITS, _cells(groups, FIRST_BITS)
    if not cells:
        return []
    while True:
        sizes = np.array([c[1] for c in cells], np.int64)
        ends = np.cumsum(sizes)
        high = smallest_capacity(ends, shards)
        low = max(-(-int(ends[-1]) // shards), max((c[1] for c in cells if c[2]), default=0))
        # The i-th cut lies between the greedy cut of whole cells at the lowest capacity and i times the highest.
        unsure = np.zeros(len(cells), bool)
        for i, cut in enumerate(greedy_cuts(ends, low, shards), 1):
            unsure[cut : int(np.searchsorted(ends, i * high, side="left")) + 1] = True
        split = [k for k in np.flatnonzero(unsure).tolist() if not cells[k][2]]
        if not split or high == low or bits >= 64:
            return [cells[k][0] for k in greedy_cuts(ends, high, shards) if k < len(cells)]
        named = groups.where(F.shiftright("text_key", 64 - bits).isin([cells[k][0] >> (64 - bits) for k in split]))
        bits = min(64, bits + MORE_BITS)
        gone = set(split)
        cells = sorted([c for k, c in enumerate(cells) if k not in gone] + _cells(named, bits))


def assign_shards(rows: DataFrame, shards: int) -> Column:
    """Shard of each row of rows (columns text_key and size), as an expression on text_key.

    A group of more than its fair share of the bytes gets a shard of its own, so that the others stay
    near-equal; at most shards - 1 groups can be that large.
    """
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("size"))
    left = rows.agg(F.sum("size")).first()[0] or 0
    alone: list[int] = []
    for group in groups.orderBy(F.desc("size"), "text_key").limit(shards - 1).collect():
        if group["size"] * (shards - len(alone)) < left:
            break
        alone.append(group["text_key"])
        left -= group["size"]
    others = groups.where(~F.col("text_key").isin(alone)) if alone else groups
    shard = F.lit(len(alone))
    for key in _first_keys(others, shards - len(alone)):
        shard = shard + (F.col("text_key") >= key).cast("int")
    for i, key in enumerate(alone):
        shard = F.when(F.col("text_key") == key, i).otherwise(shard)
    return shard.cast("int")


def shard_documents(docs: DataFrame, shards: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add size, text_crc32, shard and slot to every row of docs (or to its columns named in keep).

    size is the text's UTF-8 bytes plus 8 for the row; a null text counts as an empty one and shares its
    group. slot numbers the rows of a shard from 0 without gaps. Equal texts, repeated rows included,
    share a shard. With fewer groups than shards, some shards stay empty. Existing columns with the
    added names are replaced.
    """
    added = ("size", "text_crc32", "text_key", "shard", "slot")
    body = F.coalesce(F.col(text), F.lit(""))
    kept = [F.col(c) for c in (keep or docs.columns) if c.lower() not in added]
    rows = saved(docs.select(*kept, (F.octet_length(body) + 8).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("text_key")))
    placed = rows.withColumn("shard", assign_shards(rows.select("text_key", "size"), shards))
    # The saved table keeps its partitions, so a row's place in its partition numbers it within a small piece of its shard.
    placed = placed.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = placed.groupBy("shard", "_part").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_at"))
    return placed.join(pieces, ["shard", "_part"]).withColumn("slot", (F.col("_before") + within - 1).cast("long")).drop("_at", "_part", "_before", "text_key")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    placed = shard_documents(read(spark, tables_dir, "documents"), 24, keep=["doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
