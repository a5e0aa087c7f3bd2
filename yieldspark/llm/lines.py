"""Removal of lines that many sites share.

The spread of a line is the number of distinct sites on which it stands. A HyperLogLog sketch per line hash
gives it for all lines in one aggregation; lines whose estimate is too near the threshold to trust are
counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldspark.llm.tables import read, saved

SKETCH_BITS = 10
#: Four standard errors of a sketch of 2 ** SKETCH_BITS registers, as a share of the estimate.
MARGIN = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def shared_lines(lines: DataFrame, sites: int) -> DataFrame:
    """The line values (column line) that stand on at least the given number of distinct sites; a null site is a site."""
    lines = lines.select("line", F.xxhash64("site").alias("site"))
    spread = saved(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
        .where(F.col("sites") >= sites * (1 - MARGIN) - 1)
    )
    sure = F.col("sites") > sites * (1 + MARGIN) + 1
    near = lines.join(spread.where(~sure).select("line"), "line", "left_semi")
    exact = near.groupBy("line", "site").agg(F.lit(1).alias("one")).groupBy("line").count().where(F.col("count") >= sites)
    return spread.where(sure).select("line").unionByName(exact.select("line"))


def remove_shared_lines(docs: DataFrame, sites: int = 10, text: str = "text", site: str = "source", key: str = "doc_id") -> DataFrame:
    """Remove from every text the lines that stand on at least ``sites`` distinct sites.

    Lines are compared without white space at either end; blank lines stay. Adds n_lines (lines that are
    not blank) and n_removed (replacing columns of those names); other columns are kept, a null text stays
    null with no lines. Rows that share a key are treated alike, since a line is judged by its content.
    """
    trimmed = lambda line: F.regexp_replace(line, r"\A[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\z", "")
    hashes = F.transform(F.split(text, "\n", -1), lambda line: F.when(trimmed(line) != "", F.xxhash64(trimmed(line))))
    lines = docs.select(F.col(key).alias("_key"), F.col(site).alias("site"), F.explode(hashes).alias("line")).where("line is not null")
    found = lines.join(shared_lines(lines, sites), "line", "left_semi").groupBy("_key").agg(F.collect_set("line").alias("_shared"))
    kept = docs.drop("n_lines", "n_removed").join(found, F.col(key).eqNullSafe(F.col("_key")), "left")
    kept = kept.withColumn("_lines", F.arrays_zip(F.split(text, "\n", -1).alias("line"), hashes.alias("hash")))
    bad = lambda x: F.coalesce(F.array_contains("_shared", x["hash"]), F.lit(False))
    return (
        kept.withColumn("n_lines", F.coalesce(F.size(F.filter("_lines", lambda x: x["hash"].isNotNull())), F.lit(0)).cast("long"))
        .withColumn("n_removed", F.when(F.col("_shared").isNull() | F.col(text).isNull(), 0).otherwise(F.size(F.filter("_lines", bad))).cast("long"))
        .withColumn(text, F.when(F.col("n_removed") == 0, F.col(text)).otherwise(F.array_join(F.filter("_lines", lambda x: ~bad(x))["line"], "\n")))
        .withColumn("n_lines", F.when(F.col(text).isNull(), 0).otherwise(F.col("n_lines")))
        .drop("_key", "_shared", "_lines")
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return remove_shared_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
