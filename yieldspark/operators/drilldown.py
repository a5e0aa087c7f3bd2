"""Drill-down lists: the first rows of a unit bucket or failure list, with the full count.

Lists are top-k (``orderBy(...).limit(k)``), planned as a per-partition top-k plus a final merge,
so no partition ever holds more than k rows; the full count is a separate aggregate used as a
scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldspark.functions.numbers import shortest_decimal
from yieldspark.operators.limits import sequence_index
from yieldspark.schema import NOK, UNIT_KEY, unit_key_text

LIST_ROWS = 500


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def list_units(units: DataFrame, bucket: str = "nok", k: int = LIST_ROWS) -> DataFrame:
    """Units of a bucket ('ok', 'nok' or 'total') in unit-key order, first k, with full count."""
    rows = units
    if bucket == "nok":
        rows = units.where(F.col("status") == NOK)
    elif bucket == "ok":
        rows = units.where(F.col("status") != NOK)
    order = [F.col(c).asc_nulls_first() for c in ("raw_date", "sn", "station", "source", "operation")]
    total = rows.agg(F.count("*")).scalar()
    top = _ranked(rows, order, k)
    return top.select(
        "rank", *UNIT_KEY, "rep_test", "rep_value", "rep_error",
        total.alias("total_count"), (total > k).alias("truncated"),
    )


def list_all_units(units: DataFrame) -> DataFrame:
    """The unit lists of all three buckets in full, ranked as in list_units, with each bucket's count."""
    buckets = units.withColumn("bucket", F.explode(F.array(F.when(F.col("status") == NOK, "nok").otherwise("ok"), F.lit("total"))))
    ranked = sequence_index(buckets, ["bucket"], ["raw_date", "sn", "station", "source", "operation"])
    totals = ranked.groupBy("bucket").agg(F.count("*").alias("total_count"))
    return ranked.join(F.broadcast(totals), "bucket").select(
        "bucket", (F.col("idx") + 1).alias("rank"), "source", "sn", "station", "raw_date", "operation", "status", "rep_test", "rep_value", "rep_error", "total_count",
    )


def error_text() -> F.Column:
    """The value and its error description; a numeric cell has no raw text and is given as a number."""
    value = F.coalesce(F.col("value_raw"), shortest_decimal("value"))
    return F.when(F.col("error_desc").isNotNull(), F.concat_ws(" - ", value, "error_desc")).otherwise(F.col("value_raw"))


def list_failures(judged: DataFrame, test_name: str, k: int = LIST_ROWS) -> DataFrame:
    """NOK rows of one test in time order, first k, with error text and full count."""
    rows = judged.where((F.col("test_name") == test_name) & (F.col("status") == NOK))
    order = [F.col(c).asc_nulls_first() for c in ("ts", "sn", "station", "source", "operation", "value")]
    total = rows.agg(F.count("*")).scalar()
    top = _ranked(rows, order, k)
    return top.select(
        "rank", "sn", "station", "source", "operation", "value", "raw_date",
        error_text().alias("error_text"),
        total.alias("total_count"), (total > k).alias("truncated"),
    )


def unit_detail(judged: DataFrame, unit_key: DataFrame, k: int = LIST_ROWS) -> DataFrame:
    """Rows of the unit whose key text equals ``unit_key`` (one-row DataFrame with ``unit_key``).

    Ordered NOK first, then test name, value (nulls last) and raw value (nulls last); first k.
    """
    key = unit_key.select("unit_key").scalar()
    rows = judged.withColumn("unit_key", unit_key_text()).where(F.col("unit_key") == key)
    order = [
        F.when(F.col("status") == NOK, 0).otherwise(1),
        F.col("test_name").asc_nulls_last(),
        F.col("value").asc_nulls_last(),
        F.col("value_raw").asc_nulls_last(),
    ]
    top = _ranked(rows, order, k)
    return top.select(
        "unit_key", "rank", "test_name", "value", "value_raw", "status", "unit",
        "applied_lo", "applied_hi", "error_desc",
    )
