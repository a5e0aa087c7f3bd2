"""Device metadata: serial search and metadata values found among a device's measurements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldspark.functions.names import key_alnum
from yieldspark.operators.sizing import broadcast_if_small

# Shortest normalised key for which a containment match (either way) is trusted.
CONTAINMENT_MIN_CHARS = 6


def match_serial(measurements: DataFrame, query: str, regex: bool = False) -> DataFrame:
    """Rows whose sn or device_sn contains the query, ignoring case.

    The query is literal text by default (``regex=True`` treats it as a pattern); a blank query
    matches nothing and null serials never match.
    """
    if not query.strip():
        return measurements.where(F.lit(False))
    if regex:
        pat = "(?i)" + query
        cond = F.col("sn").rlike(pat) | F.col("device_sn").rlike(pat)
    else:
        q = F.lit(query.lower())
        cond = F.lower("sn").contains(q) | F.lower("device_sn").contains(q)
    return measurements.where(F.coalesce(cond, F.lit(False)))


def name_tier(name: Column, key: str, aliases: list[str], alnum: Column | None = None) -> Column:
    """(tier, rank) of a test name as a source of the metadata field ``key``, or null.

    ``alnum`` is the name's alphanumeric key, if it is at hand.

    1: equals the key ignoring case; 2: equals an alias ignoring case (rank = alias position);
    3: equal alphanumeric keys; 4: one alphanumeric key contains the other (long keys only).
    """
    low = F.lower(name)
    alnum = key_alnum(name) if alnum is None else alnum
    key_alnum_text = "".join(ch for ch in key.lower() if ch.isascii() and ch.isalnum())
    tier = F.when(low == key.lower(), F.struct(F.lit(1).alias("tier"), F.lit(0).alias("rank")))
    for i, a in enumerate(aliases):
        tier = tier.when(low == a.lower(), F.struct(F.lit(2).alias("tier"), F.lit(i).alias("rank")))
    if key_alnum_text:
        tier = tier.when(
            (alnum != "") & (alnum == key_alnum_text), F.struct(F.lit(3).alias("tier"), F.lit(0).alias("rank"))
        )
        if len(key_alnum_text) >= CONTAINMENT_MIN_CHARS:
            tier = tier.when(
                (alnum != "") & (alnum.contains(key_alnum_text) | F.lit(key_alnum_text).contains(alnum)),
                F.struct(F.lit(4).alias("tier"), F.lit(0).alias("rank")),
            )
    return tier


def metadata_by_test_name(
    measurements: DataFrame, key: str, aliases: list[str], group: list[str] | None = None
) -> DataFrame:
    """Per group (default: serial), the value of metadata field ``key`` from the best-matching
    measurement names: the best tier, then the latest row (ts descending, nulls last, then raw
    text descending). The value is the raw text, else the number as text."""
    g = group or ["sn"]
    names = measurements.select("test_name").where(F.col("test_name").isNotNull()).distinct()
    tiers = names.select(F.col("test_name").alias("t_name"), name_tier(F.col("test_name"), key, aliases).alias("t"))
    tiers = broadcast_if_small(tiers.where(F.col("t").isNotNull()))
    rows = measurements
    for c in g:
        rows = rows.where(F.col(c).isNotNull())
    j = rows.join(tiers, rows["test_name"] == tiers["t_name"], "inner")
    best = j.groupBy(*g).agg(
        F.max(
            F.struct(
                (-F.col("t.tier")).alias("neg_tier"),
                (-F.col("t.rank")).alias("neg_rank"),
                F.col("ts").isNotNull().alias("dated"),
                F.col("ts").alias("ts"),
                F.col("value_raw").alias("value_raw"),
                F.col("value").alias("value"),
                F.col("test_name").alias("test_name"),
            )
        ).alias("b")
    )
    b = F.col("b")
    return best.select(
        *g,
        F.coalesce(b["value_raw"], b["value"].cast("string")).alias("value"),
        (-b["neg_tier"]).cast("int").alias("tier"),
        b["test_name"].alias("matched_test"),
    )
