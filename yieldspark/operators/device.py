"""Device metadata per group (folder, serial or block) and device history blocks.

A metadata rule names a field and where it may come from, in priority order: a version column
of the file load, a column of the rows themselves, measurements whose test name matches the rule's key (through the
name tiers of ``metadata_by_test_name``), the folder's sidecar log, then measurements named like the sidecar
log's stem. The first source with a value wins for each group and field. All fields come from one aggregation, so
the rows are read once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldspark.functions.names import key_alnum
from yieldspark.operators.metadata import match_serial, name_tier


@dataclass
class MetadataRule:
    field: str
    key: str | None = None
    aliases: list[str] = field(default_factory=list)
    version_column: str | None = None
    log_file: str | None = None
    regex: str | None = None
    column: str | None = None


def _text(value: Column) -> Column:
    """The value as text without outer spaces; null if nothing is left."""
    return F.nullif(F.trim(value.cast("string")), F.lit(""))


def _first(value: Column) -> Column:
    """Aggregate: the value of the earliest row that has one, undated rows last."""
    return F.min(F.when(_text(value).isNotNull(), F.struct(F.col("ts").isNull(), "ts", _text(value).alias("value"))))["value"]


def _named(key: str, aliases: list[str]) -> Column:
    """Aggregate: the value of the measurement whose name matches best, of these the latest."""
    tier, value = name_tier(F.col("test_name"), key, aliases, F.col("_alnum")), _text(F.coalesce("value_raw", F.col("value").cast("string")))
    best = F.struct((-tier["tier"]).alias("tier"), (-tier["rank"]).alias("rank"), F.col("ts").isNotNull(), "ts", value.alias("value"))
    return F.max(F.when(tier.isNotNull() & value.isNotNull(), best))["value"]


def extract_metadata(
    rows: DataFrame, group: list[str], rules: list[MetadataRule], sidecars: DataFrame | None = None
) -> DataFrame:
    """(group..., field, value, origin) with the first available value per group and field.

    ``sidecars`` holds (folder, field, value) found in sidecar logs; it applies to groups of
    rows with a ``folder`` column. Rows with a null in a group column belong to no group.
    """
    for c in group:
        rows = rows.where(F.col(c).isNotNull())
    rows = rows.withColumn("_alnum", key_alnum("test_name"))
    has_logs = sidecars is not None and "folder" in rows.columns
    found, from_logs, fields = [], [], []
    for i, rule in enumerate(rules):
        sources = {
            "version": _first(F.col("versions")[rule.version_column]) if rule.version_column and "versions" in rows.columns else None,
            "column": _first(F.col(rule.column)) if rule.column in rows.columns else None,
            "measurement": _named(rule.key, rule.aliases) if rule.key else None,
            "sidecar": _text(F.col("_logs")[rule.field]) if rule.log_file and has_logs else None,
            "log name": _named(rule.log_file.rsplit(".", 1)[0], []) if rule.log_file else None,
        }
        sources = {origin: value for origin, value in sources.items() if value is not None}
        if not sources:
            continue
        for origin, value in sources.items():
            (from_logs if origin == "sidecar" else found).append((f"{i}:{origin}", value))
        first = [F.when(F.col(f"`{i}:{o}`").isNotNull(), F.struct(F.col(f"`{i}:{o}`").alias("value"), F.lit(o).alias("origin"))) for o in sources]
        best = F.coalesce(*first)
        fields.append(F.struct(F.lit(rule.field).alias("field"), best["value"].alias("value"), best["origin"].alias("origin")))
    groups = rows.groupBy(*group).agg(*[value.alias(name) for name, value in found])
    if from_logs:
        logs = sidecars.groupBy(F.col("folder").alias("_folder")).agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("_logs"))
        # Logs are joined with folders and not with rows: rows without a folder would all meet in one task.
        if "folder" in group:
            groups = groups.join(logs, F.col("folder") == F.col("_folder"), "left").select("*", *[value.alias(name) for name, value in from_logs])
        else:
            folders = rows.where(F.col("folder").isNotNull()).select(*group, "folder").distinct().join(logs, F.col("folder") == F.col("_folder"))
            groups = groups.join(folders.groupBy(*group).agg(*[F.min(value).alias(name) for name, value in from_logs]), group, "left")
    return groups.select(*group, F.inline(F.array(*fields))).where(F.col("value").isNotNull())


def metadata_map(meta: DataFrame, group: list[str]) -> DataFrame:
    """Fields of each group as a map (field -> value)."""
    return meta.groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("metadata"))


def serial_metadata(
    rows: DataFrame, query: str, rules: list[MetadataRule], sidecars: DataFrame | None = None
) -> DataFrame:
    """Device history for a serial search: one block per serial and (source, station) for
    database rows or per folder for file rows, with the block's first-row attributes and its
    metadata. Blocks never mix serials."""
    m = match_serial(rows, query)
    has_folder = "folder" in rows.columns
    block = F.when(
        F.col("folder").isNotNull(), F.concat(F.lit("folder:"), F.col("folder"))
    ) if has_folder else F.lit(None).cast("string")
    block = F.coalesce(
        block,
        F.when(F.col("source").isNotNull() | F.col("station").isNotNull(),
               F.concat_ws(" / ", F.coalesce("source", F.lit("")), F.coalesce("station", F.lit("")))),
        F.lit("all rows"),
    )
    b = m.withColumn("block", block)
    first = F.struct(F.col("ts").isNull().alias("undated"), F.col("ts").alias("ts"), F.col("test_name").alias("t"))
    attrs = b.groupBy("sn", "block").agg(
        F.count("*").alias("n_rows"),
        F.min_by(F.struct("station", "source", "operation", "raw_date", "device_sn"), first).alias("f"),
    )
    meta = metadata_map(extract_metadata(b, ["sn", "block"], rules, sidecars), ["sn", "block"])
    j = attrs.join(meta, ["sn", "block"], "left")
    return j.select(
        "sn", "block", "n_rows",
        F.col("f.station").alias("station"), F.col("f.source").alias("source"),
        F.col("f.operation").alias("operation"), F.col("f.raw_date").alias("raw_date"),
        F.col("f.device_sn").alias("device_sn"),
        F.coalesce("metadata", F.create_map().cast("map<string,string>")).alias("metadata"),
    )
