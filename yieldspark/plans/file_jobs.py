"""Jobs over the landing area of station files. Each takes (spark, tables_dir).

The landing area is read as a listing table (``station_files``) shaped like Spark's
``binaryFile`` source; ``load_landing`` reads a live folder the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldspark.functions.times import parse_time
from yieldspark.plans.site import Site
from yieldspark.schema import MEASUREMENT_COLUMNS
from yieldspark.sources import archives as arc
from yieldspark.sources import files as fl

# Sidecar rules: (field, log file name, regular expression).
SIDECAR_RULES = [
    ("chip_id", "chip_id.log", r"OK\s+(\w+)"),
    ("fw_check_version", "fw_check.log", r"OK\s+([0-9.]+)"),
]
VERSION_COLUMNS = [out for _, out in fl.VERSION_VARIABLES]


def station_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Site(spark, tables_dir).table("station_files")


def load_landing(spark: SparkSession, folder: str) -> DataFrame:
    """A live landing folder as a listing (path, modification_time, length, content)."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
        .select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"), "length", "content")
    )


def with_archive_members(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The listing plus accepted archive members as files; and the rejected archives."""
    members, rejected = arc.ingest_archives(files, fl.LOADED_NAMES)
    expanded = files.where(~F.col("path").rlike(fl.ARCHIVE_SUFFIX)).unionByName(arc.members_as_files(members))
    return expanded, rejected


def file_measurements(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The whole file load of a listing (archives already expanded).

    CSV rows of one CSV per folder, then rows of every detail.log, each with the folder's
    versions. Returns (measurements with path, line, folder and versions; skipped files).
    """
    csv_rows, skipped = fl.ingest_csv(files)
    csv_rows = fl.first_csv_per_folder(csv_rows).withColumn("format", F.lit("csv"))
    logs = fl.detail_logs(files)
    log_rows = fl.ingest_logs(logs)
    rows = csv_rows.unionByName(log_rows, allowMissingColumns=True)
    versions = fl.extract_versions(logs)
    rows = fl.attach_versions(rows, versions)
    out = rows.select(
        "path", "line", "format", fl.folder_of().alias("folder"),
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("origin"),
        "sn",
        F.lit(None).cast("string").alias("device_sn"),
        "station", "operation", "test_name", "value_raw", "value", "unit", "ts", "raw_date",
        fl.base_name().alias("file"),
        "lower_limit", "upper_limit",
        F.lit(None).cast("string").alias("error_desc"),
        F.struct(*VERSION_COLUMNS).alias("versions"),
    )
    return out, skipped


def load_files(files: DataFrame, date_from: int | None = None, date_to: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Prune by folder date, expand archives, load; returns (measurements, rejects)."""
    pruned = fl.prune_by_path_date(files, date_from, date_to).drop("day_ymd")
    expanded, rejected = with_archive_members(pruned)
    rows, skipped = file_measurements(expanded)
    rejects = skipped.unionByName(rejected.select(F.col("archive").alias("path"), "reason"))
    return rows, rejects


def all_file_rows(files: DataFrame) -> DataFrame:
    """Rows of every result CSV and detail log, archive members included, without choosing one CSV per folder."""
    expanded, _ = with_archive_members(files)
    csv_rows, _ = fl.ingest_csv(expanded)
    return csv_rows.withColumn("format", F.lit("csv")).unionByName(fl.ingest_logs(fl.detail_logs(expanded)), allowMissingColumns=True)


def load_days(files: DataFrame, date_from: int | None, date_to: int | None) -> DataFrame:
    """Measurements of the files, archive members included, whose folder date lies in the inclusive range or is missing."""
    expanded, _ = with_archive_members(files)
    day = fl.path_day()
    inside = day.between(date_from or 0, date_to or 99_999_999)
    rows, _ = file_measurements(expanded.where(day.isNull() | inside))
    return rows.select(*MEASUREMENT_COLUMNS)


# ---------------------------------------------------------------- registered jobs

def scan_log_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result CSVs and detail logs of the landing area with their unit folder."""
    return fl.scan_log_tree(station_files(spark, tables_dir))


def path_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station, serial and test time of each listed file from its folder path."""
    return fl.path_attributes(station_files(spark, tables_dir).where(fl.kind_of().isNotNull()))


def prune_by_path_date(spark: SparkSession, tables_dir: str, date_from: int = 20260201, date_to: int = 20260214) -> DataFrame:
    """Landing files whose folder date is in the inclusive range, undated ones kept."""
    return fl.prune_by_path_date(station_files(spark, tables_dir), date_from, date_to).select("path", "day_ymd")


def decode_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of each listed CSV and log: UTF-8 when valid, else Latin-1."""
    return fl.decode_text(station_files(spark, tables_dir).where(fl.kind_of().isNotNull()))


def ingest_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurement rows of every result CSV."""
    rows, _ = fl.ingest_csv(station_files(spark, tables_dir))
    return rows


def skipped_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result CSVs skipped by the CSV ingest, with the reason."""
    _, skipped = fl.ingest_csv(station_files(spark, tables_dir))
    return skipped


def first_csv_per_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV rows of one result CSV per unit folder."""
    rows, _ = fl.ingest_csv(station_files(spark, tables_dir))
    return fl.first_csv_per_folder(rows)


def ingest_transcript_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.ingest_transcript_log(fl.detail_logs(station_files(spark, tables_dir)))


def ingest_delimited_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.ingest_delimited_log(fl.without_transcripts(fl.detail_logs(station_files(spark, tables_dir))))


def ingest_text_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs = fl.without_transcripts(fl.detail_logs(station_files(spark, tables_dir)))
    return fl.ingest_text_log(logs.where(fl.header_delimiter().isNull()))


def ingest_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.ingest_logs(fl.detail_logs(station_files(spark, tables_dir))).drop("file")


def extract_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.extract_versions(fl.detail_logs(station_files(spark, tables_dir)))


def attach_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version values of the folder's detail.log on every CSV and log row."""
    files = station_files(spark, tables_dir)
    csv_rows, _ = fl.ingest_csv(files)
    csv_rows = fl.first_csv_per_folder(csv_rows).select("path", "line")
    logs = fl.detail_logs(files)
    log_rows = fl.ingest_logs(logs).select("path", "line")
    rows = csv_rows.unionByName(log_rows)
    return fl.attach_versions(rows, fl.extract_versions(logs)).select("path", "line", *VERSION_COLUMNS)


def metadata_from_sidecars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.metadata_from_sidecars(station_files(spark, tables_dir), SIDECAR_RULES)


def ingest_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, _ = arc.ingest_archives(station_files(spark, tables_dir))
    return members


def rejected_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, rejected = arc.ingest_archives(station_files(spark, tables_dir))
    return rejected


def parse_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw date texts of CSV, delimited and free-text rows with their parsed time."""
    csv_rows, _ = fl.ingest_csv(station_files(spark, tables_dir))
    texts = (
        csv_rows.select("raw_date")
        .unionByName(ingest_delimited_log(spark, tables_dir).select("raw_date"))
        .unionByName(ingest_text_log(spark, tables_dir).select("raw_date"))
        .where(F.col("raw_date").isNotNull())
        .distinct()
    )
    return texts.select("raw_date", parse_time("raw_date").alias("ts"))


def load_log_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole file load: CSVs and detail logs (archives expanded) as measurement rows."""
    rows, _ = load_files(station_files(spark, tables_dir))
    return rows


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and archives the whole file load skipped, with the reason."""
    _, rejects = load_files(station_files(spark, tables_dir))
    return rejects


def file_run_summary(
    spark: SparkSession, tables_dir: str, date_from: int = 20260201, date_to: int = 20260214,
) -> DataFrame:
    """Load the landing area over a date range as one run, store its snapshot and summary."""
    from yieldspark.plans import runs as rn

    site = Site(spark, tables_dir)
    run_id = f"files-{date_from}-{date_to}"
    rows, _ = load_files(site.table("station_files"), date_from, date_to)
    store = rn.snapshot_store(spark)
    rn.save_runs(rows.select(*MEASUREMENT_COLUMNS).withColumn("run_id", F.lit(run_id)), store, [run_id])
    stored = rn.read_runs(spark, store, [run_id])
    catalog = spark.createDataFrame(
        [(run_id, "files", "", "landing")], "run_id string, data_source string, db_profile string, path string"
    ).withColumn("created_at", F.localtimestamp())
    summaries = rn.run_summaries(stored, catalog, site.spec_entries, site.tester_table)
    out = rn.summary_store(spark)
    rn.save_summaries(summaries, out)
    return spark.read.parquet(out).where(F.col("run_id") == run_id).select(*summaries.columns)


def load_measurements(
    spark: SparkSession, tables_dir: str, kind: str = "files", date_from: int | None = 20260201,
    date_to: int | None = 20260214, tests: list[str] | None = None,
) -> DataFrame:
    """One entry for files or the database over a date range, optionally restricted to tests."""
    from yieldspark.functions.times import day_start, next_day_start
    from yieldspark.operators import search as srch

    if kind == "files":
        rows, _ = load_files(station_files(spark, tables_dir), date_from, date_to)
        rows = rows.select(*MEASUREMENT_COLUMNS)
    else:
        f = srch.SearchFilter(
            time_from=day_start(date_from) if date_from else None,
            time_to=next_day_start(date_to) if date_to else None,
            time_to_exclusive=True,
            tests=tests,
        )
        rows = srch.search(spark, tables_dir, f)
    if tests:
        rows = rows.where(F.col("test_name").isin(tests))
    return rows


# ---------------------------------------------------------------- device metadata

def metadata_rules() -> list:
    """Metadata fields of this site: where each value may be found, in priority order."""
    from yieldspark.operators.device import MetadataRule

    return [
        MetadataRule("second_serial", column="device_sn"),
        MetadataRule("firmware_version", key="FW_Version_Check", aliases=["fw_version", "FW_Check"], version_column="fw_version"),
        MetadataRule("bootloader_version", version_column="bootloader_version"),
        MetadataRule("boardloader_version", version_column="boardloader_version"),
        MetadataRule("hardware_id", key="hw_id", version_column="hw_version"),
        MetadataRule("touch_version", version_column="touch_version"),
        MetadataRule("station_id", key="Station_ID"),
        MetadataRule("fixture_id", key="Fixture_ID"),
        MetadataRule("operator", key="Operator", aliases=["Operator_Name"]),
        MetadataRule("chip_id", key="chip_id", log_file="chip_id.log", regex=r"OK\s+(\w+)"),
        MetadataRule("fw_check_version", log_file="fw_check.log", regex=r"OK\s+([0-9.]+)"),
    ]


def _sidecars(files: DataFrame, rules: list) -> DataFrame:
    found = [(r.field, r.log_file, r.regex) for r in rules if r.log_file and r.regex]
    return fl.metadata_from_sidecars(files, found)


def extract_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata per unit folder (file load) and per serial (database), first available source wins."""
    from yieldspark.operators.device import extract_metadata as extract

    site = Site(spark, tables_dir)
    files = site.table("station_files")
    rules = metadata_rules()
    file_rows, _ = load_files(files)
    by_folder = extract(file_rows, ["folder"], rules, _sidecars(files, rules))
    by_serial = extract(site.measurements, ["sn"], rules)
    return by_folder.select(F.lit("folder").alias("group_kind"), F.col("folder").alias("group_key"), "field", "value", "origin").unionByName(
        by_serial.select(F.lit("sn").alias("group_kind"), F.col("sn").alias("group_key"), "field", "value", "origin")
    )


def serial_metadata(spark: SparkSession, tables_dir: str, query: str = "500000000000001") -> DataFrame:
    """Device history of a serial search over file and database rows, in blocks with metadata."""
    from yieldspark.operators.device import serial_metadata as history

    site = Site(spark, tables_dir)
    files = site.table("station_files")
    rules = metadata_rules()
    file_rows, _ = load_files(files)
    rows = file_rows.select(*MEASUREMENT_COLUMNS, "folder", "versions").unionByName(
        site.measurements.select(*MEASUREMENT_COLUMNS), allowMissingColumns=True
    )
    # The history needs the matching rows twice: for the blocks and for their metadata.
    from yieldspark.operators.metadata import match_serial

    rows = match_serial(rows, query).checkpoint()
    return history(rows, query, rules, _sidecars(files, rules))
