"""Station files as measurements.

The landing area holds one folder per unit pass,
``<YYYYMMDD>/<station>/<serial>_<stamp>/``, with a result CSV, a ``detail.log`` and sidecar logs.
Its listing is a DataFrame shaped like Spark's ``binaryFile`` source (path, modification_time,
length, content), so the same jobs read a live folder (``spark.read.format('binaryFile')``) or
a stored listing.

Parsing stays in Spark expressions: texts are split into lines with ``posexplode`` and matched
with regular expressions. Only CSV tokenising (quotes may hold line breaks), batch transcripts and archive
expansion run Python inside tasks. What follows from a file's path is worked out once a file, before its rows.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yieldspark.functions.names import strip_ws
from yieldspark.functions.numbers import NUMBER_PATTERN, as_number
from yieldspark.functions.times import parse_time

CSV_NAME = r"^[0-9]+_[0-9]+\.csv$"
LOG_NAME = "detail.log"
# Files that a load reads measurements from.
LOADED_NAMES = CSV_NAME + r"|^detail\.log$"
STATION_PREFIX = "ST-"
# Value texts a result CSV uses for a missing value.
MISSING_VALUE_TOKENS = ["N/A", "NA", "n/a", "NULL", "NaN", "nan", "None"]
# Result-CSV test names that carry device metadata; their values are text.
CSV_METADATA_NAMES = ["Station_ID", "Fixture_ID", "FW_Version_Check", "Operator", "Operator_Name"]
# Columns that a load takes from a result CSV.
CSV_COLUMNS = ["TestName", "Value", "TestVariation", "Operation", "Units", "StartDateTime", "LowerLimit", "UpperLimit"]
# Rows of result CSVs sent on at once.
CSV_ROWS_SENT = 20_000
# Version variables set in batch transcripts, with the output column of each.
VERSION_VARIABLES = [
    ("fw_prodtest_ver", "fw_version"),
    ("bootloader_ver", "bootloader_version"),
    ("boardloader_ver", "boardloader_version"),
    ("hwid", "hw_version"),
    ("touch_ver", "touch_version"),
]
# Delimiters tried, in order, on the first line of a CSV-shaped log.
LOG_DELIMITERS = [",", "\t", ";", "|"]
LINE_BREAK = r"\r\n|\r|\n"
# Markers of a batch-script transcript, and its compare command (test name = the .log stem).
TRANSCRIPT_MARKERS = ["set bat_name=", "diags.exe /cvf"]
TRANSCRIPT_COMMAND = r"diags\.exe\s+/cvf\s+.*?log[\\/]([^.\\/]+)\.log\s+#"
TRANSCRIPT_VALUE = r"^([-\d.eE]+)\.000000\s+[<>=]"
# Free-text log patterns: key=value triples, a date anywhere, or a bare name-value-serial triple.
TEXT_KEY_VALUE = (
    r"(?i)(?:TestName|test)\s*[=:]\s*([^\s,;|]+).*?(?:Value|value)\s*[=:]\s*([\d.\-eE]+)"
    r".*?(?:SerialNumber|SN|Serial)\s*[=:]\s*([^\s,;|]+)"
)
TEXT_DATE = r"(\d{4}[-/]\d{2}[-/]\d{2}[\sT]\d{2}:\d{2}:\d{2}|\d{2}[-/]\d{2}[-/]\d{4}\s+\d{2}:\d{2}:\d{2})"
# A name is tried only where it begins, and never shortened: the time a long unbroken line takes follows its length.
TEXT_TRIPLE = r"(?<![A-Za-z0-9_\-.])([A-Za-z0-9_\-.]++)\s++([\d.\-eE]++)\s++([A-Za-z0-9_\-]+)"
ARCHIVE_SUFFIX = r"(?i)\.(zip|tar|tar\.gz|tgz)$"
# The archive of a member that is listed as <archive>/<member>.
ARCHIVE_OF_MEMBER = r"(?i)^(.*?\.(?:zip|tar|tar\.gz|tgz))/"


def base_name(path: Column | str = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def folder_of(path: Column | str = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def listed_file(path: Column | str = "path") -> Column:
    """The file of the landing area that a path belongs to: its archive, or itself outside archives."""
    p = F.col(path) if isinstance(path, str) else path
    return F.coalesce(F.nullif(F.regexp_extract(p, ARCHIVE_OF_MEMBER, 1), F.lit("")), p)


# ---------------------------------------------------------------- listing and decoding

def is_loadable(path: Column | str = "path") -> Column:
    """Whether a load reads the file: result CSVs, detail logs and archives."""
    p = F.col(path) if isinstance(path, str) else path
    name = base_name(p)
    return name.rlike(CSV_NAME) | (name == LOG_NAME) | p.rlike(ARCHIVE_SUFFIX)


def kind_of(path: Column | str = "path") -> Column:
    """'csv' for result CSVs, 'log' for detail logs, null for other files."""
    name = base_name(path)
    return F.when(name.rlike(CSV_NAME), F.lit("csv")).when(name == LOG_NAME, F.lit("log"))


def scan_log_tree(files: DataFrame) -> DataFrame:
    """Result CSVs and detail logs of a listing, with their unit folder and kind."""
    return files.select("path", folder_of().alias("folder"), kind_of().alias("kind"), "length").where(
        F.col("kind").isNotNull()
    )


def decoded(files: DataFrame) -> DataFrame:
    """Add ``encoding``, ``had_bom`` and ``text``: UTF-8 when valid (leading mark dropped), else Latin-1."""
    raw = F.col("content").cast("string")
    valid = F.is_valid_utf8(raw)
    bom = valid & (F.substring("content", 1, 3) == F.lit(bytes([0xEF, 0xBB, 0xBF])))
    text = F.when(valid, F.regexp_replace(raw, "^\ufeff", "")).otherwise(F.decode("content", "ISO-8859-1"))
    return files.withColumn("encoding", F.when(valid, F.lit("utf-8")).otherwise(F.lit("latin-1"))).withColumn(
        "had_bom", F.coalesce(bom, F.lit(False))
    ).withColumn("text", text)


def decode_text(files: DataFrame) -> DataFrame:
    d = decoded(files)
    return d.select("path", "encoding", "had_bom", F.length("text").cast("int").alias("n_chars"), "text")


# ---------------------------------------------------------------- path attributes

def _components(path: Column) -> Column:
    """Path components; those of an archive member leave out the archive's own path."""
    return F.split(F.regexp_replace(path, ARCHIVE_OF_MEMBER, ""), "/")


def path_station(path: Column | str = "path") -> Column:
    """First path component starting with the station prefix (any case), upper-cased, else 'Unknown'."""
    parts = _components(F.col(path) if isinstance(path, str) else path)
    hits = F.filter(parts, lambda p: F.upper(p).startswith(STATION_PREFIX))
    return F.coalesce(F.upper(F.try_element_at(hits, F.lit(1))), F.lit("Unknown"))


def _stamp_date(stamp: Column) -> Column:
    full = F.concat(
        F.substring(stamp, 1, 4), F.lit("-"), F.substring(stamp, 5, 2), F.lit("-"), F.substring(stamp, 7, 2),
        F.lit(" "), F.substring(stamp, 9, 2), F.lit(":"), F.substring(stamp, 11, 2), F.lit(":"),
        F.substring(stamp, 13, 2),
    )
    day = F.concat(F.substring(stamp, 1, 4), F.lit("-"), F.substring(stamp, 5, 2), F.lit("-"), F.substring(stamp, 7, 2))
    return F.when(stamp.rlike("^[0-9]{14}"), full).when(stamp.rlike("^[0-9]{8}"), day)


def _unit_component(p: Column) -> Column:
    return p.contains("_") & p.rlike("^[0-9]") & (F.length(F.substring_index(p, "_", 1)) >= 10)


def path_serial(path: Column | str = "path") -> tuple[Column, Column]:
    """(sn, raw_date) from the first ``<serial>_<stamp>`` path component; ('Unknown', null) if none."""
    parts = _components(F.col(path) if isinstance(path, str) else path)
    comp = F.try_element_at(F.filter(parts, _unit_component), F.lit(1))
    sn = F.coalesce(F.substring_index(comp, "_", 1), F.lit("Unknown"))
    stamp = F.regexp_extract(comp, r"^[^_]*_([^_.]*)", 1)
    return sn, _stamp_date(stamp)


def path_day(path: Column | str = "path") -> Column:
    """First path component of exactly eight ASCII digits, as an int."""
    parts = _components(F.col(path) if isinstance(path, str) else path)
    d = F.try_element_at(F.filter(parts, lambda p: p.rlike("^[0-9]{8}$")), F.lit(1))
    return d.cast("int")


def path_attributes(files: DataFrame) -> DataFrame:
    sn, raw_date = path_serial()
    return files.select(
        "path", path_station().alias("station"), sn.alias("sn"), raw_date.alias("raw_date"),
        parse_time(raw_date).alias("ts"), path_day().alias("day_ymd"),
    )


def archive_day(path: Column | str = "path") -> Column:
    name = base_name(path)
    return F.when(
        (F.col(path) if isinstance(path, str) else path).rlike(ARCHIVE_SUFFIX),
        F.regexp_extract(name, r"^([0-9]{8})", 1),
    )


def prune_by_path_date(files: DataFrame, date_from: int | None, date_to: int | None) -> DataFrame:
    """Files whose folder date (or archive name date) lies in the inclusive range; undated kept."""
    day = F.coalesce(path_day(), F.nullif(archive_day(), F.lit("")).cast("int"))
    out = files.withColumn("day_ymd", day)
    cond = F.col("day_ymd").isNull()
    rng = F.lit(True)
    if date_from is not None:
        rng = rng & (F.col("day_ymd") >= date_from)
    if date_to is not None:
        rng = rng & (F.col("day_ymd") <= date_to)
    return out.where(cond | rng)


# ---------------------------------------------------------------- result CSVs

def _tokenise(text: str | None) -> list | None:
    if text is None:
        return None
    csv.field_size_limit(2**31 - 1)  # cells may be long; the module's own limit would lose the file
    try:
        return [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    except csv.Error:
        return None


@F.pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
def csv_records(texts: pd.Series) -> pd.Series:
    """Records of each CSV text with standard quoting (quoted line breaks kept); null if unreadable."""
    return texts.map(_tokenise)


def _blank_to_null(c: Column) -> Column:
    return F.when(c.isNotNull() & (c != ""), c)


def csv_cells(text: str | None) -> tuple[str | None, str | None, list[list[str | None]]]:
    """(reason to skip the file, its first record's serial, and the cells of CSV_COLUMNS for each further record).

    Without an Operation column, the fourth column of a header with more than three names it.
    """
    records = _tokenise(text)
    if records is None:
        return "unreadable", None, []
    header = records[0] if records else []
    if "TestName" not in header or "Value" not in header:
        return "no TestName or Value header", None, []
    at = [header.index(c) if c in header else None for c in CSV_COLUMNS]
    if "Operation" not in header and len(header) > 3:
        at[CSV_COLUMNS.index("Operation")] = 3
    serial = header.index("SerialNumber") if "SerialNumber" in header and len(records) > 1 else None
    first = records[1][serial] if serial is not None and serial < len(records[1]) else None
    return None, first, [[r[i] if i is not None and i < len(r) else None for i in at] for r in records[1:]]


def _csv_rows(files: DataFrame, skipped: bool) -> DataFrame:
    """The rows of each result CSV with the columns of files other than text, or the skipped files with the reason.

    Rows are sent on a few files at a time, so memory follows the largest file and not the number of files.
    """
    added = ["reason"] if skipped else ["line", "file_sn", *CSV_COLUMNS]
    kept = [c for c in files.columns if c != "text"]
    types = [pa.int32() if c == "line" else pa.string() for c in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, rows = [], []
            for i, text in enumerate(batch.column("text")):
                reason, serial, cells = csv_cells(text.as_py())
                if skipped:
                    rows += [[reason]] if reason else []
                else:
                    rows += [[line, serial, *row] for line, row in enumerate(cells, 1)]
                of += [i] * (len(rows) - len(of))
                if rows and (len(rows) >= CSV_ROWS_SENT or i == len(batch) - 1):
                    for k in range(0, len(rows), CSV_ROWS_SENT):
                        files_of = batch.select(kept).take(pa.array(of[k : k + CSV_ROWS_SENT]))
                        columns = [pa.array(c, t) for c, t in zip(zip(*rows[k : k + CSV_ROWS_SENT]), types, strict=True)]
                        yield pa.RecordBatch.from_arrays([*files_of.columns, *columns], [*kept, *added])
                    of, rows = [], []

    schema = T.StructType([files.schema[c] for c in kept])
    for c in added:
        schema = schema.add(c, "integer" if c == "line" else "string")
    return files.select(*kept, "text").mapInArrow(run, schema)


def ingest_csv(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse result CSVs by each file's own header. Returns (rows, skipped files with a reason).

    Cleaning: retry variations, blank tests and missing values are dropped, as are non-numeric
    values of measurement (non-metadata) tests. The first record's serial overrides the path serial
    for the whole file; a row's StartDateTime overrides the path date.
    """
    src = decoded(files.where(kind_of() == "csv"))
    skipped = _csv_rows(src.select("path", "text"), skipped=True)
    sn_path, date_path = path_serial()
    rows = _csv_rows(src.select("path", "text", sn_path.alias("path_sn"), date_path.alias("path_date"), path_station().alias("station")), skipped=False)
    rows = rows.select("path", "line", "file_sn", "path_sn", "path_date", "station", *[F.trim(c).alias(c) for c in CSV_COLUMNS])
    test, value, op, unit = F.col("TestName"), F.col("Value"), F.col("Operation"), F.col("Units")
    numeric = value.rlike(NUMBER_PATTERN)
    keep = (
        ~F.coalesce(F.lower("TestVariation").contains("retry"), F.lit(False))
        & F.coalesce(test != "", F.lit(False))
        & F.coalesce(value != "", F.lit(False))
        & ~value.isin(MISSING_VALUE_TOKENS)
        & (numeric | test.isin(CSV_METADATA_NAMES))
    )
    out = rows.where(keep).withColumn("raw_date", F.coalesce(_blank_to_null(F.col("StartDateTime")), "path_date")).select(
        "path",
        "line",
        F.coalesce(_blank_to_null(F.trim("file_sn")), "path_sn").alias("sn"),
        "station",
        F.when(~F.lower(op).isin("nan", "none", ""), op).alias("operation"),
        test.alias("test_name"),
        value.alias("value_raw"),
        F.when(numeric, as_number(value)).alias("value"),
        F.when(~F.lower(unit).isin("nan", "times", ""), unit).alias("unit"),
        "raw_date",
        parse_time("raw_date").alias("ts"),
        as_number("LowerLimit").alias("lower_limit"),
        as_number("UpperLimit").alias("upper_limit"),
    )
    return out, skipped


def first_csv_per_folder(csv_rows: DataFrame) -> DataFrame:
    """Rows of one CSV per folder: the smallest base name among the folder's CSVs with rows."""
    rows = csv_rows.withColumn("folder", folder_of()).withColumn("file", base_name())
    winners = rows.groupBy("folder").agg(F.min("file").alias("__win"))
    j = rows.join(winners, "folder")
    return j.where(F.col("file") == F.col("__win")).drop("__win").select(
        "path", "line", "folder", "file", *[c for c in csv_rows.columns if c not in ("path", "line")]
    )


# ---------------------------------------------------------------- detail logs

def detail_logs(files: DataFrame) -> DataFrame:
    return decoded(files.where(kind_of() == "log")).select("path", "text")


def _transcript_values(text: str | None) -> list[dict[str, object]] | None:
    if text is None:
        return None
    found, test = [], None
    for number, line in enumerate(re.split(LINE_BREAK, text)):
        if test is None:
            command = re.search(TRANSCRIPT_COMMAND, line, re.ASCII)
            test = command and command[1]
            continue
        if value := re.search(TRANSCRIPT_VALUE, line.strip(" "), re.ASCII):
            found.append({"line": number, "test_name": test, "value_raw": value[1]})
        test = None
    return found


@F.pandas_udf(T.ArrayType(T.StructType().add("line", "integer").add("test_name", "string").add("value_raw", "string")))
def transcript_values(texts: pd.Series) -> pd.Series:
    """The values of each transcript, at the lines of their commands; null for a null text."""
    return texts.map(_transcript_values)


def with_transcript(logs: DataFrame) -> DataFrame:
    """Add ``transcript``: the values of batch-script transcripts (texts holding both markers), else null."""
    marked = F.col("text").contains(TRANSCRIPT_MARKERS[0]) & F.col("text").contains(TRANSCRIPT_MARKERS[1])
    return logs.withColumn("transcript", transcript_values(F.when(marked, F.col("text"))))


def without_transcripts(logs: DataFrame) -> DataFrame:
    """Logs that are no transcripts, or transcripts without a value."""
    return with_transcript(logs).where(F.coalesce(F.size("transcript"), F.lit(0)) <= 0).drop("transcript")


def ingest_transcript_log(logs: DataFrame) -> DataFrame:
    """Values of batch-script transcripts (texts holding both markers).

    A compare command names the test; the next line must read ``<n>.000000`` then a comparison.
    The line after a command is always consumed, so in a streak of commands only every other
    command counts.
    """
    sn, raw_date = transcript_serial()
    found = with_transcript(logs).where(F.size("transcript") > 0)
    found = found.select("path", "transcript", sn.alias("sn"), path_station().alias("station"), raw_date.alias("raw_date"))
    rows = found.withColumn("ts", parse_time("raw_date")).select("path", "sn", "station", "raw_date", "ts", F.inline("transcript"))
    return rows.select("path", "line", "sn", "station", "test_name", "value_raw", as_number("value_raw").alias("value"), "raw_date", "ts")


def transcript_serial() -> tuple[Column, Column]:
    """Transcripts look only at the first component with '_' starting with a digit."""
    parts = _components(F.col("path"))
    comp = F.try_element_at(F.filter(parts, lambda p: p.contains("_") & p.rlike("^[0-9]")), F.lit(1))
    prefix = F.substring_index(comp, "_", 1)
    sn = F.when(F.length(prefix) >= 10, prefix).otherwise(F.lit("Unknown"))
    stamp = F.regexp_extract(comp, r"^[^_]*_([^_.]*)", 1)
    day = F.try_element_at(F.filter(parts, lambda p: p.rlike("^[0-9]{8}$")), F.lit(1))
    day_text = F.concat(F.substring(day, 1, 4), F.lit("-"), F.substring(day, 5, 2), F.lit("-"), F.substring(day, 7, 2))
    return sn, F.coalesce(_stamp_date(F.when(F.length(prefix) >= 10, stamp)), day_text)


def header_delimiter() -> Column:
    """The first delimiter under which a log's first line names TestName, Value and SerialNumber; null if none does."""
    first = F.try_element_at(F.split("text", LINE_BREAK), F.lit(1))
    choice = None
    for d in LOG_DELIMITERS:
        cells = F.split(first, "\\" + d if d in "|" else d)
        ok = F.array_contains(cells, "TestName") & F.array_contains(cells, "Value") & F.array_contains(cells, "SerialNumber")
        choice = F.when(ok, F.lit(d)) if choice is None else choice.when(ok, F.lit(d))
    return choice


def _split_on(col: Column, delim: Column) -> Column:
    # Split on the literal delimiter (regex-quoted).
    return F.split(col, F.concat(F.lit("\\Q"), delim, F.lit("\\E")))


def ingest_delimited_log(logs: DataFrame) -> DataFrame:
    """Rows of CSV-shaped logs, read by the header found on the first line."""
    h = logs.withColumn("delim", header_delimiter()).where(F.col("delim").isNotNull())
    header = _split_on(F.try_element_at(F.split("text", LINE_BREAK), F.lit(1)), F.col("delim"))
    h = h.select("path", "text", "delim", header.alias("header"), path_station().alias("station"))
    lines = h.select("path", "delim", "header", "station", F.posexplode(F.split("text", LINE_BREAK)).alias("pos", "l"))
    rows = lines.where((F.col("pos") > 0) & (F.trim("l") != "")).withColumn("cells", _split_on(F.col("l"), F.col("delim")))

    def cell(name: str) -> Column:
        idx = F.array_position(F.col("header"), F.lit(name))
        return F.when(idx > 0, F.try_element_at(F.col("cells"), idx.cast("int")))

    date_idx = F.array_position(F.col("header"), F.lit("StartDateTime"))
    other = F.filter(F.col("header"), lambda c: F.lower(c).contains("date") | F.lower(c).contains("time"))
    other_idx = F.array_position(F.col("header"), F.try_element_at(other, F.lit(1)))
    di = F.when(date_idx > 0, date_idx).when(other_idx > 0, other_idx)
    raw_date = _blank_to_null(F.try_element_at(F.col("cells"), di.cast("int")))
    found = rows.select(
        "path",
        (F.col("pos") + 1).cast("int").alias("line"),
        cell("SerialNumber").alias("sn"),
        "station",
        F.trim(cell("TestName")).alias("test_name"),
        cell("Value").alias("value_raw"),
        _blank_to_null(cell("Units")).alias("unit"),
        raw_date.alias("raw_date"),
    )
    return found.select(
        "path", "line", "sn", "station", "test_name", "value_raw", as_number("value_raw").alias("value"), "unit", "raw_date",
        parse_time("raw_date").alias("ts"),
    )


def ingest_text_log(logs: DataFrame) -> DataFrame:
    """Rows of free-text logs: key=value triples (with an optional date), else bare triples."""
    logs = logs.select("path", "text", path_station().alias("station"))
    lines = logs.select("path", "station", F.posexplode(F.split("text", LINE_BREAK)).alias("pos", "l"))
    lines = lines.select("path", "station", (F.col("pos") + 1).cast("int").alias("line"), strip_ws("l").alias("t"))
    lines = lines.where((F.col("t") != "") & ~F.col("t").startswith("#"))
    # Each pattern searches a line once; its groups are then taken from what it found.
    lines = lines.withColumn("found", F.regexp_extract("t", TEXT_KEY_VALUE, 0)).withColumn("pairs", F.col("found") != "")
    lines = lines.withColumn("found", F.when(F.col("pairs"), F.col("found")).otherwise(F.regexp_extract("t", TEXT_TRIPLE, 0)))
    group = lambda k: F.when(F.col("pairs"), F.regexp_extract("found", TEXT_KEY_VALUE, k)).otherwise(F.regexp_extract("found", TEXT_TRIPLE, k))
    date = F.when(F.col("pairs"), F.nullif(F.regexp_extract("t", TEXT_DATE, 1), F.lit("")))
    rows = lines.where("found <> ''").select(
        "path", "line", group(3).alias("sn"), "station", group(1).alias("test_name"), group(2).alias("value_raw"), date.alias("raw_date"), "pairs",
    )
    return rows.where(F.col("pairs") | (F.length("sn") >= 3)).select(
        "path", "line", "sn", "station", "test_name", "value_raw", as_number("value_raw").alias("value"), "raw_date", parse_time("raw_date").alias("ts"),
    )


def ingest_logs(logs: DataFrame) -> DataFrame:
    """One format per detail.log: transcript if it yields rows, else delimited if a header matches,
    else free text. Rows carry the format, folder, file name and null limits."""
    transcript = ingest_transcript_log(logs)
    rest = without_transcripts(logs)
    delimited = ingest_delimited_log(rest)
    text = ingest_text_log(rest.where(header_delimiter().isNull()))
    parts = [
        transcript.withColumn("format", F.lit("transcript")).withColumn("unit", F.lit(None).cast("string")),
        delimited.withColumn("format", F.lit("delimited")),
        text.withColumn("format", F.lit("text")).withColumn("unit", F.lit(None).cast("string")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "path", "line", "format", folder_of().alias("folder"), F.lit(LOG_NAME).alias("file"),
        "sn", "station", "test_name", "value_raw", "value", "unit", "raw_date", "ts",
        F.lit(None).cast("double").alias("lower_limit"), F.lit(None).cast("double").alias("upper_limit"),
    )


def extract_versions(logs: DataFrame) -> DataFrame:
    """The five version variables of each detail.log: the first ``set <var> = <token>`` line."""
    cols = []
    for var, out in VERSION_VARIABLES:
        pat = rf"(?i)set[^\S\r\n]+{var}[^\S\r\n]*=[^\S\r\n]*(\S+)"
        v = F.regexp_extract("text", pat, 1)
        cols.append(F.when(v != "", v).alias(out))
    return logs.select("path", folder_of().alias("folder"), *cols)


def attach_versions(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the folder's detail.log versions to each row (one detail.log per folder by name)."""
    v = versions.drop("path").withColumnRenamed("folder", "__vfolder")
    return rows.withColumn("__folder", folder_of()).join(
        v, F.col("__folder") == F.col("__vfolder"), "left"
    ).drop("__folder", "__vfolder")


# ---------------------------------------------------------------- sidecar logs

def metadata_from_sidecars(files: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Per unit folder and rule (field, file name, regex): the first match in that folder's file.

    The file is the one named exactly, else named ignoring case (smallest path). The search is
    multi-line and case-insensitive; the value is group 1, or the whole match without a group.
    """
    folders = scan_log_tree(files).select("folder").distinct()
    name, values = base_name(), []
    for field, log_file, regex in rules:
        pattern = "(?im)" + regex
        found = F.when(F.col("text").rlike(pattern), F.regexp_extract("text", pattern, min(re.compile(regex).groups, 1)))
        inexact = F.when(F.lower(name) == log_file.lower(), name != log_file)
        values.append(F.struct(F.lit(field).alias("field"), inexact.alias("inexact"), found.alias("value")))
    named = files.where(F.lower(name).isin([log_file.lower() for _, log_file, _ in rules]))
    # Values are taken before files are compared, so no file contents are shuffled.
    found = decoded(named).select("path", folder_of().alias("folder"), F.inline(F.array(*values))).where(F.col("inexact").isNotNull())
    best = found.groupBy("folder", "field").agg(F.min(F.struct("inexact", "path", "value")).alias("b"))
    return best.select("folder", "field", "b.value", "b.path").where(F.col("value").isNotNull()).join(folders, "folder", "left_semi")


# Reference SQL (DuckDB dialect) for the result CSVs and detail logs of a listing.
LOG_TREE_FILES_SQL = """
SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
       CASE WHEN regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[0-9]+_[0-9]+\\.csv$') THEN 'csv' ELSE 'log' END AS kind,
       length
FROM station_files
WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[0-9]+_[0-9]+\\.csv$')
   OR regexp_extract(path, '([^/]*)$', 1) = 'detail.log'
"""
