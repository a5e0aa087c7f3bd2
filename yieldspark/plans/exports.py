"""CSV exports of judged measurements.

Exports are written by the executors as UTF-8 CSV part files with a header line, into a folder
that is replaced on each write; the returned DataFrame reads back exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldspark.session import store_dir

# Columns of the detailed export, in order.
DETAIL_COLUMNS = [
    "station", "source", "operation", "sn", "device_sn", "test_name", "value", "status", "ts",
    "raw_date", "unit", "lower_limit", "upper_limit", "origin", "error_desc",
]
# Columns of the simple export, in order.
SIMPLE_COLUMNS = ["station", "sn", "test_name", "value", "status"]
# Columns of the serial export across runs; all are written as text.
SERIAL_RUN_COLUMNS = [
    "run_id", "created_at", "data_source", "db_profile", "path", "sn", "device_sn", "station", "source",
    "operation", "test_name", "value", "status", "raw_date", "unit", "error_desc",
]
# Preferred leading columns of serial and merged exports; the rest follow.
SERIAL_PREFERRED = [
    "sn", "device_sn", "station", "source", "operation", "test_name", "value", "value_raw", "status",
    "unit", "ts", "raw_date", "lower_limit", "upper_limit", "applied_lo", "applied_hi",
]
MERGED_PREFERRED = [
    "run_id", "run_pos", "created_at", "data_source", "db_profile", "path", "sn", "device_sn", "station",
    "source", "operation", "test_name", "value", "value_raw", "status", "unit", "ts", "raw_date",
    "lower_limit", "upper_limit", "error_desc",
]


def status_filter(judged: DataFrame, which: str) -> DataFrame:
    """'all', 'ok' or 'nok' rows."""
    if which == "ok":
        return judged.where(F.col("status") == "OK")
    if which == "nok":
        return judged.where(F.col("status") == "NOK")
    return judged


def preferred_order(df: DataFrame, preferred: list[str]) -> DataFrame:
    """Preferred columns first (those present), then the rest in their order."""
    first = [c for c in preferred if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])


#: Options under which values come back as they were written: outer spaces, line breaks, quotes,
#: backslashes, microseconds, and empty text apart from null (written as ``\\N``).
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f"`{f.name}`") for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, one_file: bool = False) -> DataFrame:
    """Write ``df`` as CSV with a header, replacing ``path``; return the rows read back.

    A text that looks like the mark for null gets one more backslash. ``one_file`` is for small results.
    """
    marked = _texts(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))
    (marked.coalesce(1) if one_file else marked).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    rows = df.sparkSession.read.schema(ddl).options(**CSV_OPTIONS, multiLine="true").csv(path)
    return _texts(rows, lambda c: F.when(c.rlike(r"^\\+N$"), F.substr(c, F.lit(2))).otherwise(c))


def export_path(spark, name: str) -> str:
    return store_dir(spark, f"exports/{name}")


def text_value() -> F.Column:
    """The value as text: the raw text, else the number's shortest round-trip decimal."""
    return F.coalesce(F.col("value_raw"), F.col("value").cast("string"))
