"""The measurement table: one row per device, test and attempt, from any source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns shared by every loaded measurement, in output order, with their Spark types.
MEASUREMENT_SCHEMA: list[tuple[str, str]] = [
    ("source", "string"),
    ("origin", "string"),
    ("sn", "string"),
    ("device_sn", "string"),
    ("station", "string"),
    ("operation", "string"),
    ("test_name", "string"),
    ("value_raw", "string"),
    ("value", "double"),
    ("unit", "string"),
    ("ts", "timestamp_ntz"),
    ("raw_date", "string"),
    ("file", "string"),
    ("lower_limit", "double"),
    ("upper_limit", "double"),
    ("error_desc", "string"),
]
MEASUREMENT_COLUMNS: list[str] = [name for name, _ in MEASUREMENT_SCHEMA]

# A unit is one pass of one device through one station; all yield figures count units.
UNIT_KEY: list[str] = ["source", "sn", "station", "raw_date", "operation"]

# Columns added by judging a measurement.
JUDGED_EXTRA: list[str] = ["status", "applied_lo", "applied_hi", "limit_source"]

# Attributes a stored run carries besides its measurements.
RUN_ATTRIBUTES: list[str] = ["run_id", "created_at", "data_source", "db_profile", "path"]

OK, NOK, NA = "OK", "NOK", "N/A"


def conform(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Select the measurement columns in order, adding missing ones as typed nulls."""
    present = set(df.columns)
    cols: list[Column] = []
    for name in extra or []:
        cols.append(F.col(name))
    for name, dtype in MEASUREMENT_SCHEMA:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def unit_key_text(prefix: str = "") -> Column:
    """The unit's address as text: unit columns joined by '||', nulls as empty text."""
    return F.concat_ws("||", *[F.coalesce(F.col(prefix + c), F.lit("")) for c in UNIT_KEY])
