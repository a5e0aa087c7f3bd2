"""Values and files that a load or an export must not lose."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from yieldspark.functions.numbers import truncate
from yieldspark.plans.exports import write_csv
from yieldspark.sources.database import provisioning_error
from yieldspark.sources.files import csv_records


def test_csv_exports_return_what_they_were_given(spark, tmp_path):
    at = dt.datetime(2026, 1, 5, 6, 7, 8, 123456)
    texts = [" outer ", "two\nlines", 'a "quote", and a comma', "back\\slash", "", None, "\\", "é\t", "\\N", "\\\\N", "N"]
    rows = [(i, t, 0.1 + i, at) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "i int, t string, x double, at timestamp_ntz")
    assert sorted(map(tuple, write_csv(df, str(tmp_path / "out")).collect())) == rows


def test_long_cells_are_read(spark):
    cell = "x" * 1_000_000
    row = spark.createDataFrame([(f"a,b\n{cell},2\n",)], "t string").select(csv_records("t").alias("r")).first()
    assert row["r"] == [["a", "b"], [cell, "2"]]


def test_very_large_error_codes(spark):
    df = spark.createDataFrame([("-1e30",), ("12.9",), ("-0.5",), ("1e300",)], "t string")
    code = provisioning_error(F.col("t"), False)[0]
    got = [r[0] for r in df.select(code.cast("string")).collect()]
    assert got[:3] == ["-1" + "0" * 30, "12", None] and got[3].startswith("1") and len(got[3]) == 301
    assert [r[0] for r in df.select(truncate(F.col("t").cast("double"))).collect()] == [-1e30, 12.0, 0.0, 1e300]
