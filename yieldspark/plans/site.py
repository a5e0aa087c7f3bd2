"""A site's tables and the shared plans built on them (measurements, rule lookups, verdicts)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldspark.operators.limits import load_spec_catalog, load_tester_limits, spec_limits
from yieldspark.operators.status import evaluate_status
from yieldspark.session import configure
from yieldspark.sources.database import database_measurements
from yieldspark.sources.tables import read_table, table_exists


def with_row_order(df: DataFrame) -> DataFrame:
    """Add ``catalog_row``: the stored order of a Parquet table's rows (file, then row index)."""
    return df.withColumn(
        "catalog_row",
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
    )


class Site:
    """Lazy plans over one folder of source tables; nothing is computed until an action runs."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = configure(spark)
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def has(self, name: str) -> bool:
        return table_exists(self.spark, self.tables_dir, name)

    @cached_property
    def measurements(self) -> DataFrame:
        """The whole test database as measurement rows (board rows, then station rows)."""
        return database_measurements(self.spark, self.tables_dir)

    @cached_property
    def spec_entries(self) -> DataFrame:
        return load_spec_catalog(with_row_order(self.table("spec_catalog")))

    @cached_property
    def tester_table(self) -> DataFrame | None:
        if not self.has("tester_limits"):
            return None
        return load_tester_limits(self.table("tester_limits"))

    def spec_for(self, measurements: DataFrame) -> DataFrame:
        return spec_limits(measurements.select("test_name").distinct(), self.spec_entries)

    def judge(self, measurements: DataFrame | None = None) -> DataFrame:
        """Rows judged with tester limits, then specified limits."""
        m = self.measurements if measurements is None else measurements
        return evaluate_status(m, self.spec_entries, self.tester_table)

    @cached_property
    def judged(self) -> DataFrame:
        return self.judge()
