"""Reading the source tables of a site, stored as Parquet files named after each table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Tables of the test database.
BOARD_RUN_TABLES = ["test_runs", "devices", "testers"]
BOARD_CHILD_TABLES = ["ict_results", "functional_results", "provisioning_results"]
STATION_TABLES = ["final_results", "rf_results"]
# Rule tables: fixed-size inputs maintained by the test engineers.
RULE_TABLES = ["spec_catalog", "tester_limits", "error_codes"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A source table as a DataFrame; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_exists(spark: SparkSession, tables_dir: str, name: str) -> bool:
    """Whether a table can be read (its files exist and carry a schema)."""
    try:
        read_table(spark, tables_dir, name)
    except AnalysisException:
        return False
    return True
