"""yieldspark: manufacturing test analytics on Apache Spark.

Station files and test-database tables become one long table of measurements. Each measurement is
judged against tester, specified, derived or user limits, and the verdicts roll up to units, yield,
failure rankings, distributions, trends, correlations and device history. Every operator is a plain
function from DataFrames to DataFrames, so the work is planned by Catalyst and runs on the cluster.
"""

from yieldspark.schema import MEASUREMENT_COLUMNS, UNIT_KEY

__all__ = ["MEASUREMENT_COLUMNS", "UNIT_KEY"]
