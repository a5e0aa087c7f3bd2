"""Join sizing: broadcast a lookup side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows) shipped whole to every executor. Lookups are keyed by distinct
# (operation, source, station, test) combinations or names, a few thousand rows in practice.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Compute a lookup table of up to ``max_rows`` rows once and mark it for broadcast.

    No more than ``max_rows`` + 1 rows are fetched. A larger table is returned as it is, so the join
    falls back to a shuffle join.
    """
    rows = df.limit(max_rows + 1).toArrow()
    if rows.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
