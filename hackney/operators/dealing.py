"""How many tasks a table's rows are dealt to, so that no task's memory grows with the table."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Rows that one task sorts or groups at once: a few hundred megabytes of the widest trips.
ROWS_PER_TASK = 500_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Tasks of at most about ``ROWS_PER_TASK`` rows, and enough to keep every core busy."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
