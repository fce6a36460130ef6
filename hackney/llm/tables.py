"""Reading the text tables, and column names that can't clash with a caller's own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.session import staged_table


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name.

    Spark compares column names without regard to case, and so does this.
    """
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def keyed_rows(df: DataFrame) -> tuple[DataFrame, str]:
    """A staged copy of ``df`` with a key of its own for each row, and the key's column.

    Rows can be told apart by it even if they repeat an id or have none. It is fixed by
    writing it, as a later run over ``df`` may number the rows in another order.
    """
    key = free_name(df, "row_key")
    return staged_table(df.withColumn(key, F.monotonically_increasing_id()), "keyed-rows"), key
