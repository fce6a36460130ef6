"""Loaded tables: Parquet tables in a Spark catalog database at a chosen location.

Trip tables are partitioned by ``source_month`` so that one month can be
replaced without touching the others. Creating a table that exists is an
error, as is loading a frame whose columns differ from the table's. A small
load log records when a month is opened for replacement and when it is
committed, so that a load or replacement that stopped part way can be resumed.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hackney.session import staged_table
from hackney.specs import SERVICES, SOURCE_MONTH, ZONE_SCHEMA, ZONE_TABLE

LOAD_LOG = "load_log"
LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("source_month", T.StringType(), False),
        # Null when the month was opened, its rows once it is committed.
        T.StructField("rows", T.LongType(), True),
        T.StructField("entered_ns", T.LongType(), False),
    ]
)


def _ddl(schema: T.StructType, skip: tuple[str, ...] = ()) -> str:
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in skip
    )


@contextmanager
def _session_conf(spark: SparkSession, key: str, value: str):
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


class Warehouse:
    """A catalog database whose tables live under one folder.

    The folder decides the database's name, and tables found in it are
    registered, so another session or process sees what an earlier one loaded.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        rebalance: bool = False,
    ):
        self.spark = spark
        self.rebalance = rebalance
        self.location = location.rstrip("/")
        self.database = database or (
            f"hackney_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'"
        )
        self._register_found()

    def _register_found(self) -> None:
        """Add tables to the catalog whose folders an earlier session left."""
        known = {s.table: (s.table_schema(), SOURCE_MONTH) for s in SERVICES.values()}
        known[ZONE_TABLE] = (ZONE_SCHEMA, None)
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for table, (schema, partition_by) in known.items():
            folder = jvm.org.apache.hadoop.fs.Path(f"{self.location}/{table}")
            if self.exists(table) or not folder.getFileSystem(conf).exists(folder):
                continue
            parts = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
            self.spark.sql(
                f"CREATE TABLE {self.name(table)} ({_ddl(schema)}) USING parquet{parts} "
                f"LOCATION '{self.location}/{table}'"
            )
            if partition_by:
                self.spark.catalog.recoverPartitions(f"{self.database}.{table}")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def create_table(
        self, table: str, schema: T.StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty Parquet table; fail if it exists."""
        if self.exists(table):
            raise ValueError(f"table {self.database}.{table} already exists")
        parts = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({_ddl(schema)}) USING parquet{parts}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def _conformed(self, table: str, df: DataFrame) -> DataFrame:
        """Rows cast to the table's types, optionally rebalanced by partition value.

        Rows reach the writer from the dedup shuffle, so each task writes one
        file into every month it holds; with shuffle partitions sized to the
        data those files are large enough. A warehouse made with
        ``rebalance=True`` adds a rebalance hint instead, so adaptive
        execution gathers each month into tasks of the advisory size (and
        splits an oversized month) at the cost of one more shuffle.
        """
        target = self.read(table).schema
        if df.columns != target.fieldNames():
            raise ValueError(f"{table}: columns {df.columns} differ from {target.fieldNames()}")
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in target.fields])
        parts = self._partition_columns(table) if self.rebalance else []
        return out.hint("rebalance", *parts) if parts else out

    def _partition_columns(self, table: str) -> list[str]:
        columns = self.spark.catalog.listColumns(f"{self.database}.{table}")
        return [c.name for c in columns if c.isPartition]

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows; a partitioned table receives them by partition value."""
        self._conformed(table, df).write.insertInto(self.name(table))

    def replacing_partitions(self):
        """A context in which writes replace only the partitions they have rows for.

        It has to surround threads that replace partitions side by side, since the
        setting belongs to the session they share.
        """
        return _session_conf(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")

    def replace_partitions(self, table: str, df: DataFrame) -> int:
        """Replace exactly the partitions that ``df`` has rows for; return their rows.

        Dynamic partition overwrite writes the new files to a staging folder
        and swaps each partition in at commit; other partitions stay as they
        are.
        """
        written = Observation()
        rows = self._conformed(table, df).observe(written, F.count(F.lit(1)).alias("rows"))
        with self.replacing_partitions():
            rows.write.insertInto(self.name(table), overwrite=True)
        return written.get["rows"]

    def replace_rows(self, table: str, df: DataFrame) -> None:
        """Replace all rows of a table without partitions.

        They are written aside first. If that fails, the table stays as it was.
        """
        fresh = staged_table(self._conformed(table, df), "reload")
        fresh.write.insertInto(self.name(table), overwrite=True)

    def replace_month(self, table: str, df: DataFrame, month: str) -> None:
        """Replace one month's partition, even when the new load has no rows.

        The new rows are written aside first. If that fails, the old month is
        still in place, unchanged. Before it is touched, the log says that it is
        open, so a stop in between leaves it to the next ``resume_load``.
        """
        fresh = self._conformed(table, df).where(F.col(SOURCE_MONTH) == month)
        fresh = staged_table(fresh, "reload")
        self._enter(table, month, None)
        if fresh.isEmpty():
            self._empty_month(table, fresh, month)
            self.record_month(table, month, 0)
        else:
            self.record_month(table, month, self.replace_partitions(table, fresh))

    def _empty_month(self, table: str, fresh: DataFrame, month: str) -> None:
        """Write ``fresh``, which has no rows, over one month; dynamic overwrite would skip it."""
        view = f"reload_{uuid.uuid4().hex[:12]}"
        fresh.drop(SOURCE_MONTH).createOrReplaceTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name(table)} "
                f"PARTITION (`{SOURCE_MONTH}` = '{month}') SELECT * FROM `{view}`"
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def stats(self, table: str) -> DataFrame:
        """The table's name, row count and column count, as one row."""
        t = self.read(table)
        return t.agg(F.count("*").alias("row_count")).select(
            F.lit(table).alias("table_name"),
            F.col("row_count"),
            F.lit(len(t.columns)).cast("int").alias("column_count"),
        )

    # Load log: months opened and committed per table.

    def _log_path(self) -> str:
        return f"{self.location}/_{LOAD_LOG}"

    def committed_months(self, table: str) -> DataFrame:
        """The months whose last entry says that they are complete, with their rows."""
        try:
            log = self.spark.read.schema(LOAD_LOG_SCHEMA).parquet(self._log_path())
        except Exception as err:  # no log written yet
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            log = self.spark.createDataFrame([], LOAD_LOG_SCHEMA)
        last = log.where(F.col("table_name") == table).groupBy("table_name", "source_month")
        return last.agg(F.max_by("rows", "entered_ns").alias("rows")).where("rows IS NOT NULL")

    def _enter(self, table: str, month: str, rows: int | None) -> None:
        entry = self.spark.createDataFrame([(table, month, rows, time.time_ns())], LOAD_LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._log_path())

    def record_month(self, table: str, month: str, rows: int) -> None:
        """Note that a month is committed. One thread at a time may write to the log."""
        self._enter(table, month, rows)
