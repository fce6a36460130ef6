"""Session helpers: where jobs may write intermediate tables.

Jobs cut long lineages with ``DataFrame.checkpoint`` or by writing a table,
always under the shared folder named by ``spark.checkpoint.dir``, which
every executor can reach. Only a local-mode session without that setting
gets a fresh folder of its own, in the SQL warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the context so checkpoint() works."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs"
            )
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/hackney-checkpoints-{uuid.uuid4().hex[:12]}"
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def staged_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint folder and read it back.

    Like ``checkpoint()`` this cuts the lineage, but the copy is columnar and
    compressed, so jobs that read it several times scan only the columns
    each needs.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
