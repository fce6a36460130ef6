"""Shuffling a corpus into training shards with a two-pass external shuffle.

Pass one scatters the rows over buckets by a seeded hash, so that each bucket is a
random sample of the corpus that fits in memory. Pass two shuffles each bucket with
Fisher-Yates (Spark's ``shuffle``) and writes it. Buckets in order, and rows in their
shuffled order, give every row a place in one random order of the whole corpus, which
is cut into shards of nearly equal row counts: they differ by one at most.

The number of buckets follows from the corpus size, so buckets stay small at any
scale. Rows are hashed with their number in the table, so those that repeat, however
many, spread over all buckets. A row's bucket depends on the seed and its number; its
place within the bucket is drawn anew by each run and is fixed once written.

Defined cases: null ids and texts are scattered like others, and so are repeated rows;
an empty table gives an empty result. New columns whose names are taken get an underscore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.llm.tables import free_name, read_table
from hackney.session import scratch_path

SHARDS = 16
SEED = 20_240_229
BUCKET_BYTES = 24 << 20


def shuffle_to_buckets(
    docs: DataFrame,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the rows, shuffled within random buckets, and read them back.

    The result has ``bucket``, the ``place`` in it from 0, and the input row as ``doc``.
    ``docs`` has to give its rows in the same order whenever a part of it is read again, as
    stored tables do, since their numbers follow from it.
    """
    widths = (F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in docs.columns)
    size = docs.agg(F.sum(sum(widths, F.lit(64).cast("long")))).collect()[0][0] or 0
    buckets = size // bucket_bytes + 1
    scattered = docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")
    ).withColumn(
        "bucket",
        F.pmod(F.xxhash64(F.lit(seed), f"doc.{id_col}", f"doc.{text_col}", "row"), F.lit(buckets)),
    )
    # Rows arrive in any order, and are sorted so that a seed always gives the same shuffle.
    ordered = scattered.repartition(buckets, "bucket").sortWithinPartitions("bucket", "row")
    ordered.groupBy("bucket").agg(
        F.shuffle(F.collect_list("doc"), F.lit(seed)).alias("docs")
    ).select("bucket", F.posexplode("docs").alias("place", "doc")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def assign_shards(
    docs: DataFrame,
    path: str,
    shards: int = SHARDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """The rows of ``docs`` in random order, with their shard and slot in it, each from 0.

    ``path`` is a new folder, in which the shuffled rows are kept.
    """
    placed = shuffle_to_buckets(docs, path, id_col, text_col, seed, bucket_bytes)
    # A row per bucket; what is before it in the order of all rows, and all rows.
    counts = (
        placed.groupBy("bucket")
        .agg(F.count("*").alias("n"))
        .select(
            "bucket",
            (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("before"),
            F.sum("n").over(Window.partitionBy()).alias("total"),
        )
        .select(
            "bucket",
            "before",
            F.expr(f"total div {shards}").alias("least"),
            F.expr(f"total % {shards}").alias("longer"),
        )
    )
    # The first shards, as many as the division leaves over, have one row more.
    order = placed.join(F.broadcast(counts), "bucket").withColumn("at", F.col("before") + F.col("place"))
    order = order.withColumn(
        "shard",
        F.expr(
            "CASE WHEN at < longer * (least + 1) THEN at div (least + 1)"
            " ELSE (at - longer) div greatest(least, 1) END"
        ).cast("int"),
    )
    return order.select(
        "doc.*",
        F.col("shard").alias(free_name(docs, "shard")),
        F.expr("at - shard * least - least(shard, longer)").alias(free_name(docs, "slot")),
    )


def write_shards(sharded: DataFrame, path: str, shard_col: str = "shard", slot_col: str = "slot") -> None:
    """Write sharded rows as one folder per shard, in slot order within each file."""
    sharded.sortWithinPartitions(shard_col, slot_col).write.partitionBy(shard_col).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every row of ``documents``, with the size and checksum of its text."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    return assign_shards(docs, scratch_path(spark, "shards")).select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col(free_name(docs, "shard")).alias("shard"),
        F.col(free_name(docs, "slot")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
