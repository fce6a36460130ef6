"""Structured Streaming jobs over monthly trip files as they land.

Each job reads new CSV files from a landing folder with a fixed schema, so
no inference runs per file, and keeps its progress in a checkpoint folder:
the file source's log of processed files plus the operators' state. A
stopped job started again with the same checkpoint resumes where it left
off, with nothing lost or counted twice, because file sinks and the
snapshot tables below commit per micro-batch.

Two ways of cleaning a stream are used. Jobs whose answer does not depend
on the rate-code fill clean each row once, when its month has it for the
first time; the rows seen so far lie in the checkpoint folder
(``append_new_rows``). Jobs whose answer must equal the batch load exactly recompute
the file months each micro-batch touches with the batch pipeline
(``recompute_months_on_arrival``), because the fill needs a whole month.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from hackney.functions.labels import (
    hour_start,
    instant_wall_clock,
    ntz_literal,
    wall_clock_instant,
)
from hackney.functions.money import cents
from hackney.functions.values import strict_time
from hackney.operators.cleaning import (
    check_raw_columns,
    file_month,
    drop_checked,
    normalise_values,
    positive_filter,
)
from hackney.operators.zones import zone_lookup
from hackney.plans.trips import DEFAULT_YEAR, clean_trips, finish
from hackney.sources.csv_files import CSV_READ_OPTIONS, filesystem_path
from hackney.specs import SERVICES, SOURCE_FILE, SOURCE_MONTH, ServiceSpec

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large dedup state on local disk rather than the executor heap.

    Only set when the session has no provider of its own; a checkpoint keeps
    the provider it was started with.
    """
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB)


def trip_file_stream(
    spark: SparkSession, landing: str, spec: ServiceSpec, files_per_batch: int = 4
) -> DataFrame:
    """Raw rows of a service's monthly CSV files as they land, with source_file.

    Files must carry the service's columns in the spec's order; with
    ``enforceSchema`` off, Spark checks every file's header against the
    fixed schema and fails on a file laid out differently rather than
    binding its columns by position.
    """
    schema = spec.raw_schema(with_source_file=False)
    text = spark.readStream.options(**CSV_READ_OPTIONS).option("enforceSchema", False).schema(
        ", ".join(f"`{f.name}` string" for f in schema.fields)
    ).option("maxFilesPerTrigger", files_per_batch).option(
        "pathGlobFilter", f"{spec.file_prefix}*.csv*"
    ).csv(landing)
    return text.select(
        F.col("_metadata.file_name").alias(SOURCE_FILE),
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields],
    )


def streaming_dedup(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Typed raw rows, one per distinct value within a file month."""
    typed = normalise_values(check_raw_columns(raw, spec), spec).drop(SOURCE_FILE)
    return typed.dropDuplicates([c for c in typed.columns])


def start_query(df: DataFrame, checkpoint: str, sink, mode: str = "append", once: bool = True):
    """Start a query: with ``once`` it processes the files present and stops;
    otherwise it keeps running, one micro-batch per trigger, until stopped."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 second")
    return sink(writer)


def append_new_rows(
    raw: DataFrame,
    table_path: str,
    checkpoint: str,
    distinct: Callable[[DataFrame], DataFrame],
    to_table: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    once: bool = True,
) -> StreamingQuery:
    """Append the rows of a stream that its file month did not have yet, across batches.

    Each micro-batch stores its ``distinct`` rows under ``{checkpoint}/rows``, by month and
    batch. A row is new in the first batch that has it, so only the months that a batch
    touches are compared, and a month that comes in one batch isn't compared at all. The new
    rows go through ``to_table`` into the table. A batch replayed after a stop writes the same
    rows over those of its first run.
    """
    spark = raw.sparkSession
    seen = f"{checkpoint.rstrip('/')}/rows"

    def write(rows: DataFrame, path: str, batch_id: int) -> None:
        rows.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(SOURCE_MONTH, "batch").parquet(path)

    def process(batch: DataFrame, batch_id: int) -> None:
        arrived = distinct(batch)
        write(arrived, seen, batch_id)
        layout = StructType([*arrived.schema.fields, StructField("batch", LongType())])
        stored = spark.read.schema(layout).parquet(seen).where(F.col("batch") <= batch_id)
        # A row per month.
        first = dict(stored.groupBy(SOURCE_MONTH).agg(
            F.struct(F.min("batch").alias("first"), F.max("batch").alias("last"))
        ).collect())
        again = [month for month, b in first.items() if b["first"] < b["last"] == batch_id]
        own = F.col("batch") == batch_id
        new = stored.where(own & ~F.col(SOURCE_MONTH).isin(again)).drop("batch")
        if again:
            compared = stored.where(F.col(SOURCE_MONTH).isin(again)).groupBy(*arrived.columns)
            new = new.unionByName(compared.agg(F.min("batch").alias("batch")).where(own).drop("batch"))
        write(to_table(new), table_path, batch_id)

    return start_query(raw, checkpoint, lambda w: w.foreachBatch(process).start(), once=once)


def ingest_fhv(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int = 4,
    once: bool = True,
) -> StreamingQuery:
    """Clean for-hire files as they land and append them to the FHV table folder."""
    spec = SERVICES["fhv"]
    return append_new_rows(
        trip_file_stream(spark, landing, spec, files_per_batch),
        table_path,
        checkpoint,
        lambda raw: streaming_dedup(raw, spec),
        lambda new: finish(drop_checked(new, spec.dropped), spec),
        once=once,
    )


def dedup_yellow(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int = 4,
    once: bool = True,
) -> StreamingQuery:
    """Append each distinct yellow raw row once, across files and batches.

    Rows are compared with their numbers as text, as grouping would turn -0.0 into 0.0.
    """
    numbers = [f.name for f in SERVICES["yellow"].raw_schema(False).fields if f.dataType == DoubleType()]

    def cast_numbers(rows: DataFrame, kind: str) -> DataFrame:
        return rows.withColumns({name: F.col(name).cast(kind) for name in numbers})

    def distinct(raw: DataFrame) -> DataFrame:
        keyed = raw.withColumn(SOURCE_MONTH, file_month()).drop(SOURCE_FILE)
        return cast_numbers(keyed, "string").distinct()

    return append_new_rows(
        trip_file_stream(spark, landing, SERVICES["yellow"], files_per_batch),
        table_path,
        checkpoint,
        distinct,
        lambda new: cast_numbers(new, "double"),
        once=once,
    )


def recompute_months_on_arrival(
    spark: SparkSession,
    landing: str,
    spec: ServiceSpec,
    work: str,
    checkpoint: str,
    per_month: Callable[[DataFrame], DataFrame],
    files_per_batch: int = 4,
    year: int = DEFAULT_YEAR,
    once: bool = True,
) -> StreamingQuery:
    """Keep a per-month result exact as files land, by recomputing touched months.

    The rate-code fill and the whole-row dedup depend on every row of a file
    month, and files arrive in any order, so a row-by-row stream cannot
    apply them. Each micro-batch instead

    1. writes its raw rows to ``{work}/raw/batch=<id>/``, overwriting that
       folder, so a batch replayed after a failure writes the same rows once;
    2. cleans, with the batch pipeline, all raw rows so far of the file
       months the batch touched (partition pruning reads only those months);
    3. replaces those months' partitions of ``{work}/result`` with
       ``per_month`` of the cleaned rows (dynamic partition overwrite).

    After the last file, the result equals the batch job over all files.
    ``per_month`` must keep a ``source_month`` column.
    """
    raw_root = f"{work.rstrip('/')}/raw"
    result_root = f"{work.rstrip('/')}/result"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(SOURCE_MONTH, file_month())
        rows.write.mode("overwrite").partitionBy(SOURCE_MONTH).parquet(f"{raw_root}/batch={batch_id}")
        # The stored copy tells the months by its folders; the delivered text is parsed once.
        layout = StructType([*rows.schema.fields, StructField("batch", LongType())])
        stored = spark.read.schema(layout).parquet(raw_root)
        arrived = stored.where(F.col("batch") == batch_id).select(SOURCE_MONTH).distinct()
        months = [r[0] for r in arrived.collect()]
        if not months:
            return
        stored = stored.where(F.col(SOURCE_MONTH).isin(*months))
        raw_rows = stored.select(SOURCE_FILE, *[f.name for f in spec.raw_schema(False).fields])
        cleaned = clean_trips(raw_rows, spec, year)
        (
            per_month(cleaned)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SOURCE_MONTH)
            .parquet(result_root)
        )

    stream = trip_file_stream(spark, landing, spec, files_per_batch)
    return start_query(stream, checkpoint, lambda w: w.foreachBatch(process).start(), once=once)


def month_results(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.parquet(f"{work.rstrip('/')}/result")


def _hourly_counts_per_month(cleaned: DataFrame) -> DataFrame:
    return (
        cleaned.where(F.col("pickup_time").isNotNull() & F.col("pickup_location_id").isNotNull())
        .groupBy(SOURCE_MONTH, "pickup_location_id", hour_start("pickup_time").alias("hour_start"))
        .agg(F.count("*").alias("trips"))
    )


def hourly_zone_counts(
    spark: SparkSession,
    landing: str,
    work: str,
    checkpoint: str,
    files_per_batch: int = 4,
    once: bool = True,
) -> StreamingQuery:
    """Yellow pickups per pickup location and clock hour, kept exact as files land.

    No trip is dropped for arriving late: a late file recomputes its month.
    Read the running result with ``hourly_zone_totals``.
    """
    return recompute_months_on_arrival(
        spark,
        landing,
        SERVICES["yellow"],
        work,
        checkpoint,
        _hourly_counts_per_month,
        files_per_batch,
        once=once,
    )


def hourly_zone_totals(spark: SparkSession, work: str) -> DataFrame:
    """The current pickups per location and hour, over every file month so far."""
    return (
        month_results(spark, work)
        .groupBy("pickup_location_id", "hour_start")
        .agg(F.sum("trips").cast("bigint").alias("trips"))
    )


# Part of the name of the file that tells a stream that no more files follow.
END_OF_FEED = "end-of-feed"


def end_feed(landing: str, spec: ServiceSpec, year: int = DEFAULT_YEAR) -> None:
    """Land a file without trips that lets the year's last hours close."""
    filesystem, folder = filesystem_path(landing)
    name = f"{spec.file_prefix}{year:04d}-12-{END_OF_FEED}.csv"
    lines = [",".join(spec.raw_columns), "," * (len(spec.raw_columns) - 1), ""]
    with filesystem.open_output_stream(f"{folder}/{name}") as out:
        out.write("\n".join(lines).encode())


def hourly_counts_with_watermark(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    delay: str = "32 days",
    files_per_batch: int = 4,
    year: int = DEFAULT_YEAR,
    once: bool = True,
) -> StreamingQuery:
    """Yellow pickups per clock hour, each hour emitted once when it closes.

    Files are expected in month order. The watermark trails the latest pickup seen by
    ``delay``, which covers one month's files, however many there are; later trips are
    dropped, and ``late_trips`` tells how many. State older than the watermark expires.
    Pickups after the year, junk far in the future among them, don't move the watermark,
    or one would close every hour at once. They are counted like all others, and their
    hours close with the year's last ones after ``end_feed``.
    """
    use_rocksdb_state(spark)
    spec = SERVICES["yellow"]
    rows = normalise_values(
        check_raw_columns(trip_file_stream(spark, landing, spec, files_per_batch), spec), spec
    )
    is_end = F.col(SOURCE_FILE).contains(END_OF_FEED)
    pickup = strict_time(spec.pickup, f"{spec.service}.{spec.pickup}")
    after_year = pickup >= ntz_literal(dt.date(year + 1, 1, 1))
    closing = ntz_literal(dt.date(9999, 12, 31)) + F.expr(f"INTERVAL {delay}")

    def timed(kept: Column, time: Column) -> DataFrame:
        return rows.where(kept).withColumn("event_time", wall_clock_instant(time)).drop(SOURCE_FILE)

    loaded = positive_filter(spec.positive)
    on_course = timed(is_end | (loaded & ~after_year), F.when(is_end, closing).otherwise(pickup))
    counts = (
        on_course.withWatermark("event_time", delay)
        # Joined after the watermark is taken, so these times have no say in it.
        .unionByName(timed(~is_end & loaded & after_year, pickup))
        .dropDuplicates()
        .groupBy(F.window("event_time", "1 hour"))
        .agg(F.count("*").alias("trips"))
        .select(instant_wall_clock(F.col("window.start")).alias("hour_start"), "trips")
    )
    return start_query(
        counts,
        checkpoint,
        lambda w: w.format("parquet").option("path", table_path).start(),
        once=once,
    )


def late_trips(query: StreamingQuery) -> int:
    """Trips dropped for arriving later than the delay, over the query's recent batches."""
    return sum(
        operator["numRowsDroppedByWatermark"]
        for progress in query.recentProgress
        for operator in json.loads(progress.json)["stateOperators"]
        if operator["operatorName"] == "dedupe"
    )


def running_revenue_by_borough(
    spark: SparkSession,
    landings: dict[str, str],
    zones: DataFrame,
    work: str,
    checkpoint: str,
    files_per_batch: int | dict[str, int] = 4,
    once: bool = True,
) -> list[StreamingQuery]:
    """Running trips and exact money per pickup borough over green and yellow files.

    One month-recomputing stream per service writes per-month borough totals
    under ``{work}/{service}``; the zone lookup is a static, checked,
    broadcast table, so skewed pickup locations never shuffle for the join.
    Read the running result with ``borough_revenue_totals``. ``files_per_batch`` may differ by
    service.
    """
    per_batch = files_per_batch if isinstance(files_per_batch, dict) else dict.fromkeys(landings, files_per_batch)
    lookup = zone_lookup(zones).select(F.col("location_id").alias("__zone_key"), "borough")

    def per_month(cleaned: DataFrame) -> DataFrame:
        named = cleaned.join(lookup, F.col("pickup_location_id") == F.col("__zone_key"), "left")
        return named.groupBy(SOURCE_MONTH, "borough").agg(
            F.count("*").alias("trips"), F.sum(cents("total_amount")).alias("total_cents")
        )

    return [
        recompute_months_on_arrival(
            spark,
            landing,
            SERVICES[service],
            f"{work.rstrip('/')}/{service}",
            f"{checkpoint.rstrip('/')}/{service}",
            per_month,
            per_batch[service],
            once=once,
        )
        for service, landing in landings.items()
    ]


def borough_revenue_totals(spark: SparkSession, work: str, services) -> DataFrame:
    """Current trips and money per borough over the services' month results."""
    parts = [month_results(spark, f"{work.rstrip('/')}/{s}") for s in services]
    allparts = parts[0]
    for p in parts[1:]:
        allparts = allparts.unionByName(p)
    return allparts.groupBy("borough").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("total_cents").cast("double").alias("total_amount"),
    )
