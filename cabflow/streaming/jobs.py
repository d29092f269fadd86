"""Streaming jobs over arriving trip files.

All jobs use Spark's file source (exactly-once with the checkpoint) and
built-in stateful operators; published marts are written from
``foreachBatch`` so each micro-batch leaves a complete, readable table.
The ``trigger`` argument defaults to ``availableNow`` (drain what has
arrived, then stop); pass ``{"processingTime": "1 minute"}`` to run
continuously.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DoubleType, FloatType, StructType, TimestampType

from cabflow.contracts import METER_SCHEMA, PARTITION_KEYS, UNIFIED_COLUMNS, unified_schema
from cabflow.operators import cleaning, marts, quality
from cabflow.operators.schema import INGESTION_COLUMN, cast_known, lowercase_columns
from cabflow.sources.tables import LayerTable, overwrite_table, replace_present_partitions

AVAILABLE_NOW = {"availableNow": True}
#: Meters keep a record for a day at most; one that seems older has a wrong clock.
LONGEST_WAIT = "2 days"
#: State partitions of a stream of many small batches on a small cluster.
LEAST_STATE_PARTITIONS = 8


def read_trip_files(
    spark: SparkSession, folder: str, schema: StructType | None = None, max_files: int | None = None
) -> DataFrame:
    """Arriving Parquet files of one source as a stream (unified schema by default)."""
    reader = spark.readStream.schema(schema or unified_schema())
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def to_unified(stream: DataFrame) -> DataFrame:
    """Lower-case and cast one source's stream to the unified contract."""
    df = cast_known(lowercase_columns(stream), UNIFIED_COLUMNS)
    cols = [
        (F.col(n) if n in df.columns else F.lit(None).cast(t)).alias(n)
        for n, t in UNIFIED_COLUMNS.items()
    ]
    return df.select(*cols)


def land_trips(
    spark: SparkSession, sources: Mapping[str, tuple[str, StructType]], history_path: str,
    checkpoint: str, trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append every arriving trip row, from every source, to a raw history table.

    Each source keeps its own schema; rows are lower-cased and cast to the
    unified contract and stamped with their micro-batch's time.  The file
    sink's commit log makes the append exactly-once across restarts.
    """
    streams = [to_unified(read_trip_files(spark, folder, schema)) for folder, schema in sources.values()]
    merged = streams[0]
    for s in streams[1:]:
        merged = merged.unionByName(s)
    stamped = merged.withColumn(INGESTION_COLUMN, F.current_timestamp())
    return (
        stamped.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .partitionBy(*PARTITION_KEYS)
        .trigger(**trigger)
        .start(history_path)
    )


def history_schema() -> StructType:
    """Columns of the raw history table: the unified contract plus the load time."""
    return unified_schema().add(INGESTION_COLUMN, TimestampType())


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The committed rows of the raw history table.

    The declared schema keeps the month labels as strings; reading goes
    through the sink's commit log, so files of unfinished batches are never
    seen, and month filters prune folders.
    """
    return spark.read.schema(history_schema()).parquet(history_path).select(*history_schema().names)


def _publish_partitioned(table: LayerTable):
    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_present_partitions(batch.sparkSession, batch, table)

    return publish


def monthly_revenue(
    spark: SparkSession, folder: str, table: LayerTable, checkpoint: str,
    trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep the monthly revenue mart current as trips arrive.

    Rows failing the silver rule are discarded; the aggregate state (one
    row per month) lives in the checkpoint and the full mart is republished
    after every micro-batch.
    """
    clean = cleaning.clean_trips(read_trip_files(spark, folder))
    agg = marts.monthly_revenue(clean)
    return (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_partitioned(table))
        .trigger(**trigger)
        .start()
    )


def hourly_passengers(
    spark: SparkSession, folder: str, table: LayerTable, checkpoint: str,
    trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep the hourly passengers mart current as trips arrive."""
    clean = cleaning.clean_trips(read_trip_files(spark, folder))
    agg = marts.hourly_passengers(clean)
    return (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_partitioned(table))
        .trigger(**trigger)
        .start()
    )


def quality_counts(
    spark: SparkSession, folder: str, table: LayerTable, checkpoint: str,
    trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Running violation counts of the thirteen checks, republished per micro-batch."""
    stream = read_trip_files(spark, folder)
    wide = stream.agg(*[F.count_if(c.flag()).alias(c.name) for c in quality.CHECKS])
    names = [c.name for c in quality.CHECKS]

    def publish(batch: DataFrame, batch_id: int) -> None:
        report = batch.unpivot([], names, "check", "violations")
        overwrite_table(batch.sparkSession, report, table)

    return (
        wide.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(**trigger)
        .start()
    )


def _canonical_floats(df: DataFrame) -> DataFrame:
    """One NaN and one zero, so equal doubles have equal state keys."""
    fixes = {
        f.name: F.when(F.isnan(f.name), F.lit(float("nan")))
        .when(F.col(f.name) == 0, F.lit(0.0))
        .otherwise(F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, (DoubleType, FloatType))
    }
    return df.withColumns(fixes)


def dedupe_trips(
    spark: SparkSession, folder: str, output_path: str, checkpoint: str,
    trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Emit each distinct unified row once, however the input is split or restarted.

    The seen rows are the deduplication state in the checkpoint; it grows
    with the number of distinct rows, so large deployments should use the
    RocksDB state store provider.
    """
    distinct = _canonical_floats(read_trip_files(spark, folder)).dropDuplicates()
    return (
        distinct.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start(output_path)
    )


def _clock_right() -> Column:
    """The pickup lies before the record's arrival, and at most ``LONGEST_WAIT`` before it.

    Otherwise the meter's clock is wrong.  A missing pickup time counts as wrong too.
    """
    pickup = F.col("tpep_pickup_datetime")
    earliest = F.col("received_at") - F.expr(f"INTERVAL {LONGEST_WAIT}")
    return F.coalesce(pickup.between(earliest, F.col("received_at")), F.lit(False))


def wrong_clock_records(
    spark: SparkSession, folder: str, output_path: str, checkpoint: str, trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Set aside the meter records that ``pickup_windows`` leaves out because of their clock."""
    return (
        read_trip_files(spark, folder, METER_SCHEMA).where(~_clock_right()).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start(output_path)
    )


def _start_small_batches(spark: SparkSession, writer: DataStreamWriter, output_path: str) -> StreamingQuery:
    """Start a stream with about one state partition per core.

    Every batch saves every state partition, even one without new rows, so with hundreds
    of them a stream of small batches does little else.  The session's number of shuffle
    partitions is the upper bound.  A restarted stream keeps the number that it began with.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), max(LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism))))
    try:
        return writer.start(output_path)
    finally:
        spark.conf.set(key, before)


def pickup_windows(
    spark: SparkSession, folder: str, output_path: str, checkpoint: str,
    window: str = "1 hour", lateness: str = "2 hours", trigger: Mapping = AVAILABLE_NOW,
) -> StreamingQuery:
    """Trips per pickup-time window from arriving meter records, written once when the window closes.

    Each file is a batch of its own, in order of arrival.  Records more than ``lateness``
    behind the latest pickup seen may be dropped; ``late_records`` counts them.  Repeated
    records of one file count once.  A clock that runs ahead would close the windows of all
    trips after it, so such records never reach the watermark; ``wrong_clock_records``
    collects them.
    """
    counts = (
        read_trip_files(spark, folder, METER_SCHEMA, max_files=1).where(_clock_right())
        .withWatermark("tpep_pickup_datetime", lateness)
        .dropDuplicates()
        .groupBy(F.window("tpep_pickup_datetime", window))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "trips",
        )
    )
    writer = (
        counts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
    )
    return _start_small_batches(spark, writer, output_path)


def late_records(
    spark: SparkSession, folder: str, output_path: str, window: str = "1 hour", lateness: str = "2 hours",
) -> DataFrame:
    """Every closed window of ``pickup_windows`` with its ``trips`` and the ``late_trips`` that came too late for it."""
    records = spark.read.schema(METER_SCHEMA).parquet(folder).where(_clock_right()).distinct()
    arrived = records.groupBy(F.window("tpep_pickup_datetime", window).alias("w")).agg(
        F.count(F.lit(1)).alias("arrived"), F.max("tpep_pickup_datetime").alias("latest"))
    seen_until = arrived.agg(F.max("latest").alias("seen_until"))  # one row
    closed = arrived.join(F.broadcast(seen_until), F.col("w.end") <= F.col("seen_until") - F.expr(f"INTERVAL {lateness}"))
    counted = spark.read.schema("window_start timestamp, trips bigint").parquet(output_path)
    trips = F.coalesce("trips", F.lit(0))
    return closed.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "arrived").join(
        counted, "window_start", "left").select(
        "window_start", "window_end", trips.alias("trips"), (F.col("arrived") - trips).alias("late_trips"))
