"""Structured Streaming versions of the rental jobs.

Each stream reads a folder of Parquet files as they arrive, keeps its
progress in a checkpoint folder, and writes results to a table. A restart
with the same checkpoint resumes after the last committed micro-batch; sinks
are either Spark's exactly-once file sink or idempotent per-batch merges, so
a replayed micro-batch changes nothing.

The `run_*` helpers use the available-now trigger: process everything that
has landed, then stop — the shape of a scheduled incremental job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rentscope.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, day_text, utc_day_number
from rentscope.operators.landing import ingest_landing_batch, quarantine_landing_rows
from rentscope.operators.versions import VERSION_ORDER, latest_by_key
from rentscope.plans.tables import finish_partitions, path_exists, replace_partitions
from rentscope.sources.sinks import ensure_replaceable, spread_by_partition
from rentscope.sources.schemas import RENTAL_COLUMNS, RENTAL_LANDING, RENTAL_TRANSACTIONS

DAILY_SCHEMA = "rental_date string, total_transactions bigint, total_revenue double"

# The current-rentals table carries its hash bucket as partition column.
BUCKETED_RENTALS = StructType(RENTAL_TRANSACTIONS.fields + [StructField("bucket", LongType())])


def read_stream(
    spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """A stream over the Parquet files landing in `folder`, oldest first.

    `file_glob` restricts the stream to matching file names (for a folder
    that holds several tables).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- daily revenue


def daily_revenue_stream(rentals: DataFrame, lateness_days: int = 30) -> DataFrame:
    """Running per-day counts and revenue of rows accepted by the lateness rule.

    A row is accepted when it has a start and was exported at most
    `lateness_days` after it; the rule is a per-row filter, so acceptance does
    not depend on how the stream is split into batches. No watermark is used:
    an event-time watermark could drop a row the rule accepts whenever some
    earlier row started after its own export. The state this keeps is one
    count-and-sum row per calendar day, so it stays small without eviction.
    """
    accepted = rentals.where(
        F.col("rental_start_time").isNotNull() & (F.unix_micros("ingested_at") - F.unix_micros("rental_start_time") <= lateness_days * MICROS_PER_DAY)
    )
    return (
        accepted.groupBy(utc_day_number("rental_start_time").alias("day"))
        .agg(
            F.count("rental_id").alias("total_transactions"),
            F.sum("total_amount").alias("total_revenue"),
        )
        .select(day_text("day").alias("rental_date"), "total_transactions", "total_revenue")
    )


def run_daily_revenue(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None, file_glob: str | None = None) -> None:
    """Update the per-day table at `target` with every batch (days replaced in place)."""

    def upsert_days(batch: DataFrame, batch_id: int) -> None:
        # The batch holds one row per updated day: one file per day partition.
        ensure_replaceable(batch.sparkSession, target)
        spread_by_partition(batch, ["rental_date"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("rental_date").parquet(
            target
        )

    stream = daily_revenue_stream(read_stream(spark, source, RENTAL_TRANSACTIONS, max_files_per_trigger, file_glob))
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(upsert_days)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_daily_revenue(spark: SparkSession, target: str) -> DataFrame:
    if not path_exists(spark, target):
        return spark.createDataFrame([], DAILY_SCHEMA)
    return spark.read.schema(DAILY_SCHEMA).parquet(target).select("rental_date", "total_transactions", "total_revenue")


# ---------------------------------------------------------------- current rentals


def _bucket(ids_per_bucket: int):
    # Rental ids are issued in time order, so new versions fall in the newest
    # id ranges and a micro-batch rewrites only the few buckets it touches.
    return F.floor(F.col("rental_id") / F.lit(ids_per_bucket)).cast("long")


def merge_current_rentals(spark: SparkSession, batch: DataFrame, target: str, ids_per_bucket: int = 1_000_000) -> None:
    """Merge one batch of rental versions into the current-rentals table,
    partitioned by rental-id range.

    Only the id ranges the batch touches are read and rewritten; the version
    ordering makes the merge idempotent, so replaying a batch is harmless. Ranges
    are staged whole before they are replaced: a stop in between loses none.
    """
    finish_partitions(spark, target, BUCKETED_RENTALS, "bucket")
    best = latest_by_key(batch.where(F.col("rental_id").isNotNull()), ["rental_id"], VERSION_ORDER, RENTAL_COLUMNS)
    best = best.withColumn("bucket", _bucket(ids_per_bucket))
    if path_exists(spark, target):
        touched = best.select("bucket").distinct()
        current = spark.read.schema(BUCKETED_RENTALS).parquet(target).join(
            touched, "bucket", "left_semi"
        )
        candidates = current.select(*RENTAL_COLUMNS).unionByName(best.select(*RENTAL_COLUMNS))
        best = latest_by_key(candidates, ["rental_id"], VERSION_ORDER, RENTAL_COLUMNS).withColumn(
            "bucket", _bucket(ids_per_bucket)
        )
    replace_partitions(spark, best, target, "bucket")


def run_current_rentals(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None, ids_per_bucket: int = 1_000_000,
    file_glob: str | None = None,
) -> None:
    """Stream rental versions into a table holding one current row per rental."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_current_rentals(spark, batch, target, ids_per_bucket)

    stream = read_stream(spark, source, RENTAL_TRANSACTIONS, max_files_per_trigger, file_glob)
    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(query)


def read_current_rentals(spark: SparkSession, target: str) -> DataFrame:
    if not path_exists(spark, target):
        return spark.createDataFrame([], RENTAL_TRANSACTIONS)
    return spark.read.schema(BUCKETED_RENTALS).parquet(target).select(*RENTAL_COLUMNS)


# ---------------------------------------------------------------- landing ingest


def run_landing_ingest(
    spark: SparkSession, source: str, curated: str, quarantine: str, checkpoint: str, max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Stream landed files through validation into curated and quarantine tables.

    Both outputs use the file sink, whose commit log makes each landed line
    appear exactly once even across restarts.
    """
    landed = read_stream(spark, source, RENTAL_LANDING, max_files_per_trigger, file_glob)
    queries = [
        ingest_landing_batch(landed)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/curated")
        .trigger(availableNow=True)
        .start(curated),
        quarantine_landing_rows(landed)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start(quarantine),
    ]
    for q in queries:
        _run(q)


# ---------------------------------------------------------------- user sessions


def user_sessions(rentals: DataFrame, gap_hours: int = 48) -> DataFrame:
    """Session windows of each user's pickups, closed after `gap_hours` without one.
    A pickup exactly that long after the last one opens a new session.

    Works on a batch or a streaming DataFrame. No watermark is set: every
    pickup counts whenever it arrives, so late rows can still extend or
    bridge sessions.
    """
    rows = rentals.where(F.col("user_id").isNotNull() & F.col("rental_start_time").isNotNull())
    sessions = rows.groupBy("user_id", F.session_window("rental_start_time", f"{int(gap_hours) * MICROS_PER_HOUR - 1} microseconds").alias("s")).agg(
        F.count(F.lit(1)).alias("pickups")
    )
    return sessions.select(
        "user_id", F.col("s.start").alias("session_start"), F.timestamp_micros(F.unix_micros("s.end") + 1).alias("session_end"), "pickups"
    )


def run_user_sessions(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None, file_glob: str | None = None) -> None:
    """Maintain the session table; each batch rewrites it from the session state."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        ensure_replaceable(batch.sparkSession, target)
        batch.write.mode("overwrite").parquet(target)

    stream = user_sessions(read_stream(spark, source, RENTAL_TRANSACTIONS, max_files_per_trigger, file_glob))
    query = (
        stream.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


SESSION_SCHEMA = "user_id bigint, session_start timestamp, session_end timestamp, pickups bigint"

