"""Live watch over open rentals, until their return is exported or landed.

Exports and landed lines are read as one stream. A table with one row per rental
keeps when it was opened and the returns reported so far; which source is ahead
does not matter. Once both have passed a rental's return or its last day, the rental
is settled: it keeps its result and takes no more rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructType, TimestampType

from rentscope.operators.landing import ingest_landing_batch
from rentscope.plans.tables import finish_partitions, path_exists, replace_partitions
from rentscope.sources.schemas import RENTAL_LANDING, RENTAL_TRANSACTIONS
from rentscope.streaming.jobs import _run, read_stream

REPORT = StructType().add("at", TimestampType()).add("end", TimestampType())
WATCHED = (
    StructType().add("rental_id", LongType()).add("opened_at", TimestampType()).add("returns", ArrayType(REPORT)).add("settled", BooleanType()).add("bucket", LongType())
)
PROGRESS = "source string, latest timestamp"
WAIT_DAYS = 60
IDS_PER_BUCKET = 1_000_000


def _last_day() -> Column:
    return F.timestamp_micros(F.unix_micros("opened_at") + F.lit(WAIT_DAYS * 86_400_000_000))


def _return() -> Column:
    """The first return after the opening and in time; of equally early ones the later end."""
    timely = F.filter("returns", lambda r: (r["at"] > F.col("opened_at")) & (r["at"] <= _last_day()))
    first = F.array_min(F.transform(timely, lambda r: r["at"]))
    return F.array_max(F.filter(timely, lambda r: r["at"] == first))


def merge_watched(spark: SparkSession, batch: DataFrame, target: str, batch_id: int) -> None:
    """Merge rows of `source`, `rental_id`, `ingested_at` and `rental_end_time`; the same
    batch may be merged again."""
    table = f"{target}/watched"
    batch.groupBy("source").agg(F.max("ingested_at").alias("latest")).write.mode("overwrite").parquet(f"{target}/progress/batch={batch_id}")
    latest = {r["source"]: r["latest"] for r in _progress(spark, target).collect()}
    passed = F.lit(min(latest.values()) if len(latest) == 2 else None).cast("timestamp")
    finish_partitions(spark, table, WATCHED, "bucket")
    # Rows of one moment are one report, so repeats take no room.
    moments = batch.where("rental_id IS NOT NULL").groupBy("rental_id", "ingested_at").agg(F.max("rental_end_time").alias("end"), F.bool_or(F.col("rental_end_time").isNull()).alias("open"))
    report = F.when(F.col("end").isNotNull(), F.struct(F.col("ingested_at").alias("at"), "end"))
    news = moments.groupBy("rental_id").agg(F.min(F.when(F.col("open"), F.col("ingested_at"))).alias("opened_at"), F.collect_set(report).alias("returns"))
    news = news.select("*", F.lit(False).alias("settled"), F.floor(F.col("rental_id") / IDS_PER_BUCKET).alias("bucket"))
    if path_exists(spark, table):
        known = spark.read.schema(WATCHED).parquet(table).join(news.select("bucket").distinct(), "bucket", "left_semi")
        both = known.select(*WATCHED.fieldNames()).unionByName(news)
        own = lambda c: F.when(F.bool_or("settled"), F.max(F.when(F.col("settled"), F.col(c))))
        merged = F.array_distinct(F.flatten(F.collect_list("returns")))
        news = both.groupBy("rental_id", "bucket").agg(own("opened_at").otherwise(F.min("opened_at")).alias("opened_at"), own("returns").otherwise(merged).alias("returns"), F.bool_or("settled").alias("settled"))
    found = news.withColumn("found", _return())
    over = F.coalesce(F.coalesce("found.at", _last_day()) < passed, F.lit(False))
    kept = F.when(over, F.when(F.col("found").isNull(), F.array().cast(WATCHED["returns"].dataType)).otherwise(F.array("found"))).otherwise(F.col("returns"))
    rows = found.select("rental_id", "opened_at", kept.alias("returns"), (F.col("settled") | over).alias("settled"), "bucket")
    replace_partitions(spark, rows, table, "bucket")


def _progress(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(PROGRESS).parquet(f"{target}/progress/*").groupBy("source").agg(F.max("latest").alias("latest"))


def run_return_watch(
    spark: SparkSession, rentals: tuple[str, str | None], landing: tuple[str, str | None], target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Stream both sources, each a folder and a pattern of file names, into `target`."""
    read = lambda source, schema: read_stream(spark, source[0], schema, max_files_per_trigger, source[1])
    columns = ["source", "rental_id", "ingested_at", "rental_end_time"]
    exported = read(rentals, RENTAL_TRANSACTIONS).withColumn("source", F.lit("exported"))
    landed = ingest_landing_batch(read(landing, RENTAL_LANDING)).withColumn("source", F.lit("landed"))
    # Every landed line tells the time, rejected ones included.
    lines = read(landing, RENTAL_LANDING).select(F.lit("landed").alias("source"), F.lit(None).cast("long").alias("rental_id"), "ingested_at", F.lit(None).cast("timestamp").alias("rental_end_time"))
    stream = exported.select(columns).unionByName(landed.select(columns)).unionByName(lines)
    merge = lambda batch, batch_id: merge_watched(batch.sparkSession, batch, target, batch_id)
    _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_return_watch(spark: SparkSession, target: str) -> DataFrame:
    """One row per rental that was ever open: its return, or whether it is overdue."""
    if not path_exists(spark, f"{target}/watched"):
        return spark.createDataFrame([], "rental_id bigint, opened_at timestamp, reported_at timestamp, rental_end_time timestamp, status string")
    latest = _progress(spark, target).agg(F.max("latest")).first()[0]
    found = spark.read.schema(WATCHED).parquet(f"{target}/watched").where("opened_at IS NOT NULL").withColumn("found", _return())
    status = F.when(F.col("found").isNotNull(), "returned").when(F.lit(latest) > _last_day(), "overdue").otherwise("waiting")
    return found.select("rental_id", "opened_at", F.col("found.at").alias("reported_at"), F.col("found.end").alias("rental_end_time"), status.alias("status"))
