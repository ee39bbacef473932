"""Incremental maintenance of the daily counts and revenue.

The state folder holds one partition of sums per export day (`deltas/`), each by
rental start day, and a log of the newest export day that is complete
(`progress/`). A run reads the rentals exported on that day or later, once, and
replaces those partitions. The newest day is always taken again, because more of
its rows may have arrived; so are rentals without an export time, which have a
partition of their own. Progress is recorded last: a run that stops anywhere is
repeated by the next one, and replacing a partition never counts a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.time import day_text, utc_day_number
from rentscope.operators.kpis import rental_day
from rentscope.plans.tables import path_exists
from rentscope.sources.sinks import ensure_replaceable, spread_by_partition

DELTAS = "day int, n bigint, amount_sum double, export_day int"


def completed_day(spark: SparkSession, state_dir: str) -> int | None:
    """The newest export day whose sums are written, as days since 1970."""
    path = f"{state_dir}/progress"
    if not path_exists(spark, path):
        return None
    return spark.read.schema("export_day int").parquet(path).agg(F.max("export_day")).first()[0]


def write_deltas(spark: SparkSession, rentals: DataFrame, state_dir: str) -> None:
    """Replace the sums of every export day from the newest complete one on."""
    done = completed_day(spark, state_dir)
    rows = rentals.where(F.col("rental_start_time").isNotNull())
    if done is not None:
        rows = rows.where(F.col("ingested_at").isNull() | (F.col("ingested_at") >= F.timestamp_seconds(F.lit(done * 86_400))))
    deltas = rows.groupBy(utc_day_number("ingested_at").alias("export_day"), rental_day().alias("day")).agg(
        F.count("rental_id").alias("n"), F.sum("total_amount").alias("amount_sum")
    )
    path = f"{state_dir}/deltas"
    ensure_replaceable(spark, path)
    writer = spread_by_partition(deltas, ["export_day"]).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("export_day").parquet(path)


def update_daily_kpis(spark: SparkSession, rentals: DataFrame, state_dir: str) -> None:
    """Take in all rentals exported since the last run."""
    write_deltas(spark, rentals, state_dir)
    newest = rentals.agg(F.max(utc_day_number("ingested_at")).alias("export_day")).where("export_day IS NOT NULL")
    newest.write.mode("append").parquet(f"{state_dir}/progress")


def read_daily_kpis(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained table: one row per start day with count and revenue."""
    path = f"{state_dir}/deltas"
    deltas = spark.read.schema(DELTAS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], DELTAS)
    return (
        deltas.groupBy("day")
        .agg(F.sum("n").alias("total_transactions"), F.sum("amount_sum").alias("total_revenue"))
        .select(day_text("day").alias("rental_date"), "total_transactions", "total_revenue")
    )
