"""Batch ingest of landed CSV lines with quarantine and a processed-file log.

Each run takes the landed lines of files not yet recorded as processed,
writes their valid rows to the curated table and the rejects to the
quarantine table (both partitioned by ingest batch, the batch's partition
replaced so a retried run overwrites its own partial output), and only then
records the files as processed. Readers see only batches whose files are
recorded, so a stop at any point neither loses nor duplicates a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rentscope.operators.landing import ingest_landing_batch, quarantine_landing_rows
from rentscope.operators.versions import VERSION_ORDER
from rentscope.plans.tables import merge_by_keys, merge_latest, path_exists
from rentscope.sources.schemas import RENTAL_COLUMNS, RENTAL_TRANSACTIONS
from rentscope.sources.sinks import ensure_replaceable

_LINE = [StructField("source_file", StringType()), StructField("line_number", LongType())]

CURATED_COLUMNS = [
    "rental_id",
    "user_id",
    "vehicle_id",
    "rental_start_time",
    "rental_end_time",
    "pickup_location",
    "dropoff_location",
    "total_amount",
    "ingested_at",
    "source_file",
    "line_number",
]


# The written tables; declared, since a batch may leave one of them without any file.
SCHEMAS = {
    "curated": StructType([*RENTAL_TRANSACTIONS.fields, *_LINE, StructField("batch", LongType())]),
    "quarantine": StructType([*_LINE, StructField("bad_column", StringType()), StructField("raw_value", StringType()), StructField("batch", LongType())]),
}


def _processed(spark: SparkSession, state_dir: str) -> DataFrame | None:
    path = f"{state_dir}/processed_files"
    if not path_exists(spark, path):
        return None
    return spark.read.schema("source_file string, batch bigint").parquet(path)


def run_landing_ingest(spark: SparkSession, landed: DataFrame, state_dir: str) -> int:
    """Ingest the landed lines of files not processed before; returns the batch number used
    (or -1 when there was nothing new)."""
    processed = _processed(spark, state_dir)
    if processed is None:
        fresh, batch = landed, 0
    else:
        fresh = landed.join(processed.select("source_file"), "source_file", "left_anti")
        last = processed.agg(F.max("batch").alias("b")).first()["b"]
        batch = 0 if last is None else last + 1
    new_files = fresh.select("source_file").distinct()
    if new_files.limit(1).count() == 0:
        return -1
    tag = F.lit(batch).cast("long").alias("batch")
    for name, rows in (("curated", ingest_landing_batch(fresh)), ("quarantine", quarantine_landing_rows(fresh))):
        ensure_replaceable(spark, f"{state_dir}/{name}")
        rows.select("*", tag).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch"
        ).parquet(f"{state_dir}/{name}")
    record_processed(new_files.select("source_file", tag), state_dir)
    return batch


def record_processed(files: DataFrame, state_dir: str) -> None:
    """Commit a batch: record its files as processed (the last step of a run)."""
    files.write.mode("append").parquet(f"{state_dir}/processed_files")


def _committed(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    processed = _processed(spark, state_dir)
    if processed is None or not path_exists(spark, f"{state_dir}/{name}"):
        return spark.createDataFrame([], SCHEMAS[name])
    table = spark.read.schema(SCHEMAS[name]).parquet(f"{state_dir}/{name}")
    batches = processed.select("batch").distinct()
    return table.join(batches, "batch", "left_semi").drop("batch")


def read_curated(spark: SparkSession, state_dir: str) -> DataFrame:
    """Curated rows of all committed ingest batches."""
    return _committed(spark, state_dir, "curated").select(*CURATED_COLUMNS)


def read_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Quarantined lines of all committed ingest batches."""
    return _committed(spark, state_dir, "quarantine").select("source_file", "line_number", "bad_column", "raw_value")


def merge_landing_into_rentals(
    spark: SparkSession, landed: DataFrame, curated_path: str, quarantine_path: str, rentals: DataFrame | None = None
) -> DataFrame:
    """Validate a landed batch, quarantine its rejects, and merge its valid rows
    into the curated rentals table in place (one current row per rental).

    The quarantine for the batch's files is replaced, not appended, and the
    merge keeps the greatest version per rental and rewrites only the ranges of ids in
    which one changed, so rerunning the same batch leaves both tables unchanged. Rows of `rentals`, if given, are merged likewise.
    Returns the curated table.
    """
    rejects = quarantine_landing_rows(landed)
    merge_by_keys(spark, quarantine_path, rejects, ["source_file", "line_number"])
    rows = ingest_landing_batch(landed).where(F.col("rental_id").isNotNull()).select(*RENTAL_COLUMNS)
    if rentals is not None:
        rows = rows.unionByName(rentals.select(*RENTAL_COLUMNS))
    return merge_latest(spark, curated_path, rows, "rental_id", VERSION_ORDER)
